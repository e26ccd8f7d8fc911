"""Helpers for writing tables concurrently and summarising the output."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallymill.sources.files import write_and_read_back
from tallymill.storage import join_path

Tables = dict[str, DataFrame]
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run `action` for each name concurrently, so straggler tasks don't leave the cluster idle.

    The first error is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def replace_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the Parquet table `name` with `df` and read it back."""
    return write_and_read_back(df, join_path(output, name), mode="overwrite")


def publish(tables: Mapping[str, DataFrame], output: str) -> Tables:
    """Overwrite the given tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, lambda name: replace_table(tables[name], output, name), tables
    )


def summarise(
    tables: Mapping[str, DataFrame],
    label_column: str,
    build_metrics: Callable[[DataFrame], list[Column]],
) -> DataFrame:
    """Return one row per table, even if empty, with its name in `label_column`, `row_count` and metrics."""
    summaries = [
        table.agg(
            lit(name).alias(label_column),
            count("*").alias("row_count"),
            *build_metrics(table)
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, summaries)
