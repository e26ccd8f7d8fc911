"""Queries over the `clubs`, `people`, `people_nested` and `language_pairs` tables in a data directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.operators.profiling import describe_fields
from tallymill.plans.records import clubs, languages, people
from tallymill.sources.tables import load_with_file_schema, load_table


def clubs_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten club records and add trophy totals and player counts."""
    return clubs.flatten_clubs(load_table(spark, data_dir, "clubs"))


def clubs_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per famous player of each club."""
    return clubs.explode_players(load_table(spark, data_dir, "clubs"))


def player_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clubs that list each player."""
    return clubs.aggregate_clubs_by_player(load_table(spark, data_dir, "clubs"))


def people_nest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the three name columns of flat staff records in a struct."""
    return people.nest_names(load_with_file_schema(spark, data_dir, "people"))


def people_flatten_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the name struct of nested staff records into one column per field."""
    return people.flatten_names(load_with_file_schema(spark, data_dir, "people_nested"))


def people_salary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staff counts and valid salaries by gender and birth decade."""
    return people.summarize_salaries(load_table(spark, data_dir, "people"))


def language_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unnamed pairs as `language` and `users_count` string columns."""
    return languages.rename_pair_columns(load_table(spark, data_dir, "language_pairs"))


def language_users_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean of the user counts reported for each language."""
    return languages.summarize_user_counts(
        load_table(spark, data_dir, "language_pairs")
    )


def schema_report(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("people", "people_nested", "clubs"),
) -> DataFrame:
    """Report the name, data type and null count of each table's fields, including nested fields."""
    profiles = [
        describe_fields(load_with_file_schema(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    ]
    return reduce(DataFrame.union, profiles)
