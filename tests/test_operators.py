"""Test column, delimited-text, struct, array and versioning operators. Corrupt lines are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallymill.operators.columns import (
    prevent_filter_pushdown,
    drop_columns,
    rename_by_position,
    parse_columns,
)
from tallymill.operators.delimited import find_invalid_lines, parse_valid_records
from tallymill.operators.joins import combine_metrics, null_safe_join
from tallymill.operators.lists import collect_sorted_values, distinct_values
from tallymill.operators.nested import flatten, nest_columns, explode_with_position
from tallymill.operators.partitions import ensure_parallelism
from tallymill.operators.profiling import describe_fields
from tallymill.operators.quality import count_violations, find_spelling_variants
from tallymill.operators.versions import get_latest_per_key, upsert_by_key
from tests.comparing import assert_same_rows, collect_rows


def test_rename_by_position_defaults_to_numbered_columns(frame):
    df = frame("x string, y string", [("Go", "12k")])
    assert rename_by_position(df).columns == ["_1", "_2"]
    assert rename_by_position(df, ["language", "users"]).columns == [
        "language",
        "users",
    ]


@pytest.mark.parametrize("name", ["case_id", " case_id"])
def test_drop_columns_ignores_leading_whitespace_in_names(frame, name):
    df = frame(f"`{name}` int, kept int", [(1, 2)])
    assert drop_columns(df, ["case_id", "absent"]).columns == ["kept"]
    assert drop_columns(df, [" case_id"]).columns == ["kept"]


def test_parse_columns_preserves_names_with_special_characters(frame):
    df = frame("`price(in $)` string, `a.b` string, `x``y` string", [("1.5", "2", "3")])
    parsed_df = prevent_filter_pushdown(
        parse_columns(df, {"price(in $)": "double", "a.b": "int"}), "a.b"
    )
    assert parsed_df.columns == df.columns
    assert collect_rows(parsed_df) == [(1.5, 2, "3")]


def test_lines_are_parsed_or_rejected_with_first_error(frame):
    schema = StructType.fromDDL("id int, name string, price double")
    lines_df = frame(
        "line string", [("1||2.5|extra",), ("x|a|y",), ("2|a|y",), ("3|a",), (None,)]
    )
    assert_same_rows(parse_valid_records(lines_df, schema, "|"), [(1, "", 2.5)])
    assert_same_rows(
        find_invalid_lines(lines_df, schema, "|"),
        [
            ("x|a|y", 3, "id"),
            ("2|a|y", 3, "price"),
            ("3|a", 2, "too_few_fields"),
            (None, 1, "too_few_fields"),
        ],
    )


def test_parsing_accepts_integer_bounds_and_rejects_overflow(frame):
    schema = StructType.fromDDL("small int, large bigint, flag boolean")
    in_range = [
        (2 * 10**9 - 1, 9 * 10**18 - 1),
        (2**31 - 1, 2**63 - 1),
        (-(2**31), -(2**63)),
        (0, 1),
    ]
    out_of_range = [(2**31, 0), (0, 2**63), (-(2**31) - 1, 0), (0, 10**19)]
    lines_df = frame(
        "line string",
        [(f"{small}\t{large}\tTrue",) for small, large in in_range + out_of_range],
    )
    assert_same_rows(
        parse_valid_records(lines_df, schema, "\t"),
        [(*pair, True) for pair in in_range],
    )
    assert_same_rows(
        find_invalid_lines(lines_df, schema, "\t").select("reason"),
        [("small",), ("large",)] * 2,
    )


@pytest.mark.parametrize("separator", ["", ".", "-", "e", "::"])
def test_parsing_rejects_ambiguous_separator(frame, separator):
    with pytest.raises(ValueError, match="separator"):
        parse_valid_records(
            frame("line string", []), StructType.fromDDL("id int"), separator
        )


def test_strict_parsing_fails_on_invalid_line_even_for_count_action(frame):
    schema = StructType.fromDDL("id int, name string")
    assert collect_rows(
        parse_valid_records(frame("line string", [("1,a",)]), schema, strict=True)
    ) == [(1, "a")]
    with pytest.raises(SparkRuntimeException, match=r"invalid line \(id\): one,b"):
        parse_valid_records(
            frame("line string", [("1,a",), ("one,b",)]), schema, strict=True
        ).count()


def test_nest_and_flatten_round_trip(frame):
    flat_df = frame(
        "id int, first string, last string, pay int",
        [(1, "", None, 2), (2, None, None, 3)],
    )
    nested_df = nest_columns(flat_df, "name", ["first", "last"])
    assert collect_rows(nested_df) == [(1, ("", None), 2), (2, (None, None), 3)]
    assert flatten(nested_df, "name").columns == flat_df.columns
    assert_same_rows(flatten(nested_df, "name"), flat_df)


def test_explode_keeps_null_elements_and_drops_null_arrays(frame):
    df = frame("id int, items array<string>", [(1, ["a", None]), (2, []), (3, None)])
    assert collect_rows(explode_with_position(df, "items", "place", "item")) == [
        (1, 1, "a"),
        (1, 2, None),
    ]


def test_null_struct_fields_count_as_missing_at_every_depth(frame):
    df = frame(
        "a struct<b: struct<c: int>>", [(None,), ((None,),), (((None,),),), (((1,),),)]
    )
    assert collect_rows(describe_fields(df)) == [
        ("a", 1, "struct", 4, 1),
        ("a.b", 1, "struct", 4, 2),
        ("a.b.c", 1, "int", 4, 3),
    ]


def test_collected_arrays_are_sorted_and_exclude_nulls(frame):
    sales_df = frame(
        "shop int, item string", [(1, "b"), (1, ""), (1, "b"), (1, None), (None, None)]
    )
    assert_same_rows(
        distinct_values(sales_df, ["shop"], "item", "x"), [(1, ["", "b"]), (None, [])]
    )
    assert_same_rows(
        collect_sorted_values(sales_df, ["shop"], "item", "x"),
        [(1, ["", "b", "b"]), (None, [])],
    )


def test_null_join_key_matches_null_but_not_empty_string(frame):
    left_df = frame("key string, a int", [(None, 1), ("", 2)])
    right_df = frame("key string, b int", [(None, 3)])
    assert_same_rows(
        null_safe_join(left_df, right_df, ["key"], "left"),
        [(None, 1, 3), ("", 2, None)],
    )


def test_combine_metrics_keeps_keys_from_all_inputs(frame):
    sizes_df = frame("key string, size int", [(None, 1), ("a", None)])
    tags_df = frame("key string, tags array<string>", [(None, []), ("b", ["x"])])
    expected = [(None, 1, []), ("a", None, None), ("b", None, ["x"])]
    assert_same_rows(combine_metrics([sizes_df, tags_df], ["key"]), expected)


def test_count_violations_ignores_null_predicate_results(frame):
    sizes_df = frame("size int", [(-1,), (None,), (2,), (3,)])
    counts_df = count_violations(
        sizes_df, {"negative": col("size") < 0, "huge": col("size") > 9}
    )
    assert_same_rows(counts_df, [("negative", 1, 4, 0.25), ("huge", 0, 4, 0.0)])


def test_variants_map_to_most_frequent_spelling_per_column(frame):
    names = [
        ("toys", "Toys"),
        ("toys", "b"),
        ("Toys ", "B"),
        ("to ys", None),
        (None, None),
    ]
    variants_df = find_spelling_variants(
        frame("shelf string, item string", names), ["shelf", "item"]
    )
    assert_same_rows(
        variants_df, [("shelf", "Toys ", 1, "toys", 2), ("item", "b", 1, "B", 1)]
    )


def test_upsert_replaces_all_matching_rows_with_entire_latest_record(frame):
    schema = "day int, key int, serial int, value string"
    versions_df = frame(
        schema, [(1, 7, 9, "old"), (2, 7, 1, "tied"), (2, 7, 2, None), (2, 7, 2, None)]
    )
    latest_df = get_latest_per_key(versions_df, ["key"], ["day", "serial"])
    target_df = frame(
        schema, [(0, 7, 0, "a"), (0, 7, 0, "b"), (0, None, 0, "c"), (0, None, 0, "c")]
    )
    assert_same_rows(
        upsert_by_key(target_df, latest_df, ["key"]),
        [(2, 7, 2, None), (0, None, 0, "c"), (0, None, 0, "c")],
    )


def test_ensure_parallelism_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 10, numPartitions=parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(0, 10, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
