"""Tests for file readers and writers. Malformed lines are synthetic."""

import itertools

import pytest
from pyspark.errors import AnalysisException

from tallymill.jobs.exports import export_delimited, export_json, try_write
from tallymill.jobs.words import count_words_in_files
from tallymill.sources import files
from tallymill.sources.schemas import (
    CLUBS,
    INT,
    TEXT,
    SchemaMismatch,
    record,
    require_schema,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def csv_folder(tmp_path):
    (tmp_path / "a.csv").write_text('code;size;note\n007;1;"a;""b"""\n\n \t\n008;2\n')
    (tmp_path / "b.csv").write_text("code;size;note\r\n009;2.5; c\\ ;extra\r\n;;\r\n")
    return tmp_path


CSV_TEXT = [
    ("007", "1", 'a;"b"'),
    ("008", "2", None),
    ("009", "2.5", " c\\ "),
    (None, None, None),
]


def test_headerless_csv_uses_positional_column_names(spark, csv_folder):
    df = files.read_csv(spark, csv_folder, delimiter=";")
    assert df.columns == ["_c0", "_c1", "_c2"]
    assert_same_rows(df, CSV_TEXT + [("code", "size", "note")] * 2)


def test_explicit_width_prevents_truncation_after_short_first_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1\n2,3\n")
    assert_same_rows(
        files.read_csv(spark, tmp_path, width=2), [("1", None), ("2", "3")]
    )
    with pytest.raises(ValueError):
        files.read_csv(spark, tmp_path, width=2, header=True)


@pytest.mark.parametrize("first", ["a,b", "a,b,c,d,e,f"])
def test_infers_column_count_from_all_lines(spark, tmp_path, caplog, first):
    (tmp_path / "a.csv").write_text(f'{first}\n1,"2,""x,y""",3,4\n5" disk,6",7,8\n')
    df = files.read_csv(spark, tmp_path)
    assert collect_rows(df)[1:] == [
        ("1", '2,"x,y"', "3", "4"),
        ('5" disk', '6"', "7", "8"),
    ]
    assert ("1 records" in caplog.text) == ("f" in first)
    assert len(files.read_csv(spark, tmp_path, width="widest").columns) == max(
        4, len(first.split(","))
    )


def test_infers_column_count_for_multiline_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1|"x\ny\nz|"|2\n')
    assert collect_rows(
        files.read_csv(spark, tmp_path, delimiter="|", multiLine=True)
    ) == [("1", "x\ny\nz|", "2")]


def test_skips_header_in_every_file(spark, csv_folder):
    df = files.read_csv(spark, csv_folder, header=True, delimiter=";")
    assert df.columns == ["code", "size", "note"]
    assert_same_rows(df, CSV_TEXT)


def test_infers_schema_from_all_files(spark, csv_folder):
    csv_options = {"header": True, "delimiter": ";"}
    inferred_df = files.read_csv_inferred(spark, csv_folder, **csv_options)
    assert_same_rows(
        inferred_df.drop("note"), [(7, 1.0), (8, 2.0), (9, 2.5), (None, None)]
    )
    string_code_df = files.read_csv_inferred(
        spark, csv_folder, keep_text=["code"], **csv_options
    )
    assert string_code_df.dtypes == [
        ("code", "string"),
        ("size", "double"),
        ("note", "string"),
    ]


def test_schema_inference_includes_last_line_of_long_file(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b,c,d\n" + "1,1,,x\n" * 5000 + "1.5,x,7,1\n")
    inferred_df = files.read_csv_inferred(spark, tmp_path, header=True)
    assert inferred_df.dtypes == [
        ("a", "double"),
        ("b", "string"),
        ("c", "int"),
        ("d", "string"),
    ]


def test_infers_schema_without_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,true\n3000000000,\n")
    assert files.read_csv_inferred(spark, tmp_path).dtypes == [
        ("_c0", "bigint"),
        ("_c1", "boolean"),
    ]


def test_header_read_as_data_widens_all_columns_to_string(spark, csv_folder):
    assert_same_rows(
        files.describe_csv(spark, csv_folder, delimiter=";"),
        [
            (True, 0, "code", "int"),
            (True, 1, "size", "double"),
            (True, 2, "note", "string"),
        ]
        + [(False, position, f"_c{position}", "string") for position in range(3)],
    )


def test_type_mismatch_nulls_only_the_invalid_field(spark, csv_folder):
    schema = record(code=INT, size=INT)
    df = files.read_csv_with_schema(
        spark, csv_folder, schema, header=True, delimiter=";"
    )
    assert_same_rows(df, [(7, 1), (8, 2), (9, None), (None, None)])


@pytest.mark.parametrize("file_format", files.FILE_FORMATS)
@pytest.mark.parametrize(
    ("mode", "left"),
    [("overwrite", [2]), ("append", [1, 2]), ("ignore", [1]), ("error", [1])],
)
def test_save_modes(spark, frame, tmp_path, file_format, mode, left):
    first_df = frame("n int", [(1,)])
    second_df = frame("n int", [(2,)])
    path = tmp_path / "table"
    files.write_files(first_df, path, file_format, mode)
    assert try_write(second_df, path, file_format, mode) == (mode != "error")
    assert_same_rows(
        files.read_files(spark, path, file_format, first_df.schema),
        [(n,) for n in left],
    )


def test_write_rejects_existing_path_by_default(frame, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        files.write_files(frame("n int", [(1,)]), tmp_path)


def test_overwrite_rejects_path_containing_its_input(frame, tmp_path):
    source_df = files.write_and_read_back(
        frame("n int", [(1,)]), tmp_path / "a b%" / "sales 2"
    )
    for path in (
        tmp_path / "a b%",
        tmp_path / "a b%" / "sales 2",
        f"file://{tmp_path}/",
    ):
        with pytest.raises(ValueError, match="holds input"):
            files.write_files(source_df, path, mode="overwrite")
    for _ in range(2):
        assert collect_rows(
            files.write_and_read_back(
                source_df, tmp_path / "a b%" / "sales", mode="overwrite"
            )
        ) == [(1,)]


def test_try_write_propagates_errors_other_than_path_exists(frame, tmp_path):
    with pytest.raises(AnalysisException):
        try_write(frame("a array<int>", [([1],)]), tmp_path / "table", "csv", "error")


@pytest.mark.parametrize("choice", [{"file_format": "xlsx"}, {"mode": "merge"}])
def test_rejects_unknown_formats_and_save_modes(frame, tmp_path, choice):
    with pytest.raises(ValueError, match="choose from"):
        files.write_files(frame("n int", []), tmp_path / "table", **choice)


@pytest.fixture(scope="module")
def hard_texts():
    """Return None and all strings of up to four characters from an alphabet that exercises escaping."""
    alphabet = 'a|;"\\\n\r #é'
    return [
        None,
        *(
            "".join(chars)
            for n in range(5)
            for chars in itertools.product(alphabet, repeat=n)
        ),
    ]


@pytest.mark.parametrize("separator", ["|", ";", "\t"])
def test_delimited_export_round_trips_except_surrounding_whitespace(
    frame, tmp_path, hard_texts, separator
):
    df = frame(
        "a string, b string", [(text, text) for text in hard_texts] + [("a", "b")]
    )
    stripped = [(text or "").strip() or None for text in hard_texts]
    exported_df = export_delimited(df.repartition(3), tmp_path / "export", separator)
    assert_same_rows(exported_df, [(text, text) for text in stripped] + [("a", "b")])
    headers = [
        part.read_text().split("\n")[0] for part in (tmp_path / "export").glob("part-*")
    ]
    assert headers == [f"a{separator}b"] * 3


def test_json_export_round_trips(frame, tmp_path, hard_texts):
    texts = [*hard_texts, "007", "2024-01-01", "true"]
    df = frame(
        "z string, absent bigint, a bigint",
        [(text, None, 2**60) for text in texts] + [{}],
    )
    exported_df = export_json(df, tmp_path / "export")
    assert exported_df.dtypes == df.dtypes
    assert_same_rows(exported_df, df)


def test_word_count_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("a  b\r\n\né a\rb".encode())
    (tmp_path / "b.txt").write_text("a\n")
    (tmp_path / "empty.txt").write_text("")
    assert_same_rows(
        count_words_in_files(spark, tmp_path), [("a", 3), ("b", 2), ("", 2), ("é", 1)]
    )
    per_file_counts = collect_rows(
        count_words_in_files(spark, tmp_path, per_file=True).filter("word = 'a'")
    )
    assert {name[-5:]: n for name, _, n in per_file_counts} == {"a.txt": 2, "b.txt": 1}


def test_line_numbers_continue_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    line_counts = {"long": 2000, "short": 3}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, count + 1))
        )
    assert_same_rows(
        files.read_numbered_lines(spark, tmp_path).drop("file_name"),
        [
            (line_no, str(line_no))
            for count in line_counts.values()
            for line_no in range(1, count + 1)
        ],
    )


def test_require_schema_reorders_columns(frame):
    df = require_schema(frame("b string, a int", [("x", 1)]), record(a=INT, b=TEXT))
    assert collect_rows(df) == [(1, "x")]


@pytest.mark.parametrize(
    ("declared", "found", "culprit"),
    [
        ("ucl:int", "ucl:bigint", "trophies_won"),
        ("array<string>", "string", "players_famous"),
        ("clubs_name:string,", "", "clubs_name"),
        ("clubs_name:string,", "clubs_name:string,coach:string,", "coach"),
    ],
)
def test_schema_mismatch_reports_column_name(frame, declared, found, culprit):
    with pytest.raises(SchemaMismatch, match=culprit):
        require_schema(frame(CLUBS.simpleString().replace(declared, found), []), CLUBS)
