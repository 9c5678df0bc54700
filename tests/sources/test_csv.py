"""CSV read and write tests using synthetic strings that cover the format's edge cases."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from gamelake.schemas import TIMESTAMP_NTZ, INT, STRING, schema
from gamelake.sources import csv_files
from gamelake.sources.book_csv import read_lines, parse_book
from tests.support.compare import collect_sorted_tuples

NOTES_SCHEMA = schema(place=INT, text=STRING, at=TIMESTAMP_NTZ)
SINGLE_LINE_TEXTS = [
    "007",
    " a, b ",
    '"',
    'say ""x""',
    "back\\",
    '\\"',
    "#",
    "\t",
    "♞ 🙂",
    "null",
    None,
]
MULTILINE_TEXTS = ["a\nb", "a\r\nb\r", "\n", "x" * 200_000 + "\n"]
SAMPLE_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)


def make_notes_df(spark, texts):
    return spark.createDataFrame(
        [(index, text, SAMPLE_TIMESTAMP) for index, text in enumerate(texts)],
        NOTES_SCHEMA,
    )


@pytest.mark.parametrize(("header", "single_file"), [(True, False), (False, True)])
def test_csv_folder_round_trip_preserves_all_characters(
    spark, tmp_path, header, single_file
):
    df = make_notes_df(spark, SINGLE_LINE_TEXTS + MULTILINE_TEXTS)
    folder = tmp_path / "notes"
    csv_files.write_csv(make_notes_df(spark, ["earlier"] * 30), str(folder))
    csv_files.write_csv(df, str(folder), header=header, single_file=single_file)
    actual = csv_files.read_csv_folder(spark, str(folder), NOTES_SCHEMA, header=header)
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(df)
    assert (len(list(folder.glob("*.csv"))) == 1) == single_file


@pytest.mark.parametrize(
    "texts", [SINGLE_LINE_TEXTS, SINGLE_LINE_TEXTS + MULTILINE_TEXTS]
)
def test_published_file_preserves_order_and_empty_strings(huge_spark, tmp_path, texts):
    df = make_notes_df(huge_spark, [*texts, ""])
    path = str(tmp_path / "notes.csv")
    csv_files.publish_csv(df.orderBy("place"), path)
    numbered = csv_files.read_csv_file(huge_spark, path, NOTES_SCHEMA, numbered=True)
    assert collect_sorted_tuples(numbered) == [
        (row[0] + 1, *row) for row in collect_sorted_tuples(df)
    ]


@pytest.mark.parametrize(
    "texts", [[], [*SINGLE_LINE_TEXTS, ""], [*SINGLE_LINE_TEXTS, *MULTILINE_TEXTS, ""]]
)
def test_latest_complete_version_preserves_order_and_empty_strings(
    huge_spark, tmp_path, texts
):
    df = make_notes_df(huge_spark, texts)
    folder = str(tmp_path / "notes")
    csv_files.publish_csv_parts(make_notes_df(huge_spark, ["earlier"]), folder)
    csv_files.publish_csv_parts(df.orderBy("place"), folder)
    with pytest.raises(SparkRuntimeException):
        csv_files.publish_csv_parts(
            huge_spark.range(1).filter(raise_error("x").isNull()), folder
        )
    latest_path = csv_files.get_latest_published_path(huge_spark, folder)
    numbered = csv_files.read_csv_file(
        huge_spark, latest_path, NOTES_SCHEMA, numbered=True
    )
    assert collect_sorted_tuples(numbered) == [
        (row[0] + 1, *row) for row in collect_sorted_tuples(df)
    ]
    assert csv_files.read_header(huge_spark, latest_path) == "place,text,at"


def test_publish_concatenates_part_files_into_single_file(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    csv_files.publish_csv(
        spark.range(3000, numPartitions=12).filter("id >= 700").toDF("nº"), str(path)
    )
    assert path.read_text("utf-8") == "".join(
        f"{line}\n" for line in ["nº", *range(700, 3000)]
    )


def test_publish_writes_null_as_empty_field_and_empty_df_as_header_only(
    spark, tmp_path
):
    path = tmp_path / "notes.csv"
    csv_files.publish_csv(make_notes_df(spark, [None, ""]).drop("at"), str(path))
    assert path.read_text() == 'place,text\n0,\n1,""\n'
    csv_files.publish_csv(make_notes_df(spark, []), str(path))
    assert path.read_text() == "place,text,at\n"


def test_failed_export_preserves_previous_file_and_leaves_no_temp_files(
    spark, tmp_path
):
    path = tmp_path / "notes.csv"
    csv_files.publish_csv(spark.range(2), str(path))
    failing_df = spark.range(9).select(
        when(col("id") == 8, raise_error("stop")).otherwise(1)
    )
    with pytest.raises(SparkRuntimeException):
        csv_files.publish_csv(failing_df, str(path))
    assert list(tmp_path.iterdir()) == [path]
    assert path.read_text() == "id\n0\n1\n"


def test_parse_book_separates_malformed_lines(spark, tmp_path):
    lines = [
        "eco,family,name,pgn",
        'B20, A ,"B, ""C""",1. e4 ',
        "",
        "a,b,c,d,e",
        'a,"b',
        '"",x\\',
    ]
    (tmp_path / "book.csv").write_text("\n".join(lines))
    parsed = parse_book(read_lines(spark, str(tmp_path / "book.csv")))
    assert collect_sorted_tuples(parsed.records) == [
        (2, "B20", " A ", 'B, "C"', "1. e4 "),
        (6, None, "x\\", None, None),
    ]
    assert collect_sorted_tuples(parsed.malformed) == [(4, lines[3]), (5, lines[4])]


def test_missing_or_empty_book_file_returns_no_records(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    for name in ("absent.csv", "empty.csv"):
        assert parse_book(read_lines(spark, str(tmp_path / name))).records.isEmpty()
