"""Opening book CSV reader. Line numbers are preserved because later lines override earlier ones."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    substr,
)

from gamelake.schemas import BOOK_RECORD, TEXT_LINES
from gamelake.sources.csv_files import with_line_numbers
from gamelake.sources.files import FileSystem
from gamelake.sources.tables import create_empty_df

# Spark's CSV parser accepts unclosed quotes and trims after closing quotes, so records are parsed
# with a regex: at most one field per schema column, each either quoted or free of commas.
QUOTED_FIELD_PATTERN = r'"(?:[^"]|"")*+"'
FIELD_PATTERN = rf'((?:{QUOTED_FIELD_PATTERN}|(?!"))[^,]*)'
RECORD_PATTERN = (
    rf"\A{FIELD_PATTERN}" + rf"(?:,{FIELD_PATTERN})?" * (len(BOOK_RECORD) - 1) + r"\z"
)


class BookParseResult(NamedTuple):
    """Parsed ``records`` (the book columns plus ``ord``) and rejected ``malformed`` lines."""

    records: DataFrame
    malformed: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as ``line_no`` and ``line_text``; return no rows if it does not exist."""
    if not FileSystem(spark, path).exists(path):
        return create_empty_df(spark, TEXT_LINES)
    return with_line_numbers(spark.read.text(path)).toDF(*TEXT_LINES.names)


def parse_book(lines: DataFrame) -> BookParseResult:
    """Parse the lines after the header, skipping empty ones.

    A line is malformed if it has too many fields or an unclosed quote. Empty and missing fields
    become null, and whitespace is preserved.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    data_lines = lines.filter(
        (col("line_no") > header_line_no) & (col("line_text") != "")
    )
    is_valid = col("line_text").rlike(RECORD_PATTERN)
    raw_fields = [
        regexp_extract("line_text", RECORD_PATTERN, group).alias(name)
        for group, name in enumerate(BOOK_RECORD.names, start=1)
    ]
    parsed_fields = {
        field.name: _unquote_field(col(field.name)).cast(field.dataType)
        for field in BOOK_RECORD
    }
    records = data_lines.filter(is_valid).select(
        col("line_no").alias("ord"), *raw_fields
    )
    return BookParseResult(
        records.withColumns(parsed_fields), data_lines.filter(~is_valid)
    )


def _unquote_field(field: Column) -> Column:
    quoted_length = length(regexp_extract(field, rf"\A{QUOTED_FIELD_PATTERN}", 0))
    unescaped = replace(substr(field, lit(2), quoted_length - 2), lit('""'), lit('"'))
    return nullif(concat(unescaped, substr(field, quoted_length + 1)), lit(""))
