"""Lossless CSV I/O for directories of part files and for single files with stable names."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    split_part,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gamelake.operators.lineage import checkpoint
from gamelake.operators.ordered import (
    Frame,
    partition_ordered_groups,
    total,
    with_index,
)
from gamelake.sources.files import FileSystem

# RFC 4180 quoting. Null is an empty field and an empty string is two quotes. The line separator is
# fixed so that carriage returns inside values are not mistaken for line endings.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Spark reads both quoted and unquoted empty fields as null unless nullValue is overridden.
NULL_SENTINEL = "￿"
VERSION_PREFIX = "edition-"
PUBLISHED_MARKER = "_published"


def write_csv(
    df: DataFrame, directory: str, *, header: bool = True, single_file: bool = False
) -> None:
    """Overwrite ``directory`` with ``df`` as CSV. Use ``single_file`` only for small results."""
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").options(
        **CSV_OPTIONS, header=header, timestampNTZFormat=TIMESTAMP_FORMAT
    ).csv(directory)


def publish_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a single CSV file with a header, preserving row order.

    Sorting and formatting stay parallel: tasks write part files, which are then concatenated. The
    file is moved into place only once complete, so a failure leaves the previous file intact.
    """
    fs = FileSystem(df.sparkSession, path)
    with fs.staging_folder(posixpath.dirname(path)) as staging_dir:
        parts_dir = f"{staging_dir}/parts"
        header = ",".join(df.columns) + "\n"
        # Native concat takes whole files, so the header gets its own file. When copying, each part
        # has a header, so the first can be appended to in place.
        use_native_concat = fs.can_relink(path)
        write_csv(df, parts_dir, header=not use_native_concat)
        names = (name for name in fs.names(parts_dir) if name.startswith("part-"))
        parts = [
            f"{parts_dir}/{n}"
            for n in sorted(names, key=lambda name: int(name.split("-")[1]))
        ]
        if use_native_concat:
            parts.insert(0, f"{parts_dir}/header")
            fs.write_text(parts[0], header)
        fs.extend(parts[0], parts[1:], 0 if use_native_concat else len(header.encode()))
        fs.move_over(parts[0], path)


def publish_csv_parts(df: DataFrame, directory: str) -> None:
    """Publish a new version under ``directory`` as part files with headers, preserving row order.

    No data passes through the driver. A version is committed once its marker file is written, so a
    failure leaves the previous version current. Older versions are retained.
    """
    fs = FileSystem(df.sparkSession, directory)
    version_dir = f"{directory}/{VERSION_PREFIX}{max(_list_versions(fs, directory), default=0) + 1}"
    write_csv(df, version_dir)
    fs.write_text(f"{version_dir}/{PUBLISHED_MARKER}", "")


def get_latest_published_path(spark: SparkSession, directory: str) -> str:
    """Return the path of the latest version committed by ``publish_csv_parts``."""
    fs = FileSystem(spark, directory)
    for version in sorted(_list_versions(fs, directory), reverse=True):
        version_dir = f"{directory}/{VERSION_PREFIX}{version}"
        if fs.exists(f"{version_dir}/{PUBLISHED_MARKER}"):
            return version_dir
    raise FileNotFoundError(f"nothing is published in {directory}")


def read_csv_folder(
    spark: SparkSession, directory: str, schema: StructType, *, header: bool = True
) -> DataFrame:
    """Read ``write_csv`` output with one task per part file. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, header=header, multiLine=True)
        .csv(directory)
    )


def read_csv_file(
    spark: SparkSession, path: str, schema: StructType, *, numbered: bool = False
) -> DataFrame:
    """Read a published file or version directory, distinguishing nulls from empty strings.

    If ``numbered``, prepend a ``line_no`` column. Spark's multiline reader would process a whole
    file in a single task, so multiline records are reassembled here instead.
    """
    lines = spark.read.text(path, lineSep=CSV_OPTIONS["lineSep"])
    lines = lines.withColumn(
        "is_open", regexp_count("value", lit('"')).bitwiseAND(1) == 1
    )
    options = {name: str(value) for name, value in CSV_OPTIONS.items()}
    options["nullValue"] = NULL_SENTINEL
    is_file = FileSystem(spark, path).is_file(path)
    if lines.filter("is_open").isEmpty():
        records = spark.read.schema(schema).options(**options).csv(path, header=True)
        add_line_numbers = with_line_numbers if is_file else _add_global_line_numbers
        return add_line_numbers(records) if numbered else records
    if is_file:
        raw_records = _merge_multiline_records(with_line_numbers(lines)).filter(
            col("line_no") > 0
        )
    else:
        raw_records = _merge_multiline_records(
            _add_global_line_numbers(lines, skipped=1)
        )
        raw_records = raw_records.withColumn("line_no", col("line_no") + 1)
    records = raw_records.withColumn(
        "cells", from_csv("text", lit(schema.toDDL()), options)
    )
    return (
        records.select("line_no", "cells.*") if numbered else records.select("cells.*")
    )


def read_header(spark: SparkSession, path: str) -> str:
    """Return the first line of a CSV file, or of any part file in a version directory."""
    return spark.read.text(path, lineSep=CSV_OPTIONS["lineSep"]).first().value


def with_line_numbers(records: DataFrame) -> DataFrame:
    """Prepend a 1-based, per-file ``line_no``. ``records`` must come directly from a file scan."""
    with_position = records.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_place"),
    )
    numbered = with_index(
        checkpoint(with_position), ["_file"], ["_split", "_place"], "line_no"
    )
    return numbered.select("line_no", *records.columns)


def _list_versions(fs: FileSystem, directory: str) -> list[int]:
    """Return all version numbers, including uncommitted ones."""
    matches = (
        re.fullmatch(rf"{VERSION_PREFIX}(\d+)", name) for name in fs.names(directory)
    )
    return [int(match[1]) for match in matches if match]


def _add_global_line_numbers(records: DataFrame, skipped: int = 0) -> DataFrame:
    """Number rows consecutively across part files, dropping the first ``skipped`` rows of each."""
    part_number = split_part("_metadata.file_name", lit("-"), lit(2)).cast("int")
    per_part = with_line_numbers(
        records.withColumns({"_edition": lit(0), "_part": part_number})
    )
    data_rows = per_part.filter(col("line_no") > skipped).withColumnRenamed(
        "line_no", "_in_part"
    )
    numbered = with_index(
        checkpoint(data_rows), ["_edition"], ["_part", "_in_part"], "line_no"
    )
    return numbered.select("line_no", *records.columns)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines split inside quotes; return each record's ``text`` and 0-based ``line_no``."""
    is_record_start = zeroifnull("openings") % 2 == 0
    with_record_ids = (
        partition_ordered_groups(
            checkpoint(lines.withColumn("file", lit(0))), ["file"], ["line_no"]
        )
        .running(openings=total(col("is_open"), Frame.BEFORE_ROW))
        .running(begun=total(is_record_start))
        .rows()
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "value")))["value"]
    records = with_record_ids.groupBy("begun").agg(
        array_join(sorted_lines, CSV_OPTIONS["lineSep"]).alias("text")
    )
    return records.select((col("begun") - 1).alias("line_no"), "text")
