"""Read a directory tree of raw files as rows of ``path``, ``modified_at`` and ``body``.

The schema matches the ``archive_files`` table, so every bronze job accepts either source.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from gamelake.sources.files import FileSystem

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default, a file stream ignores files more than a week older than the newest one it has seen.
STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "365000d"}
GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def read_raw_folder(
    spark: SparkSession, root: str, player: str | None = None
) -> DataFrame:
    """Read all files under ``root``, or only those in ``player``'s folder, with relative paths.

    Player names may start with any character. Within a player's folder, names starting with ``_``
    or ``.`` are treated as hidden, as usual in Spark. Empty files have a null ``modified_at``.
    """
    files_df = _load_binary_files(spark, root, player)
    files_df = files_df.unionByName(
        _find_empty_files(files_df), allowMissingColumns=True
    )
    return _to_archive_files(files_df, root)


def stream_raw_folder(spark: SparkSession, root: str) -> DataFrame:
    """Stream each non-empty file from ``read_raw_folder`` once, regardless of its age."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**STREAM_OPTIONS)
    )
    return _to_archive_files(reader.load(_build_player_glob(root)), root)


def read_empty_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``read_raw_folder`` rows for empty files, which a file stream skips."""
    empty_files = _find_empty_files(_load_binary_files(spark, root)).withColumn(
        "modificationTime", lit(None)
    )
    return _to_archive_files(empty_files, root)


def _build_player_glob(root: str, player: str | None = None) -> str:
    """Build a player folder glob. Spark skips folders like ``_bob`` unless they are input paths."""
    return f"{_escape_glob(root)}/{'*' if player is None else _escape_glob(player)}"


def _escape_glob(path: str) -> str:
    return GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path)


def _load_binary_files(
    spark: SparkSession, root: str, player: str | None = None
) -> DataFrame:
    fs = FileSystem(spark, root)
    if fs.is_empty(root) or (player is not None and not fs.exists(f"{root}/{player}")):
        return spark.createDataFrame([], BINARY_FILE_SCHEMA)
    return spark.read.load(
        _build_player_glob(root, player), "binaryFile", recursiveFileLookup=True
    )


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Find empty files, which Spark lists but does not scan. No file content is read."""
    spark = files_df.sparkSession
    jvm = spark.sparkContext._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uri_dataset = spark._jsparkSession.createDataset(uris, string_encoder)
    path = _strip_scheme_and_authority(
        url_decode(replace("value", lit("+"), lit("%2B")))
    )
    paths = DataFrame(uri_dataset.toDF(), spark).select(path.alias("path"))
    return paths.subtract(
        files_df.select(_strip_scheme_and_authority("path"))
    ).withColumn("content", lit(b""))


def _strip_scheme_and_authority(uri: Column | str) -> Column:
    return regexp_replace(uri, r"\A[^/:]+:(?://[^/]*)?", "")


def _to_archive_files(files_df: DataFrame, root: str) -> DataFrame:
    root_path = FileSystem(files_df.sparkSession, root).absolute(root).rstrip("/") + "/"
    local_time = col("modificationTime").cast("timestamp_ntz")
    return files_df.select(
        substr(_strip_scheme_and_authority("path"), lit(len(root_path) + 1)).alias(
            "path"
        ),
        convert_timezone(None, lit("UTC"), local_time).alias("modified_at"),
        col("content").cast("string").alias("body"),
    )
