"""Parquet readers and writers for input tables and unversioned job outputs."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gamelake.schemas import INPUT_TABLES
from gamelake.sources.files import FileSystem

# Spark's minimum split size for a scan task. Small tables get few splits and leave cores idle.
MIN_SPLIT_BYTES = 4 << 20
# Below this many compressed bytes per task, task startup overhead exceeds the parsing cost.
PARSE_TASK_BYTES = 1 << 19

# Target input size per bucket. Incrementally updated tables are bucketed by player.
BUCKET_INPUT_BYTES = 256 << 20
# Smaller tables still get one bucket per core, down to this input size per bucket.
MIN_BUCKET_INPUT_BYTES = 16 << 20
MAX_BUCKETS = 4096
DEFAULT_BUCKETS = 64


class WriteMode(StrEnum):
    """Write behavior when the target table already exists."""

    REPLACE_PARTITIONS = "replace_partitions"
    REPLACE_ALL = "replace_all"
    FAIL_IF_EXISTS = "fail_if_exists"


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return read_parquet(spark, input_path(data_dir, name), INPUT_TABLES[name])


def read_input_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning it if it has too few splits to keep the cores busy."""
    df = read_input(spark, data_dir, name)
    size_bytes = _input_bytes(spark, data_dir, name)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // PARSE_TASK_BYTES
    )
    if num_partitions <= 1 + size_bytes // MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_partitions, df.columns[0])


def estimate_bucket_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Estimate the bucket count for derived tables from the size of the input table."""
    size_bytes = _input_bytes(spark, data_dir, name)
    min_count = min(
        1 + size_bytes // MIN_BUCKET_INPUT_BYTES, spark.sparkContext.defaultParallelism
    )
    return min(max(min_count, size_bytes // BUCKET_INPUT_BYTES), MAX_BUCKETS)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its columns, including partition columns, in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def has_parquet_data(spark: SparkSession, path: str) -> bool:
    """Return whether any Parquet file exists under ``path``."""
    return any(name.endswith(".parquet") for name in FileSystem(spark, path).walk(path))


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    mode: WriteMode = WriteMode.REPLACE_ALL,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
    rebalance: bool = True,
) -> None:
    """Write Snappy Parquet. A rejected write raises ``FileExistsError`` and changes nothing.

    ``rebalance`` shuffles partitioned output to split large partitions across tasks and avoid
    writing many tiny files for small ones. The shuffle is not worth its cost for wide rows in a few
    large partitions. Use ``single_file`` only for results known to be small.
    """
    if mode == WriteMode.FAIL_IF_EXISTS and FileSystem(rows.sparkSession, path).exists(
        path
    ):
        raise FileExistsError(path)
    if single_file:
        rows = rows.repartition(1)
    elif partition_by and rebalance:
        rows = rows.hint("rebalance", *partition_by)
    overwrite_mode = "dynamic" if mode == WriteMode.REPLACE_PARTITIONS else "static"
    (
        rows.write.mode(
            "errorifexists" if mode == WriteMode.FAIL_IF_EXISTS else "overwrite"
        )
        .options(compression="snappy", partitionOverwriteMode=overwrite_mode)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def materialize_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    write_parquet(rows, path, partition_by=partition_by, rebalance=rebalance)
    return read_parquet(rows.sparkSession, path, rows.schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema.fields
    ]
    return spark.range(0).filter(lit(False)).select(*columns)


def _input_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    return FileSystem(spark, data_dir).size(input_path(data_dir, name))
