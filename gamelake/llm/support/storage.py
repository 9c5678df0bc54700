"""Materialise intermediate results in shared storage, where they survive executor loss.

Materialising also helps with skewed joins. When joining against a stored table, both sides feed
the join directly from a shuffle, which lets adaptive query execution split skewed partitions.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gamelake.operators.lineage import get_checkpoint_dir, new_scratch_dir
from gamelake.sources.files import FileSystem

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SaveFn = Callable[[DataFrame], DataFrame]


def write_and_reload(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, cleaning up its shuffle files immediately."""
    spark = df.sparkSession
    path = path or new_scratch_dir(spark, "corpus")
    cleanup_was_disabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if cleanup_was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a ``write_and_reload`` wrapper that uses a temporary directory, deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).staging_folder(checkpoint_dir) as temp_dir:
        yield lambda df: write_and_reload(df, f"{temp_dir}/{uuid4().hex}")
