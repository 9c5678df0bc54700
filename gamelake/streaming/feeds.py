"""Helpers for reading, processing and replaying feeds (folders of incoming Parquet files)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    floor,
    lit,
    month,
    pmod,
    sequence,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from gamelake.functions.times import seconds_between
from gamelake.schemas import LONG, schema
from gamelake.sources.files import FileSystem
from gamelake.sources.raw_folder import STREAM_OPTIONS
from gamelake.sources.tables import WriteMode, create_empty_df, write_parquet

REPLAY_BATCHES = 3
MONTHS_PER_YEAR = 12


def read_feed(spark: SparkSession, folder: str, feed_schema: StructType) -> DataFrame:
    """Read the Parquet files arriving under ``folder`` as a stream."""
    return (
        spark.readStream.schema(feed_schema).options(**STREAM_OPTIONS).parquet(folder)
    )


def drain(
    stream: DataFrame, checkpoint_dir: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Call ``batch_fn`` with each unprocessed micro-batch and its batch ID, then stop.

    A failed batch is retried with the same ID, so ``batch_fn`` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def store_batch_and_read_history(
    batch_df: DataFrame, batch_id: int, folder: str, time_col: str, margin_days: int = 0
) -> DataFrame:
    """Write a batch partitioned by month and return all rows in months within ``margin_days`` of it.

    ``batch_df`` should be materialized. Only the matching month partitions are listed and read,
    however far apart they are. The result has an extra ``batch`` column holding the batch ID. A
    replayed batch overwrites its own partitions.
    """

    def month_index(offset_days: int) -> Column:
        day = date_add(col(time_col).cast("date"), offset_days)
        return MONTHS_PER_YEAR * year(day) + month(day) - 1

    spark = batch_df.sparkSession
    history_schema = schema(batch_df.schema, batch=LONG)
    output_df = batch_df.withColumns({"month": month_index(0), "batch": lit(batch_id)})
    write_parquet(
        output_df,
        folder,
        mode=WriteMode.REPLACE_PARTITIONS,
        partition_by=["month", "batch"],
    )
    # Safe to collect: the result is bounded by the number of calendar months.
    months = batch_df.select(
        explode(sequence(month_index(-margin_days), month_index(margin_days)))
    ).distinct()
    partitions = {f"month={row[0]}" for row in months.collect()} & set(
        FileSystem(spark, folder).names(folder)
    )
    if not partitions:
        return create_empty_df(spark, history_schema)
    reader = spark.read.schema(history_schema).option("basePath", folder)
    return reader.parquet(*(f"{folder}/{name}" for name in partitions)).select(
        *history_schema.names
    )


def replay(
    df: DataFrame,
    batch_number: Column,
    folder: str,
    job: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replay stored rows through a streaming job, e.g. for a backfill, and return its final table.

    Rows are delivered to a feed in ``folder`` in ``batch_number`` order. The job is restarted for
    each batch and relies only on its checkpoint to resume.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, folder)
    staging_dir = f"{folder}/waiting"
    feed_dir = f"{folder}/feed"
    write_parquet(
        df.withColumn("batch", batch_number),
        staging_dir,
        partition_by=["batch"],
        rebalance=False,
    )
    fs.make_folder(feed_dir)
    stream = read_feed(spark, feed_dir, df.schema)

    partition_values = (name.removeprefix("batch=") for name in fs.names(staging_dir))
    result_df = None
    for number in sorted(int(value) for value in partition_values if value.isdigit()):
        fs.move(f"{staging_dir}/batch={number}", f"{feed_dir}/delivery-{number}")
        result_df = job(stream)
    return job(stream) if result_df is None else result_df


def assign_even_batches(key: str, num_batches: int = REPLAY_BATCHES) -> Column:
    """Assign rows to evenly sized ``replay`` batches by hashing ``key``, ignoring time order."""
    return pmod(xxhash64(key), lit(num_batches))


def assign_chronological_batches(
    df: DataFrame, time_col: str, num_batches: int = REPLAY_BATCHES
) -> Column:
    """Assign rows to ``replay`` batches by splitting the ``time_col`` range into equal spans."""
    span = seconds_between(F.min(time_col), F.max(time_col)) + 1
    min_time, span_seconds = df.agg(F.min(time_col).cast("string"), span).first()
    elapsed = seconds_between(lit(min_time).cast("timestamp_ntz"), col(time_col))
    return floor(elapsed * num_batches / (span_seconds or 1))
