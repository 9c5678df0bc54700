"""Seeded two-pass shuffle of a table into shards of equal row counts, using only SQL functions.

The first pass assigns rows to small buckets by content hash. The second applies a Fisher-Yates
shuffle within each bucket. Concatenating the buckets gives a uniform permutation of the table,
which is split into equally sized, contiguous shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from gamelake.llm.support.rows import (
    ROW_COLUMN,
    repeat_rows,
    unpack_row_struct,
    row_struct,
)
from gamelake.llm.support.storage import write_and_reload
from gamelake.operators.joins import get_shuffle_partitions, total_bytes

# Target size of a stripe, the range of consecutive buckets shuffled by one task.
STRIPE_BYTES = 64 << 20
MAX_STRIPES = 1 << 20


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    bucket_rows: int = 128,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Assign each row a ``shard`` in [0, ``num_shards``) and a gapless, zero-based ``slot`` in it.

    Shard row counts differ by at most one. The result depends on the rows and the arguments, not
    on how the input is partitioned. A bucket is expected to hold at most ``bucket_rows`` rows
    and ``bucket_bytes`` bytes.

    Nulls and empty or long texts get no special treatment. Each duplicate row gets its own
    position. Empty input yields empty output. Existing ``shard`` or ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    content = df.select(*_hashable_columns(df))
    num_rows, num_bytes = content.agg(count("*"), total_bytes(content)).first()
    num_buckets = max(
        1, math.ceil(num_rows / bucket_rows), math.ceil(num_bytes / bucket_bytes)
    )
    num_stripes = min(
        max(get_shuffle_partitions(df), num_bytes // STRIPE_BYTES),
        num_buckets,
        MAX_STRIPES,
    )

    bucketed = (
        _with_shuffle_hash(df, seed)
        .withColumn("bucket", pmod("lot", lit(num_buckets)))
        .withColumn(
            "stripe", _scale_down("bucket", num_stripes, num_buckets).cast("int")
        )
    )
    preceding_rows = F.sum("count").over(Window.orderBy("stripe")) - col("count")
    stripe_starts = (
        bucketed.groupBy("stripe").count().withColumn("start", preceding_rows)
    )

    stripe_window = Window.partitionBy("stripe").orderBy("bucket", "lot")
    bucket_window = Window.partitionBy("stripe", "bucket")
    sharded = (
        bucketed.repartitionById(num_stripes, "stripe")
        .withColumn("index", row_number().over(stripe_window) - 1)
        .withColumn("first", F.min("index").over(bucket_window))
        .withColumn("size", count("*").over(bucket_window))
        .join(broadcast(write_and_reload(stripe_starts)), "stripe")
        .select(
            ROW_COLUMN,
            (col("start") + col("first") + _fisher_yates_position(seed)).alias("place"),
        )
        .withColumn(
            "shard", _scale_down("place", num_shards, max(num_rows, 1)).cast("int")
        )
    )
    shard_start = expr(f"(shard * {num_rows}L + {num_shards - 1}) div {num_shards}")
    return unpack_row_struct(
        sharded.withColumn("slot", col("place") - shard_start), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write and reload a new dataset partitioned by ``shard``, with files named in slot order."""
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.parquet(path, partitionBy="shard", compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _with_shuffle_hash(df: DataFrame, seed: int) -> DataFrame:
    """Hash each row, salting duplicates with their copy number to avoid skewed buckets."""
    hashed = df.select(
        row_struct(), xxhash64(lit(seed), *_hashable_columns(df)).alias("lot")
    )
    duplicate_hashes = write_and_reload(
        hashed.groupBy("lot").count().filter("count > 1").select("lot")
    )
    if duplicate_hashes.isEmpty():
        return hashed
    row_counts = (
        hashed.join(duplicate_hashes, "lot", "left_semi")
        .groupBy("lot", ROW_COLUMN)
        .count()
    )
    salted = repeat_rows(row_counts, "count", "repeat").select(
        xxhash64("lot", "repeat"), ROW_COLUMN
    )
    return (
        hashed.join(duplicate_hashes, "lot", "left_anti")
        .select("lot", ROW_COLUMN)
        .union(salted)
    )


def _fisher_yates_position(seed: int) -> Column:
    """Return a row's position within its bucket after a forward Fisher-Yates shuffle."""

    def swap(position: Column, i: Column) -> Column:
        j = pmod(xxhash64(lit(seed), "bucket", i), i + 1)
        return when(position == i, j).when(position == j, i).otherwise(position)

    initial_position = (col("index") - col("first")).cast("long")
    return aggregate(
        sequence(initial_position, col("size") - 1), initial_position, swap
    )


def _scale_down(column: str, numerator: int, denominator: int) -> Column:
    return expr(f"{column} * {numerator}L div {denominator}")


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return each column as a string and a null flag, as hashing rejects maps and skips nulls."""
    values = [struct("*")[name] for name in df.columns]
    parts = [
        part for value in values for part in (value.cast("string"), value.isNull())
    ]
    return [part.alias(f"part_{index}") for index, part in enumerate(parts)]
