"""Helpers for packing, fingerprinting, repeating and numbering DataFrame rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from gamelake.llm.support.storage import write_and_reload

# Input columns are packed into this struct column to avoid name collisions with internal columns.
ROW_COLUMN = "row"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FINGERPRINT_BYTES = 16
REPEATS_PER_CHUNK = 1 << 16


def row_struct() -> Column:
    return struct("*").alias(ROW_COLUMN)


def unpack_row_struct(df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the packed columns, then ``added_cols``, which replace any with the same names."""
    input_cols = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in input_cols), *added_cols
    )


def utf8(text: Column | str) -> Column:
    """Return the UTF-8 bytes of ``text``, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def fingerprint(content: Column) -> Column:
    """Return a 128-bit hash of ``content`` for use as a join key."""
    return unhex(substring(sha2(content, 256), 1, 2 * FINGERPRINT_BYTES))


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Large counts are split into chunks and distributed across tasks.
    """
    last_index = col(count_col) - 1
    chunk_starts = explode(sequence(lit(0), last_index, lit(REPEATS_PER_CHUNK)))
    indices = explode(
        sequence(index_col, least(col(index_col) + (REPEATS_PER_CHUNK - 1), last_index))
    )
    chunks = (
        df.filter(last_index >= 0).withColumn(index_col, chunk_starts).hint("rebalance")
    )
    return chunks.withColumn(index_col, indices)


def number_rows_by_key(
    df: DataFrame, key: str, index_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with zero-based row numbers per ``key``, and the ``count`` of each key.

    Rows are numbered within each input partition and then offset by the key's count in earlier
    partitions, so arbitrarily skewed keys and duplicate rows are both supported.
    """
    df = write_and_reload(
        df.withColumns(
            {"task": spark_partition_id(), index_col: monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("count").over(Window.partitionBy(key).orderBy("task")) - col(
        "count"
    )
    partition_counts = write_and_reload(
        df.groupBy(key, "task").count().withColumn("earlier", preceding_rows)
    )
    local_index = (
        row_number().over(Window.partitionBy(key, "task").orderBy(index_col)) - 1
    )
    # The counts compress so well that Spark would underestimate their size and broadcast them.
    numbered = df.join(partition_counts.hint("merge"), [key, "task"])
    numbered = numbered.withColumn(index_col, col("earlier") + local_index)
    totals = partition_counts.groupBy(key).agg(F.sum("count").alias("count"))
    return numbered.drop("task", "earlier", "count"), totals
