"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

_RANK = "_rank"


def top_rows(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based rank in ``rank_column`` if given.

    Spark optimizes this pattern into a window group limit that also runs before the shuffle, so
    each task emits at most ``limit`` rows per group, however large. This applies to limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    rank_name = rank_column or _RANK
    ranked_df = df.withColumn(
        rank_name, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_name) <= limit).drop(_RANK)


def descending(columns: Sequence[str]) -> list[Column]:
    """Return descending, nulls-last sort expressions, the exact reverse of the default order."""
    return [desc_nulls_last(column) for column in columns]
