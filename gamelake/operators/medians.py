"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gamelake.operators.lineage import checkpoint
from gamelake.operators.ordered import Frame, partition_ordered_groups, total


def compute_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` from a histogram with one row per distinct value.

    Spark's built-in median collects all of a group's distinct values in one task. This avoids
    that by using cumulative counts to find the one or two middle values.
    """
    running_counts = partition_ordered_groups(
        checkpoint(histogram), keys, [value_col]
    ).running(
        up_to=total(col(count_col)), size=total(col(count_col), Frame.WHOLE_GROUP)
    )
    doubled_count = 2 * col("up_to")
    group_size = col("size")
    lower = F.min(when(doubled_count >= group_size, col(value_col)))
    upper = F.min(when(doubled_count > group_size, col(value_col)))
    return (
        running_counts.rows().groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
    )
