"""Sessionization and overlap counts for time intervals, without self-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from gamelake.functions.times import add_seconds
from gamelake.operators.lineage import checkpoint
from gamelake.operators.ordered import (
    Frame,
    Measure,
    OrderedGroups,
    max_value,
    partition_ordered_groups,
    total,
)

# Sort order for events with the same timestamp: ends, then starts, then a snapshot of the counts.
_END, _START, _AFTER_STARTS = range(3)


def with_sessions(
    groups: OrderedGroups,
    start_col: str,
    end_col: str,
    gap_seconds: int,
    **measures: Measure
) -> DataFrame:
    """Add ``opens_session`` and ``session_start`` to intervals ordered by ``start_col``.

    An interval opens a session if it starts more than ``gap_seconds`` after all earlier intervals
    have ended. Additional ``measures`` are computed in the same pass.
    """
    session_expiry = add_seconds(col("_reached"), lit(gap_seconds))
    is_new_session = col("_reached").isNull() | (col(start_col) > session_expiry)
    return (
        groups.running(_reached=max_value(col(end_col), Frame.BEFORE_ROW), **measures)
        .running(session_start=max_value(when(is_new_session, col(start_col))))
        .rows()
        .withColumn("opens_session", is_new_session)
        .drop("_reached")
    )


def overlap_counts(
    intervals: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each interval's ``overlap_count`` and ``running_at_start`` within its group.

    Intervals must be non-empty and half-open. An interval overlaps those that start before it ends,
    minus those that have ended by its start. Both columns come from sweep-line running counts.
    """
    events = [
        struct(col(time_col).alias("instant"), lit(event_type).alias("kind"))
        for time_col, event_type in [
            (end_col, _END),
            (start_col, _START),
            (start_col, _AFTER_STARTS),
        ]
    ]
    event_type = col("kind")
    checkpointed = checkpoint(intervals.select(*keys, id_col, start_col, end_col))
    timeline = checkpointed.select(*keys, id_col, inline(array(*events)))
    running_counts = partition_ordered_groups(
        timeline, keys, ["instant", "kind", id_col]
    ).running(begun=total(event_type == _START), over=total(event_type == _END))

    def value_at(event: int, col_name: str) -> Column:
        return F.max(when(event_type == event, col(col_name)))

    return (
        running_counts.rows()
        .groupBy(id_col, *keys)
        .agg(
            value_at(_START, "instant").alias(start_col),
            (value_at(_END, "begun") - value_at(_AFTER_STARTS, "over") - 1).alias(
                "overlap_count"
            ),
            (value_at(_AFTER_STARTS, "begun") - value_at(_AFTER_STARTS, "over")).alias(
                "running_at_start"
            ),
        )
    )
