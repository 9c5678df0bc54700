"""Window functions for skewed groups that are too large for one task.

A standard window sorts each group in a single task. Here large groups are range-partitioned into
slices of roughly equal size, while small groups stay intact. Each slice evaluates the window on its
own rows and merges the result with the partial aggregates of the group's other slices. The rows are
shuffled once, as for a standard window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gamelake.operators.joins import (
    get_hot_key_threshold,
    null_safe_join,
    get_shuffle_partitions,
)

# Slices are hash-partitioned, so each task needs several to balance the load. A group just above
# the hot key threshold is split into only a few.
BOUNDARIES_PER_PARTITION = 8
BOUNDARIES_PER_HOT_KEY = 5
# Oversample: using every sampled row as a boundary would give very uneven slice sizes.
SAMPLES_PER_BOUNDARY = 8
TRAILING_BLOCK_ROWS = 10_000

_SORT_KEY = "_place_in_order"
_BOUNDARIES = "_cuts"
_SLICE = "_slice"
_BLOCK = "_block"


class Frame(Enum):
    """The window frame over which a measure is aggregated."""

    UP_TO_ROW = (Window.unboundedPreceding, Window.currentRow)
    BEFORE_ROW = (Window.unboundedPreceding, -1)
    WHOLE_GROUP = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """An aggregate whose partial results can be combined. Nulls are ignored throughout."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: Frame


def total(value: Column, frame: Frame = Frame.UP_TO_ROW) -> Measure:
    """Return a measure that sums integers, or counts the rows matching a boolean condition."""
    return Measure(value.cast("long"), F.sum, lambda a, b: coalesce(a + b, a, b), frame)


def row_count(frame: Frame = Frame.UP_TO_ROW) -> Measure:
    """Return a row count measure. With the default frame, this is the 1-based row number."""
    return total(lit(1), frame)


def max_value(value: Column, frame: Frame = Frame.UP_TO_ROW) -> Measure:
    """Return a max measure. For a struct starting with the sort columns, this is the last value."""
    return Measure(value, F.max, greatest, frame)


def min_value(value: Column, frame: Frame = Frame.UP_TO_ROW) -> Measure:
    """Return a min measure."""
    return Measure(value, F.min, least, frame)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows prepared for running aggregates. Created by ``partition_ordered_groups``.

    If any group may be split, each row has a slice index, which is null for unsplit groups.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    def gathered_by(self, *keys: str) -> "OrderedGroups":
        """Repartition so the single shuffle also co-locates unsplit groups sharing ``keys``.

        ``keys`` is a subset of the grouping keys.
        """
        return replace(self, sliced=self.sliced.repartition(*self._slice_key, *keys))

    def running(self, **measures: Measure) -> "OrderedGroups":
        """Add one column per measure. Chained calls can reference these columns."""
        slice_window = Window.partitionBy(*self._slice_key, *self.keys).orderBy(
            *self.order
        )
        df = self.sliced.withColumns(
            {
                name: measure.aggregate(measure.value).over(
                    slice_window.rowsBetween(*measure.frame.value)
                )
                for name, measure in measures.items()
            }
        )
        if not self._slice_key:
            return replace(self, sliced=df)

        # Small enough to broadcast: there are at most two slices per boundary.
        carry_df = broadcast(self._carries(measures))
        merged_columns = {
            name: (coalesce if measure.frame is Frame.WHOLE_GROUP else measure.combine)(
                col(_carry_column_name(name)), col(name)
            )
            for name, measure in measures.items()
        }
        df = null_safe_join(df, carry_df, [_SLICE, *self.keys], "left").withColumns(
            merged_columns
        )
        return replace(self, sliced=df.drop(*map(_carry_column_name, measures)))

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    @property
    def _slice_key(self) -> list[str]:
        return [_SLICE] if _SLICE in self.sliced.columns else []

    def _carries(self, measures: dict[str, Measure]) -> DataFrame:
        """Compute the aggregates carried into each slice of a split group.

        These cover the preceding slices, or all slices for a whole-group measure.
        """
        split_df = self.sliced.filter(col(_SLICE).isNotNull())
        subtotals = split_df.groupBy(_SLICE, *self.keys).agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        all_slices = group_window.rowsBetween(*Frame.WHOLE_GROUP.value)
        preceding_slices = group_window.rowsBetween(*Frame.BEFORE_ROW.value)
        carry_columns = [
            measure.aggregate(col(name))
            .over(
                all_slices if measure.frame is Frame.WHOLE_GROUP else preceding_slices
            )
            .alias(_carry_column_name(name))
            for name, measure in measures.items()
        ]
        return subtotals.select(_SLICE, *self.keys, *carry_columns)


def partition_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """Split large groups into slices. ``order`` must be a total order (ascending, nulls first).

    The row count, boundary sampling and subtotals each rescan a few columns of ``df``, so those
    columns should be materialized or cheap to recompute.
    """
    num_rows = df.count()
    hot_key_threshold = get_hot_key_threshold(df)
    if num_rows <= hot_key_threshold:
        return OrderedGroups(df, keys, order)

    max_boundaries = BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df)
    slice_size = max(
        num_rows // max_boundaries + 1, hot_key_threshold // BOUNDARIES_PER_HOT_KEY
    )
    keyed_df = df.withColumn(_SORT_KEY, struct(*order))
    boundaries = broadcast(
        _sample_boundaries(keyed_df, keys, slice_size, max_boundaries)
    )
    slice_index = when(col(_BOUNDARIES).isNotNull(), _slice_index()).alias(_SLICE)
    sliced_df = null_safe_join(keyed_df, boundaries, keys, "left").select(
        *df.columns, slice_index
    )
    return OrderedGroups(sliced_df, keys, order)


def with_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    first: int = 1,
) -> DataFrame:
    """Add a consecutive row number per group, sorted by ``order`` and starting at ``first``."""
    indexed_df = (
        partition_ordered_groups(df, keys, order).running(**{name: row_count()}).rows()
    )
    return indexed_df.withColumn(name, col(name) + (first - 1))


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    window_size: int,
    aggregates: dict[str, Column],
    block_rows: int = TRAILING_BLOCK_ROWS,
) -> DataFrame:
    """Add aggregates over each row and the ``window_size - 1`` preceding rows.

    ``index_col`` must number each group's rows without gaps. Groups are processed in blocks of
    consecutive rows. The last rows of a block are replicated into the next block to complete its
    first windows.
    """
    block_rows = max(block_rows, window_size)
    primary_block = floor(col(index_col) / block_rows)
    last_block = floor((col(index_col) + (window_size - 1)) / block_rows)
    window = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(index_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        df.withColumn(_BLOCK, explode(sequence(primary_block, last_block)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(col(_BLOCK) == primary_block)
        .drop(_BLOCK)
    )


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], slice_size: int, max_boundaries: int
) -> DataFrame:
    """Sample sort keys to choose the slice boundaries of each large group.

    Sampling is hash-based, so recomputations and task retries produce the same boundaries. The
    limit caps their number even if the sample is far larger than expected.
    """
    sample_interval = math.ceil(slice_size / SAMPLES_PER_BOUNDARY)
    stride = slice_size // sample_interval
    row_hash = xxhash64(*keys, _SORT_KEY)
    samples = sort_array(collect_list(_SORT_KEY))
    return (
        df.select(*keys, _SORT_KEY)
        .filter(pmod(row_hash, lit(sample_interval)) == 0)
        .orderBy(row_hash, *keys, _SORT_KEY)
        .limit(2 * stride * max_boundaries)
        .groupBy(*keys)
        .agg(
            F.filter(samples, lambda _, index: index % stride == stride - 1).alias(
                _BOUNDARIES
            )
        )
        .filter(size(_BOUNDARIES) > 0)
    )


def _slice_index() -> Column:
    """Count the group's boundaries at or below the row's sort key, using binary search."""

    def search_step(acc: Column, bit: Column) -> Column:
        probe = acc + call_function("shiftleft", lit(1), bit)
        return when(get(_BOUNDARIES, probe - 1) <= col(_SORT_KEY), probe).otherwise(acc)

    highest_bit = ceil(log2(size(_BOUNDARIES))).cast("int")
    return F.aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"
