"""Null-safe joins that handle skew by broadcasting or by salting hot keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_BYTES_CONF = "spark.gamelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
HOT_KEY_ROWS_CONF = "spark.gamelake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# This many sampled rows estimate a key's row count to within a few percent.
SAMPLES_PER_HOT_KEY = 1000
# Any key ranked below this cutoff accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
WORD_BYTES = 8

_SALT = "_salt"
_KEY = "_key"


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns, treating nulls as equal. Supports inner, left, semi and anti."""
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A strategy for joining a DataFrame to a lookup table, based on measured size and skew.

    A small lookup table is broadcast. Otherwise both sides are shuffled: hot keys are salted
    across all partitions and their lookup rows are replicated for each salt. Iterative algorithms
    should create one strategy with ``shuffled`` and reuse it.
    """

    broadcast: bool
    hot_key_hashes: tuple[int, ...] = ()
    join_hint: str | None = None

    @classmethod
    def choose(
        cls,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        size_bytes: int | None = None,
    ) -> "Lookup":
        """Choose a strategy. ``size_bytes`` is the lookup table's ``total_bytes``, if known."""
        if (
            fits_broadcast(lookup_df)
            if size_bytes is None
            else size_bytes <= get_broadcast_threshold(lookup_df)
        ):
            return cls(broadcast=True)
        return cls(broadcast=False, hot_key_hashes=_hot_key_hashes(df, on))

    @classmethod
    def shuffled(cls, df: DataFrame, on: Sequence[str]) -> "Lookup":
        """Force a shuffle hash join for a narrow lookup table, regardless of Spark's size estimate.

        A broadcast goes through the driver, and in a loop it would do so on every iteration.
        """
        hot_key_hashes = _hot_key_hashes(df, on)
        return cls(
            broadcast=False, hot_key_hashes=hot_key_hashes, join_hint="shuffle_hash"
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df`` using this strategy.

        The salt is a hash of the ``spread_by`` columns (default: all), which should vary within
        a join key.
        """
        if self.broadcast:
            return null_safe_join(df, F.broadcast(lookup_df), on, how)
        if not self.hot_key_hashes:
            return null_safe_join(df, self._hinted(lookup_df), on, how)
        salted_df = self._dealt(df, on, spread_by)
        replicated_df = self._copied(lookup_df, on)
        return null_safe_join(
            salted_df, self._hinted(replicated_df), [*on, _SALT], how
        ).drop(_SALT)

    @contextmanager
    def repeatedly(
        self, df: DataFrame, on: Sequence[str]
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a reusable function that inner joins a materialized ``df`` to a lookup table.

        For shuffle joins, ``df`` is shuffled once and cached until the context exits. Lost
        partitions are recomputed from storage.
        """
        if self.broadcast:
            yield lambda lookup_df: self.join(df, lookup_df, on, "inner")
            return
        join_key = struct(*on, _SALT)
        cached_df = self._dealt(df, on).withColumn(_KEY, join_key)
        cached_df = cached_df.repartition(get_shuffle_partitions(df), _KEY)

        def join_cached(lookup_df: DataFrame) -> DataFrame:
            keyed_df = (
                self._copied(lookup_df, on).withColumn(_KEY, join_key).drop(*on, _SALT)
            )
            return cached_df.join(self._hinted(keyed_df), _KEY).drop(_KEY, _SALT)

        cached_df.persist().count()
        try:
            yield join_cached
        finally:
            cached_df.unpersist()

    def _hinted(self, lookup_df: DataFrame) -> DataFrame:
        return lookup_df.hint(self.join_hint) if self.join_hint else lookup_df

    def _dealt(
        self, df: DataFrame, on: Sequence[str], spread_by: Sequence[str] = ()
    ) -> DataFrame:
        # The salt is deterministic, so a retried task sends each row to the same partition.
        row_hash = xxhash64(*(spread_by or df.columns))
        return df.withColumn(_SALT, pmod(row_hash, self._copies(df, on)))

    def _copied(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        return lookup_df.withColumn(
            _SALT, explode(sequence(lit(0), self._copies(lookup_df, on) - 1))
        )

    def _copies(self, df: DataFrame, on: Sequence[str]) -> Column:
        is_hot = xxhash64(*on).isin(list(self.hot_key_hashes))
        return when(is_hot, get_shuffle_partitions(df)).otherwise(1).cast("long")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Choose a ``Lookup`` strategy and run a single join.

    Choosing a strategy scans the inputs, so they should be materialized or cheap to recompute.
    """
    return Lookup.choose(df, lookup_df, on).join(df, lookup_df, on, how, spread_by)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast threshold."""
    return df.agg(total_bytes(df)).first()[0] <= get_broadcast_threshold(df)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    return zeroifnull(F.sum(_estimate_bytes(struct(*df.columns), df.schema)))


def get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_bytes = (
            _estimate_bytes(value[field.name], field.dataType)
            for field in data_type.fields
        )
        return sum(field_bytes, lit(2 * WORD_BYTES))
    if isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        element_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
        return coalesce(element_bytes, zero) + 3 * WORD_BYTES
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)) + 2 * WORD_BYTES
    return lit(WORD_BYTES)


def _hot_key_hashes(df: DataFrame, on: Sequence[str]) -> tuple[int, ...]:
    """Return hashes of the join keys to salt. They only affect the plan, so sampling is enough."""
    threshold = get_hot_key_threshold(df)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    sampled_keys = df.select(xxhash64(*on).alias("key_hash")).sample(fraction, seed=1)
    hot_keys = (
        sampled_keys.groupBy("key_hash")
        .count()
        .filter(col("count") > threshold * fraction)
    )
    return tuple(
        row.key_hash for row in hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)
    )
