"""Prefix doubling with discarding (Dementiev et al., 2008) over the sampled suffixes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
)

from gamelake.llm.repeats.sampling import SamplingGrid
from gamelake.llm.support.storage import SaveFn


def find_tied_suffixes(
    stretches: DataFrame, grid: SamplingGrid, save: SaveFn
) -> DataFrame:
    """Return the ``stretch`` and ``position`` of each suffix that shares its core with another.

    ``rank`` follows the byte order of the cores, and ``ties`` counts the suffixes with that rank.
    Suffixes are first ranked by their leading ``grid.step`` bytes. Each round then pairs a suffix's
    rank with the rank one prefix length ahead and sorts the pairs, doubling the ranked prefix
    length. A suffix is discarded as soon as its rank is unique.
    """
    positions = sequence("phase", length("bytes") - grid.step, lit(grid.step))
    prefixes = transform(
        positions, lambda pos: struct(pos, substring("bytes", pos + 1, grid.step))
    )
    suffixes = stretches.select("stretch", inline(prefixes).alias("position", "prefix"))
    suffixes = _rank_suffixes(suffixes, ["prefix"], save)
    for round_index in range(grid.doublings):
        prefix_len = grid.step << round_index
        lookahead = (
            Window.partitionBy("stretch")
            .orderBy("position")
            .rangeBetween(prefix_len, prefix_len)
        )
        rank_pairs = suffixes.select(
            "stretch",
            "position",
            col("rank").alias("own_rank"),
            F.max("rank").over(lookahead).alias("next_rank"),
        )
        rank_pairs = save(rank_pairs.filter(col("next_rank").isNotNull()))
        suffixes = _rank_suffixes(rank_pairs, ["own_rank", "next_rank"], save)
    return suffixes


def _rank_suffixes(suffixes: DataFrame, key_cols: list[str], save: SaveFn) -> DataFrame:
    """Rank suffixes with non-unique keys, aggregating before the sort so hot keys don't skew it."""
    tied_keys = (
        suffixes.groupBy(*key_cols).agg(count("*").alias("ties")).filter("ties > 1")
    )
    ranks = save(
        tied_keys.orderBy(*key_cols).withColumn("rank", monotonically_increasing_id())
    )
    return suffixes.join(ranks, key_cols).drop(*key_cols)
