"""Final suffix sort pass: extend tied cores to full windows to find exact repeat boundaries.

A window that starts ``back`` bytes before a core consists of those bytes (the left flank), the
core, and the next ``slack - back`` bytes (the right flank). It is repeated if another suffix with
the same rank matches on both flanks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    least,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from gamelake.llm.repeats.sampling import SamplingGrid
from gamelake.llm.support.arrays import (
    byte_lengths,
    flatten_bytes,
    pad_lists,
    find_duplicate_values,
    rebatch_by_key,
)
from gamelake.llm.support.storage import SaveFn

FLANK_RESULT_SCHEMA = "stretch long, start int, stop int, rank long, back int, before binary, after binary"


def find_repeated_windows(
    tied_suffixes: DataFrame,
    stretches: DataFrame,
    grid: SamplingGrid,
    part_rows: int,
    save: SaveFn,
) -> DataFrame:
    """Return spans (``stretch``, ``start``, ``stop``) that cover exactly the repeated windows.

    A rank with more than ``part_rows`` suffixes is salted into several parts. Each part resolves
    its local duplicates and emits one representative per distinct window for matching across parts.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "part"):
            yield from _compare_flanks(batch, grid)

    position = col("position")
    num_parts = ceil(col("ties") / part_rows)
    before_len = least(position, lit(grid.step - 1))
    flanks = tied_suffixes.join(stretches, "stretch").select(
        "stretch",
        "position",
        "rank",
        xxhash64("rank", pmod(xxhash64("stretch", position), num_parts)).alias("part"),
        (num_parts > 1).alias("is_split"),
        substring("bytes", position - before_len + 1, before_len).alias("before"),
        substring("bytes", position + grid.core + 1, grid.slack).alias("after"),
    )
    partitioned = flanks.repartition("part").sortWithinPartitions("part")
    results = save(partitioned.mapInArrow(compare_partition, FLANK_RESULT_SCHEMA))

    before = substring("before", length("before") - col("back") + 1, col("back"))
    after = substring("after", 1, grid.slack - col("back"))
    match_count = count("*").over(Window.partitionBy("rank", before, after))
    cross_part_matches = (
        results.filter("back IS NOT NULL")
        .withColumn("witnesses", match_count)
        .filter("witnesses > 1")
    )
    local_matches = results.filter("back IS NULL")
    return local_matches.union(cross_part_matches.drop("witnesses")).select(
        "stretch", "start", "stop"
    )


def _compare_flanks(
    batch: pa.RecordBatch, grid: SamplingGrid
) -> Iterator[pa.RecordBatch]:
    """Yield one span per suffix with repeated windows, then representatives (non-null ``back``)."""
    ranks = batch["rank"].to_numpy()
    positions = batch["position"].to_numpy()
    back_offsets = np.arange(grid.step)
    window_mask = back_offsets <= byte_lengths(batch["before"])[:, None]
    window_mask &= grid.slack - back_offsets <= byte_lengths(batch["after"])[:, None]
    suffix_idx, back = np.nonzero(window_mask)
    before_ranks = _compute_prefix_ranks(
        ranks, pc.binary_reverse(batch["before"]), grid.step - 1
    )[suffix_idx, back]
    after_ranks = _compute_prefix_ranks(ranks, batch["after"], grid.slack)[
        suffix_idx, grid.slack - back
    ]
    is_repeated, unique_idx = find_duplicate_values(
        (before_ranks * len(batch) + after_ranks) * grid.step + back
    )

    def build_batch(
        indices: np.ndarray,
        max_back: np.ndarray,
        min_back: np.ndarray,
        is_resolved: bool,
    ):
        null_mask = np.full(len(indices), is_resolved)
        masked_rows = batch.take(pa.array(indices, mask=null_mask))
        return pa.record_batch(
            {
                "stretch": batch["stretch"].take(indices),
                "start": (positions[indices] - max_back).astype(np.int32),
                "stop": (positions[indices] - min_back + grid.length).astype(np.int32),
                "rank": masked_rows["rank"],
                "back": pa.array(max_back.astype(np.int32), mask=null_mask),
                "before": masked_rows["before"],
                "after": masked_rows["after"],
            }
        )

    window_mask[suffix_idx, back] = is_repeated
    matched = np.flatnonzero(window_mask.any(axis=1))
    yield build_batch(
        matched,
        back_offsets[-1] - window_mask[matched, ::-1].argmax(axis=1),
        window_mask[matched].argmax(axis=1),
        True,
    )
    unique_idx = unique_idx[
        batch["is_split"].to_numpy(zero_copy_only=False)[suffix_idx[unique_idx]]
    ]
    yield build_batch(suffix_idx[unique_idx], back[unique_idx], back[unique_idx], False)


def _compute_prefix_ranks(
    ranks: np.ndarray, flanks: pa.Array, width: int
) -> np.ndarray:
    """Return a dense rank of (rank, flank prefix) for each suffix and prefix length."""
    rank_bytes = ranks.view(np.uint8).reshape(len(ranks), ranks.itemsize)
    keys = np.hstack([rank_bytes, pad_lists(*flatten_bytes(flanks), width)])
    order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel())
    prefix_differs = np.logical_or.accumulate(
        keys[order[1:]] != keys[order[:-1]], axis=1
    )
    prefix_ranks = np.zeros((len(ranks), width + 1), np.int64)
    prefix_ranks[order[1:]] = np.cumsum(prefix_differs[:, ranks.itemsize - 1 :], axis=0)
    return prefix_ranks
