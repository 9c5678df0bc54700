"""Sample the suffixes that must be sorted to find every repeated window.

A *window* is any ``length`` consecutive bytes of a text. Its *anchor* is the position of its
minimizer, the eight-byte substring with the smallest hash, so identical windows have the same
anchor. A *stretch* covers consecutive windows that share an anchor, and its *grid* is the set of
positions a multiple of ``step`` away from the anchor. Identical windows have grid positions at the
same offsets, so only the suffixes at those positions need to be sorted (mod-sampling; Groot
Koerkamp and Pibiri, 2024).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, inline, struct, substring, transform

from gamelake.llm.support.arrays import (
    HASH_MULTIPLIERS,
    flatten_bytes,
    chunk_batches,
    run_ends,
    run_starts,
)
from gamelake.llm.support.storage import SaveFn

ANCHOR_BYTES = 8
POSITION_MASK = np.uint64((1 << 32) - 1)
# Sized so that the working arrays (eight bytes per byte of text) should fit in the CPU cache.
SCAN_BYTES = 1 << 18
SCAN_SCHEMA = "text_key binary, start int, stop int, phase int, half long"


@dataclass(frozen=True)
class SamplingGrid:
    """Layout of a ``length``-byte window: a sorted ``core`` plus the remaining ``slack`` bytes."""

    length: int
    doublings: int

    def __post_init__(self):
        if self.length < max(ANCHOR_BYTES, 2**self.doublings):
            raise ValueError(
                f"a repeat needs {ANCHOR_BYTES} bytes, and two to the doublings"
            )

    @property
    def step(self) -> int:
        """The largest step for which every window contains a grid-aligned core."""
        return (self.length + 1) // (2**self.doublings + 1)

    @property
    def core(self) -> int:
        return self.step << self.doublings

    @property
    def slack(self) -> int:
        return self.length - self.core


def find_candidate_stretches(
    texts: DataFrame, grid: SamplingGrid, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return the stretches that need sorting and the spans already known to be repeats.

    Each stretch has ``text_key``, ``start``, ``bytes`` and ``phase`` (its first grid position).
    Every window contains the half window that ends at its anchor or the one that starts there, so
    a stretch is pruned if none of its half windows occurs twice. A stretch that repeats within its
    own text, such as in a long line of dashes, is deduplicated, and its occurrences are returned
    as spans with ``text_key``, ``start`` and ``stop``.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "bytes", SCAN_BYTES):
            yield from _scan_batch(batch, grid)

    def extract_stretch(stretch: Column) -> Column:
        content = substring(
            "bytes", stretch["start"] + 1, stretch["stop"] - stretch["start"]
        )
        return struct(stretch["start"], stretch["phase"], content)

    texts = texts.filter(F.length("bytes") >= grid.length)
    scan_results = save(texts.mapInArrow(scan_partition, SCAN_SCHEMA))
    half_windows = scan_results.filter("half IS NOT NULL")
    duplicate_hashes = save(
        half_windows.groupBy("half").count().filter("count > 1").select("half")
    )
    candidates = save(
        half_windows.join(duplicate_hashes, "half", "left_semi")
        .groupBy("text_key")
        .agg(collect_set(struct("start", "stop", "phase")).alias("stretches"))
    )
    stretch_cols = inline(transform("stretches", extract_stretch)).alias(
        "start", "phase", "bytes"
    )
    known_repeats = scan_results.filter("half IS NULL").select(
        "text_key", "start", "stop"
    )
    return (
        texts.join(candidates.hint("merge"), "text_key").select(
            "text_key", stretch_cols
        ),
        known_repeats,
    )


def _scan_batch(batch: pa.RecordBatch, grid: SamplingGrid) -> Iterator[pa.RecordBatch]:
    """Yield spans of stretches repeated within a text, then stretches with half-window hashes."""
    data, offsets = flatten_bytes(batch["bytes"])
    minimizers = _compute_minimizers(data, grid.length)
    first_window = np.union1d(run_starts(minimizers), offsets[:-1])
    text_idx = np.searchsorted(offsets, first_window, "right") - 1
    last_window = np.minimum(
        np.append(first_window[1:], len(minimizers)) - 1,
        offsets[text_idx + 1] - grid.length,
    )
    text_idx, first_window, last_window = np.stack(
        [text_idx, first_window, last_window]
    )[:, first_window <= last_window]
    anchor = (minimizers[first_window] & POSITION_MASK).astype(np.int64)
    stop = last_window + grid.length

    def build_batch(
        first_idx: np.ndarray, last_idx: np.ndarray, half_hashes: pa.Array
    ) -> pa.RecordBatch:
        text_offset = offsets[text_idx[first_idx]]
        return pa.record_batch(
            {
                "text_key": batch["text_key"].take(text_idx[first_idx]),
                "start": (first_window[first_idx] - text_offset).astype(np.int32),
                "stop": (stop[last_idx] - text_offset).astype(np.int32),
                "phase": ((anchor - first_window)[first_idx] % grid.step).astype(
                    np.int32
                ),
                "half": half_hashes,
            }
        )

    content, seen = data.tobytes(), {}
    spans = enumerate(
        zip(text_idx.tolist(), first_window.tolist(), stop.tolist(), strict=True)
    )
    first_seen = np.array(
        [seen.setdefault((row, content[lo:hi]), i) for i, (row, lo, hi) in spans]
    )
    is_repeated = np.bincount(first_seen)[first_seen] > 1
    run_idx = run_starts(text_idx, is_repeated)
    run_idx = run_idx[is_repeated[run_idx]]
    yield build_batch(
        run_idx,
        run_ends(text_idx, is_repeated)[run_idx] - 1,
        pa.nulls(len(run_idx), pa.int64()),
    )

    half_len = grid.length // 2
    is_first_seen = first_seen == np.arange(len(first_seen))
    for has_half, half_start in (
        (first_window <= anchor - half_len, anchor - half_len),
        (last_window > anchor - half_len, anchor),
    ):
        selected = np.flatnonzero(has_half & is_first_seen)
        spans = half_start[selected].tolist()
        hashes = [
            xxhash.xxh3_64_intdigest(content[start : start + half_len])
            for start in spans
        ]
        yield build_batch(
            selected, selected, pa.array(np.array(hashes, np.uint64).view(np.int64))
        )


def _compute_minimizers(data: np.ndarray, window_len: int) -> np.ndarray:
    """Return each window's minimum hash, with its first position packed into the low bits.

    The sliding minimum is computed from blockwise prefix and suffix minima (van Herk, 1992).
    """
    num_hashes = len(data) - ANCHOR_BYTES + 1
    width = window_len - ANCHOR_BYTES + 1
    keys = np.full(num_hashes + -num_hashes % width, np.iinfo(np.uint64).max)
    keys[:num_hashes] = np.ndarray(num_hashes, "<u8", data, strides=1)
    keys *= np.uint64(HASH_MULTIPLIERS[0])
    keys &= ~POSITION_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    prefix_min = np.minimum.accumulate(keys.reshape(-1, width), axis=1).ravel()
    suffix_min = np.minimum.accumulate(keys[::-1].reshape(-1, width), axis=1).ravel()[
        ::-1
    ]
    return np.minimum(
        suffix_min[: num_hashes - width + 1], prefix_min[width - 1 : num_hashes]
    )
