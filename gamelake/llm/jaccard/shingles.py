"""Hashed word shingle sets and the overlap bounds implied by a Jaccard threshold."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamelake.llm.support.arrays import (
    HASH_MULTIPLIERS,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    hash_uint64,
)
from gamelake.llm.support.words import split_words


@dataclass(frozen=True)
class Similarity:
    """The shingle ``width`` in words and the minimum Jaccard similarity for a link, as a fraction."""

    width: int
    threshold: Fraction

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set of this size must share with any match."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def is_reached[Numbers](self, overlap: Numbers, size_sum: Numbers) -> Numbers:
        """Check whether two sets of combined size ``size_sum`` match. Accepts arrays or columns."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= size_sum * numerator


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

    ASCII letters are lowercased. A non-blank text shorter than ``width`` words yields one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    starts = lengths_to_offsets(np.maximum(word_counts, width))
    word_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_hashes[concat_ranges(starts[:-1], word_counts)] = words.hashes()[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= np.uint64(HASH_MULTIPLIERS[0])
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]

    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = hash_uint64(rolling_hashes[concat_ranges(starts[:-1], sizes)]).view(
        np.int64
    )
    offsets = lengths_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_indices = run_starts(shingles, parent_indices(offsets))
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_count_vectors(
    shingles: np.ndarray, offsets: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count each set's shingles in each of ``num_groups`` hash groups."""
    num_sets = len(offsets) - 1
    flat_indices = (
        parent_indices(offsets).astype(np.int64) * num_groups + shingles % num_groups
    )
    return (
        np.bincount(flat_indices, minlength=num_sets * num_groups)
        .astype(np.int32)
        .reshape(num_sets, num_groups)
    )
