"""Gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Similarity is based on shared subsequences, whose weights decay with each skipped character, so it
is robust to insertions, deletions and substitutions. As in lambda pruning (Seewald and Kleedorfer,
2007), subsequences have a maximum span. This leaves few enough per word to enumerate and hash, so
a weighted sum of kernels reduces to a single lookup table.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamelake.llm.support.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    hash_uint64,
    slice_by_size,
)

SUBSEQUENCE_LENGTHS = (4, 5, 6)
MAX_SPAN = 7
DECAY = 0.7
# Allowed character offsets of a subsequence, relative to its first character.
SUBSEQUENCE_OFFSETS = [
    (0, *rest)
    for n in SUBSEQUENCE_LENGTHS
    for rest in combinations(range(1, MAX_SPAN), n - 1)
]
NUM_FEATURES = 1 << 22
WORD_BOUNDARY = ord(" ")
# Longer words are down-weighted, as they are more likely to be repeating patterns than insults.
ORDINARY_LENGTH = 32
CHARS_PER_BATCH = 1 << 14


def iter_subsequence_features(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, features (one column per word) and weights, batched by word length.

    Both word boundaries count as characters. Words that are still too short have no features.
    """
    code_points = np.frombuffer(
        flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy()
    starts = lengths_to_offsets(lengths)
    for length in np.unique(lengths[lengths + 2 >= min(SUBSEQUENCE_LENGTHS)]).tolist():
        patterns = [
            (offsets, length + 2 - offsets[-1])
            for offsets in SUBSEQUENCE_OFFSETS
            if offsets[-1] < length + 2
        ]
        decays = [DECAY ** (offsets[-1] + 1 - len(offsets)) for offsets, _ in patterns]
        weights = np.repeat(np.float32(decays), [count for _, count in patterns])
        weights /= np.linalg.norm(weights) * max(length / ORDINARY_LENGTH, 1) ** 0.5
        word_idx = np.flatnonzero(lengths == length)
        for chunk in slice_by_size(lengths[word_idx], CHARS_PER_BATCH):
            chars = code_points[starts[word_idx[chunk]] + np.arange(length)[:, None]]
            chars = np.pad(
                chars.astype(np.uint64), ((1, 1), (0, 0)), constant_values=WORD_BOUNDARY
            )
            hashes = [
                (
                    hash_uint64(chars * max(SUBSEQUENCE_LENGTHS) + position)
                    % NUM_FEATURES
                ).astype(np.int32)
                for position in range(max(SUBSEQUENCE_LENGTHS))
            ]
            features = np.zeros((len(weights), chars.shape[1]), np.int32)
            row = 0
            for offsets, count in patterns:
                for position, offset in enumerate(offsets):
                    features[row : row + count] ^= hashes[position][
                        offset : offset + count
                    ]
                row += count
            yield word_idx[chunk], features, weights


def build_kernel_table(words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
    """Build the ``lookup_kernel_values`` table for a weighted sum of kernels against ``words``."""
    table = np.zeros(NUM_FEATURES, np.float32)
    for word_idx, features, weights in iter_subsequence_features(words):
        contributions = np.outer(weights, coefficients[word_idx]).astype(np.float32)
        np.add.at(table, features.ravel(), contributions.ravel())
    return table


def lookup_kernel_values(words: pa.Array, table: np.ndarray) -> np.ndarray:
    """Return each word's weighted kernel sum, using a table from ``build_kernel_table``."""
    values = np.zeros(len(words))
    for word_idx, features, weights in iter_subsequence_features(words):
        values[word_idx] = weights @ table.take(features)
    return values


def compute_kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the word-by-landmark kernel matrix using an inverted index of landmark features."""
    postings = [
        np.broadcast_arrays(features, word_idx, weights[:, None])
        for word_idx, features, weights in iter_subsequence_features(landmarks)
    ]
    posting_features, posting_landmarks, posting_weights = (
        np.concatenate(column, axis=None) for column in zip(*postings, strict=True)
    )
    order = np.argsort(posting_features)
    posting_counts = np.bincount(posting_features, minlength=NUM_FEATURES).astype(
        np.int32
    )
    posting_starts = np.cumsum(posting_counts, dtype=np.int32) - posting_counts

    matrix = np.zeros((len(words), len(landmarks)), np.float32)
    for word_idx, features, weights in iter_subsequence_features(words):
        row, col = np.nonzero(posting_counts[features])
        counts = posting_counts[features[row, col]]
        matches = order[concat_ranges(posting_starts[features[row, col]], counts)]
        flat_idx = np.repeat(col, counts) * len(landmarks) + posting_landmarks[matches]
        products = np.repeat(weights[row], counts) * posting_weights[matches]
        sums = np.bincount(flat_idx, products, len(word_idx) * len(landmarks))
        matrix[word_idx] = sums.reshape(len(word_idx), len(landmarks))
    return matrix
