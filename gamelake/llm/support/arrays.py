"""Array helpers for processing Arrow batches within a task, in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
# The multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices whose total size, excluding the last item, is below ``limit``."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows, each with about ``target_bytes`` bytes in ``column``."""
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch[column]), target_bytes):
            yield batch[chunk]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by a numeric ``key`` so that no key is split across batches."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_key_start = run_starts(batch[key].to_numpy())[-1]
        if last_key_start:
            yield batch[:last_key_start]
        pending = batch[last_key_start:]
    if pending is not None:
        yield pending


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the offsets that delimit each value."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of numeric ``lists`` and the offsets that delimit each list."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def pad_lists(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Convert flattened lists to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(offsets) - 1, width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all ``columns``."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal values."""
    offsets = np.append(run_starts(*columns), len(columns[0]))
    return np.repeat(offsets[1:], np.diff(offsets))


def top_n_per_group(groups: np.ndarray, n: int, *sort_keys: np.ndarray) -> np.ndarray:
    """Return indices of each group's first ``n`` items by ``sort_keys``. ``groups`` must ascend."""
    index_in_group = np.arange(len(groups)) - np.searchsorted(groups, groups)
    return np.lexsort((*reversed(sort_keys), groups))[index_in_group < n]


def find_duplicate_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of all non-unique values, and one index per distinct value, in index order."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    counts = np.diff(starts, append=len(values))
    is_repeated = np.empty(len(values), bool)
    is_repeated[order] = np.repeat(counts > 1, counts)
    return is_repeated, np.sort(order[starts])


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS, strict=True):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
