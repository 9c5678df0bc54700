"""Encode words as fixed-width hashes so that byte windows correspond to word windows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gamelake.llm.support.arrays import flatten_bytes, chunk_batches
from gamelake.llm.support.words import split_words

WORD_HASH_BYTES = 8
IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])


def hash_words(texts: DataFrame) -> DataFrame:
    """Return each ``text_key`` with the concatenated 64-bit hashes of its words as ``bytes``."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "bytes"):
            words = split_words(batch["bytes"].cast(pa.string(), safe=False))
            offsets_and_data = (
                words.offsets * WORD_HASH_BYTES,
                words.hashes()[words.codes],
            )
            buffers = [None, *map(pa.py_buffer, offsets_and_data)]
            hashed = pa.Array.from_buffers(pa.large_binary(), len(batch), buffers)
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"],
                    "bytes": hashed.cast(batch["bytes"].type),
                }
            )

    return texts.mapInArrow(hash_partition, "text_key binary, bytes binary")


def map_runs_to_text_spans(texts: DataFrame, hash_runs: DataFrame) -> DataFrame:
    """Map the ``repeats`` found in ``hash_words`` output back to byte spans of the original texts.

    Each span has a ``text_key``, the ``start`` of its first word and the ``stop`` of its last.
    """

    def locate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "bytes"):
            data, offsets = flatten_bytes(batch["bytes"])
            # Insert a space at every text boundary so words from adjacent texts do not merge.
            is_space = np.insert(IS_SPACE[data], offsets, True)
            word_starts, word_stops = np.flatnonzero(np.diff(is_space)).reshape(-1, 2).T
            text_idx = np.repeat(
                np.arange(len(batch)), batch["repeats"].value_lengths().to_numpy()
            )
            text_offset = offsets[text_idx] + text_idx
            word_offset = np.searchsorted(word_starts, text_offset)
            # A run can match a few bytes of an adjacent hash by chance, so only count whole hashes.
            start, stop = (
                bounds.to_numpy() for bounds in batch["repeats"].flatten().flatten()
            )
            first_word = -(-start // WORD_HASH_BYTES)
            last_word = stop // WORD_HASH_BYTES - 1
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"].take(text_idx),
                    "start": (
                        word_starts[word_offset + first_word] - text_offset
                    ).astype(np.int32),
                    "stop": (word_stops[word_offset + last_word] - text_offset).astype(
                        np.int32
                    ),
                }
            )

    texts_with_runs = texts.join(hash_runs.hint("merge"), "text_key")
    return texts_with_runs.mapInArrow(
        locate_spans, "text_key binary, start int, stop int"
    )
