"""Tokenise documents and split the token ids into pieces that fit in a sequence."""

import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from gamelake.llm.support.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    chunk_batches,
    concat_ranges,
)
from gamelake.llm.support.words import split_words

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long"
)
TEXT_BYTES_PER_BATCH = 4 << 20
TEXTS_PER_BATCH = 64
WORD_CACHE_SIZE = 1 << 20
# If this text encodes to the same ids whole and word by word, the tokenizer is taken to encode
# whitespace-separated words independently.
PROBE_TEXT = "One two,  three's\t4.5\n\nsix \r\nété "
# Many tokenizers preprocess these words only by lowercasing and splitting off the punctuation.
PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-z]+)(?P<mark>[.,]?)$"
PLAIN_PROBES = [
    ascii_letters,
    *(letter + punctuation for letter in ascii_letters for punctuation in ("", *".,")),
]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, *, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``eos_id`` and split the ``ids`` into pieces of ``capacity``.

    A document's last piece may be shorter. Each piece also has its ``doc_id``, index (``piece``),
    token offset (``start``), ``length`` and a checksum of its little-endian 32-bit ids
    (``ids_crc32``). ``tokenizer_file`` is in the ``tokenizers`` library's format and is only read
    on the driver.

    Null or empty text gives one piece containing only ``eos_id``. Duplicate rows give duplicate
    pieces, and a null ``doc_id`` stays null. Empty input gives an empty result, and other columns
    are ignored.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    # Workers keep broadcast values between tasks, so the encoder's word cache is reused too.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = CachingEncoder(
                worker_state.value["definition"]
            )
        for batch in chunk_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            ids, offsets = worker_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_idx = parent_indices(lengths_to_offsets(piece_counts))
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[row_idx] - piece_idx * capacity, capacity
            )
            piece_offsets = lengths_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": piece_lengths,
                    "ids": to_list_array(ids, piece_offsets),
                    "ids_crc32": list(
                        map(
                            zlib.crc32, np.split(ids.astype("<u4"), piece_offsets[1:-1])
                        )
                    ),
                }
            )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when words are encoded independently."""

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        # Spark allocates one core per task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._limit = remembered_words
        self._words = pa.array(PROBE_TEXT.split())
        self._ids = self._encoded(self._words)
        self._uses = np.zeros(len(self._words), np.int32)
        self._by_word = (
            self._ids.flatten() == self._encoded(pa.array([PROBE_TEXT])).flatten()
        )
        probes = pa.array(PLAIN_PROBES)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._has_plain_words = self._of_plain_words(probes) == self._encoded(
            probes
        ) and not any(
            set(token.content) <= set(f"{ascii_letters}.,") for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            return flatten_lists(self._encoded(texts.fill_null("")))
        words = split_words(texts)
        ids_per_word = self._recalled(words.vocabulary.cast(pa.string()))
        ids, offsets = flatten_lists(ids_per_word.take(words.codes))
        return ids, offsets[words.offsets]

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any misses.

        When the cache overflows, the least frequently used words are evicted until it is half full.
        """
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[cache_hits]] = cache_hits
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._of_words(new_words)])
        self._uses = np.pad(self._uses + (input_idx >= 0), (0, len(new_words)))
        ids = self._ids.take(cache_idx)
        if len(self._words) > self._limit:
            retained_idx = np.argpartition(-self._uses, self._limit // 2)[
                : self._limit // 2
            ]
            self._words, self._ids = self._words.take(retained_idx), self._ids.take(
                retained_idx
            )
            self._uses = self._uses[retained_idx] // 2
        return ids

    def _of_words(self, words: pa.Array) -> pa.Array:
        if not self._has_plain_words:
            return self._encoded(words)
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids = [
            self._encoded(words.filter(~is_plain)),
            self._of_plain_words(words.filter(is_plain)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _of_plain_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words by calling the model directly, which takes a third of the time."""
        tokenize = self._tokenizer.model.tokenize
        ids = array("i")
        offsets = [0]
        parts = pc.extract_regex(pc.ascii_lower(words), PLAIN_WORD_PATTERN).flatten()
        for letters, punctuation in zip(
            *(part.to_numpy(zero_copy_only=False) for part in parts)
        ):
            ids.extend(
                [token.id for token in tokenize(letters) + tokenize(punctuation)]
            )
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), offsets)

    def _encoded(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text.

        Passing a batch as one pretokenized input encodes each text separately with less overhead.
        """
        raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ids, lengths = array("i"), []
        for batch in batched(
            (text.decode(errors="replace") for text in raw_texts), TEXTS_PER_BATCH
        ):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.extend(encoding.ids)
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return to_list_array(np.array(ids, np.int32), lengths_to_offsets(lengths))
