"""Tokenise and dictionary-encode a batch of texts so each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gamelake.llm.support.arrays import byte_lengths, lengths_to_offsets


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> Words:
    """Split ``texts`` on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    words = tokens.flatten()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    is_word = byte_lengths(words) > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = lengths_to_offsets(is_word)[offsets]
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
