"""Extract the n-grams and tokens used to score a text, encoded as 64-bit keys.

An *n-gram* is a symbol plus the ``order`` symbols before it: a path in the context trie. Its key is
non-negative and bit-packs the symbols, with the most recent in the lowest bits. A *token* is a word
or the end-of-text marker; its key is negative.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gamelake.llm.support.arrays import flatten_bytes
from gamelake.llm.support.words import split_words

# The alphabet is the 256 byte values plus a symbol that ends a text and pads its initial context.
BOUNDARY_SYMBOL = 256
ALPHABET_SIZE = 257
SYMBOL_BITS = 9
MAX_ORDER = 63 // SYMBOL_BITS - 1
END_TOKEN = np.iinfo(np.int64).min


class Events(NamedTuple):
    """Dictionary-encoded event keys for a batch of texts.

    The keys of text ``i`` are ``keys[codes[offsets[i]:offsets[i + 1]]]``, which is never empty.
    """

    keys: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    def sums(self, values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum the per-key ``values`` over the events of each text."""
        return np.add.reduceat(values[self.codes], self.offsets[:-1], dtype=dtype)


def extract_tokens(texts: pa.Array) -> Events:
    words = split_words(texts)
    keys = np.append(words.hashes().view(np.int64) | END_TOKEN, END_TOKEN)
    codes = np.insert(words.codes, words.offsets[1:], len(keys) - 1)
    return Events(keys, codes, words.offsets + np.arange(len(words.offsets)))


def extract_ngrams(texts: pa.Array, order: int) -> Events:
    data, offsets = flatten_bytes(texts)
    symbols = np.insert(data.astype(np.uint16), offsets[1:], BOUNDARY_SYMBOL)
    offsets = offsets + np.arange(len(offsets))
    columns = [symbols]
    for _ in range(order):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][offsets[:-1]] = BOUNDARY_SYMBOL
    keys = np.zeros(len(symbols), np.int64)
    for column in reversed(columns):
        keys <<= SYMBOL_BITS
        keys |= column
    encoded = pa.array(keys).dictionary_encode()
    return Events(encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), offsets)
