"""Split texts into sentences, each represented as a set of normalized words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamelake.llm.support.arrays import (
    byte_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from gamelake.llm.support.words import Words, split_words

SENTENCE_END_PATTERN = r"[.!?][^\pL\pN]*$"
NON_ALPHANUMERIC_PATTERN = r"[^\pL\pN]+"
# Longer sentences are split so that scores from harmless words cannot accumulate without bound.
MAX_SENTENCE_WORDS = 16
# Longer words are split to bound the memory used by their subsequences.
MAX_WORD_CHARS = 256
# Maximum fragment lengths for rejoining spaced-out words. Single letters get a separate pass so
# that adjacent short words do not obscure the word they spell.
FRAGMENT_LENGTHS = (1, 2)


class Sentences(NamedTuple):
    """Dictionary-encoded sentences for a batch of texts.

    Sentence ``i`` contains the words ``codes[offsets[i]:offsets[i + 1]]`` and is never empty.
    Text ``j`` contains the sentences in ``range(text_offsets[j], text_offsets[j + 1])``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[self.codes], self.offsets[:-1])

    def words_of(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word codes and offsets of the given sentences."""
        lengths = np.diff(self.offsets)[sentence_ids]
        return self.codes[
            concat_ranges(self.offsets[sentence_ids], lengths)
        ], lengths_to_offsets(lengths)


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of lowercase words with non-alphanumeric characters removed.

    Each run of very short words is also joined into an extra word in the sentence where it starts.
    """
    words = split_words(texts)
    if byte_lengths(words.vocabulary).max(initial=0) > MAX_WORD_CHARS:
        long_word_pattern = rf"[^\s\v]{{{MAX_WORD_CHARS}}}"
        words = split_words(
            pc.replace_substring_regex(texts, long_word_pattern, r"\0 ")
        )
    is_sentence_end = pc.match_substring_regex(
        words.vocabulary, SENTENCE_END_PATTERN
    ).to_numpy(zero_copy_only=False)
    normalized = pc.replace_substring_regex(
        words.vocabulary, NON_ALPHANUMERIC_PATTERN, ""
    )
    words = words._replace(vocabulary=pc.utf8_lower(normalized))
    joined_words, joined_starts = zip(
        *(
            _join_spelled_out_words(words, max_length)
            for max_length in FRAGMENT_LENGTHS
        ),
        strict=True,
    )
    normalized = pa.concat_arrays([words.vocabulary, *joined_words]).dictionary_encode()

    bounds = np.union1d(np.flatnonzero(is_sentence_end[words.codes]) + 1, words.offsets)
    starts = np.flatnonzero(
        concat_ranges(0 * bounds[1:], np.diff(bounds)) % MAX_SENTENCE_WORDS == 0
    )
    offsets = np.append(starts, len(words.codes))
    word_codes, joined_codes = np.split(
        normalized.indices.to_numpy(), [len(words.vocabulary)]
    )
    codes = np.append(word_codes[words.codes], joined_codes)
    joined_sentence_ids = (
        np.searchsorted(starts, np.concatenate(joined_starts), "right") - 1
    )
    pairs = np.sort(
        np.append(parent_indices(offsets), joined_sentence_ids) << 32 | codes
    )
    pairs = pairs[run_starts(pairs)]
    return Sentences(
        normalized.dictionary,
        pairs.astype(np.int32),
        np.searchsorted(pairs, np.arange(len(offsets)) << 32),
        np.searchsorted(starts, words.offsets),
    )


def _join_spelled_out_words(
    words: Words, max_length: int
) -> tuple[pa.Array, np.ndarray]:
    """Join consecutive words of at most ``max_length`` characters within each text.

    Return the joined words and their start positions.
    """
    positions = np.flatnonzero(
        (pc.utf8_length(words.vocabulary).to_numpy() <= max_length)[words.codes]
    )
    text_ids = np.searchsorted(words.offsets, positions, "right")
    run_lengths = np.diff(
        run_starts(positions - np.arange(len(positions)), text_ids),
        append=len(positions),
    )
    positions = positions[np.repeat(run_lengths > 1, run_lengths)]
    run_lengths = run_lengths[run_lengths > 1]
    starts = np.flatnonzero(
        concat_ranges(0 * run_lengths, run_lengths) % (MAX_WORD_CHARS // max_length)
        == 0
    )
    fragments = words.vocabulary.take(words.codes[positions])
    runs = pa.LargeListArray.from_arrays(np.append(starts, len(positions)), fragments)
    return pc.binary_join(runs, pa.scalar("", fragments.type)), positions[starts]
