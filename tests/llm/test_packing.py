"""Test tokenization and packing against the reference tokenizer and best-fit decreasing, using synthetic texts."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gamelake.llm import queries
from gamelake.llm.packing.patterns import (
    pack_best_fit,
    fit_pattern_repeats,
    enumerate_full_patterns,
    build_packing_plan,
)
from gamelake.llm.packing.sequences import pack_pieces, assemble_sequences
from gamelake.llm.packing.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)

TEXTS = [
    *[None, "", " \n", "It's 12,5 °C... isn't it?!", "ΟΔΟΣ İ é ́x", "a\xa0b\x1cc d\0"],
    *[
        "x<|endoftext|> <|endoftext|>. y",
        "Word word WORD. word, .word word.. 's. d'.",
        "日本語。🙂",
    ],
    *[
        generate_text(5000, 1, vocabulary=900),
        "z" * 3000,
        "J\u030c CamelCase, x., endoftext.",
    ],
]


def reference_best_fit(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if remaining is None:
            remaining_capacities.append(remaining := capacity)
        remaining_capacities[remaining_capacities.index(remaining)] -= length
    return len(remaining_capacities)


def count_packed_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_caching_and_eviction_preserve_token_ids(tokenizer_file, name):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text("utf-8")
    encoder = CachingEncoder(tokenizer_json, remembered_words=50)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (TEXTS, TEXTS[::-1], TEXTS[:3], TEXTS):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_sequences_contain_each_piece_exactly_once(huge_spark, tokenizer_file):
    rows = [*enumerate(TEXTS), *[(20, "again")] * 30, (None, "nameless")]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, ids[start : start + 64]) for start in range(0, len(ids), 64)
        )

    pieces_df = tokenize_into_pieces(
        make_documents_df(huge_spark, rows), tokenizer_file, capacity=64
    )
    packed_df = pack_pieces(add_conflicting_columns(pieces_df), capacity=64)
    actual = Counter()
    for sequence in (sequences := assemble_sequences(packed_df).collect()):
        pieces = np.split(sequence.ids, sequence.offsets[1:])
        actual.update(zip(sequence.doc_ids, map(tuple, pieces), strict=True))
    assert actual == expected
    assert len(sequences) == count_packed_sequences(packed_df.collect(), 64)


def test_sample_corpus_packs_within_one_sequence_of_best_fit(
    spark, sample_dir, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = set()
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, token_ids in enumerate(
            np.split(ids, range(2048, len(ids), 2048))
        ):
            expected.add(
                (
                    row.doc_id,
                    piece_index,
                    2048 * piece_index,
                    len(token_ids),
                    zlib.crc32(token_ids),
                )
            )
    rows = queries.packed_documents(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_packed_sequences(rows, 2048)
        <= reference_best_fit([row.length for row in rows], 2048) + 1
    )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents_df(spark, []), tokenizer_file)
        ).collect()
        == []
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(spark, [(None,), (0,), (9,), (8,)], length=pa.int64()), capacity=8
        )


@pytest.mark.parametrize("seed", range(30))
def test_packing_plan_assigns_one_slot_per_piece(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 200))
    lengths = rng.integers(1, rng.integers(1, capacity + 1) + 1, 300).tolist()
    histogram = np.bincount(lengths, minlength=capacity + 1)
    plan = build_packing_plan(histogram)
    assert sorted(n for pattern, repeats in plan for n in pattern * repeats) == sorted(
        lengths
    )
    assert max(sum(pattern) for pattern, _ in plan) <= capacity
    assert sum(
        repeats for _, repeats in pack_best_fit(histogram.tolist())
    ) == reference_best_fit(lengths, capacity)


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([7, 5, 4] * 600, minlength=17)
    assert build_packing_plan(histogram) == [((7, 5, 4), 600)]
    assert sum(repeats for _, repeats in pack_best_fit(histogram.tolist())) == 650


def test_pattern_fit_satisfies_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(1, 99, 20))
    patterns = enumerate_full_patterns(histogram)
    slot_counts = np.stack(
        [np.bincount(pattern, minlength=21)[1:] for pattern in patterns.T]
    )
    repeats = fit_pattern_repeats(patterns, histogram, steps=20_000)
    gradient = slot_counts @ (repeats @ slot_counts / histogram[1:] - 1)
    assert repeats.min() >= 0
    assert gradient.min() > -1e-3
    assert np.abs(gradient * repeats).max() < 1e-2
