"""Compare language model scores with a sequential PPM reference on synthetic texts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, median

from gamelake.llm import queries
from gamelake.llm.ppm.scoring import compute_language_model_scores
from tests.llm.corpora import make_documents_df, tokenize_lowercase, generate_text

END_TOKEN = None
ROWS = [
    *enumerate(
        [None, "", " ", "Abracadabra", "abracadabra ÉTÉ été", "\0\t€", "never seen 🙂"]
    ),
    *((seed, generate_text(seed, seed, vocabulary=30)) for seed in range(10, 40)),
    *[
        (40, generate_text(20_000, 1, vocabulary=500)),
        (41, "twice"),
        (41, "twice"),
        (None, "nameless"),
    ],
]


def compute_reference_scores(rows, is_held_out, order):
    def iter_symbol_contexts(text):
        symbols = [*[END_TOKEN] * order, *(text or "").encode().lower(), END_TOKEN]
        for pos in range(order, len(symbols)):
            yield [
                tuple(symbols[pos - n : pos]) for n in range(order, -1, -1)
            ], symbols[pos]

    def compute_probability(contexts, symbol):
        escape_prob, excluded = 1.0, set()
        for symbol_counts in filter(None, map(trie.get, contexts)):
            mass = sum(
                count for other, count in symbol_counts.items() if other not in excluded
            ) + len(symbol_counts)
            if symbol in symbol_counts:
                return escape_prob * symbol_counts[symbol] / mass
            escape_prob, excluded = escape_prob * len(symbol_counts) / mass, set(
                symbol_counts
            )
        return escape_prob / (257 - len(excluded))

    trie = defaultdict(Counter)
    token_counts = Counter()
    for text in (text for doc_id, text in rows if not is_held_out(doc_id)):
        token_counts.update([*tokenize_lowercase(text), END_TOKEN])
        for contexts, symbol in iter_symbol_contexts(text):
            for context in contexts:
                trie[context][symbol] += 1
    total_tokens = token_counts.total()
    for doc_id, text in rows:
        frequencies = [
            token_counts[token] for token in [*tokenize_lowercase(text), END_TOKEN]
        ]
        unigram_score = sum(
            math.log10((count + 1) / (total_tokens + len(token_counts) + 1))
            for count in frequencies
        )
        ppm_score = sum(
            math.log10(compute_probability(*step))
            for step in iter_symbol_contexts(text)
        )
        yield doc_id, is_held_out(doc_id), len(frequencies), sum(
            map(bool, frequencies)
        ), total_tokens, unigram_score, ppm_score


def assert_scores(actual_df, expected):
    sorted_results = (
        sorted(rows, key=lambda row: str(row[0]))
        for rows in (actual_df.collect(), expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:7] == pytest.approx(expected_row[5:], rel=1e-9)


@pytest.mark.parametrize(
    ("order", "frequent_keys"), [(4, 1 << 20), (4, 200), (6, 0), (0, 5)]
)
def test_scores_match_reference_implementation(huge_spark, order, frequent_keys):
    scores_df = compute_language_model_scores(
        make_documents_df(huge_spark, ROWS),
        col("doc_id") % 3 == 0,
        order=order,
        frequent_keys=frequent_keys,
    )
    assert_scores(
        scores_df,
        compute_reference_scores(
            ROWS, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order
        ),
    )


def test_symbol_distribution_is_uniform_without_training_rows(spark):
    scores_df = compute_language_model_scores(
        make_documents_df(spark, [(1, "ab c")]), lit(True)
    )
    assert_scores(scores_df, [(1, True, 3, 0, 0, 0.0, -5 * math.log10(257))])


def test_empty_corpus_returns_no_rows(spark):
    assert (
        compute_language_model_scores(
            make_documents_df(spark, []), lit(False)
        ).collect()
        == []
    )


def test_held_out_sample_documents_compress_well(spark, sample_dir):
    scores_df = queries.document_likelihoods(spark, sample_dir)
    median_bits_per_byte = dict(
        scores_df.groupBy("held_out").agg(median("bits_per_byte")).collect()
    )
    assert median_bits_per_byte[False] < median_bits_per_byte[True] < 3
