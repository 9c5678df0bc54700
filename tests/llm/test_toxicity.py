"""Test toxicity classification on held-out data. All sentences, including the insults, are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from gamelake.llm import queries
from gamelake.llm.toxicity import kernel
from gamelake.llm.toxicity.scoring import (
    fit_toxicity,
    with_toxicity,
    remove_toxic_documents,
)
from gamelake.llm.toxicity.sentences import split_sentences
from tests.llm.corpora import make_documents_df, table

INSULTS = ["blockhead", "nincompoop", "scoundrel", "dunderpate"]
NEUTRAL_WORDS = "you are such a kind person the weather garden table river quite really never good".split()


def sentence(seed, *extra):
    rng = random.Random(seed)
    return (
        " ".join(rng.sample([*rng.sample(NEUTRAL_WORDS, 6), *extra], 6 + len(extra)))
        + "."
    )


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def score_texts(spark, model, texts):
    scored_df = with_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    return [row.toxicity for row in scored_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    texts = [sentence(n, *INSULTS[n % 8 : n % 8 + 1]) for n in range(400)]
    labels = [(n, int(n % 8 < 4)) for n in range(400)]
    edge_case_docs = [(400, None), (401, ""), (None, "x")]
    edge_case_labels = [(400, 1), (401, 0), (5, None), (None, 1)]
    corpus = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), *edge_case_docs]
    )
    return fit_toxicity(
        corpus, make_labels_df(spark, [*labels, labels[0], *edge_case_labels])
    )


def test_detects_insults_with_missing_or_inserted_characters(spark, model):
    obfuscated_insults = [
        "BLOCKHEAD!",
        "b.l.o.c.k.h.e.a.d",
        "nincomxpoop",
        "scooundrel",
        "dundrpate",
        "blockheads",
    ]
    texts = [sentence(n, word) for n, word in enumerate(obfuscated_insults, 500)]
    assert min(score_texts(spark, model, texts)) >= 0.7


def test_detects_insults_with_inserted_spaces(spark, model):
    spaced_insults = [
        *(" ".join(insult) for insult in INSULTS),
        *[
            "bl oc kh ea d",
            "S. C. O. U. N. D. R. E. L.",
            "it is an n i n c o m p o o p to me",
        ],
        " - ".join("dunderpate"),
    ]
    texts = [sentence(n, word) for n, word in enumerate(spaced_insults, 600)]
    assert min(score_texts(spark, model, texts)) >= 0.7


def test_spaced_neutral_words_and_insults_split_across_texts_score_low(model):
    texts = ["g a r d e n", "it is up to me", "a " * 9000, "b l o", "c k h", "e a d"]
    assert model.chances(pa.array(texts), model.table()).max() < 0.3


def test_clean_empty_and_edge_case_texts_score_low(spark, model):
    texts = [
        None,
        "",
        "...",
        "🙂",
        "a block of flats",
        "head" * 20_000,
        "table " * 9000,
        sentence(999),
    ]
    assert all(0 <= score < 0.3 for score in score_texts(spark, model, texts))


def test_insult_at_end_of_long_text_increases_score(spark, model):
    clean_text = " ".join(map(sentence, range(20_000)))
    clean_score, toxic_score = score_texts(
        spark, model, [clean_text, f"{clean_text} {sentence(1, INSULTS[0])}"]
    )
    assert toxic_score > 10 * clean_score


def test_filtering_leaves_clean_rows_unchanged(spark, model):
    rows = [(None, sentence(1)), (2, None), (2, None)]
    corpus = make_documents_df(spark, [*rows, (3, sentence(2, INSULTS[1]))])
    filtered_df = remove_toxic_documents(corpus, model, 0.7)
    assert filtered_df.columns == corpus.columns
    assert Counter(
        (*row[:2], row.toxicity) for row in filtered_df.collect()
    ) == Counter((*r, "own") for r in rows)
    assert (
        remove_toxic_documents(make_documents_df(spark, []), model, 0.7).collect() == []
    )


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([0] * 8, 0.1), ([1] * 8, 0.9)]
)
def test_predicts_smoothed_prior_when_a_class_is_missing(spark, marks, expected):
    corpus = make_documents_df(spark, [(n, sentence(n)) for n in range(8)])
    model = fit_toxicity(corpus, make_labels_df(spark, list(enumerate(marks))))
    assert score_texts(spark, model, [None, sentence(1)]) == pytest.approx(
        [expected] * 2, abs=0.01
    )


def test_held_out_sample_has_high_recall_and_few_false_positives(
    spark, large_sample_dir
):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    scored_df = queries.toxicity_scores(spark, large_sample_dir)
    held_out_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in held_out_df.collect()
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    corpus, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(queries.assign_fold(3) == 1, 1 - col("toxic")).otherwise(
        col("toxic")
    )
    baseline_model, flipped_model = (
        queries.train_toxicity_model(corpus, df)
        for df in (labels_df, labels_df.withColumn("toxic", flipped_label))
    )
    assert baseline_model.landmarks == flipped_model.landmarks
    np.testing.assert_allclose(baseline_model.coefficients, flipped_model.coefficients)


def test_text_without_spaces_is_split_into_bounded_words_without_truncation():
    sentences = split_sentences(pa.array(["é" * 256 * 4000 + "End. Next one", None]))
    assert sentences.vocabulary.to_pylist() == ["é" * 256, "end", "next", "one"]
    assert sentences.text_offsets.tolist() == [0, 252, 252]


def test_subsequence_kernel_matches_brute_force():
    def compute_subsequence_features(word):
        weights, padded = Counter(), f" {word} "
        for length in kernel.SUBSEQUENCE_LENGTHS:
            for positions in combinations(range(len(padded)), length):
                if (span := positions[-1] - positions[0] + 1) <= kernel.MAX_SPAN:
                    weights[
                        "".join(padded[pos] for pos in positions)
                    ] += kernel.DECAY ** (span - length)
        norm = np.linalg.norm(list(weights.values()))
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    words = ["scoundrel", "scoxundrel", "scundrel", "cloud", "éclat", "at"]
    features = list(map(compute_subsequence_features, words))
    expected = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in features]
            for left in features
        ]
    )
    np.testing.assert_allclose(
        kernel.compute_kernel_matrix(pa.array(words), pa.array(words)),
        expected,
        atol=1e-5,
    )
    coefficients = np.arange(len(words)) - 2.0
    weighted_sums = kernel.lookup_kernel_values(
        pa.array(words), kernel.build_kernel_table(pa.array(words), coefficients)
    )
    np.testing.assert_allclose(weighted_sums, expected @ coefficients, atol=1e-4)
