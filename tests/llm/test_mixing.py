"""Test source mixing against an iterative redistribution reference, using synthetic sources."""

import math
from collections import Counter
from itertools import cycle

import pyarrow as pa
import pytest

from gamelake.llm import mixing, queries
from tests.llm.corpora import (
    tokenize_lowercase,
    generate_text,
    find_python_operators,
    table,
    add_conflicting_columns,
)

SOURCE_SIZES = {
    "hot": 3000,
    "b": 1500,
    "Z": 20,
    "é": 900,
    "😀": 700,
    "Ａ": 40,
    "": 600,
    None: 800,
}
ROWS = [
    *(
        (n, generate_text(1 + n % 5, n), source)
        for source, num_rows in SOURCE_SIZES.items()
        for n in range(num_rows)
    ),
    *[
        (None, None, "silent"),
        (1, " \t", "silent"),
        (2, "twice", "b"),
        (2, "twice", "b"),
    ],
    (3, generate_text(300, 1), "Z"),
]


def make_corpus_df(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    )


def compute_reference_mix(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize_lowercase(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = dict(zip(sources, cycle([3, 1, 2]))), {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        ]
        if not over_cap:
            return sizes, capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        capped_targets |= {source: 2 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def test_sampled_word_counts_approximate_weighted_targets(either_spark):
    sizes, targets = compute_reference_mix(ROWS)
    documents_df = make_corpus_df(either_spark, ROWS)
    rows = mixing.with_copy_counts(
        documents_df, queries.compute_word_targets(documents_df)
    ).collect()
    assert Counter(row[:3] for row in rows) == Counter(ROWS)
    sampled_word_counts = Counter()
    for row in rows:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        sampling_rate = row.target / (row.source_size or 1)
        assert (
            math.floor(sampling_rate) <= row.copies <= min(math.ceil(sampling_rate), 2)
        )
        sampled_word_counts[row.source] += row.copies * len(
            tokenize_lowercase(row.text)
        )
    assert sampled_word_counts == pytest.approx(targets, rel=0.06)


def test_mixing_replicates_full_rows_deterministically(spark):
    documents_df = make_corpus_df(
        spark, [*ROWS, (4, generate_text(100_000, 2), "long")]
    )
    targets_df = queries.compute_word_targets(documents_df)
    expected_counts = Counter()
    for row in mixing.with_copy_counts(documents_df, targets_df).collect():
        expected_counts[row[:3]] += row.copies
    mix_df = mixing.mixed(documents_df.repartition(7), targets_df)
    assert mix_df.columns == documents_df.columns
    assert Counter(row[:3] for row in mix_df.collect()) == expected_counts


@pytest.mark.parametrize(
    ("share", "expected"), [(0.25, [25, 75, 0, 0]), (9, [300, 300, 0, 0])]
)
def test_targets_respect_custom_weights_and_repeat_cap(spark, share, expected):
    rows = [("a", 100, 0.1), ("b", 100, 0.3), ("c", 100, 0.0), ("d", 100, None)]
    weights_df = table(
        spark, rows, source=pa.string(), source_size=pa.int64(), weight=pa.float64()
    )
    targets_df = mixing.compute_source_targets(
        weights_df, share, most_repeats=3
    ).orderBy("source")
    assert [row.target for row in targets_df.collect()] == pytest.approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.mixed(
            make_corpus_df(spark, []),
            queries.compute_word_targets(make_corpus_df(spark, [])),
        ).collect()
        == []
    )


def test_sample_corpus_mix_meets_targets_without_python_udfs(spark, sample_dir):
    documents_df = queries.read_table(spark, sample_dir, "documents")
    _, targets = compute_reference_mix(
        documents_df.select("doc_id", "text", "source").collect()
    )
    mix_df = queries.source_mix(spark, sample_dir)
    assert find_python_operators(mix_df) == []
    assert dict(mix_df.select("source", "target").collect()) == pytest.approx(targets)
    assert sum(row.taken for row in mix_df.collect()) == pytest.approx(
        sum(targets.values()), rel=0.05
    )
