"""Test the Jaccard similarity join against a brute-force reference, using synthetic texts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gamelake.llm import queries
from gamelake.llm.jaccard.join import find_near_duplicates, remove_near_duplicates
from gamelake.llm.jaccard.rtree import RTree, compute_overlaps, find_candidate_pairs
from gamelake.llm.jaccard.shingles import (
    Similarity,
    build_count_vectors,
    build_shingle_sets,
)
from tests.llm.corpora import (
    make_documents_df,
    tokenize_lowercase,
    generate_text,
    generate_words,
)


def build_shingles(text, width=5):
    tokens = tokenize_lowercase(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_duplicates(rows, width=5, threshold_percent=80):
    shingle_sets = [build_shingles(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update([a, b])
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (row[0], len(shingle_sets[i]), cluster_ids[i], degrees[i])
        for i, row in enumerate(rows)
    )


def generate_near_duplicates(num_words, num_copies, max_edits, seed):
    rng = random.Random(seed)
    for _ in range(num_copies):
        words = generate_words(num_words, seed)
        for _ in range(rng.randint(0, max_edits)):
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 2)] = generate_words(
                rng.randint(0, 2), rng.random()
            )
        yield " ".join(words)


BANNER = generate_text(30, 1)
CHAIN = generate_words(400, 2)
TEXTS = [
    *[
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ],
    *[
        "x " * 5,
        "x " * 500,
        "x " * 4,
        generate_text(40_000, 3),
        generate_text(39_000, 3),
    ],
    *[
        generate_text(104, 4),
        generate_text(84, 4),
        generate_text(104, 5),
        generate_text(83, 5),
    ],
    *(" ".join(CHAIN[start : start + 100]) for start in range(0, 300, 10)),
    *(f"{BANNER} {generate_text(seed % 12, seed)}" for seed in range(100, 160)),
    *generate_near_duplicates(120, 90, 5, 6),
    *generate_near_duplicates(25, 30, 1, 7),
    *[generate_text(50, 8)] * 40,
]
ROWS = [
    *enumerate(random.Random(0).sample(TEXTS, len(TEXTS)), start=10),
    *[(1, generate_text(20, 9))] * 2,
    *[
        (1, generate_text(20, 10)),
        (None, generate_text(50, 8)),
        (None, generate_text(20, 11)),
    ],
]


@pytest.mark.parametrize(
    ("width", "percent", "page_rows"), [(5, 80, 512), (5, 80, 7), (2, 50, 20)]
)
def test_clusters_and_link_counts_match_brute_force(
    huge_spark, width, percent, page_rows
):
    result_df = find_near_duplicates(
        make_documents_df(huge_spark, ROWS),
        width=width,
        threshold=percent / 100,
        page_rows=page_rows,
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_duplicates(
        ROWS, width, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, generate_text(104, 4)),
        (2, generate_text(84, 4)),
        (3, generate_text(104, 5)),
        (4, generate_text(83, 5)),
    ]
    assert sorted(
        map(tuple, find_near_duplicates(make_documents_df(spark, rows)).collect())
    ) == [
        (1, 100, 1, 1),
        (2, 80, 1, 1),
        (3, 100, 3, 0),
        (4, 79, 4, 0),
    ]


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    assert Counter(map(tuple, result_df.collect())) == brute_force_duplicates(rows)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(99, 1)
    rows = [
        (None, text),
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (2, "other"),
    ]
    corpus_df = make_documents_df(
        spark, [*rows, (None, "alone"), (5, None), (6, None), (6, "")]
    )
    deduplicated_df = remove_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [
            (2, f"{text} more"),
            (2, "other"),
            (None, "alone"),
            (5, None),
            (6, None),
            (6, ""),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_tokens(spark, rows):
    result_df = find_near_duplicates(make_documents_df(spark, rows))
    assert Counter(map(tuple, result_df.collect())) == brute_force_duplicates(rows)


def test_rtree_candidates_match_overlap_upper_bound_filter():
    texts = [
        *generate_near_duplicates(60, 100, 6, 1),
        *(generate_text(5 + seed, seed) for seed in range(100)),
    ]
    hashes, offsets = build_shingle_sets(pa.array(texts), 5)
    count_vectors = build_count_vectors(hashes, offsets, 64)
    similarity = Similarity(5, Fraction(4, 5))
    tree = RTree.load(count_vectors, np.arange(len(texts)))
    pairs = find_candidate_pairs(tree, tree, similarity)
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 9 * np.minimum(count_vectors[a], count_vectors[b]).sum()
        >= 4 * count_vectors[[a, b]].sum()
    ]
    assert sorted(map(tuple, np.sort(pairs, axis=0).T.tolist())) == expected_pairs
    assert 0 < len(expected_pairs) < len(texts) ** 2 / 20
    expected_overlaps = [
        len(build_shingles(texts[a]) & build_shingles(texts[b])) for a, b in pairs.T
    ]
    assert compute_overlaps(hashes, offsets, pairs).tolist() == expected_overlaps
