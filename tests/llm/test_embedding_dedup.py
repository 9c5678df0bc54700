"""Test embedding near-deduplication against a brute-force reference, using synthetic vectors."""

from collections import Counter

import numpy as np
import pytest

from gamelake.llm.embedding_dedup import (
    HashTables,
    find_near_duplicate_vectors,
    collision_probability,
)
from tests.llm.corpora import make_embeddings_df, is_valid_vector

DIMENSION = 16


def make_vector_with_similarity(vector, cosine, rng):
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector / (vector @ vector) * vector
    sine = np.sqrt(1 - cosine**2)
    return cosine * vector / np.linalg.norm(
        vector
    ) + sine * orthogonal / np.linalg.norm(orthogonal)


def make_edge_case_rows():
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, DIMENSION))
    vectors = [
        *centres,
        *(
            3 * make_vector_with_similarity(centre, 0.9801, rng)
            for centre in centres[:15]
        ),
    ]
    vectors += [
        make_vector_with_similarity(centre, 0.9799, rng) for centre in centres[15:30]
    ]
    vectors += [
        make_vector_with_similarity(centres[30], 0.992, rng) for _ in range(60)
    ] + [centres[31]] * 50
    for _ in range(12):
        vectors.append(make_vector_with_similarity(vectors[-1], 0.985, rng))
    rows = [(vector.tolist(), 1) for vector in vectors]
    rows += [(centres[0].tolist(), label) for label in (2, None, None)]
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0],
        [2.0, 0.0],
    ]
    rows += [(vector, 1) for vector in edge_case_vectors * 2]
    rows_with_ids = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(rows)), rows, strict=True)
    ]
    return [
        *rows_with_ids,
        rows_with_ids[39],
        (None, centres[38].tolist(), 1),
        (None, None, None),
    ]


def brute_force_duplicates(rows):
    unit_vectors = np.zeros((len(rows), DIMENSION))
    for unit_vector, (_, vector, label) in zip(unit_vectors, rows, strict=True):
        if is_valid_vector(vector) and label is not None:
            unit_vector[: len(vector)] = vector / np.linalg.norm(vector)
    labels = np.array([row[2] or 0 for row in rows])
    identity = np.eye(len(rows), dtype=bool)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~identity
    )
    reachability = np.linalg.matrix_power(adjacency | identity, 32)
    for (vec_id, *_), neighbours, component in zip(
        rows, adjacency, reachability, strict=True
    ):
        min_id = min(
            {rows[i][0] for i in np.flatnonzero(component)} - {None}, default=None
        )
        yield vec_id, neighbours.sum(), min_id, vec_id is not None and vec_id == min_id


@pytest.mark.parametrize("page_rows", [256, 8])
def test_near_duplicates_match_brute_force(huge_spark, page_rows):
    rows = make_edge_case_rows()
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(huge_spark, rows), page_rows=page_rows
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_duplicates(rows)
    )


def test_extreme_magnitudes_do_not_affect_similarity(spark):
    rows = [(1, [1e200, 1e200], 0), (2, [1e-200, 1e-200], 0)]
    result_df = find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_lsh_collision_rates_for_threshold_and_unrelated_pairs():
    rng = np.random.default_rng(1)
    tables = HashTables.draw(64, 0.98, 10, 1e-4, seed=0)
    vectors = rng.standard_normal((2000, 64))
    buckets = tables.buckets(vectors)
    neighbour_buckets = tables.buckets(
        np.array([make_vector_with_similarity(vector, 0.98, rng) for vector in vectors])
    )
    assert (buckets == neighbour_buckets).mean() == pytest.approx(
        collision_probability(5) ** 10, rel=0.1
    )
    assert (buckets[1:] == buckets[:-1]).mean() < 1e-4
