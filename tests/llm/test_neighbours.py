"""Test nearest-neighbour search against a brute-force reference, using synthetic vectors."""

import numpy as np
import pytest

from gamelake.llm import queries
from gamelake.llm.neighbours.curves import hilbert_keys
from gamelake.llm.neighbours.search import find_nearest_neighbours
from tests.llm.corpora import make_embeddings_df


def compute_recall(result_df, vectors, k):
    query_ids = np.arange(0, len(vectors), 20)
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    rows = np.array(sorted(result_df.collect())).reshape(len(query_ids), k, 4)
    assert (rows[:, :, 0] == query_ids[:, None]).all()
    assert (rows[:, :, 1] == np.arange(1, k + 1)).all()
    assert (np.diff(rows[:, :, 3]) <= 0).all()
    exact_scores = np.take_along_axis(scores, rows[:, :, 2].astype(int), axis=1)
    np.testing.assert_allclose(rows[:, :, 3], exact_scores, rtol=1e-12)
    return (exact_scores >= np.sort(scores)[:, -k, None]).mean()


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.indices([2**bits] * axes).reshape(axes, -1).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    rows = (
        queries.read_table(spark, large_sample_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    result_df = queries.embedding_neighbours(spark, large_sample_dir)
    assert (
        compute_recall(result_df, np.array([row.embedding for row in rows]), 20) >= 0.9
    )


@pytest.mark.parametrize("dimension", [3, 24])
def test_recall_on_clustered_vectors_with_varying_norms(huge_spark, dimension):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((50, dimension))[rng.integers(50, size=8000)]
    vectors = (centres + 0.3 * rng.standard_normal(centres.shape)) * rng.lognormal(
        0, 0.3, (8000, 1)
    )
    df = make_embeddings_df(
        huge_spark, [(n, vector.tolist(), None) for n, vector in enumerate(vectors)]
    )
    assert (
        compute_recall(
            find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10), vectors, 10
        )
        >= 0.9
    )


def test_breaks_ties_by_lowest_id_with_many_duplicates(spark):
    df = make_embeddings_df(spark, [(n, [0.1, 0.7, 0.3], 0) for n in range(900)])
    result_df = find_nearest_neighbours(df, df.filter("vec_id IN (1, 800)"), 2)
    assert sorted(row[:3] for row in result_df.collect()) == [
        (1, 1, 0),
        (1, 2, 2),
        (800, 1, 0),
        (800, 2, 1),
    ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [1.0, -np.inf]]
    valid_vector_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0, 0.0]),
        (2, [3.0]),
        (2, [1.0]),
        (None, [9.0, 9.0]),
    ]
    df = make_embeddings_df(
        spark,
        [
            (*row, None)
            for row in [*valid_vector_rows, *enumerate(invalid_vectors, start=10)]
        ],
    )
    result_df = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"), 20)
    assert sorted(map(tuple, result_df.collect())) == [(0, 1, 2, 3.0), (0, 2, 1, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    result_df = find_nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows), 3
    )
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
