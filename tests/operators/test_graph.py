from itertools import combinations, pairwise

import numpy as np
import pytest

from gamelake.operators import graph
from gamelake.operators.neighbours import nearest_neighbours
from tests.support.compare import records, collect_sorted_tuples

EDGE_SCHEMA = "source string, target string, weight long"


def test_connected_components_of_long_chain_and_star(either_spark):
    chain = [f"c{i:03}" for i in range(300)]
    edges = [*pairwise(chain), *(("hub", f"s{i}") for i in range(50)), ("y", "x")]
    edges_df = either_spark.createDataFrame(
        edges, "source string, target string"
    ).repartition(16, "target")
    components_df = graph.relabel_by_min_vertex(
        graph.connected_components(edges_df), "least"
    )
    assert components_df.count() == 353
    assert set(collect_sorted_tuples(components_df, "least", "member_count")) == {
        ("c000", 300),
        ("hub", 51),
        ("x", 2),
    }


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 2), (4, 0, 1)]
    transition_matrix = np.zeros((5, 5))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix[3] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.full(5, 0.2)
    for _ in range(7):
        expected = 0.15 / 5 + 0.85 * expected @ transition_matrix

    edge_rows = [(str(source), str(target), weight) for source, target, weight in edges]
    ranks_df = graph.page_rank(
        spark.createDataFrame(edge_rows, EDGE_SCHEMA), iterations=7, damping=0.85
    )
    assert [rank for _, rank in collect_sorted_tuples(ranks_df)] == pytest.approx(
        expected
    )


def test_community_detection_separates_two_bridged_cliques(spark):
    edges = [
        (*pair, 3) for clique in ("abcd", "wxyz") for pair in combinations(clique, 2)
    ]
    undirected_df = graph.add_reverse_edges(
        spark.createDataFrame([*edges, ("d", "w", 1)], EDGE_SCHEMA)
    )
    labels = dict(
        collect_sorted_tuples(
            graph.detect_communities(undirected_df, tolerance=0), "vertex", "label"
        )
    )
    assert [
        len({labels[vertex] for vertex in vertices})
        for vertices in ("abcd", "wxyz", "aw")
    ] == [1, 1, 2]


def test_nearest_neighbours_approximate_exact_search_across_many_blocks(spark):
    rng = np.random.default_rng(2)
    cluster_probs = rng.dirichlet(np.full(30, 0.3), size=8)
    counts = [rng.multinomial(20, cluster_probs[rng.integers(8)]) for _ in range(2000)]
    vectors = np.array([*counts, *[counts[0]] * 1000], float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarity, -1)

    points = [(str(i), vector.tolist()) for i, vector in enumerate(vectors)]
    points_df = spark.createDataFrame(points, "id string, vector array<double>")
    actual = records(nearest_neighbours(points_df, 5, block_points=64))

    exact_similarities = [
        similarity[int(row["id"]), int(row["neighbour"])] for row in actual
    ]
    assert (
        len({(row["id"], row["neighbour"]) for row in actual})
        == len(actual)
        == 5 * len(points)
    )
    assert [row["similarity"] for row in actual] == pytest.approx(exact_similarities)
    assert sum(exact_similarities) >= 0.97 * np.sort(similarity)[:, -5:].sum()
