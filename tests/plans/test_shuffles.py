"""Tests for shuffle counts when broadcast joins are disabled. All rows are synthetic."""

import re
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from gamelake.operators.joins import Lookup
from gamelake.operators.lineage import get_checkpoint_dir, materialize
from gamelake.plans import network
from gamelake.plans.kpis import kpis
from gamelake.plans.silver import clean_games, distinct_games
from tests.support.compare import get_physical_plan, collect_sorted_tuples
from tests.support.games import frame, raw_game, make_player_side


def count_required_shuffles(df: DataFrame) -> int:
    return len(re.findall("Exchange .*ENSURE_REQUIREMENTS", get_physical_plan(df)))


def count_broadcasts(dfs: list[DataFrame]) -> int:
    return sum(get_physical_plan(df).count("BroadcastExchange") for df in dfs)


@pytest.fixture
def stored(spark, monkeypatch):
    """Record every DataFrame that is written or checkpointed during the test."""
    recorded_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_df(df: DataFrame) -> DataFrame:
        recorded_dfs.append(df)
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_df(df)))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_df(df))
    )
    return recorded_dfs


@pytest.fixture
def two_clubs(spark):
    """Build two disjoint three-player round robins; the alphabetically earlier player wins."""
    pairs = [pair for club in ("abc", "xyz") for pair in combinations(club, 2)]
    games = [
        raw_game(number, winner, black=make_player_side(loser, result="resigned"))
        for number, (winner, loser) in enumerate(pairs)
    ]
    return distinct_games(frame(spark, "raw_games", games))


def test_kpis_shuffle_each_branch_once(huge_spark):
    games = materialize(clean_games(frame(huge_spark, "raw_games", [raw_game(1)])))
    assert count_required_shuffles(kpis(games)) == 2


def test_repeated_join_shuffles_only_changing_side(huge_spark):
    edges = materialize(
        huge_spark.range(60).selectExpr("nullif(least(id, 2), 0) AS source", "id")
    )
    values = huge_spark.range(3).selectExpr("nullif(id, 0) AS source", "id AS value")
    strategy = Lookup.choose(edges, values, ["source"])
    assert strategy.hot_key_hashes
    with strategy.repeatedly(edges, ["source"]) as join_edges:
        assert count_required_shuffles(join_edges(values)) == 1
        assert collect_sorted_tuples(join_edges(values), "id", "value") == [
            (n, min(n, 2)) for n in range(60)
        ]


def test_connected_components_use_no_broadcasts(two_clubs, stored):
    components = network.playing_circles(two_clubs)
    assert collect_sorted_tuples(components, "player", "circle") == list(
        zip("abcxyz", "aaaxxx", strict=True)
    )
    assert stored
    assert count_broadcasts([*stored, components]) == 0


def test_connected_components_retain_checkpoints_for_only_one_iteration(
    spark, two_clubs
):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.rglob("ties"))
    network.playing_circles(two_clubs)
    assert len(set(checkpoint_dir.rglob("ties")) - existing_paths) == 1


def test_bradley_terry_uses_no_broadcasts(two_clubs, stored):
    strengths = network.pairwise_strength(two_clubs, iterations=2)
    expected = [
        3 / (2 / 2.5 + 1 / 2.5 + 1 / 2),
        2 / (1 + 1 / 2.5 + 1 / 1.5),
        1 / (3 / 1.5 + 1 / 2),
    ]
    assert [row[-1] for row in collect_sorted_tuples(strengths)] == pytest.approx(
        expected * 2
    )
    assert stored
    assert count_broadcasts([*stored, strengths]) == 0


def test_pagerank_uses_no_broadcasts(two_clubs, stored):
    ranks = network.compute_player_pagerank(two_clubs, iterations=1)
    expected = [
        (0.15 + 0.85 * (incoming_weight + 2 / 6)) / 6
        for incoming_weight in (1.5, 0.5, 0)
    ]
    assert [row[-1] for row in collect_sorted_tuples(ranks)] == pytest.approx(
        expected * 2
    )
    assert stored
    assert count_broadcasts([*stored, ranks]) == 0
