"""Test models on small sets of synthetic games with known patterns, mixed with invalid rows."""

import datetime
from itertools import combinations

import pytest

from gamelake.plans import network, predictions, repertoires, silver
from tests.support.compare import records, collect_sorted_tuples
from tests.support.games import (
    DEFAULT_START_TIME,
    frame,
    make_pgn,
    raw_game,
    make_player_side,
)

CUTOFF = datetime.date(2024, 7, 1)
AFTER_CUTOFF = datetime.datetime(2024, 8, 1)
INVALID_GAME_OVERRIDES = [
    {"pgn": None},
    {"pgn": "", "white": None, "black": None},
    {"pgn": " ", "uuid": None},
]


def make_raw_games_df(spark, games: list[dict]):
    rows = [
        raw_game(i, **overrides)
        for i, overrides in enumerate([*games, *INVALID_GAME_OVERRIDES])
    ]
    return frame(spark, "raw_games", rows)


def test_higher_rated_side_is_predicted_to_win(spark):
    def make_game(
        white_rating: int, black_rating: int, start=DEFAULT_START_TIME, **overrides
    ) -> dict:
        results = (
            ("win", "resigned") if white_rating > black_rating else ("resigned", "win")
        )
        sides = {
            "white": make_player_side("ann", white_rating, results[0]),
            "black": make_player_side("bob", black_rating, results[1]),
        }
        return sides | {"pgn": make_pgn(start=start)} | overrides

    train_games = [make_game(1500 + gap, 1500) for gap in range(-400, 401, 32)]
    test_games = [
        make_game(1800, 1500, AFTER_CUTOFF, uuid="no class", time_class=None),
        make_game(1200, 1500, AFTER_CUTOFF, uuid="new class", time_class="hyper"),
        make_game(2**31 - 1, 1, AFTER_CUTOFF, uuid="absurd gap"),
        make_game(0, 1500, AFTER_CUTOFF, uuid="unrated"),
    ]
    games_df = silver.distinct_games(make_raw_games_df(spark, train_games + test_games))
    rows = records(predictions.predict_outcomes(games_df, CUTOFF))

    assert {row["game_id"] for row in rows} == {"no class", "new class", "absurd gap"}
    for row in rows:
        loser = {"white": "black", "black": "white"}[row["outcome"]]
        assert row[f"p_{row['outcome']}"] > 10 * row[f"p_{loser}"] > 0
        assert row["p_white"] + row["p_draw"] + row["p_black"] == pytest.approx(1)


def test_move_prediction_uses_longest_known_context(either_spark):
    train_games = [
        {"pgn": make_pgn(moves)}
        for moves in ["e4 e6 d4 d5"] * 3 + ["c4 e6 d4 Nf6 d4"] * 2
    ]
    test_games = [
        {"uuid": moves, "pgn": make_pgn(moves, AFTER_CUTOFF)}
        for moves in ("c4 e6 d4 Nf6", "h4 e6 g3", "")
    ]
    predictions_df = predictions.predict_moves(
        make_raw_games_df(either_spark, train_games + test_games), 5, CUTOFF
    )
    assert [
        move
        for *_, move in collect_sorted_tuples(
            predictions_df, "game_id", "ply", "predicted_move"
        )
    ] == [
        *["e4", "e6", "d4", "Nf6"],
        *["e4", "d4", "d4"],
    ]


def test_one_time_players_have_higher_churn_risk_than_regular_players(spark):
    def make_game(username: str, month: int, day: int = 1) -> dict:
        return {
            "username": username,
            "pgn": make_pgn(start=datetime.datetime(2024, month, day)),
        }

    months = range(1, 13)
    regular_games = [
        make_game(name, month, day)
        for name in "ab"
        for month in months
        for day in (1, 28)
    ]
    one_time_games = [
        make_game(f"{name}{month}", month) for name in "xy" for month in months
    ]
    training_dates = datetime.date(2024, 1, 1), datetime.date(2024, 4, 1)
    churn_df = predictions.predict_churn(
        silver.player_games(make_raw_games_df(spark, regular_games + one_time_games)),
        training_dates,
        (AFTER_CUTOFF.date(),) * 2,
    )
    actual = collect_sorted_tuples(churn_df, "username", "lapsed", "risk")
    assert [(name, churned, risk > 0.5) for name, churned, risk in actual] == [
        ("a", False, False),
        ("b", False, False),
        ("x8", True, True),
        ("y8", True, True),
    ]


@pytest.fixture(scope="module")
def two_schools(spark, book):
    """Return games for two Sicilian and two Open Game players; one per pair plays a second line."""
    pgns_by_player = {
        "sam": ["e4 c5"] * 12,
        "sue": ["e4 c5", "e4 c5 f4 d5"] * 6,
        "oli": ["e4 e5"] * 10 + ["h4"] * 30,
        "007": ["e4 e5", "e4 e5 Nf3"] * 6,
        "novice": ["d4 d5"] * 9,
    }
    games = [
        {"username": name, "pgn": moves}
        for name, pgns in pgns_by_player.items()
        for moves in pgns
    ]
    return silver.player_games(make_raw_games_df(spark, games), book)


def test_small_input_returns_all_neighbours_with_same_opening_ranked_first(two_schools):
    neighbours_df = repertoires.find_similar_repertoires(two_schools)
    actual = collect_sorted_tuples(
        neighbours_df, "neighbour_rank", "username", "neighbour", "similarity"
    )
    assert len(actual) == 4 * 3
    assert [row[1:] for row in actual[:4]] == [
        ("007", "oli", 1.0),
        ("oli", "007", 1.0),
        ("sam", "sue", 1.0),
        ("sue", "sam", 1.0),
    ]


def test_identical_profiles_share_cluster_with_more_clusters_than_profiles(two_schools):
    rows = records(repertoires.cluster_styles(two_schools))
    clusters = {row["username"]: row["cluster"] for row in rows}
    assert clusters["sam"] == clusters["sue"] != clusters["oli"] == clusters["007"]
    assert [row["distance"] for row in rows] == [0] * 4


def test_top_recommendation_is_opening_played_by_similar_player(two_schools):
    top_openings = dict(
        collect_sorted_tuples(
            repertoires.recommend_openings(two_schools, 1), "username", "opening"
        )
    )
    assert (top_openings["sam"], top_openings["oli"]) == (
        "Sicilian: Counter",
        "Open Game: Knight",
    )


def test_two_clubs_linked_by_one_game_form_separate_communities(spark):
    pairs = [pair for club in ("abcd", "wxyz") for pair in combinations(club, 2)] * 2
    pairs += [("D", "w"), ("a", "A"), ("a", None), ("loner", "Loner")]
    games = [
        {"white": make_player_side(white), "black": make_player_side(black)}
        for white, black in pairs
    ]
    communities_df = network.playing_circles(
        silver.distinct_games(make_raw_games_df(spark, games))
    )
    assert collect_sorted_tuples(
        communities_df.filter("player in ('a', 'd', 'z', 'loner')")
    ) == [
        ("a", "a", 4, 6, 6),
        ("d", "a", 4, 6, 7),
        ("z", "w", 4, 6, 6),
    ]
