"""Evaluate each trained model against a simple baseline on held-out games."""

import datetime
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from gamelake.plans import predictions, silver
from gamelake.queries import inputs, models, network
from tests.support.compare import assert_same_rows, records, stated

CUTOFF = datetime.datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def player_games(large_sample_dir):
    return pd.DataFrame(stated(large_sample_dir, "player_games"))


@pytest.fixture(scope="module")
def distinct_games(large_sample_dir):
    return pd.DataFrame(stated(large_sample_dir, "distinct_games"))


@pytest.fixture(scope="module")
def profiles(player_games):
    counts = pd.crosstab(player_games["username"], player_games["family"])
    counts = counts[counts.sum(axis=1) >= 10]
    return counts.div(counts.sum(axis=1), axis=0)


def test_outcome_model_beats_class_prior_baseline(
    spark, large_sample_dir, distinct_games
):
    eligible_games = distinct_games.query(
        "outcome != 'other' and white_rating >= 1 and black_rating >= 1"
    )
    class_priors = eligible_games[eligible_games["date"] < CUTOFF][
        "outcome"
    ].value_counts(normalize=True)

    rows = records(models.outcome_model(spark, large_sample_dir))
    holdout_ids = eligible_games[eligible_games["date"] >= CUTOFF]["game_id"]
    assert sorted(row["game_id"] for row in rows) == sorted(holdout_ids)
    assert all(
        row["p_white"] + row["p_draw"] + row["p_black"] == pytest.approx(1)
        for row in rows
    )
    log_loss = -sum(math.log(row[f"p_{row['outcome']}"]) for row in rows)
    assert log_loss <= 0.97 * -sum(
        math.log(class_priors[row["outcome"]]) for row in rows
    )


def test_holdout_labels_do_not_leak_into_outcome_model(spark, sample_dir):
    games_df = silver.distinct_games(inputs.raw_games(spark, sample_dir)).where(
        "outcome != 'other'"
    )
    is_holdout = col("date").cast("date") >= CUTOFF.date()
    relabeled_df = games_df.withColumn(
        "outcome", when(is_holdout, "draw").otherwise(col("outcome"))
    )
    original_preds_df, relabeled_preds_df = (
        predictions.predict_outcomes(df, CUTOFF.date())
        for df in (games_df, relabeled_df)
    )
    assert_same_rows(
        original_preds_df.drop("outcome"), relabeled_preds_df.drop("outcome")
    )


def test_next_move_model_beats_most_frequent_move_per_ply(
    spark, large_sample_dir, distinct_games
):
    parsed_rows = stated(large_sample_dir, "pgn_moves")
    moves_by_row_id = {row["row_id"]: row["book_moves"] or [] for row in parsed_rows}
    train_counts = defaultdict(Counter)
    holdout_moves = []
    for game in (
        distinct_games.dropna(subset="date").query("rules == 'chess'").itertuples()
    ):
        for ply, move in enumerate(moves_by_row_id[game.row_id], start=1):
            if game.date < CUTOFF:
                train_counts[ply][move] += 1
            else:
                holdout_moves.append((game.game_id, ply, move))
    baseline_moves = {
        ply: counts.most_common(1)[0][0] for ply, counts in train_counts.items()
    }

    rows = records(models.next_move_model(spark, large_sample_dir))
    assert sorted(
        (row["game_id"], row["ply"], row["actual_move"]) for row in rows
    ) == sorted(holdout_moves)
    assert {row["predicted_move"] for row in rows} <= set().union(
        *train_counts.values()
    )
    num_correct = sum(row["predicted_move"] == row["actual_move"] for row in rows)
    assert num_correct >= 1.5 * sum(
        baseline_moves[ply] == move for _, ply, move in holdout_moves
    )


def test_playing_circles_modularity_beats_top_opponent_baseline(spark, sample_dir):
    adjacency = defaultdict(Counter)
    for game in stated(sample_dir, "distinct_games"):
        white = game["white_name"]
        black = game["black_name"]
        if None not in (white, black) and white != black:
            adjacency[white][black] += 1
            adjacency[black][white] += 1
    total_degree = sum(weights.total() for weights in adjacency.values())

    def count_internal_games(circles: dict, player: str) -> int:
        return sum(
            n
            for opponent, n in adjacency[player].items()
            if circles[opponent] == circles[player]
        )

    def compute_modularity(circles: dict) -> float:
        degree_shares = Counter()
        for player, circle in circles.items():
            degree_shares[circle] += adjacency[player].total() / total_degree
        internal_share = (
            sum(count_internal_games(circles, player) for player in circles)
            / total_degree
        )
        return internal_share - sum(share**2 for share in degree_shares.values())

    baseline = {player: player for player in adjacency}
    for player, weights in adjacency.items():
        source, target = (
            baseline[player],
            baseline[min(weights, key=lambda opponent: (-weights[opponent], opponent))],
        )
        baseline = {
            member: target if circle == source else circle
            for member, circle in baseline.items()
        }

    rows = records(network.playing_circles(spark, sample_dir))
    circles = {row["player"]: row["circle"] for row in rows}
    assert circles.keys() == adjacency.keys()
    for row in rows:
        members = [
            player for player, circle in circles.items() if circle == row["circle"]
        ]
        assert (row["circle"], row["circle_size"]) == (min(members), len(members))
        assert row["inside_games"] == count_internal_games(circles, row["player"])
        assert row["game_count"] == adjacency[row["player"]].total()
    assert compute_modularity(circles) > compute_modularity(baseline)
