"""Compare sketch-based estimates with exact values computed in SQL from the same tables."""

from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from gamelake.queries import estimates
from tests.support.compare import records, stated


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_active_player_estimates_are_within_tolerance(spark, data_dir):
    players_by_month = defaultdict(set)
    for game in stated(data_dir, "distinct_games"):
        for player in (
            {game["white_name"], game["black_name"]} - {None} if game["date"] else ()
        ):
            players_by_month[12 * game["date"].year + game["date"].month].add(player)

    rows = records(estimates.approx_active_players(spark, data_dir))
    assert len(rows) == len(players_by_month)
    for row in rows:
        end = 12 * row["month_start"].year + row["month_start"].month
        for window, start in [("monthly", end), ("trailing", end - 2), ("total", 0)]:
            active_players = set().union(
                *(
                    players_by_month[month]
                    for month in players_by_month
                    if start <= month <= end
                )
            )
            assert row[f"{window}_players"] == approx_count(len(active_players))


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_frequent_sequence_estimates_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    moves_by_row_id = {
        row["row_id"]: row["moves"] or [] for row in stated(data_dir, "pgn_moves")
    }
    exact_counts = Counter(
        " ".join(moves_by_row_id[game["row_id"]][start : start + 3])
        for game in stated(data_dir, "distinct_games")
        for start in range(len(moves_by_row_id[game["row_id"]]) - 2)
    )
    total = exact_counts.total()

    rows = records(estimates.approx_frequent_sequences(spark, data_dir))
    estimated_counts = {row["move_sequence"]: row["count_estimate"] for row in rows}
    assert estimated_counts.keys() >= {
        sequence for sequence, count in exact_counts.items() if count >= total / 4000
    }
    for sequence, estimate in estimated_counts.items():
        assert exact_counts[sequence] >= total / 5000
        assert abs(estimate - exact_counts[sequence]) <= total / 20000
