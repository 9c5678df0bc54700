"""Silver and gold layer tests with hand-computed results. All players and games are synthetic."""

from pathlib import Path

import pytest

from gamelake.plans import gold, kpis, positions, silver
from gamelake.plans.book import fuzzy_match_openings, with_opening
from tests.support.compare import get_physical_plan, records, collect_sorted_tuples
from tests.support.games import (
    BOOK,
    DEFAULT_START_TIME,
    frame,
    make_pgn,
    raw_game,
    make_player_side,
)


def make_games_with_moves(spark, *moves: str | None):
    rows = [raw_game(n, pgn=text and make_pgn(text)) for n, text in enumerate(moves)]
    return frame(spark, "raw_games", rows)


def test_opening_match_uses_longest_complete_line(spark, book):
    games = make_games_with_moves(
        spark,
        "1. e4 c5 2. f4 Nc6",
        "1. e4 e5 2. d4",
        "1. e4 e5 2. Nf3+",
        "1. d4",
        "1. h4",
        "",
        None,
    )
    matches = collect_sorted_tuples(
        with_opening(games, book), "row_id", "opening", "node_depth"
    )
    assert [row[1:] for row in matches] == [
        ("Sicilian", 3),
        ("Open Game: Renamed", 2),
        ("Open Game: Renamed", 2),
        (None, 1),
        *[(None, 0)] * 3,
    ]


def test_fuzzy_match_allows_one_differing_ply_in_long_lines(spark):
    long_line = {
        "ord": 9,
        "name": "Long",
        "pgn": "1. e4 c5 2. Nf3 d6 3. d4 cxd4 4. Nxd4",
    }
    games = make_games_with_moves(
        spark,
        "1. e4 c5 2. Nf3 d6 3. d4 cxd4 4. Nxd4 Nf6",
        "1. e3 c5 2. Nf3 d6 3. d4 cxd4 4. Nxd4",
        "1. e4 c5 2. Nf3 d6 3. d4 cxd4 4. Qxd4",
        "1. e4 c5 2. Nf3 d6 3. d4 cxd4",
        "1. e4 c5 2. Nf3! e6 3. d4 cxd4 4. Nxd4",
    )
    matches = fuzzy_match_openings(
        games, frame(spark, "opening_lines", [*BOOK, long_line])
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(matches, "row_id", "opening", "differing_ply")
    ] == [
        ("Long", None),
        ("Long", 1),
        ("Long", 7),
        ("Sicilian", None),
        ("Sicilian", None),
    ]


def test_transposed_game_matches_opening_by_position(either_spark):
    games = make_games_with_moves(
        either_spark,
        "1. e4 e5 2. Nf3 a6",
        "1. Nf3 e5 2. e4 a6",
        "1. f4 d5 2. e4 c5",
        "1. h4",
        None,
    )
    matches = positions.match_openings_by_position(
        games, frame(either_spark, "opening_lines", BOOK)
    )
    assert collect_sorted_tuples(
        matches, "row_id", "eco", "matched_plies", "transposed"
    ) == [
        (0, "C40", 3, False),
        (1, "C40", 3, True),
        (2, "B21", 4, True),
        (3, None, 0, None),
        (4, None, 0, None),
    ]


@pytest.mark.parametrize(("ignore_case", "colour"), [(False, "black"), (True, "white")])
def test_color_defaults_to_black_unless_username_matches_white(
    spark, ignore_case, colour
):
    raw = frame(
        spark,
        "raw_games",
        [raw_game(1, white=make_player_side("Ann")), raw_game(2, white=None)],
    )
    actual = collect_sorted_tuples(
        silver.clean_games(raw, ignore_case), "row_id", "color_played"
    )
    assert actual == [(1, colour), (2, "black")]


def test_silver_plan_has_no_python_udfs_or_shuffles(spark, book):
    plan = get_physical_plan(
        silver.build_silver_games(make_games_with_moves(spark, "1. e4"), book)
    )
    assert not any(
        keyword in plan
        for keyword in ("Python", "hashpartitioning", "rangepartitioning")
    )


def test_rebuild_removes_stale_time_class_partitions(spark, book, layout):
    for time_classes in (["blitz", "daily"], ["10", "", None]):
        rows = [
            raw_game(n, "007", time_class=name) for n, name in enumerate(time_classes)
        ]
        games = silver.build_silver_games(frame(spark, "raw_games", rows), book)
        silver.write_silver(games, layout.silver)
    silver_df = silver.read_silver(spark, layout.silver)
    assert collect_sorted_tuples(silver_df, "username", "time_class") == [
        ("007", None),
        ("007", None),
        ("007", "10"),
    ]
    assert len(list(Path(layout.silver).glob("time_class=*"))) == 2


def test_time_class_filter_applies_to_all_gold_tables(spark, book, layout):
    time_classes = ["blitz", "Blitz", "daily", None]
    rows = [raw_game(n, time_class=name) for n, name in enumerate(time_classes)]
    silver.write_silver(
        silver.build_silver_games(frame(spark, "raw_games", rows), book), layout.silver
    )
    assert "PartitionFilters: [isnotnull(time_class" in get_physical_plan(
        silver.read_silver(spark, layout.silver, ["blitz"])
    )
    for selected_classes, expected_count in [(["blitz"], 1), ([], 4)]:
        gold.build_gold(spark, layout, time_classes=selected_classes)
        tables = (
            gold.read_gold(spark, layout, name)
            for name in ("summary", "kpis", "top_openings")
        )
        assert [table.count() for table in tables] == [expected_count] * 3


@pytest.mark.parametrize(
    ("last_n", "change", "pct"), [(20, None, 50.0), (3, 15, 33.33), (1, 0, 0.0)]
)
def test_recent_kpis_use_last_n_games(spark, last_n, change, pct):
    ratings_and_results = [(10, "win"), (30, "abandoned"), (25, "agreed")]
    rows = [
        raw_game(n, white=make_player_side("ann", *game))
        for n, game in enumerate(ratings_and_results)
    ]
    undated = raw_game(9, white=make_player_side("ann", None), pgn=None)
    games = silver.clean_games(frame(spark, "raw_games", [*rows, undated]))
    [row] = records(kpis.kpis(games, last_n))
    assert (row["current_rating"], row["win_count"], row["win_pct"]) == (25, 2, 50.0)
    assert (row["rating_change_last_n"], row["win_pct_last_n"]) == (change, pct)


def test_top_openings_put_null_first_on_ties_and_skip_draws(spark):
    opening_results = [(name, "win") for name in ["e", "d", "c", "b", "a", None]]
    opening_results += [("e", "loss"), *[("drawn", "draw")] * 3]
    games = spark.createDataFrame(
        [("ann", "blitz", "white", *game) for game in opening_results],
        "username string, time_class string, color_played string, opening string, win_loss string",
    )
    assert collect_sorted_tuples(
        gold.top_openings(games), "opening", "win_count", "loss_count"
    ) == [
        *[(name, 1, 0) for name in (None, "a", "b", "c")],
        ("e", 1, 1),
    ]


def test_deduplication_keeps_entire_latest_record(spark):
    duplicates = [
        raw_game(1, uuid="x"),
        raw_game(2, "bob", uuid="x", black=None),
        raw_game(3, uuid="x"),
    ]
    duplicates[2]["fetched_at"] = DEFAULT_START_TIME
    raw = frame(
        spark,
        "raw_games",
        [*duplicates, raw_game(4, uuid=None), raw_game(5, uuid=None)],
    )
    assert collect_sorted_tuples(
        silver.distinct_games(raw), "row_id", "black_name"
    ) == [(2, None)]
    assert collect_sorted_tuples(silver.player_games(raw), "row_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
