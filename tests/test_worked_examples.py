"""Test jobs on small inputs with hand-computed expected results. All rows are synthetic."""

from datetime import date, datetime

import pytest

from gamelake.queries.catalogue import discover_jobs
from tests.support.compare import collect_sorted_tuples
from tests.support.games import (
    BOOK,
    make_archive_file,
    make_pgn,
    raw_game,
    make_response,
    make_player_side,
    write_inputs,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, *args, **tables: list[dict]):
        data_dir = write_inputs(tmp_path / name, **{"opening_lines": BOOK} | tables)
        return discover_jobs()[name](spark, data_dir, *args)

    return run_job


def make_book_entries(*entries: tuple[str, str]) -> list[dict]:
    return [
        {"ord": n, "eco": eco, "name": f"line {n}", "pgn": pgn}
        for n, (eco, pgn) in enumerate(entries)
    ]


def make_played_game(
    row_id: int, month: int, username="ann", moves="1. e4 e5", seconds=60, **changes
) -> dict:
    start = datetime(2024, month, 1, 0, row_id)
    return raw_game(row_id, username, pgn=make_pgn(moves, start, seconds), **changes)


def test_rank_windows_sorts_null_dates_first_and_flags_last_twenty_games(run):
    games = [
        *map(raw_game, range(1, 22)),
        raw_game(22, pgn=None),
        raw_game(23, time_class=None),
    ]
    ranks_df = run("rank_windows", raw_games=games).filter(
        "row_id IN (1, 2, 21, 22, 23)"
    )
    assert collect_sorted_tuples(ranks_df.drop("username", "time_class")) == [
        (1, 2, 21, 22, 3, False),
        (2, 3, 20, 22, 3, True),
        (21, 22, 1, 22, 3, True),
        (22, 1, 22, 22, 3, False),
        (23, 1, 1, 1, 1, True),
    ]


def test_opening_tree_internal_nodes_do_not_inherit_names(run):
    book = make_book_entries(
        ("A", "1. e4"), ("B", "1. e4 c6 2. d4"), ("C", "1. e4 e5"), ("D", "1.e4 e5")
    )
    assert collect_sorted_tuples(run("opening_tree_nodes", opening_lines=book)) == [
        ("e4", None, 1, "e4", True, "A", "line 0", 2),
        ("e4 c6", "e4", 2, "c6", False, None, None, 1),
        ("e4 c6 d4", "e4 c6", 3, "d4", True, "B", "line 1", 0),
        ("e4 e5", "e4", 2, "e5", True, "D", "line 3", 0),
    ]


def test_eco_view_excludes_matching_lines_under_pruned_nodes(run):
    matching_lines = [
        ("B10", moves) for moves in ("1. e4 c6", "1. e4 c6 2. d4 d5", "1. c4 c6 2. e4")
    ]
    book = make_book_entries(*matching_lines, ("B00", "1. e4"), ("C20", "1. e4 e5"))
    assert collect_sorted_tuples(
        run("opening_tree_eco_view", opening_lines=book), "path", "eco"
    ) == [
        ("e4", None),
        ("e4 c6", "B10"),
        ("e4 c6 d4", None),
        ("e4 c6 d4 d5", "B10"),
    ]


def test_opening_by_position_ignores_annotations_and_variations(run):
    pgns = [
        "1. e4 e5 2. Nf3 Nc6 3. Bb5",
        "1. e4 $1 e5 !? 2. Nf3 Nc6 +- 3. Bb5$14",
        "1. e4 e5 (1... c5 2. Nf3 (2. c3 d5) d6)2. Nf3 {a comment :)} Nc6 3. Bb5 (3. Bc4",
        "1. Nf3 Nc6 2. e4 e5 3. Bb5 a6",
        "1. e4 garbled 2. Nf3",
        None,
    ]
    openings_df = run(
        "opening_by_position",
        raw_games=[raw_game(row_id, pgn=pgn) for row_id, pgn in enumerate(pgns)],
        opening_lines=make_book_entries(
            ("B00", "1. e4"), ("C60", "1. e4 1... e5 2. Nf3 2...Nc6 3. Bb5")
        ),
    )
    assert collect_sorted_tuples(openings_df.drop("family", "opening")) == [
        *((row_id, "C60", 5, False, 0) for row_id in range(3)),
        (3, "C60", 5, True, 0),
        (4, "B00", 1, False, 2),
        (5, None, 0, None, 0),
    ]


def test_daily_event_sequence_is_labeled_by_longest_prefix_match(run):
    daily_sequences = [
        ["signup", "view", "click", "error"],
        ["view", None, "click", "purchase"],
        ["viewer"],
    ]
    events = [
        {
            "event_id": 9 - hour,
            "ts": datetime(2024, 1, day, hour),
            "user_id": 1,
            "event_type": event_type,
        }
        for day, event_types in enumerate(daily_sequences, start=1)
        for hour, event_type in enumerate(event_types)
    ]
    assert collect_sorted_tuples(run("event_sequence_prefix_match", events=events)) == [
        (1, date(2024, 1, 1), 4, "onboard", 2),
        (1, date(2024, 1, 2), 3, "convert", 3),
        (1, date(2024, 1, 3), 1, None, 0),
    ]


def test_kpis_are_forward_filled_for_inactive_months(run):
    games = [
        make_played_game(0, 10),
        make_played_game(1, 12, white=make_player_side("ann", 1480, "timeout")),
        raw_game(2, pgn=""),
    ]
    columns = ["month_start", "current_rating", "rating_change_last_n", "win_pct"]
    assert collect_sorted_tuples(run("kpis_month_end", raw_games=games), *columns) == [
        (date(2024, 10, 1), 1500, 0, 100.0),
        (date(2024, 11, 1), 1500, 0, 100.0),
        (date(2024, 12, 1), 1480, -20, 50.0),
    ]


def test_rating_replay_uses_start_of_month_ratings(run):
    games = [
        make_played_game(1, 1),
        make_played_game(2, 1),
        make_played_game(3, 3),
        make_played_game(4, 4, rated=False),
    ]
    rating_gain = 2 * 20 * 0.5 + 20 * (1 - 1 / (1 + 10 ** (-40 / 400)))
    assert collect_sorted_tuples(run("rating_replay", raw_games=games)) == [
        ("ann", "blitz", pytest.approx(1500 + rating_gain), 3, 2),
        ("visitor", "blitz", pytest.approx(1500 - rating_gain), 3, 2),
    ]


def test_single_win_gives_finite_strengths_after_twenty_iterations(run):
    winner = loser = 1.0
    for _ in range(20):
        game_term = 1 / (winner + loser)
        winner = 2 / (2 / (winner + 1) + game_term)
        loser = 1 / (2 / (loser + 1) + game_term)
    duplicate_games = [raw_game(1), raw_game(2, uuid="game-1")]
    assert collect_sorted_tuples(
        run("pairwise_strength", raw_games=duplicate_games)
    ) == [
        ("ann", 1, 1.0, pytest.approx(winner)),
        ("visitor", 1, 0.0, pytest.approx(loser)),
    ]


def test_fetch_health_counts_requests_by_outcome(run):
    response_specs = [
        ([{}, {}], 200),
        ("{}", 200),
        ('{"games', 200),
        ("", 429),
        ("", None),
    ]
    responses = [
        make_response(n, "ann", "2024/03", *spec)
        for n, spec in enumerate(response_specs)
    ]
    health_df = run("fetch_health", archive_responses=responses)
    assert collect_sorted_tuples(
        health_df, "outcome", "request_count", "game_count", "share_of_day"
    ) == [
        ("broken_body", 1, 0, 0.2),
        ("throttled", 1, 0, 0.2),
        ("timed_out", 1, 0, 0.2),
        ("usable", 2, 2, 0.4),
    ]


def test_year_file_flags_overlap_only_for_staged_months(run):
    last_of_february = 1_709_251_199
    first_of_march = 1_709_251_200
    games = [
        {"end_time": end}
        for end in (last_of_february, first_of_march, first_of_march, None)
    ]
    files = [
        make_archive_file("ann/2024/games.json", games),
        make_archive_file("ann/2024/03/games.json", []),
    ]
    assert collect_sorted_tuples(
        run("year_file_months", archive_files=files).drop("path", "username")
    ) == [
        (None, None, 1, False),
        (2024, 2, 1, False),
        (2024, 3, 2, True),
    ]


def test_incomplete_archives_reports_games_found_only_in_opponent_archive(run):
    games_against_bob = [
        raw_game(row_id, black=make_player_side("BOB")) for row_id in (1, 2, 3)
    ]
    games = [*games_against_bob, raw_game(4, "bob", uuid="game-1")]
    assert collect_sorted_tuples(run("incomplete_archives", raw_games=games)) == [
        ("bob", 2024, 3, 1, 2, "game-2")
    ]


def test_refetch_plan_includes_suspect_archives_until_fetched_after_month_end(run):
    before_month_end = datetime(2024, 3, 31, 23, 59)
    plan_df = run(
        "refetch_plan",
        tracked_players=[{"username": "ann"}, {"username": "bob"}],
        archive_files=[make_archive_file("ann/2024/01/games.json", "")],
        raw_games=[
            raw_game(
                row_id,
                username,
                fetched_at=before_month_end,
                black=make_player_side("bob"),
            )
            for row_id, username in enumerate(["ann", "bob", "untracked"])
        ],
        refetched_games=[raw_game(9, fetched_at=datetime(2024, 4, 1))],
    )
    assert collect_sorted_tuples(plan_df) == [
        ("ann", 2024, 1, "unreadable"),
        ("bob", 2024, 3, "fetched_early,lacks_games"),
    ]


def test_book_exit_is_attributed_to_side_with_first_non_book_move(run):
    games = [
        make_played_game(1, 3, moves="1. e4 e5 2. Qh5"),
        make_played_game(
            2,
            3,
            moves="1. h4",
            white=make_player_side("ann", result="resigned"),
            black=make_player_side("eve"),
        ),
        make_played_game(3, 3, moves="1. e4 c5 2. f4 a6"),
        make_played_game(4, 3, moves="1. d4"),
    ]
    assert collect_sorted_tuples(
        run("book_exit_results", raw_games=games).drop("username", "color_played")
    ) == [
        ("nobody", 1, 1.0, 1.0),
        ("opponent", 1, 3.0, 1.0),
        ("player", 2, 1.0, 0.5),
    ]


def test_year_review_ignores_zero_ratings_and_negative_durations(run):
    games = [
        make_played_game(
            1,
            1,
            moves="1. e4 c5",
            seconds=1800,
            white=make_player_side("ann", 1400, "agreed"),
        ),
        make_played_game(
            2, 2, moves="1. e4 c5", seconds=3600, white=make_player_side("ann", 1700)
        ),
        make_played_game(3, 3, seconds=-60),
        make_played_game(
            4, 4, moves="1. a3", seconds=0, white=make_player_side("ann", 0, "timeout")
        ),
    ]
    assert collect_sorted_tuples(run("player_year_review", raw_games=games)) == [
        ("ann", "blitz", 2024, 4, 2, 1, 1, 1400, 1500, 1700, 1.5, "Sicilian")
    ]


def test_player_cohort_is_month_of_first_game(run):
    games = [
        make_played_game(1, 1),
        make_played_game(2, 3),
        make_played_game(3, 3),
        make_played_game(4, 1, "bob"),
        make_played_game(5, 3, "eve"),
    ]
    assert collect_sorted_tuples(run("player_cohorts", raw_games=games)) == [
        (date(2024, 1, 1), 0, 2, 2, 1.0),
        (date(2024, 1, 1), 2, 1, 2, 0.5),
        (date(2024, 3, 1), 0, 1, 1, 1.0),
    ]


def test_best_wins_excludes_unrated_games_and_breaks_ties_by_earliest_game(run):
    ratings = [1600, 1900, 1900, 1700, 2500]
    games = [
        raw_game(n, black=make_player_side("eve", r, "timeout"), rated=r < 2500)
        for n, r in enumerate(ratings)
    ]
    wins = collect_sorted_tuples(
        run("best_wins", raw_games=games), "win_rank", "game_id"
    )
    assert wins == [(1, "game-1"), (2, "game-2"), (3, "game-3")]


def test_opening_explorer_counts_games_at_each_depth_of_frequent_line(run):
    moves = [f"m{ply}" for ply in range(14)]
    games = [
        make_played_game(n, 3, moves=" ".join(moves[:plies]))
        for n, plies in enumerate([3, 7, 12, *[14] * 4])
    ]
    explorer_df = run(
        "opening_explorer",
        raw_games=games,
        opening_lines=make_book_entries(("A", " ".join(moves))),
    )
    assert collect_sorted_tuples(explorer_df, "depth", "game_count") == list(
        enumerate([7] * 3 + [6] * 4 + [5] * 5, start=1)
    )
