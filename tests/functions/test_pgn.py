"""PGN parsing tests with hand-computed results. Inputs are synthetic and often deliberately malformed."""

import random
from datetime import datetime

from gamelake.functions import clocks, pgn
from gamelake.queries.parsing import pgn_moves
from gamelake.queries.statements import build_statement
from tests.support.compare import (
    assert_same_rows,
    evaluate_column_function,
    run_duckdb_query,
)
from tests.support.games import BOOK, raw_game, write_inputs


def assert_cases(spark, function, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def test_moves(spark):
    assert_cases(
        spark,
        pgn.moves,
        {
            '[Event "Live"]\n\n1. e4 {[%clk 0:09:59]} 1... e5 {[%clk 0:09:58]} 1-0\n': [
                "e4",
                "e5",
            ],
            "1. e4 e5 2. Nf3 *": ["e4", "e5", "Nf3"],
            "1. d4 (1. e4) d5 $1 1/2-1/2": ["d4", "(", "e4)", "d5", "$1"],
            "1. e4 {two\nlines} e5": ["e4", "{two", "lines}", "e5"],
            "1. e4 {a [b\n} c] d} e5": ["e4", "e5"],
            "1. e4 [unclosed e5": ["e4", "[unclosed", "e5"],
            "1. e[x]4 1.. e5 2 Nf3!?": ["e4", ".", "e5", "2", "Nf3!?"],
            "1. e4\te5\r\n٢. Nf3 0-1 1-0 ": ["e4", "e5", "Nf3", "0-1"],
            "1. e4 1-0 2.": ["e4", "1-0"],
            " \n": [],
            "": None,
            None: None,
        },
    )


def test_fuzzed_pgn_moves_match_duckdb_reference(spark, tmp_path):
    valid_pgns = [
        '[A "x"]\n\n1. e4 {[%clk 0:09:59]} 1... O-O+ {[%clk 0:09:58.1]} 2. a8=Q# 1-0\n',
        "1. e4 e5 12. Nf3 1/2-1/2",
    ]
    mutations = [
        *"[]{}.* \n\r\t\xa01٢a",
        "",
        "..",
        "1-0",
        " 3. ",
        " {[%clk 0:00:01]} ",
        "[x]",
        "{y}",
    ]
    rng = random.Random(7)
    games = []
    for i in range(5000):
        text = rng.choice(valid_pgns)
        for _ in range(rng.randint(0, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(mutations)
                + text[offset + rng.randint(0, 2) :]
            )
        games.append(raw_game(i, pgn=text))

    data_dir = write_inputs(tmp_path, raw_games=games, opening_lines=BOOK)
    assert_same_rows(
        pgn_moves(spark, data_dir),
        run_duckdb_query(data_dir, build_statement("pgn_moves")),
    )


def test_counts_plies_in_move_path(spark):
    assert_cases(spark, pgn.ply_count, {"e4 ♞f6 e5": 3, "e4": 1, "": 0, None: None})


def test_limit_keeps_first_moves(spark):
    cases = {
        " 1. a b 2. c d e": ["a", "b"],
        "a b": ["a", "b"],
        "1. a 1-0": ["a"],
        " ": [],
    }
    assert_cases(spark, lambda text: pgn.moves(text, limit=2), cases)


def test_long_game_is_not_truncated(spark):
    text = (
        "".join(f"{n}. Nf3 {{[%clk 0:01:00]}} {n}... Nf6 " for n in range(1, 20_001))
        + "Kd2 *"
    )
    [moves] = evaluate_column_function(spark, pgn.moves, [text])
    assert (len(moves), moves[-1]) == (40_001, "Kd2")


def test_book_lines_support_only_white_move_numbers(spark):
    cases = {
        "1.e4  c5 ": ["e4", "c5"],
        "1. e4 1... c5": ["e4", "..", "c5"],
        "1.": [],
        None: None,
    }
    assert_cases(spark, pgn.book_line_moves, cases)


def test_started_at_requires_exact_tags_and_valid_timestamp(spark):
    def make_tags(day: str, time: str = "10:00:00") -> str:
        return f'[Date "{day}"]\n[StartTime "{time}"]'

    assert_cases(
        spark,
        pgn.started_at,
        {
            make_tags("2024.01.05"): datetime(2024, 1, 5, 10),
            make_tags("2024.03.10", "02:30:00"): datetime(2024, 3, 10, 2, 30),
            '[Date "????.??.??"]' + make_tags("2024.02.29"): datetime(2024, 2, 29, 10),
            '[Date "2024.02.30"]' + make_tags("2024.02.29"): None,
            make_tags("2024.13.01"): None,
            make_tags("0000.01.01"): None,
            make_tags("2024.01.05", "24:00:00"): None,
            make_tags("2024.01.05", "23:59:60"): None,
            make_tags("2024.01.05").replace("Date", "UTCDate"): None,
            make_tags("2024.01.05").replace("Time ", "Time  "): None,
            None: None,
        },
    )


def test_eco_tag(spark):
    cases = {
        '[ECO "b10"][ECO\n"B11"]': "B11",
        '[ECO "F00"]': None,
        '[ECOUrl "A00"]': None,
        "": None,
    }
    assert_cases(spark, pgn.eco_tag, cases)


def test_tags_must_match_entire_line(spark):
    [tags] = evaluate_column_function(
        spark, pgn.tags, ['[A "x y"]\r\n [B "1"]\n[C "2"] \n[A  ""]\n[D "cut']
    )
    assert tags == [
        {"tag_name": "A", "tag_value": "x y"},
        {"tag_name": "A", "tag_value": ""},
    ]


def test_clock_readings_and_time_controls(spark):
    text = "{[%clk 0:02:58]} {[%clk 0:3:00]} {[%clk\t100:00:00.5]} {[%clk 0:00:01.25]}"
    assert_cases(spark, clocks.readings, {text: ["0:02:58", "100:00:00.5"]})
    assert_cases(
        spark, clocks.reading_tenths, {"0:02:58": 1780, "100:00:00.5": 3_600_005}
    )
    assert_cases(
        spark,
        clocks.base_tenths,
        {"180": 1800, "180+2": 1800, "1/86400": None, "180\n": None},
    )
    assert_cases(spark, clocks.increment_tenths, {"180": 0, "180+2": 20})
