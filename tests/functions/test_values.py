"""Tests for result, timestamp, URL and JSON parsing. Inputs are synthetic and often deliberately malformed."""

from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, struct

from gamelake.functions import addresses, archives, results, times
from tests.support.compare import evaluate_column_function


def test_unknown_result_codes_map_to_other(spark):
    codes = ["win", "timeout", "50move", "abandoned", "WIN", None]
    assert evaluate_column_function(spark, results.win_loss, codes) == [
        "win",
        "loss",
        "draw",
        *["other"] * 3,
    ]


def test_winner_requires_exactly_one_win_code(spark):
    result_pairs = [
        ["win", None],
        ["resigned", "win"],
        ["win", "win"],
        ["agreed", "50move"],
        ["agreed", ""],
    ]
    outcomes = evaluate_column_function(
        spark,
        lambda pair: results.game_outcome(pair[0], pair[1]),
        result_pairs,
        "array<string>",
    )
    assert outcomes == ["white", "black", "other", "draw", "other"]


def test_out_of_range_epoch_seconds_are_null(spark):
    seconds = [
        0,
        -1,
        1_710_036_000,
        times.MAX_EPOCH_SECONDS + 1,
        1_710_036_000_000,
        -(2**63),
        None,
    ]
    assert evaluate_column_function(
        spark, times.from_epoch_seconds, seconds, "long"
    ) == [
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 3, 10, 2),
        *[None] * 4,
    ]


def test_extracts_month_from_url(spark):
    valid = ["https://site.example/a/2024/05", "x/2024/5//", "02024/005"]
    invalid = [
        "x/2024/13",
        "x/2024/05?page=2",
        "x2024/05",
        "0/1",
        "99999999999/1",
        "",
        None,
    ]
    months = evaluate_column_function(spark, addresses.address_month, valid + invalid)
    assert months == [date(2024, 5, 1)] * len(valid) + [None] * len(invalid)


def test_staged_month_requires_zero_padded_month_directory(spark):
    paths = [
        "a/2024/05/games.json",
        "a/2024/games.json",
        "a/2024/5/games.json",
        "a/2024/05/x.json",
    ]
    assert evaluate_column_function(spark, addresses.staged_month, paths) == [
        date(2024, 5, 1),
        None,
        None,
        None,
    ]


def parse_bodies(spark, parse, bodies, transform=array_size):
    df = spark.newSession().createDataFrame(
        list(enumerate(bodies)), "place int, body string"
    )
    return [
        row[1] for row in sorted(df.select("place", transform(parse(df))).collect())
    ]


def typed(games):
    return F.transform(games, lambda game: struct(*archives.extract_game_fields(game)))


def test_file_must_be_single_json_array_of_objects(spark):
    malformed = [
        "",
        "null",
        "{}",
        "[1]",
        "[{}, null]",
        "[{}] x",
        "[{}][]",
        '[{"a": 1',
        "[{'a': 1}]",
    ]
    assert parse_bodies(spark, archives.file_games, malformed) == [None] * len(
        malformed
    )
    assert parse_bodies(spark, archives.file_games, ["[]", " [{}]\n"]) == [0, 1]


def test_rejects_trailing_json_fragments(spark):
    suffixes = [
        ',"x":1',
        ',"x":[]',
        ',"x":null',
        ',"body":null',
        "}}",
        '},"parts":{"body":null',
    ]
    for parse, value in (
        (archives.file_games, "[{}]"),
        (archives.response_games, '{"games":[{}]}'),
    ):
        assert parse_bodies(spark, parse, [value + suffix for suffix in suffixes]) == [
            None
        ] * len(suffixes)


def test_duplicate_json_keys_keep_last_value(spark):
    body = '[{"uuid":"x","uuid":"a"},{"uuid":"b","white":{"rating":1,"rating":2}}]'
    [(first, second)] = parse_bodies(spark, archives.file_games, [body], typed)
    assert (first.uuid, second.white.rating) == ("a", 2)
    assert parse_bodies(
        spark, archives.response_games, [f'{{"games":[],"games":{body}}}']
    ) == [2]


def test_response_without_games_key_parses_as_empty(spark):
    bodies = [
        "{}",
        '{"games": [{}, {}]}',
        '{"games": null}',
        '{"games": 3}',
        "[]",
        '{"games',
        None,
    ]
    assert parse_bodies(spark, archives.response_games, bodies) == [
        0,
        2,
        None,
        None,
        None,
        None,
        None,
    ]


def test_type_mismatch_nulls_only_affected_field(spark):
    body = (
        '[{"uuid": 7, "rules": "\\u00e9",'
        ' "white": {"rating": "high", "result": "win"}, "black": 1}]'
    )
    [[game]] = parse_bodies(spark, archives.file_games, [body], typed)
    assert (game.uuid, game.rules, game.black) == (None, "é", None)
    assert game.white.asDict() == {"username": None, "rating": None, "result": "win"}
