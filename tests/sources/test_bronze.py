"""Bronze layer tests on synthetic games and files. Some files are intentionally malformed."""

from pathlib import Path

import pytest

from gamelake.plans import bronze, refetch
from gamelake.sources.files import FileSystem
from gamelake.sources.landing import LandingZone
from gamelake.sources.raw_folder import read_raw_folder
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
)
from tests.support.games import (
    make_archive_file,
    get_file_mtimes,
    frame,
    to_game_object,
    raw_game,
    write_files,
)

FILES = [
    make_archive_file(
        "007/2024/10/games.json", [to_game_object(raw_game(n)) for n in (1, 1)]
    ),
    make_archive_file("007/2024/games.json", [to_game_object(raw_game(2))]),
    make_archive_file("007/2024/09/games.json", [{"uuid": "first", "unknown": [1]}]),
    make_archive_file(
        "zoë b%20/2024/03/games.json", [to_game_object(raw_game(3, pgn="♞"))]
    ),
    make_archive_file("ann/2024/03/games.json", '[{"uuid": "cut'),
    make_archive_file("ann/2024/04/games.json", "[]"),
    make_archive_file("ann/2024/05/games.json.tmp", [to_game_object(raw_game(4))]),
]


def test_games_are_ranked_by_path_and_position(spark, tmp_path):
    games = bronze.rank_staged_games(
        frame(spark, "archive_files", FILES), str(tmp_path / "bad")
    )
    assert collect_sorted_tuples(games, "username", "game_rank", "uuid") == [
        ("007", 0, "first"),
        ("007", 1, "game-1"),
        ("007", 2, "game-1"),
        ("007", 3, "game-2"),
        ("zoë b%20", 0, "game-3"),
    ]
    quarantined = spark.read.parquet(str(tmp_path / "bad"))
    assert collect_sorted_tuples(quarantined, "path") == [("ann/2024/03/games.json",)]


def test_raw_folder_matches_archive_files_table(spark, tmp_path):
    actual = read_raw_folder(spark, write_files(tmp_path / "raw", FILES))
    assert_same_rows(actual, frame(spark, "archive_files", FILES))


def test_raw_folder_includes_hidden_dirs_and_empty_files(spark, tmp_path):
    hidden = [
        make_archive_file(f"{name}/2024/01/games.json", [{}])
        for name in ("_bob", ".eve")
    ]
    empty = [
        make_archive_file(f"{name}/2024/02/games.json", "")
        for name in ("_bob", "zoë +b%20")
    ]
    root = write_files(tmp_path / "raw", [*FILES, *hidden, *empty])
    table = frame(spark, "archive_files", [*FILES, *hidden, *empty])
    assert_same_rows(
        bronze.audit_files(read_raw_folder(spark, root)), bronze.audit_files(table)
    )
    assert read_raw_folder(spark, root, "_bob").count() == 2


def test_empty_raw_folder_returns_no_rows(spark, tmp_path):
    assert read_raw_folder(spark, str(tmp_path)).isEmpty()


def test_username_filter_lists_only_matching_files(spark, tmp_path):
    player_file = make_archive_file("a*[n]/2024/03/games.json", "[]")
    root = write_files(tmp_path / "raw", [*FILES, player_file])
    assert collect_sorted_tuples(read_raw_folder(spark, root, "a*[n]"), "path") == [
        (player_file["path"],)
    ]
    assert len(read_raw_folder(spark, root, "007").inputFiles()) == 3
    assert read_raw_folder(spark, root, "nobody").isEmpty()


def test_refetch_replaces_only_matching_archive(spark, layout):
    zone = LandingZone(spark, layout.landing, buckets=1)
    initial_games = [
        raw_game(1),
        raw_game(2),
        raw_game(3, "bob", pgn="♞"),
        raw_game(4, archive_month=4),
    ]
    refetch.land_games(frame(spark, "raw_games", initial_games), zone)
    initial_mtimes = get_file_mtimes(layout.landing)

    for _ in range(2):
        refetch.land_refetched(
            frame(spark, "raw_games", [raw_game(9, pgn="")] * 2), zone
        )
        columns = ["username", "archive_month", "position", "uuid", "refetched"]
        assert collect_sorted_tuples(zone.games(), *columns) == [
            ("ann", 3, 0, "game-9", True),
            ("ann", 4, 0, "game-4", False),
            ("bob", 3, 0, "game-3", False),
        ]
    assert initial_mtimes.items() <= get_file_mtimes(layout.landing).items()
    assert any(
        "♞" in file.read_text("utf-8")
        for file in Path(layout.landing).rglob("part-*.json")
    )


def test_failure_before_commit_leaves_landed_games_unchanged(
    spark, layout, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("the application is gone")

    zone = LandingZone(spark, layout.landing, buckets=1)
    refetch.land_games(
        frame(spark, "raw_games", [raw_game(1), raw_game(2, "bob")]), zone
    )
    refetched = frame(spark, "raw_games", [raw_game(9)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(FileSystem, "move", raise_os_error)
        refetch.land_refetched(refetched, zone)
    assert collect_sorted_tuples(zone.games(), "uuid") == [("game-1",), ("game-2",)]
    refetch.land_refetched(refetched, zone)
    assert collect_sorted_tuples(zone.games(), "uuid") == [("game-2",), ("game-9",)]
    before = zone.games()
    assert len(zone.compact()) == 3
    assert sorted(zone.games().collect()) == sorted(before.collect())


def test_refetch_replaces_archives_with_json_like_usernames(either_spark, layout):
    zone = LandingZone(either_spark, layout.landing, buckets=1)
    usernames = ['a,"position":1}\\', "a,", "007", "null", ""]
    for start_id in (0, 10):
        games = [
            raw_game(start_id + offset, name) for offset, name in enumerate(usernames)
        ]
        refetch.land_refetched(frame(either_spark, "raw_games", games), zone)
    assert collect_sorted_tuples(zone.games(), "uuid", "username") == [
        (g["uuid"], g["username"]) for g in games
    ]


def test_single_archive_read_uses_partition_pruning(spark, layout):
    zone = LandingZone(spark, layout.landing, layout.buckets)
    refetch.land_games(
        frame(spark, "raw_games", [raw_game(n, f"p{n}") for n in range(9)]), zone
    )
    archive = LandingZone(spark, layout.landing).archive("p5", 2024, 3)
    assert collect_sorted_tuples(archive, "uuid") == [("game-5",)]
    assert "PartitionFilters: [isnotnull(archive_year" in get_physical_plan(archive)
