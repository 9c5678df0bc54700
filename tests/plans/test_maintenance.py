"""Restart and idempotency tests for maintained tables. All players and games are synthetic."""

import datetime
from pathlib import Path

from gamelake import cli
from gamelake.plans import quality, refresh, silver, upsert
from gamelake.plans.backfill import Backfill
from gamelake.plans.book import build_opening_book
from gamelake.plans.gold import build_gold, read_gold, summary
from gamelake.plans.warehouse import Warehouse
from gamelake.sources.tables import write_parquet
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
)
from tests.support.games import (
    BOOK,
    get_file_mtimes,
    frame,
    raw_game,
    get_data_files,
    make_player_side,
    write_inputs,
)

REFETCHED_AT = datetime.datetime(2024, 5, 1)
INITIAL_GAMES = [
    raw_game(1),
    raw_game(2, time_class="daily"),
    raw_game(3, "bob"),
    raw_game(4, uuid=None),
]
REFETCHED_GAMES = [
    raw_game(
        1, fetched_at=REFETCHED_AT, white=make_player_side("ann", 1600, "timeout")
    ),
    raw_game(5, fetched_at=REFETCHED_AT),
]


def make_raw_games_df(spark, rows):
    return frame(spark, "raw_games", rows)


def test_restarted_backfill_reprocesses_only_incomplete_months(spark, book, tmp_path):
    games = make_raw_games_df(
        spark, [raw_game(n, archive_month=1 + n // 3) for n in range(9)]
    )
    interrupted_backfill = Backfill(spark, str(tmp_path))
    interrupted_backfill.run(games, book, before=(2024, 2))
    interrupted_backfill.write_months(games.filter("row_id = 3"), book, [(2024, 2)])
    january_dir = tmp_path / "games" / "archive_year=2024" / "archive_month=1"
    january_mtimes = get_file_mtimes(january_dir)

    assert Backfill(spark, str(tmp_path)).run(games, book) == 2
    all_mtimes = get_file_mtimes(tmp_path / "games")
    assert Backfill(spark, str(tmp_path)).run(games, book) == 0

    assert (get_file_mtimes(january_dir), get_file_mtimes(tmp_path / "games")) == (
        january_mtimes,
        all_mtimes,
    )
    assert collect_sorted_tuples(
        interrupted_backfill.progress(), "archive_month", "attempt"
    ) == [(1, 1), (2, 2), (3, 2)]
    expected = silver.build_silver_games(games, book)
    assert_same_rows(interrupted_backfill.games().select(*expected.columns), expected)


def test_upsert_is_idempotent_and_ignores_stale_versions(spark, book, layout):
    upsert.load_games(make_raw_games_df(spark, INITIAL_GAMES), book, layout)
    for rows in (
        REFETCHED_GAMES,
        [*REFETCHED_GAMES, raw_game(6, uuid=None)],
        [raw_game(1)],
    ):
        upsert.upsert_games(make_raw_games_df(spark, rows), book, layout)
    merged = upsert.get_keyed_silver_table(spark, layout).read()
    assert collect_sorted_tuples(merged, "game_id", "user_rating", "action") == [
        ("game-1", 1600, "updated"),
        ("game-2", 1500, "kept"),
        ("game-3", 1500, "kept"),
        ("game-5", 1500, "inserted"),
    ]
    quarantined = [
        collect_sorted_tuples(spark.read.parquet(layout.quarantine(name)), "row_id")
        for name in ("loaded_without_id", "merged_without_id")
    ]
    assert quarantined == [[(4,)], [(6,)]]


def test_upsert_across_all_buckets_writes_only_changed_rows(spark, book, layout):
    players = [f"player{number}" for number in range(20)]
    upsert.load_games(
        make_raw_games_df(spark, [raw_game(n, players[n % 20]) for n in range(400)]),
        book,
        layout,
    )
    table = upsert.get_keyed_silver_table(spark, layout)
    root = layout.maintained(upsert.KEYED_TABLE)
    initial_files = get_data_files(table.read())
    initial_mtimes = get_file_mtimes(root)
    updates = make_raw_games_df(
        spark, [raw_game(n, name, rules="new") for n, name in enumerate(players)]
    )
    upsert.upsert_games(updates, book, layout)

    new_files = get_data_files(table.read()) - initial_files
    assert initial_mtimes.items() <= get_file_mtimes(root).items()
    assert len({Path(path).parent for path in new_files}) == layout.buckets
    assert spark.read.parquet(*new_files).count() == 20
    assert collect_sorted_tuples(table.read().groupBy("rules").count()) == [
        ("chess", 380),
        ("new", 20),
    ]
    matched_df = table.rows_of(updates.selectExpr("username", "uuid AS game_id"))
    assert "Exchange hashpartitioning" not in get_physical_plan(matched_df)


def test_warehouse_surrogate_keys_are_stable_and_reload_writes_nothing(
    either_spark, book, layout
):
    undated = raw_game(8, "zed", pgn=None)
    upsert.load_games(
        make_raw_games_df(either_spark, [*INITIAL_GAMES, undated]), book, layout
    )
    games = upsert.get_keyed_silver_table(either_spark, layout)
    warehouse = Warehouse(either_spark, layout)
    warehouse.load(games.read())
    before = {
        name: set(collect_sorted_tuples(table.read()))
        for name, table in warehouse.dimensions.items()
    }

    updates = [*REFETCHED_GAMES, raw_game(8, "zed"), raw_game(9, "abe", pgn="1. d4 d5")]
    upsert.upsert_games(make_raw_games_df(either_spark, updates), book, layout)
    warehouse.load(games.read())
    after = {
        name: set(collect_sorted_tuples(table.read()))
        for name, table in warehouse.dimensions.items()
    }
    assert all(before[name] <= after[name] for name in after)
    assert after["player"] == {("ann", 1), ("bob", 2), ("zed", 3), ("abe", 4)}
    assert after["day"] == {(None, 1), (datetime.date(2024, 3, 5), 2)}
    shared_columns = [
        name for name in warehouse.games().columns if name in games.read().columns
    ]
    assert_same_rows(
        warehouse.games().select(*shared_columns), games.read().select(*shared_columns)
    )

    mtimes = get_file_mtimes(layout.root)
    warehouse.load(games.read())
    assert get_file_mtimes(layout.root) == mtimes


def test_refresh_removes_games_and_time_classes_missing_from_refetch(
    spark, book, layout
):
    games = refresh.get_maintained_silver_table(spark, layout)
    kpis = refresh.get_maintained_kpi_table(spark, layout)
    initial = make_raw_games_df(spark, INITIAL_GAMES)
    refetched = make_raw_games_df(spark, REFETCHED_GAMES)
    games.overwrite(silver.build_silver_games(initial, book))
    kpis.overwrite(refresh.compute_kpis_from_raw(initial))
    refresh.refresh_silver(games, initial, refetched, book)
    refresh.refresh_kpis(kpis, initial, refetched)

    current = make_raw_games_df(spark, [*REFETCHED_GAMES, INITIAL_GAMES[2]])
    assert_same_rows(games.read(), silver.build_silver_games(current, book))
    assert_same_rows(kpis.read(), refresh.compute_kpis_from_raw(current))


def test_summary_ignores_duplicate_and_stale_fetches(spark, book, layout):
    maintained = refresh.MaintainedSummary(spark, layout)
    maintained.rebuild(make_raw_games_df(spark, INITIAL_GAMES), book)
    for rows in (REFETCHED_GAMES, REFETCHED_GAMES, [raw_game(7)]):
        maintained.apply(make_raw_games_df(spark, rows), book)
    expected = summary(
        silver.build_silver_games(
            make_raw_games_df(spark, [*REFETCHED_GAMES, INITIAL_GAMES[2]]), book
        )
    )
    assert_same_rows(maintained.read(), expected)


def test_reclassify_updates_only_opening_columns(spark, book, layout):
    games = make_raw_games_df(spark, [*INITIAL_GAMES, raw_game(8, pgn="1. d4 d5")])
    table = refresh.get_maintained_silver_table(spark, layout)
    table.overwrite(silver.build_silver_games(games, book))
    new_book = build_opening_book(frame(spark, "opening_lines", BOOK[:5]))
    changed = refresh.reclassify(table, games, new_book)
    assert set(collect_sorted_tuples(changed, "old_opening", "new_opening")) == {
        ("Open Game: Renamed", "Open Game"),
        ("Queen's Pawn", None),
    }
    assert_same_rows(table.read(), silver.build_silver_games(games, new_book))


def test_late_arriving_game_splits_rating_period(spark, layout):
    initial_games = make_raw_games_df(spark, [raw_game(1), raw_game(3)])
    late_games = make_raw_games_df(
        spark, [raw_game(2, white=make_player_side("ann", 9))]
    )
    table = upsert.get_rating_history_table(spark, layout)
    upsert.load_rating_history(table, initial_games)
    assert table.read().count() == 1
    for _ in range(2):
        upsert.merge_rating_history(table, initial_games, late_games)
        periods = collect_sorted_tuples(
            table.read(), "valid_from", "rating", "is_current"
        )
        assert [period[1:] for period in periods] == [
            (1500, False),
            (9, False),
            (1500, True),
        ]


def test_validation_writes_every_row_once_and_unchanged(spark, tmp_path):
    games = make_raw_games_df(
        spark, [*INITIAL_GAMES, raw_game(5, uuid="game-1", time_class="", black=None)]
    )
    validated = quality.validate(games, str(tmp_path / "validated"))
    columns = ["row_id", "time_class", "pgn"]
    assert_same_rows(validated.select(*columns), games.select(*columns))
    assert collect_sorted_tuples(
        validated.filter("verdict = 'quarantined'"), "row_id", "faults"
    ) == [
        (1, ["repeated"]),
        (4, ["no_id"]),
        (5, ["bad_rating", "no_result", "unknown_time_class"]),
    ]
    assert Path(tmp_path, "validated", "verdict=sound").is_dir()


def test_reconciliation_detects_missing_row(spark, book, layout):
    games = make_raw_games_df(spark, INITIAL_GAMES)
    silver.write_silver(silver.build_silver_games(games, book), layout.silver)
    build_gold(spark, layout)
    incomplete_summary = (
        read_gold(spark, layout, "summary").filter("username != 'bob'").checkpoint()
    )
    write_parquet(incomplete_summary, layout.gold("summary"))
    actual = collect_sorted_tuples(
        quality.reconcile_layers(games, layout), "username", "summary_games", "balanced"
    )
    assert actual == [("ann", 3, True), ("bob", 0, False)]


def test_refresh_command_matches_full_rebuild(spark, book, layout, tmp_path):
    for run_index, refetched in enumerate([[], REFETCHED_GAMES]):
        tables = {
            "raw_games": INITIAL_GAMES,
            "refetched_games": refetched,
            "opening_lines": BOOK,
        }
        data_dir = write_inputs(tmp_path / str(run_index), **tables)
        cli.main(["refresh", "--data-dir", data_dir, "--lake-dir", layout.root])
    cli.main(["compact", layout.maintained("games")])
    cli.main(["warehouse", "--lake-dir", layout.root])
    assert Warehouse(spark, layout).games().count() == 4

    current = make_raw_games_df(spark, [INITIAL_GAMES[2], *REFETCHED_GAMES])
    games = silver.build_silver_games(current, book)
    assert_same_rows(refresh.get_maintained_silver_table(spark, layout).read(), games)
    assert_same_rows(refresh.MaintainedSummary(spark, layout).read(), summary(games))
    assert_same_rows(
        refresh.get_maintained_kpi_table(spark, layout).read(),
        refresh.compute_kpis_from_raw(current),
    )
    assert upsert.get_keyed_silver_table(spark, layout).read().count() == 4
    history = (
        upsert.get_rating_history_table(spark, layout).read().filter("not is_current")
    )
    assert collect_sorted_tuples(history, "username", "rating") == [("ann", 1600)]
