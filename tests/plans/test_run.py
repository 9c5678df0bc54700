"""End-to-end tests on a small dataset. All players, games and API responses are synthetic."""

import csv
import datetime
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from gamelake import cli
from gamelake.plans import export, ingest
from gamelake.plans.layout import Layout
from gamelake.plans.run import run_all
from gamelake.queries.bronze import archive_fetch_plan
from gamelake.settings import Settings, load_settings
from gamelake.sources.files import FileSystem
from gamelake.sources.landing import LandingZone
from tests.support import games
from tests.support.compare import collect_sorted_tuples
from tests.support.games import (
    make_archive_file,
    get_file_mtimes,
    to_game_object,
    raw_game,
    make_response,
)

NOW = datetime.datetime(2025, 1, 1, 6)
FILES = [
    make_archive_file("ann/2024/04/games.json", [to_game_object(raw_game(4))]),
    make_archive_file("ann/2024/09/games.json", "[{"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    months = ["2024/01", "2024/03", "2024/04", "2024/05", "2024/06", "2024/07"]
    return games.write_inputs(
        tmp_path_factory.mktemp("site"),
        tracked_players=[
            {"username": "ann"},
            {"username": "anna", "all_archives": "False"},
        ],
        archive_listing=[
            {
                "username": "ann",
                "url": games.make_archive_url("ann", month),
                "listed_at": NOW,
            }
            for month in months
        ],
        archive_responses=[
            make_response(1, "ann", "2024/01", [to_game_object(raw_game(5))]),
            make_response(2, "ann", "2024/03", [to_game_object(raw_game(6))]),
            make_response(
                3,
                "ann",
                "2024/05",
                [to_game_object(raw_game(7)) | {"extra": {"é": [1]}}] * 2,
            ),
            make_response(4, "ann", "2024/05", "busy", status=429),
            make_response(5, "ann", "2024/06", "{}"),
            make_response(6, "ann", "2024/07", '{"games": [{'),
        ],
        archive_files=FILES,
        raw_games=[raw_game(1), raw_game(2, "anna"), raw_game(3, "untracked")],
        opening_lines=games.BOOK,
    )


@pytest.fixture
def settings(data_dir, tmp_path):
    return Settings(data_dir=data_dir, lake_dir=str(tmp_path / "lake"), now=NOW)


def read_exported_csv(path: str) -> list[dict]:
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


def test_export_writes_part_files_if_requested_or_concat_unsupported(
    spark, settings, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.delattr(FileSystem, "extend")
        parts_layout = run_all(spark, replace(settings, export_parts=True))
        # A ViewFs mount table provides a non-local file system without concat support.
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_conf.set(
            "fs.viewfs.mounttable.parts.link./lake", Path(parts_layout.root).as_uri()
        )
        viewfs_layout = Layout("viewfs://parts/lake")
        tables = export.export_gold(spark, viewfs_layout)
    assert (
        export.export_path(spark, viewfs_layout, "kpis")
        == f"{viewfs_layout.root}/export/kpis/edition-2"
    )
    assert not Path(parts_layout.export("kpis")).exists()
    export.export_gold(spark, single_file_layout := Layout(parts_layout.root))
    parts_totals, single_file_totals = (
        collect_sorted_tuples(export.compute_control_totals(spark, layout, tables))
        for layout in (viewfs_layout, single_file_layout)
    )
    assert parts_totals == single_file_totals != []


def test_rerun_ingests_nothing_and_exports_same_results(spark, settings):
    layout = run_all(spark, settings)
    landing_mtimes = get_file_mtimes(layout.landing)
    first_export = read_exported_csv(layout.export("kpis"))
    assert [(row["username"], row["win_count"]) for row in first_export] == [
        ("ann", "4"),
        ("anna", "1"),
    ]
    assert any(
        '"extra":{"é":[1]}' in path.read_text("utf-8", "replace")
        for path in landing_mtimes
    )
    unreadable = spark.read.parquet(layout.quarantine("unreadable_files"))
    assert collect_sorted_tuples(unreadable, "path") == [("ann/2024/09/games.json",)]

    run_all(spark, settings)
    assert (
        get_file_mtimes(layout.landing),
        read_exported_csv(layout.export("kpis")),
    ) == (landing_mtimes, first_export)
    log = ingest.read_ingest_log(spark, layout)
    assert collect_sorted_tuples(log, "archive_month", "outcome", "game_count") == [
        (5, "landed", 2),
        (6, "landed", 0),
        *[(7, "failed", None)] * 2,
    ]
    names = sorted(path.name for path in Path(layout.root, "export").iterdir())
    assert names == ["kpis.csv", "summary.csv", "top_openings.csv"]


@pytest.mark.parametrize("first_body", ["body", """'{"games": [{"uuid": "half"}]}'"""])
def test_retry_after_unlogged_ingest_lands_full_archive_exactly_once(
    spark, data_dir, layout, first_body
):
    plan = spark.createDataFrame(
        [("ann", 2024, 5, "fetch")],
        "username string, archive_year int, archive_month int, action string",
    )
    responses = spark.read.parquet(f"{data_dir}/archive_responses.parquet")

    class RedirectedLogLayout(Layout):
        ingest_log = f"{layout.root}/lost_log"

    interrupted_attempt = responses.withColumn(
        "body", expr(first_body)
    ), RedirectedLogLayout(layout.root)
    for attempt in (interrupted_attempt, (responses, layout)):
        assert collect_sorted_tuples(ingest.ingest(plan, *attempt), "outcome") == [
            ("landed",)
        ]
    assert (
        collect_sorted_tuples(LandingZone(spark, layout.landing).games(), "uuid")
        == [("game-7",)] * 2
    )


@pytest.mark.parametrize(
    ("now", "action"),
    [("2025-01-01T01:00+02:00", "fetch"), ("2025-01-01T01:00", "too_old")],
)
def test_one_year_lookback_uses_utc(spark, data_dir, now, action):
    plan = archive_fetch_plan(spark, data_dir, datetime.datetime.fromisoformat(now))
    assert collect_sorted_tuples(
        plan.filter("username = 'ann' and archive_month = 1"), "action"
    ) == [(action,)]


def test_single_player_run_leaves_other_players_unchanged(spark, settings, tmp_path):
    other_layout = run_all(spark, replace(settings, username="anna"))
    before = get_file_mtimes(other_layout.root)
    (tmp_path / "book.csv").write_text(
        "eco,family,name,pgn\nC20,Open,From File,1. e4\n"
    )
    player_settings = replace(
        settings,
        username="ann",
        all_archives=True,
        silver_csv=True,
        raw_dir=games.write_files(tmp_path / "raw", FILES),
        openings_file=str(tmp_path / "book.csv"),
    )
    player_layout = run_all(spark, player_settings)

    assert before.items() <= get_file_mtimes(other_layout.root).items()
    assert Path(player_layout.export("summary")).name == "ann_summary.csv"
    assert read_exported_csv(player_layout.export("summary")) == [
        {
            "win_loss": "win",
            "eco": "C20",
            "family": "Open",
            "opening": "From File",
            "time_class": "blitz",
            "game_count": "5",
        }
    ]
    parts = sorted(Path(player_layout.silver_csv).glob("*.csv"))
    silver_rows = [row for part in parts for row in read_exported_csv(part)]
    assert sorted((row["game_rank"], row["game_id"]) for row in silver_rows) == [
        (str(rank), f"game-{number}") for rank, number in enumerate([5, 1, 4, 7, 7])
    ]


def test_run_requires_only_raw_dir_and_openings_file(spark, tmp_path):
    extra_files = [
        make_archive_file("ann/2024/10/games.json", ""),
        make_archive_file("anna/games.json", [{}]),
    ]
    (tmp_path / "book.csv").write_text(
        'eco,family,name,pgn\nC20,Open,From File,1. e4\n"cut\n'
    )
    input_args = [
        "--raw-dir",
        games.write_files(tmp_path / "raw", [*FILES, *extra_files]),
    ]
    input_args += ["--openings-file", str(tmp_path / "book.csv")]
    layout = Layout(str(tmp_path / "lake"), "ann")
    cli.main(["run", *input_args, "--lake-dir", layout.root, "--username", "ann"])

    assert [row["opening"] for row in read_exported_csv(layout.export("summary"))] == [
        "From File"
    ]
    assert spark.read.parquet(layout.quarantine("unreadable_files")).count() == 2
    assert collect_sorted_tuples(
        spark.read.parquet(layout.quarantine("book_lines")), "line_no"
    ) == [(3,)]
    assert collect_sorted_tuples(
        spark.read.csv(layout.silver_csv, header=True), "game_rank"
    ) == [("0",)]


def test_gold_folders_without_parquet_data_are_not_exported(spark, layout):
    Path(layout.gold("kpis")).mkdir(parents=True)
    Path(layout.gold("kpis"), "notes.txt").write_text("no table")
    assert export.export_gold(spark, layout) == []


def test_username_is_escaped_to_prevent_path_traversal():
    assert Layout("lake", "../_x").export("kpis") == "lake/export/%2E.%2F_x_kpis.csv"


def test_cli_options_override_settings_file(spark, data_dir, tmp_path, capsys):
    config = tmp_path / "settings.toml"
    config.write_text(
        f'data_dir = "{data_dir}"\nlake_dir = "{tmp_path}"\nusername = "anna"\nall_archives = false'
    )
    cli.main(["run", "--config", str(config), "--username", "nobody", "--all-archives"])
    paths = capsys.readouterr().out.split()
    assert [Path(path).name for path in paths][1] == "nobody_kpis.csv"
    assert [len(Path(path).read_text().splitlines()) for path in paths] == [1, 1, 1]
    assert (
        load_settings(str(config), all_archives=True, username=None).username == "anna"
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('data_dir = "a"', "missing settings: lake_dir"),
        ('lake_dir = "a"', "missing settings: data_dir or raw_dir"),
        ("colour = 1", "unknown settings: colour"),
        (
            'data_dir = "a"\nlake_dir = "b"\nall_archives = "False"',
            "all_archives must be",
        ),
    ],
)
def test_invalid_settings_are_rejected(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        load_settings(str(tmp_path / "settings.toml"))


def test_cli_lists_and_runs_jobs_by_name(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "gold_kpis" in capsys.readouterr().out
    cli.main(
        [
            "job",
            "pgn_eco_tag",
            "--data-dir",
            data_dir,
            "--output",
            str(tmp_path / "tags"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "tags")).count() == 3


def test_job_writes_to_lake_dir_and_rejects_nonempty_dir(
    spark, data_dir, tmp_path, capsys
):
    command = [
        "job",
        "export_gold_csv",
        "--data-dir",
        data_dir,
        "--lake-dir",
        str(tmp_path),
    ]
    cli.main(command)
    assert str(tmp_path) in capsys.readouterr().out
    assert len(read_exported_csv(Layout(str(tmp_path)).export("kpis"))) == 3
    with pytest.raises(SystemExit, match="not empty"):
        cli.main(command)


def test_backfill_command_loads_each_month_once(spark, data_dir, tmp_path, capsys):
    for _ in range(2):
        cli.main(["backfill", "--data-dir", data_dir, "--lake-dir", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [
        "1 months loaded, 1 finished in all",
        "0 months loaded, 1 finished in all",
    ]


@pytest.mark.parametrize(
    ("name", "feed", "rows"),
    [
        ("staged_games", "raw", 1),
        ("daily_activity", "feed", 2),
        ("refetched_games", "feed", 4),
    ],
)
def test_stream_command_reports_row_count(
    spark, data_dir, tmp_path, capsys, name, feed, rows
):
    games.write_files(tmp_path / "raw", FILES)
    feed_df = games.frame(
        spark, "raw_games", [raw_game(1), raw_game(20, time_class="rapid")]
    )
    feed_df.write.parquet(str(tmp_path / "feed"))

    dir_args = ["--data-dir", data_dir, "--lake-dir", str(tmp_path / "lake")]
    cli.main(["stream", name, "--feed", str(tmp_path / feed), *dir_args])
    assert capsys.readouterr().out == f"{name} has {rows} rows\n"
