"""CLI entry point. Run ``python -m gamelake`` or ``spark-submit gamelake/__main__.py``."""

import argparse
import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gamelake.plans.backfill import Backfill
from gamelake.plans.export import export_path
from gamelake.plans.layout import Layout
from gamelake.plans.maintain import refresh_all
from gamelake.plans.run import run_all
from gamelake.plans.upsert import get_keyed_silver_table, load_games_if_absent
from gamelake.plans.warehouse import Warehouse
from gamelake.queries import inputs
from gamelake.queries.catalogue import discover_jobs
from gamelake.schemas import GOLD_TABLES, RAW_GAMES
from gamelake.session import create_session_builder
from gamelake.settings import load_settings
from gamelake.sources.files import FileSystem
from gamelake.sources.tables import (
    DEFAULT_BUCKETS,
    WriteMode,
    estimate_bucket_count,
    write_parquet,
)
from gamelake.sources.versioned import TARGET_FILE_BYTES, VersionedTable
from gamelake.streaming import feeds, gold, mirrors, silver

CLASSIFYING_STREAMS = {
    "refetched_games": silver.merge_refetched_games,
    "summary": gold.keep_summary,
}
OTHER_STREAMS = {
    "kpis": gold.keep_kpis,
    "sessions": gold.keep_sessions,
    "daily_activity": gold.keep_daily_activity,
    "mirrors": mirrors.match_mirrors,
}
FOLDER_OPTIONS = {
    "--data-dir": "folder of the input tables",
    "--lake-dir": "folder that receives all layers and exports",
    "--feed": "folder that Parquet files of raw games arrive in; for staged_games, the raw folder",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    options.pop("command")(**options)


def _run_pipeline(config: str | None, **overrides) -> None:
    """Stage archives, build the silver and gold tables, and export the CSV files."""
    try:
        settings = load_settings(config, **overrides)
    except (OSError, ValueError) as error:
        raise SystemExit(f"gamelake: {error}") from error
    spark = _get_spark_session()
    layout = run_all(spark, settings)
    print("\n".join(export_path(spark, layout, table) for table in GOLD_TABLES))


def _run_backfill(data_dir: str, lake_dir: str) -> None:
    """Backfill raw games into silver month by month, resuming where the last run stopped."""
    spark = _get_spark_session()
    backfill = Backfill(spark, Layout(lake_dir).backfill)
    months_loaded = backfill.run(
        inputs.read_raw_games_for_parsing(spark, data_dir),
        inputs.load_opening_book(spark, data_dir),
    )
    print(
        f"{months_loaded} months loaded, {backfill.progress().count()} finished in all"
    )


def _run_refresh(data_dir: str, lake_dir: str) -> None:
    """Refresh the maintained tables from refetched archives, creating any missing tables."""
    spark = _get_spark_session()
    layout = Layout(
        lake_dir, buckets=estimate_bucket_count(spark, data_dir, "raw_games")
    )
    raw_df = inputs.raw_games(spark, data_dir)
    refetched_df = inputs.refetched_games(spark, data_dir)
    refresh_all(raw_df, refetched_df, inputs.load_opening_book(spark, data_dir), layout)


def _run_stream(
    name: str, feed: str, data_dir: str, lake_dir: str, buckets: int
) -> None:
    """Incrementally update a table from files added to a directory since the last run."""
    spark = _get_spark_session()
    layout = Layout(lake_dir, buckets=buckets)
    if name == "staged_games":
        result_df = silver.ingest_raw_folder(
            spark, feed, inputs.load_opening_book(spark, data_dir), layout
        )
    elif name in CLASSIFYING_STREAMS:
        opening_book = inputs.load_opening_book(spark, data_dir)
        if name == "refetched_games":
            load_games_if_absent(
                inputs.read_raw_games_for_parsing(spark, data_dir), opening_book, layout
            )
        result_df = CLASSIFYING_STREAMS[name](
            feeds.read_feed(spark, feed, RAW_GAMES), opening_book, layout
        )
    else:
        result_df = OTHER_STREAMS[name](feeds.read_feed(spark, feed, RAW_GAMES), layout)
    print(f"{name} has {result_df.count()} rows")


def _run_compaction(table: str, target_mb: int) -> None:
    """Compact a maintained or streaming table into fewer files, dropping superseded rows."""
    report = VersionedTable.open(_get_spark_session(), table.rstrip("/")).compact(
        target_mb << 20
    )
    print(f"before: {report.files_before} files, {report.bytes_before} bytes")
    print(f"after: {report.files_after} files, {report.bytes_after} bytes")
    for folder in report.unused_folders:
        print(f"unused: {folder}")


def _load_warehouse(lake_dir: str) -> None:
    """Load facts and dimensions from the keyed silver table maintained by refreshes and streams."""
    spark = _get_spark_session()
    layout = Layout(lake_dir)
    Warehouse(spark, layout).load(get_keyed_silver_table(spark, layout).read())


def _run_job(
    name: str, data_dir: str, lake_dir: str | None, output: str | None
) -> None:
    """Run a built-in job."""
    spark = _get_spark_session().newSession()
    lake_dir = lake_dir or inputs.lake_dir(spark)
    fs = FileSystem(spark, lake_dir)
    if fs.names(lake_dir):
        raise SystemExit(
            f"gamelake: a job starts from nothing, but {lake_dir} is not empty"
        )
    spark.conf.set(inputs.LAKE_DIR_CONF, lake_dir)
    result_df = discover_jobs()[name](spark, data_dir)
    if output:
        write_parquet(result_df, output, mode=WriteMode.FAIL_IF_EXISTS)
    else:
        result_df.show()
    if fs.names(lake_dir):
        print(f"its tables and files are in {lake_dir}")


def _list_jobs() -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:28} {job.__doc__.splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return create_session_builder().getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gamelake", description="Chess game archives on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in folder_options:
            subparser.add_argument(option, required=True, help=FOLDER_OPTIONS[option])
        return subparser

    run_parser = add_command("run", _run_pipeline)
    run_parser.add_argument(
        "--config", help="TOML file of settings, which the other options override"
    )
    for option in ("--data-dir", "--lake-dir"):
        run_parser.add_argument(option, help=FOLDER_OPTIONS[option])
    run_parser.add_argument(
        "--raw-dir", help="folder tree of games.json files; enough without --data-dir"
    )
    run_parser.add_argument("--openings-file", help="the opening book as a CSV file")
    run_parser.add_argument("--username", help="run for this player alone")
    run_parser.add_argument(
        "--all-archives",
        action="store_true",
        default=None,
        help="fetch beyond the last year",
    )
    run_parser.add_argument(
        "--now",
        type=datetime.datetime.fromisoformat,
        help="UTC time at which the last year ends",
    )

    add_command("backfill", _run_backfill, "--data-dir", "--lake-dir")
    add_command("refresh", _run_refresh, "--data-dir", "--lake-dir")

    stream_parser = add_command(
        "stream", _run_stream, "--feed", "--data-dir", "--lake-dir"
    )
    stream_parser.add_argument(
        "name", choices=["staged_games", *CLASSIFYING_STREAMS, *OTHER_STREAMS]
    )
    stream_parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="parts of the table, if it is new",
    )

    compact_parser = add_command("compact", _run_compaction)
    compact_parser.add_argument("table", help="the table's folder")
    compact_parser.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the size of its new files",
    )

    add_command("warehouse", _load_warehouse, "--lake-dir")

    job_parser = add_command("job", _run_job, "--data-dir")
    job_parser.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="name",
        help="as shown by the list command",
    )
    job_parser.add_argument(
        "--lake-dir", help="new folder for the tables and files that the job makes"
    )
    job_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )

    add_command("list", _list_jobs)
    return parser
