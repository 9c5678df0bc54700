"""End-to-end pipeline runs, from archives or raw games to exported files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gamelake.functions.addresses import archive_path
from gamelake.operators.concurrent import run_concurrently
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.operators.prefix import PrefixTree
from gamelake.plans.book import build_opening_book
from gamelake.plans.bronze import explode_games, parse_archive_files, filter_unreadable
from gamelake.plans.export import export_gold, export_silver
from gamelake.plans.gold import build_gold
from gamelake.plans.ingest import (
    FULL_HISTORY_FLAG,
    build_fetch_plan,
    ingest,
    staged_archives,
)
from gamelake.plans.layout import Layout
from gamelake.plans.silver import build_silver_games, write_silver
from gamelake.schemas import GAME, TEXT_LINES
from gamelake.settings import Settings
from gamelake.sources.book_csv import read_lines, parse_book
from gamelake.sources.landing import LandingZone
from gamelake.sources.raw_folder import read_raw_folder
from gamelake.sources.tables import (
    estimate_bucket_count,
    create_empty_df,
    read_input,
    read_input_for_parsing,
    read_parquet,
    write_parquet,
)

# Identify each game's source. Sorting by these columns puts a player's games in ingestion order.
PROVENANCE_COLUMNS = ["path", "source", "position"]


def run_all(spark: SparkSession, settings: Settings) -> Layout:
    """Ingest missing archives, rebuild silver and gold from all staged games, and export gold.

    Failed archives are recorded in the ingest log and unreadable files are quarantined; neither
    fails the run. Without a ``data_dir``, ingestion is skipped and only the raw folder is
    processed. Returns the layout of the output paths.
    """
    files_df = _read_archive_files(spark, settings)
    if settings.data_dir is None:
        return run_files(files_df, _read_book_text(spark, settings), settings)

    num_buckets = estimate_bucket_count(spark, settings.data_dir, "raw_games")
    layout = Layout(
        settings.lake_dir, settings.username, num_buckets, settings.export_parts
    )
    tracked_df = _read_tracked_players(spark, settings)
    raw_df, listing_df, responses_df = (
        _filter_by_username(
            read_input(spark, settings.data_dir, name), settings.username
        )
        for name in ("raw_games", "archive_listing", "archive_responses")
    )

    def load_book() -> PrefixTree:
        if settings.openings_file:
            return _parse_book(_read_book_text(spark, settings), layout)
        return build_opening_book(read_input(spark, settings.data_dir, "opening_lines"))

    plan_df = build_fetch_plan(
        tracked_df, listing_df, staged_archives(files_df, raw_df), settings.now
    )
    book, staged_df, _ = run_concurrently(
        spark,
        [
            load_book,
            lambda: _readable_games(files_df, layout),
            lambda: ingest(plan_df, responses_df, layout),
        ],
    )
    games_df = _union_game_sources(
        spark, settings, staged_df, LandingZone(spark, layout.landing)
    )
    players_df = tracked_df.select("username").distinct()
    _build_and_export(
        lookup(games_df, players_df, ["username"], "inner", PROVENANCE_COLUMNS),
        book,
        layout,
        settings,
    )
    return layout


def run_files(
    files_df: DataFrame, book_text_df: DataFrame, settings: Settings
) -> Layout:
    """Build and export silver and gold using only raw files and the lines of a CSV opening book."""
    layout = Layout(
        settings.lake_dir, settings.username, export_parts=settings.export_parts
    )
    book, games_df = run_concurrently(
        files_df.sparkSession,
        [
            lambda: _parse_book(book_text_df, layout),
            lambda: _readable_games(files_df, layout),
        ],
    )
    _build_and_export(
        games_df.withColumn("source", lit("file")), book, layout, settings
    )
    return layout


def run_player(
    raw_df: DataFrame, book: PrefixTree, lake_dir: str, username: str
) -> Layout:
    """Build one player's silver and gold tables from already loaded games, and export gold."""
    layout = Layout(lake_dir, username)
    write_silver(
        build_silver_games(_filter_by_username(raw_df, username), book), layout.silver
    )
    build_gold(raw_df.sparkSession, layout)
    export_gold(raw_df.sparkSession, layout)
    return layout


def _filter_by_username(df: DataFrame, username: str | None) -> DataFrame:
    return df if username is None else df.filter(col("username") == username)


def _read_tracked_players(spark: SparkSession, settings: Settings) -> DataFrame:
    tracked_df = _filter_by_username(
        read_input(spark, settings.data_dir, "tracked_players"), settings.username
    )
    if settings.username is not None:
        tracked_df = tracked_df.union(
            spark.range(1).select(lit(settings.username), lit(None))
        )
    if settings.all_archives:
        tracked_df = tracked_df.withColumn("all_archives", lit(FULL_HISTORY_FLAG))
    return tracked_df


def _read_archive_files(spark: SparkSession, settings: Settings) -> DataFrame:
    if settings.raw_dir:
        return read_raw_folder(spark, settings.raw_dir, settings.username)
    return read_input_for_parsing(spark, settings.data_dir, "archive_files")


def _readable_games(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse games for the layout's player, or all players if unset. Quarantine unreadable files."""
    if layout.player is not None:
        files_df = files_df.filter(col("path").startswith(f"{layout.player}/"))
    parsed_df = checkpoint(parse_archive_files(files_df))
    write_parquet(filter_unreadable(parsed_df), layout.quarantine("unreadable_files"))
    return explode_games(parsed_df)


def _read_book_text(spark: SparkSession, settings: Settings) -> DataFrame:
    if settings.openings_file:
        return read_lines(spark, settings.openings_file)
    return create_empty_df(spark, TEXT_LINES)


def _parse_book(lines_df: DataFrame, layout: Layout) -> PrefixTree:
    parsed_book = parse_book(lines_df)
    write_parquet(parsed_book.malformed, layout.quarantine("book_lines"))
    return build_opening_book(parsed_book.records)


def _build_and_export(
    games_df: DataFrame, book: PrefixTree, layout: Layout, settings: Settings
) -> None:
    spark = games_df.sparkSession
    silver_df = build_silver_games(
        games_df, book, PROVENANCE_COLUMNS, settings.ignore_case
    )
    write_silver(silver_df, layout.silver)
    if settings.wants_silver_csv:
        stored_df = read_parquet(spark, layout.silver, silver_df.schema)
        export_silver(stored_df, PROVENANCE_COLUMNS, layout.silver_csv)
    build_gold(
        spark, layout, last_n=settings.last_n, time_classes=settings.time_classes
    )
    export_gold(spark, layout)


def _union_game_sources(
    spark: SparkSession,
    settings: Settings,
    staged_df: DataFrame,
    landing_zone: LandingZone,
) -> DataFrame:
    """Union games from the input table, raw files and landing zone, with ``PROVENANCE_COLUMNS``."""

    def with_provenance(
        games_df: DataFrame, source: str, path: Column, position_col: str
    ) -> DataFrame:
        return _filter_by_username(games_df, settings.username).select(
            path.alias("path"),
            lit(source).alias("source"),
            col(position_col).cast("long").alias("position"),
            "username",
            *GAME.names,
        )

    raw_df = read_input_for_parsing(spark, settings.data_dir, "raw_games")
    return (
        with_provenance(raw_df, "table", archive_path(), "row_id")
        .union(with_provenance(staged_df, "file", col("path"), "position"))
        .union(
            with_provenance(landing_zone.games(), "landing", archive_path(), "position")
        )
    )
