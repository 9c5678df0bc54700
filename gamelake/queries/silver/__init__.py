"""Silver layer queries over cleaned games."""

from pyspark.sql import DataFrame, SparkSession

from gamelake.operators.lineage import new_scratch_dir, materialize
from gamelake.plans import export, silver
from gamelake.plans.backfill import Backfill
from gamelake.queries import inputs
from gamelake.schemas import ARCHIVE_MONTH, SILVER
from gamelake.sources.csv_files import read_csv_folder


def silver_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read silver: all raw games, cleaned and classified, from the owner's perspective."""
    return silver.read_silver(
        spark, inputs.create_lake_with_silver(spark, data_dir).silver
    )


def silver_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver to CSV with a leading per-player arrival index, then read it back."""
    order_cols = [*ARCHIVE_MONTH, "row_id"]
    raw = inputs.read_raw_games_for_parsing(spark, data_dir)
    book = inputs.load_opening_book(spark, data_dir)
    export_dir = inputs.create_lake(spark, data_dir).silver_csv
    export.export_silver(
        materialize(silver.build_silver_games(raw, book, order_cols)),
        order_cols,
        export_dir,
    )
    return read_csv_folder(spark, export_dir, export.SILVER_CSV_SCHEMA)


def player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player and game, with opponent and score, for player-level analytics."""
    games = inputs.load_classified_player_games(spark, data_dir)
    return games.select(*SILVER.names, "opponent", "score")


def distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate games across archives into owner-independent rows for site-wide analytics."""
    raw = inputs.raw_games(spark, data_dir)
    games = silver.distinct_games(raw).join(silver.count_game_copies(raw), "game_id")
    player_cols = ["white_name", "black_name", "white_rating", "black_rating"]
    game_cols = ["outcome", "date", "duration", "time_class", "rules"]
    return games.select("game_id", "row_id", "copies", *player_cols, *game_cols)


def run_backfill_recovery_drill(
    spark: SparkSession, data_dir: str, stop_in: tuple[int, int] = (2024, 1)
) -> DataFrame:
    """Interrupt a backfill mid-month, restart it twice, and return its per-month report."""
    raw = inputs.read_raw_games_for_parsing(spark, data_dir)
    book = inputs.load_opening_book(spark, data_dir)
    root = new_scratch_dir(spark, "backfill")
    interrupted_backfill = Backfill(spark, root)
    interrupted_backfill.run(raw, book, before=stop_in)
    interrupted_backfill.write_months(raw, book, [stop_in])
    for _ in range(2):
        Backfill(spark, root).run(raw, book)
    return Backfill(spark, root).report()
