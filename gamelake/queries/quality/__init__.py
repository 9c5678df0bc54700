"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from gamelake.operators.lineage import new_scratch_dir
from gamelake.plans import gold, openings, quality, silver
from gamelake.queries import inputs
from gamelake.sources.tables import read_input


def raw_game_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw games, quarantine invalid ones, and return one row per validation failure."""
    validated = quality.validate(
        inputs.read_raw_games_for_parsing(spark, data_dir),
        new_scratch_dir(spark, "validated"),
    )
    quarantined = validated.filter(col("verdict") == "quarantined")
    return quarantined.select("row_id", explode("faults").alias("fault"), "username")


def game_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting fields among duplicate game records, within or across archives."""
    return quality.find_duplicate_conflicts(inputs.raw_games(spark, data_dir))


def incomplete_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives to refetch because they are missing games present in opponents' archives."""
    return quality.incomplete_archives(inputs.raw_games(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged archives to refetch because they are stale, incomplete or unreadable."""
    table_names = ("tracked_players", "archive_files", "raw_games", "refetched_games")
    return quality.refetch_plan(
        *(read_input(spark, data_dir, name) for name in table_names)
    )


def eco_tag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the site's ECO codes with the book's to evaluate the opening classification."""
    return openings.tag_agreement(
        inputs.read_raw_games_for_parsing(spark, data_dir),
        inputs.load_opening_book(spark, data_dir),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, then reconcile counts per player to find lost or duplicated games."""
    layout = inputs.create_lake_with_silver(spark, data_dir)
    gold.build_gold(spark, layout)
    return quality.reconcile_layers(inputs.raw_games(spark, data_dir), layout)


def replayed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find move lists of at least 20 plies shared by multiple games, a sign of match fixing."""
    return quality.find_replayed_games(
        inputs.read_raw_games_for_parsing(spark, data_dir)
    )


def overlapping_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent live games on the same account, a sign of bots or account sharing."""
    return quality.find_overlapping_games(
        silver.player_games(inputs.raw_games(spark, data_dir))
    )
