"""Input readers and lake setup helpers shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from gamelake.operators.lineage import new_scratch_dir
from gamelake.operators.prefix import PrefixTree
from gamelake.plans import silver
from gamelake.plans.book import build_opening_book
from gamelake.plans.layout import Layout
from gamelake.sources.tables import (
    estimate_bucket_count,
    read_input,
    read_input_for_parsing,
)

LAKE_DIR_CONF = "spark.gamelake.lakeDir"


def raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw games for jobs that only need their fields and PGN tags."""
    return read_input(spark, data_dir, "raw_games")


def read_raw_games_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw games for jobs that parse every move."""
    return read_input_for_parsing(spark, data_dir, "raw_games")


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged archive files for jobs that parse their JSON."""
    return read_input_for_parsing(spark, data_dir, "archive_files")


def refetched_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the games from refetched archives."""
    return read_input(spark, data_dir, "refetched_games")


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the current opening book."""
    return read_input(spark, data_dir, "opening_lines")


def load_opening_book(spark: SparkSession, data_dir: str) -> PrefixTree:
    """Load the current opening book as a prefix tree for classifying games."""
    return build_opening_book(book_lines(spark, data_dir))


def load_silver_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw games, cleaned and classified by opening."""
    return silver.build_silver_games(
        read_raw_games_for_parsing(spark, data_dir), load_opening_book(spark, data_dir)
    )


def load_classified_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games deduplicated per archive owner and classified by opening."""
    return silver.player_games(
        read_raw_games_for_parsing(spark, data_dir), load_opening_book(spark, data_dir)
    )


def load_classified_distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games deduplicated by game id and classified by opening."""
    return silver.distinct_games(
        read_raw_games_for_parsing(spark, data_dir), load_opening_book(spark, data_dir)
    )


def lake_dir(spark: SparkSession) -> str:
    """Return the output directory from the session config, or a new scratch directory if unset."""
    return spark.conf.get(LAKE_DIR_CONF, None) or new_scratch_dir(spark, "lake")


def create_lake(spark: SparkSession, data_dir: str) -> Layout:
    """Return a layout rooted at ``lake_dir``, with a bucket count based on the input size."""
    return Layout(
        lake_dir(spark), buckets=estimate_bucket_count(spark, data_dir, "raw_games")
    )


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Layout:
    """Create a lake, build its silver table and return the layout."""
    layout = create_lake(spark, data_dir)
    silver.write_silver(load_silver_games(spark, data_dir), layout.silver)
    return layout
