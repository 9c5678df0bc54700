"""Approximate aggregations for metrics where exact results do not justify the cost."""

from pyspark.sql import DataFrame, SparkSession

from gamelake.plans import estimates, silver
from gamelake.queries import inputs
from gamelake.sources.tables import materialize_table


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct opponents and openings per player."""
    return estimates.estimate_opponents_and_openings(
        inputs.load_classified_player_games(spark, data_dir)
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, three-month and all-time active players from stored monthly sketches."""
    games_df = silver.distinct_games(inputs.raw_games(spark, data_dir))
    path = inputs.create_lake(spark, data_dir).gold("player_sketches")
    return estimates.estimate_active_players(
        materialize_table(estimates.monthly_player_sketches(games_df), path)
    )


def approx_game_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating, duration and game length per time class."""
    return estimates.estimate_game_quantiles(
        inputs.read_raw_games_for_parsing(spark, data_dir)
    )


def approx_frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent three-move sequences at any point in a game."""
    return estimates.find_frequent_sequences(
        inputs.read_raw_games_for_parsing(spark, data_dir)
    )
