"""Opening and game outcome analytics."""

from pyspark.sql import DataFrame, SparkSession

from gamelake.plans import openings, outcomes, silver
from gamelake.queries import inputs


def opening_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results for each move prefix shared by at least five standard games."""
    return openings.build_opening_explorer(
        inputs.load_classified_distinct_games(spark, data_dir)
    )


def opening_book_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent deviations from the opening book to identify missing lines."""
    return openings.find_book_gaps(
        inputs.load_classified_distinct_games(spark, data_dir)
    )


def book_exit_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's results by whether they or their opponent left the book first."""
    return openings.book_exits(inputs.load_classified_player_games(spark, data_dir))


def opening_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each player's results by family, ECO code and opening for drill-down."""
    return openings.rollup_openings(inputs.load_silver_games(spark, data_dir))


def opening_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly popularity of each opening family."""
    return openings.monthly_family_trends(
        inputs.load_classified_distinct_games(spark, data_dir)
    )


def opening_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results and book depth reached by opening family and rating band."""
    return openings.results_by_rating_band(
        inputs.load_classified_distinct_games(spark, data_dir)
    )


def player_opening_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's actual and rating-based expected score per opening family."""
    return openings.player_performance(
        inputs.load_classified_player_games(spark, data_dir)
    )


def game_endings_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of game endings and durations by time class, year and result."""
    return outcomes.endings_cube(silver.clean_games(inputs.raw_games(spark, data_dir)))


def rating_gap_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected results by rating gap, and count upsets."""
    return outcomes.gap_calibration(
        silver.distinct_games(inputs.raw_games(spark, data_dir))
    )
