"""Player-level analytics. All queries use games deduplicated per player."""

from pyspark.sql import DataFrame, SparkSession

from gamelake.plans import clocks, players, silver
from gamelake.queries import inputs


def rating_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ratings per player and time class, with the running peak and drawdown."""
    return players.daily_ratings(_games(spark, data_dir))


def player_year_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise results, ratings, hours and top opening family per player, year and time class."""
    return players.yearly_summaries(
        inputs.load_classified_player_games(spark, data_dir)
    )


def player_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for player cohorts defined by first active month."""
    return players.cohort_retention(_games(spark, data_dir))


def best_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three rated wins by opponent rating per player and time class."""
    return players.best_wins(_games(spark, data_dir))


def result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest winning streak, longest losing streak and current streak."""
    return players.result_streaks(_games(spark, data_dir))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's live games, splitting on gaps longer than 30 minutes."""
    return players.play_sessions(_games(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's record against every opponent, with their main rivals ranked first."""
    return players.head_to_head(_games(spark, data_dir))


def opponent_form_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each game between archive owners to the opponent's previous result."""
    return players.opponent_form(_games(spark, data_dir))


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's activity and results by weekday and hour."""
    return players.activity_heatmap(_games(spark, data_dir))


def time_trouble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's results by their minimum remaining clock time."""
    return clocks.time_trouble_stats(inputs.read_raw_games_for_parsing(spark, data_dir))


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.player_games(inputs.raw_games(spark, data_dir))
