"""Jobs that build the gold dashboard tables and their variants."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gamelake.plans import gold, kpis
from gamelake.plans.silver import clean_games, read_silver
from gamelake.queries import inputs

FAST_TIME_CLASSES = ["bullet", "blitz"]
FIRST_MONTH = datetime.date(2023, 1, 1)
LAST_MONTH = datetime.date(2024, 12, 1)


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's games by outcome, opening and time class."""
    return _build_and_read_gold(spark, data_dir, "summary")


def gold_kpis(
    spark: SparkSession, data_dir: str, last_n: int = kpis.LAST_N
) -> DataFrame:
    """Return current rating, and overall and last-N results and win rate, by player/time class."""
    return _build_and_read_gold(spark, data_dir, "kpis", last_n)


def gold_top_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five openings by decisive game count per player, time class and colour."""
    return _build_and_read_gold(spark, data_dir, "top_openings")


def opening_win_loss_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot win and loss counts into columns for each player's openings."""
    return gold.win_loss_pivot(inputs.load_silver_games(spark, data_dir))


def summary_time_class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the summaries for the fast time classes and for an empty filter, which selects all."""
    path = inputs.create_lake_with_silver(spark, data_dir).silver
    fast_df, unfiltered_df = (
        gold.summary(read_silver(spark, path, time_classes)).select(
            lit(name).alias("setting"), "*"
        )
        for name, time_classes in [("fast", FAST_TIME_CLASSES), ("all", [])]
    )
    return fast_df.union(unfiltered_df)


def rank_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games within each player and time class, in both ascending and descending order."""
    return kpis.game_ranks(clean_games(inputs.raw_games(spark, data_dir)))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 20-game KPIs as of each game, for charting form over time."""
    return kpis.rolling_form(clean_games(inputs.raw_games(spark, data_dir)))


def kpis_month_end(
    spark: SparkSession,
    data_dir: str,
    first_month: datetime.date = FIRST_MONTH,
    last_month: datetime.date = LAST_MONTH,
) -> DataFrame:
    """Compute a point-in-time snapshot of the KPI table at each month end."""
    games_df = clean_games(inputs.raw_games(spark, data_dir))
    return kpis.month_end_kpis(games_df, first_month, last_month)


def rating_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by current rating within each time class, including their percentile."""
    return kpis.leaderboard(clean_games(inputs.raw_games(spark, data_dir)))


def _build_and_read_gold(
    spark: SparkSession, data_dir: str, table: str, last_n: int = kpis.LAST_N
) -> DataFrame:
    layout = inputs.create_lake_with_silver(spark, data_dir)
    gold.build_gold(spark, layout, [table], last_n=last_n)
    return gold.read_gold(spark, layout, table)
