"""Machine learning jobs. Predictive models train on earlier games and score later ones."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gamelake.plans import book, predictions, repertoires, silver
from gamelake.queries import inputs

CUT_OFF = datetime.date(2024, 7, 1)
# The three-month gap prevents leakage: no training label uses data from after a scored month.
CHURN_TRAINING_PERIOD = (datetime.date(2023, 1, 1), datetime.date(2024, 3, 1))
CHURN_SCORING_PERIOD = (datetime.date(2024, 6, 1), datetime.date(2024, 9, 1))


def outcome_model(
    spark: SparkSession, data_dir: str, cut_off: datetime.date = CUT_OFF
) -> DataFrame:
    """Predict outcome probabilities for holdout games from pre-game features."""
    games = silver.distinct_games(inputs.raw_games(spark, data_dir))
    return predictions.predict_outcomes(games, cut_off)


def next_move_model(
    spark: SparkSession, data_dir: str, cut_off: datetime.date = CUT_OFF
) -> DataFrame:
    """Return the actual and predicted move for each opening ply of the holdout games."""
    depth = book.max_depth(inputs.book_lines(spark, data_dir))
    return predictions.predict_moves(
        inputs.read_raw_games_for_parsing(spark, data_dir), depth, cut_off
    )


def player_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict active players' three-month churn risk, to fetch likely churners less often."""
    games = silver.player_games(inputs.raw_games(spark, data_dir))
    return predictions.predict_churn(games, CHURN_TRAINING_PERIOD, CHURN_SCORING_PERIOD)


def similar_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by opening family distribution."""
    return repertoires.find_similar_repertoires(
        inputs.load_classified_player_games(spark, data_dir)
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six styles by the opening families they play."""
    return repertoires.cluster_styles(
        inputs.load_classified_player_games(spark, data_dir)
    )


def opening_recommendations(
    spark: SparkSession, data_dir: str, cut_off: datetime.date = CUT_OFF
) -> DataFrame:
    """Recommend five openings per player that they had not played before the cutoff."""
    games = inputs.load_classified_player_games(spark, data_dir)
    return repertoires.recommend_openings(
        games.filter(col("date").cast("date") < cut_off)
    )
