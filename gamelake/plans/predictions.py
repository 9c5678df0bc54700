"""Predictive models that train on games before a cutoff date and score later ones."""

import datetime
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    date_diff,
    explode,
    get,
    greatest,
    last_day,
    lead,
    least,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    row_number,
    struct,
    xxhash64,
    year,
    zeroifnull,
)

from gamelake.functions import pgn
from gamelake.functions.results import game_count
from gamelake.functions.times import truncate_to_month
from gamelake.operators.joins import Lookup
from gamelake.operators.lineage import checkpoint
from gamelake.plans.openings import STANDARD_RULES
from gamelake.plans.quality import TIME_CLASSES
from gamelake.plans.silver import distinct_games

OUTCOMES = ["white", "draw", "black"]
# Rating gaps are bucketed in steps of ten points and clipped, as larger gaps add no signal.
GAP_STEP = 10
MAX_RATING_GAP = 800

CONTEXT_MOVES = 3
CHURN_MONTHS = 3

REGULARISATION = 0.001
TOLERANCE = 1e-4


def predict_outcomes(games: DataFrame, cutoff_date: datetime.date) -> DataFrame:
    """Predict White win, draw and Black win probabilities for games on or after the cutoff.

    Fits a multinomial logistic regression on the signed and absolute rating gap and the time
    class. ``games`` must be deduplicated.
    """
    white = col("white_rating")
    black = col("black_rating")
    gap = greatest(least(white - black, lit(MAX_RATING_GAP)), lit(-MAX_RATING_GAP))
    gap = rint(gap / GAP_STEP)
    features = [
        gap,
        F.abs(gap),
        *(col("time_class").eqNullSafe(name) for name in TIME_CLASSES),
    ]
    samples = checkpoint(
        games.filter(
            col("outcome").isin(OUTCOMES) & (white >= 1) & (black >= 1)
        ).select("game_id", "outcome", _day(), _feature_array(features))
    )
    label = array_position(lit(OUTCOMES), col("outcome")) - 1
    train_df = samples.filter(col("day") < cutoff_date).withColumn("label", label)
    test_df = samples.filter(col("day") >= cutoff_date)
    probabilities = (
        col("chances")[i].alias(f"p_{name}") for i, name in enumerate(OUTCOMES)
    )
    scored = _with_probabilities(train_df, test_df, len(features), len(OUTCOMES))
    return scored.select("game_id", "outcome", *probabilities)


def predict_churn(
    games: DataFrame,
    training_months: tuple[datetime.date, datetime.date],
    scoring_months: tuple[datetime.date, datetime.date],
) -> DataFrame:
    """Predict the ``risk`` that a player active in a month has no games in the next three months.

    Fits a logistic regression on the volume, recency and frequency of player games up to the end
    of the month. Both ranges are inclusive, given as the first days of their first and last month.
    """
    month = col("month_no")
    history_window = Window.partitionBy("username").orderBy(month)
    recent_window = history_window.rangeBetween(-CHURN_MONTHS, -1)
    features = [
        log("game_count"),
        date_diff(last_day("last_day"), "last_day"),
        date_diff("last_day", "first_day"),
        count("game_count").over(recent_window),
        log1p(zeroifnull(F.sum("game_count").over(recent_window))),
        log(row_number().over(history_window)),
        log(F.sum("game_count").over(history_window)),
        log1p(month - F.min(month).over(history_window)),
    ]
    is_retained = lead(month).over(history_window) <= month + CHURN_MONTHS
    samples = checkpoint(
        games.filter(col("date").isNotNull())
        .groupBy("username", truncate_to_month(col("date")).alias("month_start"))
        .agg(
            game_count(),
            F.min(_day()).alias("first_day"),
            F.max(_day()).alias("last_day"),
        )
        .withColumn("month_no", 12 * year("month_start") + F.month("month_start"))
        .withColumn("lapsed", ~is_retained.eqNullSafe(True))
        .select(
            "username", "month_start", "game_count", "lapsed", _feature_array(features)
        )
    )
    train_df, test_df = (
        samples.filter(col("month_start").between(*month_range))
        for month_range in (training_months, scoring_months)
    )
    scored = _with_probabilities(
        train_df.withColumn("label", col("lapsed")), test_df, len(features), 2
    )
    risk = col("chances")[1].alias("risk")
    return scored.select("username", "month_start", "game_count", "lapsed", risk)


def predict_moves(
    raw: DataFrame, max_plies: int, cutoff_date: datetime.date
) -> DataFrame:
    """Predict each of the first ``max_plies`` moves of standard games on or after the cutoff.

    Uses a back-off n-gram model: take the most frequent next move given the previous three moves,
    falling back to two, one, then no context. All n-grams except unigrams need a count of at
    least two.
    """
    with_moves = raw.withColumn("moves", pgn.moves(col("pgn"), max_plies))
    games = distinct_games(with_moves).filter(col("rules") == STANDARD_RULES)
    plies = checkpoint(games.select("game_id", _day(), "moves")).select(
        "*", posexplode("moves").alias("index", "move")
    )
    # Longest context first. Hashes are much cheaper keys than strings, and a collision only
    # causes a wrong prediction.
    prev_moves = [
        get("moves", col("index") - offset) for offset in range(1, CONTEXT_MOVES + 1)
    ]
    contexts = [
        xxhash64(lit(size), *prev_moves[:size]) for size in range(CONTEXT_MOVES, -1, -1)
    ]

    ngrams = plies.filter(col("day") < cutoff_date).withColumn(
        "context", explode(array(*contexts))
    )
    top_moves = checkpoint(
        ngrams.groupBy("context", "move")
        .count()
        .filter((col("count") > 1) | (col("context") == contexts[-1]))
        .groupBy("context")
        .agg(F.min(struct(-col("count"), "move"))["move"].alias("reply"))
    )

    predictions = plies.filter(col("day") >= cutoff_date).select(
        "game_id",
        (col("index") + 1).alias("ply"),
        col("move").alias("actual_move"),
        lit(None).alias("predicted_move"),
        array(*contexts).alias("contexts"),
    )
    join_strategy = Lookup.choose(ngrams, top_moves, ["context"])
    for backoff_level in range(len(contexts)):
        probe_rows = predictions.withColumn("context", get("contexts", backoff_level))
        joined = join_strategy.join(
            probe_rows, top_moves, ["context"], spread_by=["game_id", "ply"]
        )
        predicted_move = coalesce("predicted_move", "reply")
        predictions = joined.withColumn("predicted_move", predicted_move).drop(
            "context", "reply"
        )
    return predictions.drop("contexts")


def _day() -> Column:
    return col("date").cast("date").alias("day")


def _feature_array(features: Sequence[Column]) -> Column:
    return array(*(feature.cast("double") for feature in features)).alias("values")


def _with_probabilities(
    train_df: DataFrame, test_df: DataFrame, num_features: int, num_classes: int
) -> DataFrame:
    """Add class probabilities to ``test_df`` as the ``chances`` column.

    Fits a logistic regression of ``label`` on ``values``. Identical training samples are collapsed
    into one weighted row to make each iteration cheaper. One synthetic sample per class keeps all
    probabilities above zero, even for classes missing from the training data.
    """
    weighted = train_df.groupBy(
        "values", col("label").cast("long").alias("label")
    ).count()
    prior = train_df.sparkSession.range(num_classes, numPartitions=1).select(
        array_repeat(lit(0.0), num_features), "id", lit(1)
    )
    features = array_to_vector(col("values"))
    regression = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, tol=TOLERANCE
    )
    model = regression.fit(weighted.union(prior).withColumn("features", features))
    scored = model.transform(test_df.withColumn("features", features))
    return scored.withColumn("chances", vector_to_array(col("probability")))
