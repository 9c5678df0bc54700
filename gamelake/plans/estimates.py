"""Sketch-based metrics that use bounded memory regardless of group size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    when,
    xxhash64,
    year,
)

from gamelake.functions import pgn
from gamelake.functions.results import game_count
from gamelake.functions.times import truncate_to_month
from gamelake.operators.lineage import checkpoint
from gamelake.plans.silver import clean_games, distinct_games

# 2^15 registers: a standard error of 0.6 percent in at most 32 kB. Small sets take far less.
HLL_PRECISION = 15
TRAILING_MONTHS = 3
PERCENTILES = [10, 25, 50, 75, 90, 99]
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

SEQUENCE_LENGTH = 3
INVERSE_MIN_SUPPORT = 4000
# Use far more hash buckets than there can be frequent sequences, so that few buckets reach the
# support threshold through collisions of rare sequences.
SEQUENCE_COUNTERS = 8 * INVERSE_MIN_SUPPORT


def estimate_opponents_and_openings(games: DataFrame) -> DataFrame:
    """Estimate the number of distinct opponents and openings in each player's games."""
    return games.groupBy("username").agg(
        game_count(),
        hll_sketch_estimate(_distinct_sketch("opponent")).alias("opponent_estimate"),
        hll_sketch_estimate(_distinct_sketch("opening")).alias("opening_estimate"),
    )


def monthly_player_sketches(games: DataFrame) -> DataFrame:
    """Build one mergeable HLL ``sketch`` of player names per month from deduplicated games."""
    player_name = explode(array("white_name", "black_name")).alias("name")
    return (
        games.select(truncate_to_month(col("date")).alias("month_start"), player_name)
        .dropna()
        .groupBy("month_start")
        .agg(_distinct_sketch("name").alias("sketch"))
    )


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 3-month and cumulative active players from monthly sketches."""
    # An unpartitioned window is safe: there is one row per month, regardless of game count.
    month_window = Window.orderBy(12 * year("month_start") + month("month_start"))
    frame_starts = {
        "monthly_players": Window.currentRow,
        "trailing_players": 1 - TRAILING_MONTHS,
        "total_players": Window.unboundedPreceding,
    }
    merged_sketch = hll_union_agg("sketch")
    estimates = (
        hll_sketch_estimate(
            merged_sketch.over(month_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    )
    return sketches.select("month_start", *estimates)


def estimate_game_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate percentiles of rating, duration and ply count per time class."""
    measures = {
        "rating": col("user_rating"),
        "duration": col("duration"),
        "plies": pgn.ply_count(col("path")),
    }
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        clean_games(raw_df)
        .withColumn("path", pgn.extract_move_path(col("pgn")))
        .withColumns({name: value.cast("double") for name, value in measures.items()})
        .unpivot("time_class", list(measures), "measure", "value")
        .filter(col("value") >= 0)
        .groupBy("time_class", "measure")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("estimates"),
        )
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("percentile", lit(PERCENTILES)[col("index")])
        .select("time_class", "measure", "percentile", "value_count", "estimate")
    )


def find_frequent_sequences(raw_df: DataFrame) -> DataFrame:
    """Find three-move sequences making up at least 1/4000 of all occurrences in distinct games.

    Most sequences are rare, so counting them all would shuffle nearly every occurrence. The PCY
    algorithm (Park, Chen and Yu, 1995) avoids this by first counting per hash bucket. A frequent
    sequence is always in a frequent bucket, so the second pass computes exact counts only for
    sequences in those buckets.
    """
    games = distinct_games(raw_df.withColumn("path", pgn.extract_move_path(col("pgn"))))
    last_start = greatest(size("moves") - SEQUENCE_LENGTH, lit(0))
    moves = [get("moves", col("start") + offset) for offset in range(SEQUENCE_LENGTH)]
    occurrences = (
        checkpoint(games.select("path"))
        .select(split("path", " ").alias("moves"))
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .filter(moves[-1].isNotNull())
        .withColumn("counter", pmod(F.hash(*moves), lit(SEQUENCE_COUNTERS)))
    )
    bucket_counts = checkpoint(occurrences.groupBy("counter").count())
    is_frequent = (
        col("count") * INVERSE_MIN_SUPPORT
        >= bucket_counts.agg(F.sum("count")).first()[0]
    )
    return (
        occurrences.join(
            broadcast(bucket_counts.filter(is_frequent)), "counter", "left_semi"
        )
        .groupBy(concat_ws(" ", *moves).alias("move_sequence"))
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "count_estimate")
    )


def _distinct_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, which are valid values here, so hash the values first.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
    )
