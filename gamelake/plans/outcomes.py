"""Game outcome statistics across all players."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping,
    try_divide,
    when,
)

from gamelake.functions.results import expected_score, game_count, is_plausible_rating
from gamelake.operators.joins import null_safe_join
from gamelake.operators.lineage import checkpoint
from gamelake.operators.medians import compute_medians

ENDING_DIMENSIONS = ["time_class", "year", "victory_method"]
GAP_BAND_WIDTH = 50


def endings_cube(games: DataFrame) -> DataFrame:
    """Cube game counts, player counts and durations by time class, year and victory method.

    ``totalled`` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. Games are
    pre-aggregated by player and by duration, so the eightfold expansion runs on far fewer rows.
    """
    duration = when(col("duration") >= 0, col("duration")).alias("duration")
    games = checkpoint(games.select(*ENDING_DIMENSIONS, "username", duration))
    cube_keys = ["totalled", *ENDING_DIMENSIONS]
    grouping_id = sum(
        grouping(dimension) * bit
        for dimension, bit in zip(ENDING_DIMENSIONS, (4, 2, 1))
    ).alias("totalled")

    cube_stats = (
        games.groupBy(*ENDING_DIMENSIONS, "username")
        .agg(
            game_count(),
            F.sum("duration").alias("seconds"),
            count("duration").alias("timed"),
        )
        .cube(*ENDING_DIMENSIONS)
        .agg(
            grouping_id,
            F.sum("game_count").alias("game_count"),
            count_distinct("username").alias("player_count"),
            try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration"),
        )
    )
    grouping_sets = (
        [*subset, "duration"]
        for size in range(len(ENDING_DIMENSIONS) + 1)
        for subset in combinations(ENDING_DIMENSIONS, size)
    )
    histogram = (
        games.dropna(subset="duration")
        .groupBy(*ENDING_DIMENSIONS, "duration")
        .count()
        .groupingSets(list(grouping_sets), *ENDING_DIMENSIONS, "duration")
        .agg(grouping_id, F.sum("count").alias("count"))
    )
    medians = compute_medians(histogram, cube_keys, "duration", "count")
    return null_safe_join(cube_stats, medians, cube_keys, "left").select(
        *cube_keys,
        "game_count",
        "player_count",
        "mean_duration",
        col("median").alias("median_duration"),
    )


def gap_calibration(games: DataFrame) -> DataFrame:
    """Compare White's actual and expected scores by rating gap, with draw and upset counts.

    ``games`` are deduplicated games.
    """
    white = col("white_rating")
    black = col("black_rating")
    outcome = col("outcome")
    band = (floor((white - black) / GAP_BAND_WIDTH) * GAP_BAND_WIDTH).cast("int")
    is_upset = ((outcome == "white") & (white < black)) | (
        (outcome == "black") & (black < white)
    )
    return (
        games.filter(col("white_score").isNotNull())
        .filter(is_plausible_rating(white) & is_plausible_rating(black))
        .groupBy("time_class", band.alias("gap_band"))
        .agg(
            game_count(),
            count_if(outcome == "draw").alias("draw_count"),
            count_if(is_upset).alias("upset_count"),
            avg("white_score").alias("white_score"),
            avg(expected_score(white, black)).alias("expected_score"),
        )
    )
