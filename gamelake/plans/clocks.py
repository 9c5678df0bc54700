"""Player time usage metrics, derived from the clock comments in raw games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode_outer,
    transform,
    try_element_at,
    when,
)

from gamelake.functions.clocks import (
    base_tenths,
    increment_tenths,
    reading_tenths,
    readings,
)
from gamelake.functions.pgn import side_to_move
from gamelake.functions.results import game_count
from gamelake.plans.silver import player_games, with_owner_perspective
from gamelake.schemas import RATING_KEY


def extract_move_clocks(raw_df: DataFrame) -> DataFrame:
    """Return one row per clock reading, with the time remaining and the time spent on the move."""
    index, base_time = col("index"), col("base")
    previous_clock = coalesce(get("clocks", index - 2), base_time)
    time_spent = when(
        base_time.isNotNull(), previous_clock + col("increment") - col("clock_tenths")
    )
    return (
        _with_clock(raw_df)
        .withColumn("clocks", transform("readings", reading_tenths))
        # For a non-outer explode, Spark infers a size filter that would parse every game twice.
        .select("*", posexplode_outer("clocks").alias("index", "clock_tenths"))
        .filter(index.isNotNull())
        .select(
            "row_id",
            (index + 1).alias("ply"),
            side_to_move(index).alias("side"),
            "clock_tenths",
            time_spent.alias("spent_tenths"),
        )
    )


def time_trouble_stats(raw_df: DataFrame) -> DataFrame:
    """Aggregate each player's results by time pressure.

    Games are bucketed by the player's lowest clock: below 10% of base time, below 50%, or neither.
    """
    player_readings = F.filter(
        "readings", lambda _, index: side_to_move(index) == col("color_played")
    )
    player_clocks = with_owner_perspective(
        _with_clock(raw_df), ignore_case=True
    ).withColumn("own", transform(player_readings, reading_tenths))
    base_time = col("base")
    min_clock = col("lowest")
    move_count = array_size("own")
    # Total time spent is the base time plus all increments, minus the final clock reading.
    time_spent = (
        base_time + move_count * col("increment") - try_element_at("own", lit(-1))
    )
    game_stats = player_clocks.withColumns(
        {"lowest": array_min("own"), "moves": move_count, "spent": time_spent}
    )
    pressure = when(10 * min_clock < base_time, "severe").when(
        2 * min_clock < base_time, "some"
    )
    return (
        player_games(game_stats)
        .filter((base_time > 0) & min_clock.isNotNull())
        .groupBy(*RATING_KEY, pressure.otherwise("none").alias("pressure"))
        .agg(
            game_count(),
            count_if(col("victory_method") == "timeout").alias("timeout_count"),
            avg("score").alias("mean_score"),
            (F.sum("spent") / F.sum("moves") / 10).alias("mean_spent_seconds"),
        )
    )


def _with_clock(raw_df: DataFrame) -> DataFrame:
    time_control = col("time_control")
    return raw_df.withColumns(
        {
            "readings": readings(col("pgn")),
            "base": base_tenths(time_control),
            "increment": increment_tenths(time_control),
        }
    )
