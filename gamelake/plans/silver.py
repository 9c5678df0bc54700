"""Clean and type raw games, producing the three datasets that all downstream tables build on.

``build_silver_games`` keeps every raw row, ``player_games`` keeps one row per archive
owner and game, and ``distinct_games`` keeps one row per game. The last two pass through all
input columns. Spark prunes unused columns from scans and shuffles, so callers should derive any
columns they need from the PGN before deduplicating.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, lower, nullif, when, year

from gamelake.functions import pgn, results
from gamelake.functions.times import seconds_between
from gamelake.operators.prefix import PrefixTree
from gamelake.operators.ranking import descending, top_rows
from gamelake.plans.book import with_opening
from gamelake.schemas import SILVER, SILVER_GAME
from gamelake.sources.tables import read_parquet, write_parquet

# Deduplication sorts a game's rows by these columns in descending order and keeps the first.
DEDUP_ORDER = ["fetched_at", "row_id"]


def clean_time_class() -> Column:
    """Convert an empty ``time_class`` to null, matching how partition values are stored."""
    return nullif("time_class", lit("")).alias("time_class")


def with_game_facts(raw_df: DataFrame) -> DataFrame:
    """Add ``game_id``, ``date``, ``ended_at``, ``year`` and ``duration``; clean ``time_class``."""
    timestamped_df = raw_df.withColumns(
        {
            "date": pgn.started_at(col("pgn")),
            "ended_at": pgn.parse_end_timestamp(col("pgn")),
        }
    )
    return timestamped_df.withColumns(
        {
            "game_id": col("uuid"),
            "year": year("date"),
            "duration": seconds_between(col("date"), col("ended_at")).cast("double"),
            "time_class": clean_time_class(),
        }
    )


def with_owner_perspective(raw_df: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Add the archive owner's colour, ratings, result, ``score`` and lower-cased ``opponent``.

    The owner defaults to Black when their username does not match White's.
    """
    white_name = col("white.username")
    owner = col("username")
    is_white = lower(white_name) == lower(owner) if ignore_case else white_name == owner
    with_color_df = raw_df.withColumn(
        "color_played", when(is_white, "white").otherwise("black")
    )

    plays_white = col("color_played") == "white"
    owner_side = when(plays_white, col("white")).otherwise(col("black"))
    opponent_side = when(plays_white, col("black")).otherwise(col("white"))
    return with_color_df.withColumns(
        {
            "user_rating": owner_side["rating"],
            "opponent_rating": opponent_side["rating"],
            "victory_method": owner_side["result"],
            "win_loss": results.win_loss(owner_side["result"]),
            "opponent": lower(opponent_side["username"]),
        }
    ).withColumn("score", results.score(col("win_loss")))


def clean_games(raw_df: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Add all silver columns except the opening to each raw row. Requires no shuffle or book."""
    return with_owner_perspective(with_game_facts(raw_df), ignore_case)


def build_silver_games(
    raw_df: DataFrame,
    book: PrefixTree,
    keep: Sequence[str] = ("row_id",),
    ignore_case: bool = False,
) -> DataFrame:
    """Return one silver row per raw row, with the ``keep`` columns first. Supports streaming."""
    return with_opening(clean_games(raw_df, ignore_case), book).select(
        *keep, *SILVER_GAME.names
    )


def player_games(raw_df: DataFrame, book: PrefixTree | None = None) -> DataFrame:
    """Return the latest row per owner and game, matching the owner's side case-insensitively.

    Rows with a null game id cannot be identified as duplicates, so all of them are retained.
    """
    games_df = clean_games(raw_df, ignore_case=True)
    if book:
        games_df = with_opening(games_df, book)
    fallback_key = when(col("game_id").isNull(), col("row_id"))
    return top_rows(
        games_df, ["username", "game_id", fallback_key], descending(DEDUP_ORDER)
    )


def distinct_games(raw_df: DataFrame, book: PrefixTree | None = None) -> DataFrame:
    """Return the latest row per non-null game id, independent of the owner's perspective."""
    outcome = results.game_outcome(col("white.result"), col("black.result"))
    games_df = with_game_facts(raw_df.filter(col("uuid").isNotNull())).withColumns(
        {
            "white_name": lower("white.username"),
            "black_name": lower("black.username"),
            "white_rating": col("white.rating"),
            "black_rating": col("black.rating"),
            "outcome": outcome,
        }
    )
    if book:
        games_df = with_opening(games_df, book)
    latest_df = top_rows(games_df, ["game_id"], descending(DEDUP_ORDER))
    return latest_df.withColumn(
        "white_score", results.score(col("outcome"), "white", "black")
    )


def count_game_copies(raw_df: DataFrame) -> DataFrame:
    """Count the ``copies`` of each ``game_id`` across all archives."""
    return raw_df.groupBy(col("uuid").alias("game_id")).agg(
        count("uuid").alias("copies")
    )


def write_silver(games_df: DataFrame, path: str) -> None:
    """Overwrite the entire silver table so that no stale time class partitions remain."""
    # With few time classes, one file per class per task is cheaper than shuffling every game.
    write_parquet(games_df, path, partition_by=["time_class"], rebalance=False)


def read_silver(
    spark: SparkSession, path: str, time_classes: Sequence[str] | None = None
) -> DataFrame:
    """Read the silver partitions for ``time_classes``, or all partitions if it is None or empty."""
    games_df = read_parquet(spark, path, SILVER)
    return (
        games_df.filter(col("time_class").isin(*time_classes))
        if time_classes
        else games_df
    )
