"""Individual parsing and cleaning steps for raw games, exposed as standalone queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, posexplode

from gamelake.functions import pgn
from gamelake.functions.times import from_epoch_seconds
from gamelake.plans import book, clocks, silver
from gamelake.queries import inputs


def game_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return colour, ratings, result and outcome class from the archive owner's perspective."""
    columns = [
        "color_played",
        "user_rating",
        "opponent_rating",
        "victory_method",
        "win_loss",
    ]
    games = silver.with_owner_perspective(inputs.raw_games(spark, data_dir))
    return games.select("row_id", "username", *columns)


def pgn_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each game's move tokens, ply count, and move prefix up to the maximum book depth."""
    depth = book.max_depth(inputs.book_lines(spark, data_dir))
    return (
        inputs.read_raw_games_for_parsing(spark, data_dir)
        .select("row_id", pgn.moves(col("pgn")).alias("moves"))
        .withColumns(
            {"ply_count": array_size("moves"), "book_moves": F.slice("moves", 1, depth)}
        )
    )


def pgn_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each game's start time, end time, year and duration in seconds from its PGN tags."""
    games = silver.with_game_facts(inputs.raw_games(spark, data_dir))
    return games.select("row_id", "date", "ended_at", "year", "duration")


def pgn_eco_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the site-assigned ECO code from each game's PGN."""
    eco_code = pgn.eco_tag(col("pgn")).alias("eco_tag")
    return inputs.raw_games(spark, data_dir).select("row_id", eco_code)


def pgn_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode PGN headers into one row per game and tag so that any tag can be queried."""
    tags = posexplode(pgn.tags(col("pgn"))).alias("position", "tag")
    games = inputs.raw_games(spark, data_dir)
    return games.select("row_id", tags).select("row_id", "position", "tag.*")


def epoch_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``end_time`` to a timezone-naive UTC timestamp, or null if it is out of range."""
    ended_at = from_epoch_seconds(col("end_time")).alias("ended_at")
    return inputs.raw_games(spark, data_dir).select("row_id", ended_at)


def move_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clock comment, with the time remaining and the time spent on the move."""
    return clocks.extract_move_clocks(
        inputs.read_raw_games_for_parsing(spark, data_dir)
    )
