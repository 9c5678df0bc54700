"""Classify openings by board position, independent of move order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    element_at,
    posexplode_outer,
    size,
    struct,
    when,
    zeroifnull,
)

from gamelake.functions import pgn
from gamelake.functions.boards import positions
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.plans.book import normalize_book_lines
from gamelake.schemas import OPENING


def book_positions(book_lines: DataFrame) -> DataFrame:
    """Deduplicate book lines by final ``position``, keeping the last ``line`` in file order."""
    book_lines = normalize_book_lines(book_lines).withColumn(
        "tokens", pgn.extract_main_line(col("tokens"))
    )
    replayed = checkpoint(book_lines.withColumn("positions", positions(col("tokens"))))
    return (
        replayed.filter((size("tokens") > 0) & (size("positions") == size("tokens")))
        .groupBy(element_at("positions", -1).alias("position"))
        .agg(F.max(struct("ord", "tokens", *OPENING.names)).alias("line"))
    )


def match_openings_by_position(games: DataFrame, book_lines: DataFrame) -> DataFrame:
    """Classify each ``row_id`` by the last book position reached anywhere in its main line.

    A position is the piece placement and the side to move. ``matched_plies`` is the ply at which
    it was reached, or 0 if there is no match. ``transposed`` is true if the move tokens up to that
    ply differ from the matched book line. A malformed token makes all later positions unknown;
    ``unplayed_plies`` counts the tokens from that point on.
    """
    game_positions = (
        games.select(
            "row_id", pgn.extract_main_line(pgn.moves(col("pgn"))).alias("moves")
        )
        .withColumn("positions", positions(col("moves")))
        .withColumn(
            "unplayed", zeroifnull(array_size("moves") - array_size("positions"))
        )
        .select("*", posexplode_outer("positions").alias("index", "position"))
        .withColumn("ply", zeroifnull("index") + 1)
    )
    in_book = col("line").isNotNull()
    match = struct(
        "ply",
        *(f"line.{name}" for name in OPENING.names),
        (F.slice("moves", 1, col("ply")) != col("line.tokens")).alias("transposed"),
    )
    return (
        lookup(
            game_positions,
            checkpoint(book_positions(book_lines)),
            ["position"],
            spread_by=["row_id"],
        )
        .filter(in_book | (col("ply") == 1))
        .groupBy("row_id", "unplayed")
        .agg(F.max(when(in_book, match)).alias("last"))
        .select(
            "row_id",
            *(f"last.{name}" for name in OPENING.names),
            zeroifnull("last.ply").alias("matched_plies"),
            "last.transposed",
            col("unplayed").alias("unplayed_plies"),
        )
    )
