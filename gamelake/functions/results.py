"""Map result codes to outcomes and derive counts and scores from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

# The site's per-player result codes, grouped by outcome. Null or unlisted codes map to "other".
WIN_CODES = ["win"]
LOSS_CODES = ["checkmated", "timeout", "resigned"]
DRAW_CODES = ["agreed", "repetition", "stalemate", "insufficient", "50move"]

COUNTED_OUTCOMES = ("win", "loss", "draw")
MAX_PLAUSIBLE_RATING = 4000


def win_loss(result: Column) -> Column:
    """Map a player's result code to ``win``, ``loss``, ``draw`` or ``other``; never null."""
    return (
        when(result.isin(WIN_CODES), "win")
        .when(result.isin(LOSS_CODES), "loss")
        .when(result.isin(DRAW_CODES), "draw")
        .otherwise("other")
    )


def game_outcome(white_result: Column, black_result: Column) -> Column:
    """Classify a game as ``white``, ``black``, ``draw`` or ``other``. Two winners yield ``other``."""
    white_outcome = win_loss(white_result)
    black_outcome = win_loss(black_result)
    return (
        when((white_outcome == "win") & (black_outcome != "win"), "white")
        .when((black_outcome == "win") & (white_outcome != "win"), "black")
        .when((white_outcome == "draw") & (black_outcome == "draw"), "draw")
        .otherwise("other")
    )


def score(outcome: Column, win_label: str = "win", loss_label: str = "loss") -> Column:
    """Return 1 for a win, 0.5 for a draw, 0 for a loss, and null for any other outcome."""
    return (
        when(outcome == win_label, 1.0)
        .when(outcome == "draw", 0.5)
        .when(outcome == loss_label, 0.0)
    )


def expected_score(rating: Column, opponent_rating: Column) -> Column:
    """Compute the expected score using the Elo formula."""
    return 1 / (1 + F.pow(10.0, (opponent_rating.cast("double") - rating) / 400))


def is_plausible_rating(rating: Column) -> Column:
    """Check that a rating is in range, to exclude placeholders and data errors."""
    return rating.between(1, MAX_PLAUSIBLE_RATING)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimal places."""
    return F.round(part / total * 100, 2)


def game_count() -> Column:
    """Return a row count aggregate aliased as ``game_count``."""
    return count(lit(1)).alias("game_count")


def outcome_counts(outcomes: tuple[str, ...] = COUNTED_OUTCOMES) -> list[Column]:
    """Return one ``<outcome>_count`` aggregate over ``win_loss`` for each outcome."""
    return [
        count_if(col("win_loss") == outcome).alias(f"{outcome}_count")
        for outcome in outcomes
    ]
