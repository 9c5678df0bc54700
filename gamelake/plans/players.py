"""Player performance over time. Inputs are rows from ``silver.player_games``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    hour,
    lag,
    lit,
    max_by,
    months_between,
    struct,
    weekday,
    when,
)

from gamelake.functions.results import (
    COUNTED_OUTCOMES,
    game_count,
    is_plausible_rating,
    outcome_counts,
)
from gamelake.functions.times import truncate_to_month, seconds_between
from gamelake.operators.intervals import with_sessions
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.operators.ordered import (
    Frame,
    max_value,
    partition_ordered_groups,
    row_count,
    total,
    with_index,
)
from gamelake.operators.ranking import top_rows
from gamelake.schemas import GAME_ORDER, RATING_KEY

SESSION_GAP_SECONDS = 1800
SECONDS_PER_HOUR = 3600
BEST_WIN_COUNT = 3


def filter_live_games(games: DataFrame) -> DataFrame:
    """Keep non-correspondence games with a known, non-negative duration."""
    return games.filter((col("duration") >= 0) & ~col("time_class").eqNullSafe("daily"))


def daily_ratings(games: DataFrame) -> DataFrame:
    """Compute daily open/high/low/close ratings and the running peak per player and time class."""
    # With one row per day, window partitions stay small even for the most active account.
    daily_window = Window.partitionBy(*RATING_KEY).orderBy("day")
    ordered_rating = struct("date", "game_id", "user_rating")
    close = col("close_rating")
    peak = F.max("high_rating").over(daily_window)
    return (
        games.filter(col("date").isNotNull() & (col("user_rating") >= 1))
        .groupBy(*RATING_KEY, col("date").cast("date").alias("day"))
        .agg(
            F.min(ordered_rating)["user_rating"].alias("open_rating"),
            F.max(ordered_rating)["user_rating"].alias("close_rating"),
            F.min("user_rating").alias("low_rating"),
            F.max("user_rating").alias("high_rating"),
            game_count(),
        )
        .withColumns(
            {"close_change": close - lag(close).over(daily_window), "peak_rating": peak}
        )
        .withColumn("drawdown", col("peak_rating") - close)
    )


def yearly_summaries(games: DataFrame) -> DataFrame:
    """Aggregate results, ratings, hours and top opening family per player, time class and year.

    ``games`` must be classified by opening. Ratings below 1 and negative durations are ignored.
    """
    valid_rating = when(
        col("user_rating") >= 1, struct("date", "game_id", "user_rating")
    )
    per_family = (
        games.filter(col("year").isNotNull())
        .groupBy(*RATING_KEY, "year", "family")
        .agg(
            game_count(),
            *outcome_counts(),
            F.min(valid_rating).alias("first"),
            F.max(valid_rating).alias("last"),
            F.max(valid_rating["user_rating"]).alias("peak"),
            F.sum(greatest("duration", lit(0.0))).alias("seconds"),
        )
    )
    count_columns = [
        column for column in per_family.columns if column.endswith("_count")
    ]
    family_sort_key = when(
        col("family").isNotNull(), struct(-col("game_count"), "family")
    )
    return per_family.groupBy(*RATING_KEY, "year").agg(
        *(F.sum(column).alias(column) for column in count_columns),
        F.min("first")["user_rating"].alias("first_rating"),
        F.max("last")["user_rating"].alias("last_rating"),
        F.max("peak").alias("peak_rating"),
        (F.sum("seconds") / SECONDS_PER_HOUR).alias("hours_played"),
        F.min(family_sort_key)["family"].alias("main_family"),
    )


def cohort_retention(games: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each player's first game."""
    # Both windows have at most one row per calendar month in each partition.
    first_month = F.min("month").over(Window.partitionBy("username"))
    cohort_size = F.max("player_count").over(Window.partitionBy("first_month"))
    months_later = months_between("month", "first_month").cast("int")
    return (
        games.filter(col("date").isNotNull())
        .groupBy("username", truncate_to_month(col("date")).alias("month"))
        .agg(game_count())
        .withColumn("first_month", first_month)
        .groupBy("first_month", months_later.alias("months_later"))
        .agg(
            count("username").alias("player_count"),
            F.sum("game_count").alias("game_count"),
        )
        .withColumn("retention", col("player_count") / cohort_size)
    )


def best_wins(games: DataFrame, top_n: int = BEST_WIN_COUNT) -> DataFrame:
    """Return the ``top_n`` rated wins by opponent rating per player and time class."""
    is_rated_win = (col("win_loss") == "win") & col("rated")
    wins = games.filter(is_rated_win & is_plausible_rating(col("opponent_rating")))
    order_by = [desc("opponent_rating"), asc_nulls_last("date"), "row_id"]
    return top_rows(wins, RATING_KEY, order_by, top_n, "win_rank").select(
        *RATING_KEY,
        "win_rank",
        "game_id",
        "date",
        "opponent",
        "opponent_rating",
        "user_rating",
    )


def result_streaks(games: DataFrame) -> DataFrame:
    """Compute the longest win and loss streaks and the current streak per player and time class."""
    outcome = col("win_loss")
    length = col("length")
    outcomes = (*COUNTED_OUTCOMES, "other")
    dated_games = checkpoint(
        games.filter(col("date").isNotNull()).select(*RATING_KEY, *GAME_ORDER)
    )
    running_counts = partition_ordered_groups(
        dated_games, RATING_KEY, GAME_ORDER
    ).running(
        game_no=row_count(),
        **{f"not_{name}": total(outcome != name) for name in outcomes},
    )
    # Gaps and islands: the running count of other outcomes is constant until the streak ends.
    streak_id = coalesce(
        *(when(outcome == name, col(f"not_{name}")) for name in outcomes)
    )
    streaks = (
        running_counts.rows()
        .groupBy(*RATING_KEY, outcome, streak_id)
        .agg(
            game_count().alias("length"),
            F.min("date").alias("start"),
            F.max("game_no").alias("end"),
        )
    )
    longest_streaks = [
        F.max(when(outcome == name, length).otherwise(0)).alias(
            f"longest_{name}_streak"
        )
        for name in ("win", "loss")
    ]
    best_win_streak = F.min(when(outcome == "win", struct(-length, "start")))
    return streaks.groupBy(*RATING_KEY).agg(
        *longest_streaks,
        best_win_streak["start"].alias("win_streak_start"),
        max_by(outcome, "end").alias("current_result"),
        max_by(length, "end").alias("current_length"),
    )


def play_sessions(
    games: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each player's games, counting games and wins that directly follow a loss."""
    live_games = checkpoint(
        filter_live_games(games).select("username", "ended_at", *GAME_ORDER)
    )
    sessionized = with_sessions(
        partition_ordered_groups(live_games, ["username"], GAME_ORDER),
        "date",
        "ended_at",
        gap_seconds,
        previous=max_value(struct(*GAME_ORDER), Frame.BEFORE_ROW),
    )
    is_after_loss = ~col("opens_session") & (col("previous.win_loss") == "loss")
    return sessionized.groupBy("username", "session_start").agg(
        F.max("ended_at").alias("session_end"),
        game_count(),
        *outcome_counts(("win", "loss")),
        count_if(is_after_loss).alias("games_after_loss"),
        count_if(is_after_loss & (col("win_loss") == "win")).alias("wins_after_loss"),
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Compute each player's record against every opponent, ranked by game count."""
    records = checkpoint(
        games.filter(col("opponent").isNotNull())
        .groupBy("username", "opponent")
        .agg(
            game_count(),
            *outcome_counts(),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max(struct(*GAME_ORDER))["win_loss"].alias("last_result"),
        )
    )
    return with_index(
        records, ["username"], [-col("game_count"), "opponent"], "rival_rank"
    )


def opponent_form(games: DataFrame) -> DataFrame:
    """Look up the opponent's previous game in the same time class, if they own an archive.

    Implemented as a union-based as-of join to avoid generating candidate pairs: probe rows are
    sorted together with the opponent's own games, and the latest earlier game is forward-filled.
    """
    games = checkpoint(games.select(*RATING_KEY, "opponent", *GAME_ORDER))
    archive_owners = games.select(col("username").alias("opponent")).distinct()
    valid_games = games.dropna(subset=["date", "time_class"])
    probe_rows = lookup(valid_games, archive_owners, ["opponent"], "left_semi").select(
        "opponent",
        "time_class",
        "date",
        "row_id",
        "username",
        lit(False).alias("is_own"),
    )
    opponent_games = valid_games.select(
        col("username").alias("opponent"),
        "time_class",
        "date",
        "row_id",
        struct(*GAME_ORDER).alias("game"),
        lit(True).alias("is_own"),
    )
    timeline = probe_rows.unionByName(opponent_games, allowMissingColumns=True)
    return (
        partition_ordered_groups(
            timeline, ["opponent", "time_class"], ["date", "is_own", "row_id"]
        )
        .running(prior=max_value(col("game")))
        .rows()
        .filter(~col("is_own"))
        .select(
            "row_id",
            "username",
            "opponent",
            col("prior.row_id").alias("prior_row_id"),
            col("prior.user_rating").alias("prior_rating"),
            col("prior.win_loss").alias("prior_result"),
            seconds_between(col("prior.date"), col("date")).alias("seconds_since"),
        )
    )


def activity_heatmap(games: DataFrame) -> DataFrame:
    """Aggregate each player's activity and mean score by weekday (1 is Monday) and hour."""
    player_total = F.sum("game_count").over(Window.partitionBy("username"))
    return (
        games.filter(col("date").isNotNull())
        .groupBy(
            "username",
            (weekday("date") + 1).alias("weekday"),
            hour("date").alias("hour"),
        )
        .agg(
            game_count(),
            count_distinct(col("date").cast("date")).alias("active_days"),
            avg("score").alias("mean_score"),
        )
        .withColumn("share", col("game_count") / player_total)
    )
