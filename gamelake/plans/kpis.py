"""Rating and result KPIs per player and time class, overall and over the last n games.

KPIs are computed from a bounded aggregation state: the outcome counts and the last n games. States
of the same group can be merged in any order, which the month-end backfill and the stream rely on.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    first,
    flatten,
    greatest,
    lead,
    least,
    lit,
    months_between,
    sequence,
    size,
    sort_array,
    struct,
    try_subtract,
)
from pyspark.sql.types import ArrayType

from gamelake.functions.results import (
    COUNTED_OUTCOMES,
    game_count,
    outcome_counts,
    percentage,
)
from gamelake.functions.times import truncate_to_month
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.operators.ordered import (
    Frame,
    partition_ordered_groups,
    row_count,
    with_index,
    with_rolling_aggregates,
)
from gamelake.operators.ranking import descending, top_rows
from gamelake.schemas import (
    GAME_ORDER,
    KPI_ORDER,
    KPI_VALUES,
    KPIS,
    LONG,
    RATING_KEY,
    SILVER,
    schema,
)

LAST_N = 20
STATE_COUNTS = ["game_count", *(f"{outcome}_count" for outcome in COUNTED_OUTCOMES)]
RECENT_GAME_SCHEMA = schema(**{column: SILVER[column].dataType for column in KPI_ORDER})
KPIS_WITH_STATE_SCHEMA = schema(
    KPIS, game_count=LONG, recent=ArrayType(RECENT_GAME_SCHEMA)
)


def kpis(games: DataFrame, last_n: int = LAST_N) -> DataFrame:
    """Build the KPI table. Scans ``games`` twice, so it should be materialized or checkpointed."""
    return with_kpis(aggregate_kpi_states(games, RATING_KEY, last_n)).select(
        *KPIS.names
    )


def aggregate_kpi_states(
    games: DataFrame, keys: Sequence[str], last_n: int
) -> DataFrame:
    """Aggregate each group into its ``STATE_COUNTS`` and ``recent`` games, newest first."""
    # A struct key is never null, so a plain equi-join works and reuses both sides' partitioning.
    games = games.withColumn("group", struct(*keys))
    counts = games.groupBy("group").agg(game_count(), *outcome_counts())
    states = counts.join(_recent_games(games, ["group"], last_n), "group")
    return states.select("group.*", *STATE_COUNTS, "recent")


def merge_states(states: DataFrame, last_n: int) -> DataFrame:
    """Merge a few partial states per player and time class. They must cover disjoint games."""
    return states.groupBy(*RATING_KEY).agg(
        *(F.sum(column).alias(column) for column in STATE_COUNTS),
        _merge_recent_games(collect_list("recent"), last_n).alias("recent"),
    )


def with_kpis(states: DataFrame) -> DataFrame:
    """Add the KPI columns to ``states``. Percentage denominators include ``other`` outcomes."""
    recent_outcomes = col("recent.win_loss")
    recent_counts = {
        f"{name}_count_last_n": (
            size(recent_outcomes) - size(array_remove(recent_outcomes, name))
        ).cast("long")
        for name in COUNTED_OUTCOMES
    }
    return states.withColumns({**_rating_columns(), **recent_counts}).withColumns(
        {
            "win_pct": percentage(col("win_count"), col("game_count")),
            "win_pct_last_n": percentage(col("win_count_last_n"), size("recent")),
        }
    )


def month_end_kpis(
    games: DataFrame,
    first_month: datetime.date,
    last_month: datetime.date,
    last_n: int = LAST_N,
) -> DataFrame:
    """Compute month-end KPI snapshots in a single pass, excluding games without a date."""
    dated_games = checkpoint(games.select(*RATING_KEY, *KPI_ORDER))
    month = truncate_to_month(col("date"))
    dated_games = dated_games.filter(month <= last_month)
    dated_games = dated_games.withColumn("month", greatest(month, lit(first_month)))

    window = Window.partitionBy(*RATING_KEY).orderBy("month")
    # Every monthly state has at least one game, so the last n states cover the last n games.
    recent_states = collect_list("recent").over(window.rowsBetween(1 - last_n, 0))
    valid_to = coalesce(add_months(lead("month").over(window), -1), lit(last_month))
    cumulative_states = aggregate_kpi_states(
        dated_games, [*RATING_KEY, "month"], last_n
    ).select(
        *RATING_KEY,
        "month",
        months_between(valid_to, "month").cast("int").alias("idle_months"),
        *(F.sum(column).over(window).alias(column) for column in STATE_COUNTS),
        _merge_recent_games(recent_states, last_n).alias("recent"),
    )
    return (
        with_kpis(cumulative_states)
        .withColumn("later", explode(sequence(lit(0), "idle_months")))
        .select(
            add_months("month", "later").alias("month_start"),
            *RATING_KEY,
            *KPI_VALUES.names,
        )
    )


def game_ranks(games: DataFrame, last_n: int = LAST_N) -> DataFrame:
    """Number games per player and time class, ascending and descending, and flag the last n."""
    projected = checkpoint(games.select(*RATING_KEY, *GAME_ORDER))
    numbered = partition_ordered_groups(projected, RATING_KEY, GAME_ORDER).running(
        rn_asc=row_count(), n_rows=row_count(Frame.WHOLE_GROUP)
    )
    rn_desc = col("n_rows") - col("rn_asc") + 1
    return numbered.rows().select(
        "row_id",
        *RATING_KEY,
        "rn_asc",
        rn_desc.alias("rn_desc"),
        "n_rows",
        greatest(col("n_rows") - last_n + 1, lit(1)).alias("target_prev_rn"),
        (rn_desc <= last_n).alias("is_last_n"),
    )


def rolling_form(games: DataFrame, last_n: int = LAST_N) -> DataFrame:
    """Compute rolling last-n KPIs as of each game."""
    projected = checkpoint(games.select(*RATING_KEY, *GAME_ORDER))
    counts = {
        f"{name}_count_last_n": count_if(col("win_loss") == name)
        for name in COUNTED_OUTCOMES
    }
    rolling_stats = with_rolling_aggregates(
        with_index(projected, RATING_KEY, GAME_ORDER, "game_no"),
        RATING_KEY,
        "game_no",
        last_n,
        {**counts, "first_rating": first("user_rating")},
    )
    games_in_window = least("game_no", lit(last_n))
    return rolling_stats.select(
        "row_id",
        *RATING_KEY,
        "game_no",
        *counts,
        percentage(col("win_count_last_n"), games_in_window).alias("win_pct_last_n"),
        try_subtract("user_rating", "first_rating").alias("rating_change_last_n"),
    )


def leaderboard(games: DataFrame, last_n: int = LAST_N) -> DataFrame:
    """Compute the rank and percentile of each player's current rating within its time class.

    Ranks are derived from a rating histogram to avoid sorting a time class's players in one task.
    """
    players = checkpoint(
        _recent_games(games, RATING_KEY, last_n)
        .withColumns(_rating_columns())
        .select("time_class", "username", "current_rating", "rating_change_last_n")
        .dropna(subset=["time_class", "current_rating"])
    )
    histogram_keys = ["time_class", "current_rating"]
    time_class_window = Window.partitionBy("time_class")
    player_count = F.sum("count").over(time_class_window)
    cumulative_count = F.sum("count").over(time_class_window.orderBy("current_rating"))
    rating_ranks = (
        players.groupBy(*histogram_keys)
        .count()
        .select(
            *histogram_keys,
            (player_count - cumulative_count + 1).alias("rating_rank"),
            player_count.alias("player_count"),
            (100 * cumulative_count / player_count).alias("percentile"),
        )
    )
    return lookup(players, rating_ranks, histogram_keys)


def _recent_games(games: DataFrame, keys: Sequence[str], last_n: int) -> DataFrame:
    if last_n < 1:
        raise ValueError(f"last_n must be at least 1, not {last_n}")
    latest_games = top_rows(games, keys, descending(KPI_ORDER), last_n)
    sorted_games = sort_array(collect_list(struct(*KPI_ORDER)), asc=False)
    return latest_games.groupBy(*keys).agg(sorted_games.alias("recent"))


def _merge_recent_games(game_lists: Column, last_n: int) -> Column:
    return F.slice(sort_array(flatten(game_lists), asc=False), 1, last_n)


def _rating_columns() -> dict[str, Column]:
    newest, oldest = (element_at("recent.user_rating", index) for index in (1, -1))
    return {
        "current_rating": newest,
        "rating_change_last_n": try_subtract(newest, oldest),
    }
