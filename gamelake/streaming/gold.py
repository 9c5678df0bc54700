"""Gold aggregates maintained incrementally from a stream of raw games.

Archives can arrive months late, so no watermark could safely finalize a group. State is therefore
kept in the result table rather than a state store: each micro-batch is aggregated, merged with the
affected rows, and committed together with its batch ID. Each job processes all available data and
returns the resulting table snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if, lit

from gamelake.functions.results import game_count, outcome_counts
from gamelake.functions.times import days_interval, from_epoch_seconds, add_seconds
from gamelake.operators.concurrent import run_concurrently
from gamelake.operators.intervals import with_sessions
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.operators.ordered import partition_ordered_groups
from gamelake.operators.prefix import PrefixTree
from gamelake.plans.gold import summary
from gamelake.plans.kpis import (
    KPIS_WITH_STATE_SCHEMA,
    LAST_N,
    aggregate_kpi_states,
    merge_states,
    with_kpis,
)
from gamelake.plans.layout import Layout
from gamelake.plans.players import SESSION_GAP_SECONDS, filter_live_games
from gamelake.plans.refresh import merge_summaries
from gamelake.plans.silver import clean_games, clean_time_class, build_silver_games
from gamelake.schemas import (
    DATE,
    TIMESTAMP_NTZ,
    KPI_ORDER,
    KPIS,
    LONG,
    RATING_KEY,
    SUMMARY,
    SUMMARY_KEY,
    STRING,
    schema,
)
from gamelake.sources.tables import write_parquet
from gamelake.sources.versioned import VersionedTable
from gamelake.streaming.feeds import drain, store_batch_and_read_history

LATE_AFTER_DAYS = 35
DAILY_ACTIVITY = schema(
    day=DATE,
    time_class=STRING,
    row_count=LONG,
    game_count=LONG,
    player_count=LONG,
    late_rows=LONG,
)
SESSIONS = schema(
    username=STRING,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    row_count=LONG,
    win_count=LONG,
)


def keep_summary(raw: DataFrame, book: PrefixTree, layout: Layout) -> DataFrame:
    """Incrementally update and return the opening summary."""
    root = layout.stream("summary")
    table = VersionedTable(
        raw.sparkSession, f"{root}/table", SUMMARY, buckets=layout.buckets
    )

    def upsert_batch(games: DataFrame, batch_id: int) -> None:
        batch_summary = checkpoint(summary(games))
        keys = batch_summary.select(*SUMMARY_KEY)
        table.update(
            keys, lambda existing: merge_summaries(existing, batch_summary), batch_id
        )

    drain(
        build_silver_games(raw, book, keep=[]).select(*SUMMARY_KEY),
        f"{root}/checkpoint",
        upsert_batch,
    )
    return table.read()


def keep_kpis(raw: DataFrame, layout: Layout, last_n: int = LAST_N) -> DataFrame:
    """Update and return the KPIs. The ``last_n`` games are chosen by event time, not arrival."""
    spark = raw.sparkSession
    root = layout.stream("kpis")
    table = VersionedTable(
        spark, f"{root}/table", KPIS_WITH_STATE_SCHEMA, buckets=layout.buckets
    )

    def upsert_batch(games: DataFrame, batch_id: int) -> None:
        batch_states = checkpoint(
            aggregate_kpi_states(checkpoint(games), RATING_KEY, last_n)
        )

        def merge_kpis(existing: DataFrame) -> DataFrame:
            return with_kpis(
                merge_states(
                    existing.select(*batch_states.columns).union(batch_states), last_n
                )
            )

        table.update(batch_states.select(*RATING_KEY), merge_kpis, batch_id)

    drain(
        clean_games(raw).select(*RATING_KEY, *KPI_ORDER),
        f"{root}/checkpoint",
        upsert_batch,
    )
    return table.read().select(*KPIS.names)


def keep_sessions(
    raw: DataFrame, layout: Layout, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Incrementally update and return each player's sessions.

    Each new game starts as its own session and is then merged with the player's existing sessions,
    so a late game can extend a session or bridge two.
    """
    root = layout.stream("sessions")
    table = VersionedTable(
        raw.sparkSession, f"{root}/table", SESSIONS, buckets=layout.buckets
    )

    def upsert_batch(games: DataFrame, batch_id: int) -> None:
        batch_sessions = checkpoint(
            filter_live_games(games)
            .groupBy("username", "date", "ended_at")
            .agg(game_count(), *outcome_counts(("win",)))
        )
        time_bounds = batch_sessions.groupBy("username").agg(
            add_seconds(F.min("date"), lit(-gap_seconds)).alias("earliest"),
            add_seconds(F.max("ended_at"), lit(gap_seconds)).alias("latest"),
        )
        existing = checkpoint(
            lookup(
                table.rows_of(time_bounds.select("username")), time_bounds, ["username"]
            )
            .filter("session_end >= earliest AND session_start <= latest")
            .select(*SESSIONS.names)
        )
        merged = checkpoint(
            _merge_sessions(existing.union(batch_sessions), gap_seconds)
        )
        stale_keys = existing.subtract(merged).select("username", "session_start")
        table.replace(stale_keys, merged.subtract(existing), batch_id)

    columns = [*RATING_KEY, "date", "ended_at", "duration", "win_loss"]
    drain(clean_games(raw).select(*columns), f"{root}/checkpoint", upsert_batch)
    return table.read()


def keep_daily_activity(raw: DataFrame, layout: Layout) -> DataFrame:
    """Update and return row, game, player and late-row counts by game end date and time class.

    Distinct game and player counts are not additive, so a narrow fact table is stored, partitioned
    by month. Days affected by a batch are recomputed from only their month partitions. Rows
    without a valid end time are quarantined.
    """
    spark = raw.sparkSession
    root = layout.stream("daily_activity")
    # One bucket is enough for a table with only a few rows per day.
    table = VersionedTable(
        spark, f"{root}/table", DAILY_ACTIVITY, bucket_by="day", buckets=1
    )
    quarantine_dir = layout.quarantine("streamed_without_end")
    ended_at = from_epoch_seconds(col("end_time"))
    is_late = col("fetched_at") - ended_at > days_interval(LATE_AFTER_DAYS)

    def recompute_affected_days(df: DataFrame, batch_id: int) -> None:
        day = ended_at.cast("date").alias("day")
        facts = df.select(
            day, clean_time_class(), "username", "uuid", is_late.alias("is_late")
        )
        facts = checkpoint(facts)
        # Safe to broadcast: the years 1 to 9999 contain fewer than four million days.
        affected_days = facts.select("day").distinct()
        history = store_batch_and_read_history(facts, batch_id, f"{root}/facts", "day")
        daily_counts = _aggregate_daily_activity(
            history.join(broadcast(affected_days), "day", "left_semi")
        )
        table.replace(affected_days, daily_counts, batch_id)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        valid_df = df.filter(ended_at.isNotNull())
        invalid_df = df.filter(ended_at.isNull())
        run_concurrently(
            spark,
            [
                lambda: recompute_affected_days(valid_df, batch_id),
                lambda: write_parquet(invalid_df, f"{quarantine_dir}/batch={batch_id}"),
            ],
        )

    drain(raw, f"{root}/checkpoint", process_batch)
    return table.read()


def _merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    aggs = [
        F.max("session_end").alias("session_end"),
        *(F.sum(column).alias(column) for column in ("row_count", "win_count")),
    ]
    # Partial sessions with the same start always merge. Combining them first gives a total order.
    starts = partial_sessions.groupBy(
        "username", col("session_start").alias("start")
    ).agg(*aggs)
    groups = partition_ordered_groups(checkpoint(starts), ["username"], ["start"])
    sessions = with_sessions(groups, "start", "session_end", gap_seconds)
    return sessions.groupBy("username", "session_start").agg(*aggs)


def _aggregate_daily_activity(facts: DataFrame) -> DataFrame:
    num_games = count_distinct("uuid") + count_if(col("uuid").isNull())
    return facts.groupBy("day", "time_class").agg(
        count("day").alias("row_count"),
        num_games.alias("game_count"),
        count_distinct("username").alias("player_count"),
        count_if("is_late").alias("late_rows"),
    )
