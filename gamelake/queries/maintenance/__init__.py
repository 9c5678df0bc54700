"""Incremental maintenance of stored tables after archive refetches or opening book updates."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from gamelake.functions.results import game_count, outcome_counts
from gamelake.operators.joins import null_safe_join
from gamelake.plans import refetch, refresh, silver, upsert
from gamelake.plans.book import build_opening_book
from gamelake.plans.warehouse import Warehouse
from gamelake.queries import inputs
from gamelake.queries.book import openings_csv_scan
from gamelake.schemas import KPI_VALUES, RATING_KEY, SILVER, SUMMARY_KEY
from gamelake.sources.files import FileSystem
from gamelake.sources.versioned import TARGET_FILE_BYTES, VersionedTable
from gamelake.streaming.feeds import REPLAY_BATCHES, assign_even_batches


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refetched games into silver, keyed by player and game ID, and return the table."""
    layout = inputs.create_lake(spark, data_dir)
    book = inputs.load_opening_book(spark, data_dir)
    upsert.load_games(inputs.read_raw_games_for_parsing(spark, data_dir), book, layout)
    upsert.upsert_games(inputs.refetched_games(spark, data_dir), book, layout)
    return (
        upsert.get_keyed_silver_table(spark, layout)
        .read()
        .select(*SILVER.names, "action")
    )


def silver_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Upsert several batches into the keyed silver table, then compact and return it."""
    layout = inputs.create_lake(spark, data_dir)
    book = inputs.load_opening_book(spark, data_dir)
    upsert.load_games(inputs.read_raw_games_for_parsing(spark, data_dir), book, layout)
    refetched = inputs.refetched_games(spark, data_dir)
    for batch in range(REPLAY_BATCHES):
        upsert.upsert_games(
            refetched.filter(assign_even_batches("row_id") == batch),
            book,
            layout,
            batch,
        )
    table = VersionedTable.open(spark, layout.maintained(upsert.KEYED_TABLE))
    report = table.compact(target_bytes)._asdict()
    FileSystem(spark, layout.root).write_text(
        f"{layout.root}/compaction.json", json.dumps(report)
    )
    return table.read().select(*SILVER.names)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, incrementally load the refetched games, and return all its games."""
    layout = inputs.create_lake(spark, data_dir)
    book = inputs.load_opening_book(spark, data_dir)
    silver_table = upsert.get_keyed_silver_table(spark, layout)
    warehouse = Warehouse(spark, layout)
    upsert.load_games(inputs.read_raw_games_for_parsing(spark, data_dir), book, layout)
    warehouse.load(silver_table.read())
    upsert.upsert_games(inputs.refetched_games(spark, data_dir), book, layout)
    warehouse.load(silver_table.read().filter(col("action") != "kept"))
    return warehouse.games()


def silver_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver for refetched players only and return totals per player and time class."""
    raw = inputs.read_raw_games_for_parsing(spark, data_dir)
    refetched = inputs.refetched_games(spark, data_dir)
    book = inputs.load_opening_book(spark, data_dir)
    table = refresh.get_maintained_silver_table(
        spark, inputs.create_lake(spark, data_dir)
    )
    table.overwrite(silver.build_silver_games(raw, book))
    refresh.refresh_silver(table, inputs.raw_games(spark, data_dir), refetched, book)

    totals = (
        table.read()
        .groupBy(*RATING_KEY)
        .agg(
            game_count(),
            *outcome_counts(("win",)),
            F.sum("user_rating").alias("rating_total"),
            F.max("date").alias("latest_date"),
        )
    )
    rebuilt_players = refetch.affected_players(refetched).withColumn(
        "rebuilt", lit(True)
    )
    return totals.join(rebuilt_players, "username", "left").fillna({"rebuilt": False})


def gold_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply refetched archives to the stored summary and return it with game count deltas."""
    book = inputs.load_opening_book(spark, data_dir)
    summary = refresh.MaintainedSummary(spark, inputs.create_lake(spark, data_dir))
    summary.rebuild(inputs.read_raw_games_for_parsing(spark, data_dir), book)
    previous_summary = summary.read().withColumnRenamed("game_count", "before")
    summary.apply(inputs.refetched_games(spark, data_dir), book)

    count_change = col("game_count") - zeroifnull("before")
    joined = null_safe_join(summary.read(), previous_summary, SUMMARY_KEY, "left")
    return joined.withColumn("count_change", count_change).drop("before")


def gold_kpis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute KPIs for refetched players and return the table with changed rows flagged."""
    raw = inputs.raw_games(spark, data_dir)
    kpi_struct = struct(*KPI_VALUES.names)
    table = refresh.get_maintained_kpi_table(spark, inputs.create_lake(spark, data_dir))
    table.overwrite(refresh.compute_kpis_from_raw(raw))
    previous_kpis = table.read().select(*RATING_KEY, kpi_struct.alias("before"))
    refresh.refresh_kpis(table, raw, inputs.refetched_games(spark, data_dir))

    joined = null_safe_join(table.read(), previous_kpis, RATING_KEY, "left")
    return joined.withColumn("changed", ~kpi_struct.eqNullSafe(col("before"))).drop(
        "before"
    )


def rating_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's rating validity intervals after merging late and corrected games."""
    raw = inputs.raw_games(spark, data_dir)
    table = upsert.get_rating_history_table(spark, inputs.create_lake(spark, data_dir))
    upsert.load_rating_history(table, raw)
    upsert.merge_rating_history(table, raw, inputs.refetched_games(spark, data_dir))
    return table.read()


def opening_reclassify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify silver with the CSV opening book and return the games whose opening changed."""
    table = refresh.get_maintained_silver_table(
        spark, inputs.create_lake(spark, data_dir)
    )
    table.overwrite(inputs.load_silver_games(spark, data_dir))
    new_book = build_opening_book(openings_csv_scan(spark, data_dir))
    return refresh.reclassify(
        table, inputs.read_raw_games_for_parsing(spark, data_dir), new_book
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect games added, removed or changed upstream between two fetches of an archive."""
    raw = inputs.raw_games(spark, data_dir)
    refetched = inputs.refetched_games(spark, data_dir)
    return refetch.detect_changes(raw, refetched)


def stale_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives staged before month end, which stay incomplete if later fetches skip them."""
    raw = inputs.raw_games(spark, data_dir)
    refetched = inputs.refetched_games(spark, data_dir)
    return refetch.find_stale_archives(raw, refetched)
