"""Maintain the silver table keyed by player and game id, and the derived rating history."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from gamelake.functions.times import epoch
from gamelake.operators.concurrent import run_concurrently
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.operators.ordered import Frame, partition_ordered_groups, min_value
from gamelake.operators.prefix import PrefixTree
from gamelake.operators.ranking import descending, top_rows
from gamelake.plans.layout import Layout
from gamelake.plans.refetch import affected_players
from gamelake.plans.silver import DEDUP_ORDER, clean_games, build_silver_games
from gamelake.schemas import (
    BOOLEAN,
    TIMESTAMP_NTZ,
    INT,
    RATING_KEY,
    SILVER,
    STRING,
    schema,
)
from gamelake.sources.tables import write_parquet
from gamelake.sources.versioned import VersionedTable

GAME_KEY = ["username", "game_id"]
KEYED_TABLE = "keyed_games"
KEYED_SILVER_SCHEMA = schema(SILVER, fetched_at=TIMESTAMP_NTZ, action=STRING)
RATING_HISTORY_SCHEMA = schema(
    username=STRING,
    time_class=STRING,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    rating=INT,
    is_current=BOOLEAN,
)


def get_keyed_silver_table(spark: SparkSession, layout: Layout) -> VersionedTable:
    """Return the keyed table. ``action`` is each key's merge result: kept, updated or inserted."""
    path = layout.maintained(KEYED_TABLE)
    return VersionedTable(spark, path, KEYED_SILVER_SCHEMA, buckets=layout.buckets)


def get_rating_history_table(spark: SparkSession, layout: Layout) -> VersionedTable:
    """Return the table that stores the output of ``rating_periods``."""
    path = layout.maintained("rating_history")
    return VersionedTable(spark, path, RATING_HISTORY_SCHEMA, buckets=layout.buckets)


def load_games(raw_df: DataFrame, book: PrefixTree, layout: Layout) -> None:
    """Initialise the keyed table with the latest row per key. Quarantine rows with a null id."""
    table = get_keyed_silver_table(raw_df.sparkSession, layout)
    games_df = _keyed_games(raw_df, book).withColumn("action", lit("kept"))
    quarantine_path = layout.quarantine("loaded_without_id")
    run_concurrently(
        raw_df.sparkSession,
        [
            lambda: table.overwrite(games_df),
            lambda: write_parquet(_filter_missing_id(raw_df), quarantine_path),
        ],
    )


def load_games_if_absent(raw_df: DataFrame, book: PrefixTree, layout: Layout) -> None:
    """Run ``load_games`` unless the keyed table already exists."""
    if not get_keyed_silver_table(raw_df.sparkSession, layout).exists():
        load_games(raw_df, book, layout)


def upsert_games(
    refetched_df: DataFrame,
    book: PrefixTree,
    layout: Layout,
    batch_id: int | None = None,
) -> None:
    """Insert new games and update all columns of existing ones. No rows are deleted.

    An incoming row always replaces a row from the initial load, but replaces a previously merged
    row only if it is newer. The upsert is therefore idempotent and independent of row order and
    batching. Rows with a null id are quarantined in a separate directory per merge. Each streaming
    ``batch_id`` is merged only once.
    """
    table = get_keyed_silver_table(refetched_df.sparkSession, layout)
    old = col("old")
    new = col("new")
    action = col("action")
    should_upsert = (
        old.isNull()
        | (action == "kept")
        | (_dedup_sort_key(new) > _dedup_sort_key(old))
    )
    new_action = (
        when(old.isNull(), "inserted")
        .when(action == "kept", "updated")
        .otherwise(action)
    )

    def merge() -> None:
        source_df = checkpoint(
            _pack_game_struct(_keyed_games(refetched_df, book), "new")
        )
        target_df = _pack_game_struct(
            table.rows_of(source_df.select(*GAME_KEY)), "old", "action"
        )
        upserts_df = source_df.join(target_df, GAME_KEY, "left").filter(should_upsert)
        changed_df = checkpoint(upserts_df.select("new.*", new_action.alias("action")))
        table.replace(changed_df.select(*GAME_KEY), changed_df, batch_id)

    merge_name = f"run-{uuid4().hex}" if batch_id is None else f"batch-{batch_id}"
    quarantine_path = f"{layout.quarantine('merged_without_id')}/merge={merge_name}"
    run_concurrently(
        refetched_df.sparkSession,
        [
            merge,
            lambda: write_parquet(_filter_missing_id(refetched_df), quarantine_path),
        ],
    )


def rating_periods(games_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods per player and time class, each valid until the rating changes.

    When games share a start timestamp, the rating comes from the one with the highest id.
    """
    ratings_df = checkpoint(
        games_df.dropna(subset=["date", "user_rating"])
        .groupBy(*RATING_KEY, "date")
        .agg(max_by("user_rating", "game_id").alias("rating"))
    )
    next_rating_differs = col("following.rating") != col("rating")
    # In descending date order, the running minimum over preceding rows is the next row in time.
    return (
        partition_ordered_groups(ratings_df, RATING_KEY, [epoch() - col("date")])
        .running(following=min_value(struct("date", "rating"), Frame.BEFORE_ROW))
        .running(valid_to=min_value(when(next_rating_differs, col("following.date"))))
        .rows()
        .groupBy(*RATING_KEY, "valid_to", "rating")
        .agg(F.min("date").alias("valid_from"))
        .withColumn("is_current", col("valid_to").isNull())
        .select(*RATING_HISTORY_SCHEMA.names)
    )


def load_rating_history(table: VersionedTable, raw_df: DataFrame) -> None:
    """Initialise the rating history from the latest row per player and game."""
    table.overwrite(
        rating_periods(_deduplicate_by_key(clean_games(raw_df), DEDUP_ORDER))
    )


def merge_rating_history(
    table: VersionedTable, raw_df: DataFrame, refetched_df: DataFrame
) -> None:
    """Recompute refetched players' periods, as late or corrected games may split or merge them."""
    players_df = affected_players(refetched_df)
    affected_games_df = lookup(
        raw_df, players_df, ["username"], "left_semi", spread_by=["row_id"]
    )
    combined_df = affected_games_df.withColumn("is_refetch", lit(False)).unionByName(
        refetched_df.withColumn("is_refetch", lit(True))
    )
    games_df = _deduplicate_by_key(
        clean_games(combined_df), ["is_refetch", *DEDUP_ORDER]
    )
    table.replace(players_df, rating_periods(games_df))


def _filter_missing_id(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(col("uuid").isNull())


def _keyed_games(raw_df: DataFrame, book: PrefixTree) -> DataFrame:
    return _deduplicate_by_key(
        build_silver_games(raw_df, book, keep=DEDUP_ORDER), DEDUP_ORDER
    )


def _deduplicate_by_key(games_df: DataFrame, order_by: list[str]) -> DataFrame:
    return top_rows(
        games_df.filter(col("game_id").isNotNull()), GAME_KEY, descending(order_by)
    )


def _pack_game_struct(
    games_df: DataFrame, struct_name: str, *extra_cols: str
) -> DataFrame:
    return games_df.select(
        *GAME_KEY, struct(*SILVER.names, "fetched_at").alias(struct_name), *extra_cols
    )


def _dedup_sort_key(game: Column) -> Column:
    return struct(*(game[column].alias(column) for column in DEDUP_ORDER))
