"""Incrementally refresh stored tables when archives are refetched or the opening book changes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from gamelake.functions.results import game_count
from gamelake.operators.joins import lookup
from gamelake.operators.lineage import checkpoint
from gamelake.operators.prefix import PrefixTree
from gamelake.plans.book import with_opening
from gamelake.plans.kpis import LAST_N, kpis
from gamelake.plans.layout import Layout
from gamelake.plans.refetch import (
    affected_players,
    current_games_for_affected_players,
    latest_fetches,
)
from gamelake.plans.silver import clean_games, build_silver_games
from gamelake.schemas import (
    ARCHIVE_KEY,
    ARCHIVE_MONTH,
    TIMESTAMP_NTZ,
    INT,
    KPI_ORDER,
    KPIS,
    OPENING,
    RATING_KEY,
    SILVER,
    SUMMARY,
    SUMMARY_KEY,
    STRING,
    schema,
)
from gamelake.sources.versioned import VersionedTable

SUMMARY_LEDGER_SCHEMA = schema(
    SUMMARY,
    archive_year=INT,
    archive_month=INT,
    refetched_at=TIMESTAMP_NTZ,
    grain=STRING,
)


def get_maintained_silver_table(spark: SparkSession, layout: Layout) -> VersionedTable:
    """Return the silver table that supports incremental per-player updates."""
    path = layout.maintained("games")
    return VersionedTable(
        spark, path, SILVER, partition_by=["time_class"], buckets=layout.buckets
    )


def get_maintained_kpi_table(spark: SparkSession, layout: Layout) -> VersionedTable:
    """Return the KPI table that supports incremental per-player updates."""
    return VersionedTable(
        spark, layout.maintained("kpis"), KPIS, buckets=layout.buckets
    )


def refresh_silver(
    table: VersionedTable, raw: DataFrame, refetched: DataFrame, book: PrefixTree
) -> None:
    """Rebuild refetched players' silver rows, deleting games and time classes no longer present."""
    games = build_silver_games(current_games_for_affected_players(raw, refetched), book)
    table.replace(affected_players(refetched), games)


def compute_kpis_from_raw(raw: DataFrame, last_n: int = LAST_N) -> DataFrame:
    """Compute KPIs directly from raw games, parsing each game only once."""
    return kpis(checkpoint(clean_games(raw).select(*RATING_KEY, *KPI_ORDER)), last_n)


def refresh_kpis(
    table: VersionedTable, raw: DataFrame, refetched: DataFrame, last_n: int = LAST_N
) -> None:
    """Recompute KPIs for refetched players.

    Uses their full history, since a deletion can pull older games into the ``last_n`` window.
    """
    updated_kpis = compute_kpis_from_raw(
        current_games_for_affected_players(raw, refetched), last_n
    )
    table.replace(affected_players(refetched), updated_kpis)


def reclassify(table: VersionedTable, raw: DataFrame, book: PrefixTree) -> DataFrame:
    """Update the openings of stored silver games from a new book and return the changed rows."""
    openings = struct(*OPENING.names)
    stored = table.read().select("row_id", "username", openings.alias("old"))
    classified = with_opening(raw, book).select("row_id", openings.alias("new"))
    changed = checkpoint(
        stored.join(classified, "row_id").filter(col("old") != col("new"))
    )

    def update_openings(games: DataFrame) -> DataFrame:
        joined = lookup(games, changed.select("row_id", "new"), ["row_id"])
        return joined.withColumns({name: col("new")[name] for name in OPENING.names})

    table.update(changed.select("username", "row_id").distinct(), update_openings)
    diff_columns = [
        col(version)[name].alias(f"{version}_{name}")
        for version in ("old", "new")
        for name in OPENING.names
    ]
    return changed.select("row_id", "username", *diff_columns)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Sum game counts, which may be negative, across summaries and drop groups that net to zero."""
    return (
        reduce(
            DataFrame.union, (summary.select(*SUMMARY.names) for summary in summaries)
        )
        .groupBy(*SUMMARY_KEY)
        .agg(F.sum("game_count").alias("game_count"))
        .filter(col("game_count") != 0)
    )


class MaintainedSummary:
    """Opening summary that is updated incrementally using only the refetched archives.

    Alongside player totals, the table stores each archive's contribution and fetch timestamp, so
    a replaced archive can be retracted without reading its old games. Totals and contributions
    change in one atomic commit, which makes applying a fetch idempotent.
    """

    def __init__(self, spark: SparkSession, layout: Layout):
        self._table = VersionedTable(
            spark,
            layout.maintained("summary"),
            SUMMARY_LEDGER_SCHEMA,
            partition_by=["grain"],
            buckets=layout.buckets,
        )

    def exists(self) -> bool:
        """Return whether the summary has been built."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return the current player totals."""
        return _filter_by_grain(self._table.read(), "player").select(*SUMMARY.names)

    def rebuild(self, raw: DataFrame, book: PrefixTree) -> None:
        """Recompute the full summary from ``raw`` and overwrite the table."""
        contributions = _archive_contributions(
            raw.withColumn("refetched_at", lit(None).cast(TIMESTAMP_NTZ)), book
        )
        self._table.overwrite(
            _build_ledger(contributions, merge_summaries(contributions))
        )

    def apply(self, refetched: DataFrame, book: PrefixTree) -> None:
        """Upsert each archive's latest fetch, unless it or a newer one has already been applied."""
        incoming = _archive_contributions(
            latest_fetches(refetched).withColumnRenamed("fetched_at", "refetched_at"),
            book,
        )
        stored = checkpoint(
            self._table.rows_of(incoming.select(*ARCHIVE_KEY).distinct())
        )
        retractions = stored.drop("grain").withColumn("game_count", -col("game_count"))
        newer_keys = _newer_archives(incoming, stored)
        deltas = lookup(
            incoming.unionByName(retractions), newer_keys, ARCHIVE_KEY, "left_semi"
        )
        deltas = checkpoint(deltas)

        group_keys = deltas.select(*SUMMARY_KEY).distinct()
        totals = merge_summaries(
            _filter_by_grain(self._table.rows_of(group_keys), "player"), deltas
        )
        # Player totals are the ledger rows whose archive columns are null.
        contribution_keys = deltas.select(*SUMMARY_KEY, *ARCHIVE_MONTH).distinct()
        self._table.replace(
            contribution_keys.unionByName(group_keys, allowMissingColumns=True),
            _build_ledger(deltas.filter(col("game_count") > 0), totals),
        )


def _archive_contributions(raw: DataFrame, book: PrefixTree) -> DataFrame:
    fetch_columns = [*ARCHIVE_MONTH, "refetched_at"]
    games = build_silver_games(raw, book, keep=fetch_columns)
    return checkpoint(games.groupBy(*SUMMARY_KEY, *fetch_columns).agg(game_count()))


def _newer_archives(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    applied = stored.dropna(subset="refetched_at").select(
        *ARCHIVE_KEY, col("refetched_at").alias("applied_at")
    )
    return checkpoint(
        incoming.select(*ARCHIVE_KEY, "refetched_at")
        .distinct()
        .join(applied.distinct(), ARCHIVE_KEY, "left")
        .filter(col("applied_at").isNull() | (col("refetched_at") > col("applied_at")))
        .select(*ARCHIVE_KEY)
    )


def _filter_by_grain(ledger: DataFrame, grain: str) -> DataFrame:
    return ledger.filter(col("grain") == grain).drop("grain")


def _build_ledger(contributions: DataFrame, totals: DataFrame) -> DataFrame:
    return contributions.withColumn("grain", lit("archive")).unionByName(
        totals.withColumn("grain", lit("player")), allowMissingColumns=True
    )
