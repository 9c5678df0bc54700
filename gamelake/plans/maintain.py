"""Incrementally refresh all maintained tables from the refetched archives."""

from pyspark.sql import DataFrame

from gamelake.operators.concurrent import run_concurrently
from gamelake.operators.prefix import PrefixTree
from gamelake.plans import refresh, upsert
from gamelake.plans.layout import Layout
from gamelake.plans.silver import build_silver_games


def refresh_all(
    raw: DataFrame, refetched: DataFrame, book: PrefixTree, layout: Layout
) -> None:
    """Apply ``refetched``, which contains all refetches to date, to each maintained table.

    Missing tables are first built from ``raw``. Each step commits independently and is idempotent,
    so an interrupted run can safely be restarted.
    """
    spark = raw.sparkSession

    def update_silver() -> None:
        table = refresh.get_maintained_silver_table(spark, layout)
        if not table.exists():
            table.overwrite(build_silver_games(raw, book))
        refresh.refresh_silver(table, raw, refetched, book)

    def update_summary() -> None:
        table = refresh.MaintainedSummary(spark, layout)
        if not table.exists():
            table.rebuild(raw, book)
        table.apply(refetched, book)

    def update_kpis() -> None:
        table = refresh.get_maintained_kpi_table(spark, layout)
        if not table.exists():
            table.overwrite(refresh.compute_kpis_from_raw(raw))
        refresh.refresh_kpis(table, raw, refetched)

    def upsert_games() -> None:
        upsert.load_games_if_absent(raw, book, layout)
        upsert.upsert_games(refetched, book, layout)

    def merge_ratings() -> None:
        table = upsert.get_rating_history_table(spark, layout)
        if not table.exists():
            upsert.load_rating_history(table, raw)
        upsert.merge_rating_history(table, raw, refetched)

    run_concurrently(
        spark, [update_silver, update_summary, update_kpis, upsert_games, merge_ratings]
    )
