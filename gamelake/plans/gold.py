"""Build the three gold dashboard tables from the persisted silver table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, desc

from gamelake.functions.results import game_count, outcome_counts
from gamelake.operators.concurrent import run_concurrently
from gamelake.operators.ranking import top_rows
from gamelake.plans.kpis import LAST_N, kpis
from gamelake.plans.layout import Layout
from gamelake.plans.silver import read_silver
from gamelake.schemas import GOLD_TABLES, RATING_KEY, SUMMARY_KEY
from gamelake.sources.tables import read_parquet, write_parquet

TOP_OPENING_COUNT = 5
DECISIVE_OUTCOMES = ("win", "loss")


def summary(games: DataFrame) -> DataFrame:
    """Count each player's games by outcome, opening and time class, keeping null group keys."""
    return games.groupBy(*SUMMARY_KEY).agg(game_count())


def win_loss_pivot(games: DataFrame) -> DataFrame:
    """Pivot win and loss counts by player, time class, colour and opening name."""
    return (
        games.filter(col("win_loss").isin(*DECISIVE_OUTCOMES))
        .groupBy(*RATING_KEY, "color_played", "opening")
        .agg(*outcome_counts(DECISIVE_OUTCOMES), game_count().alias("total_games"))
    )


def top_openings(games: DataFrame, count: int = TOP_OPENING_COUNT) -> DataFrame:
    """Return the top ``count`` rows of ``win_loss_pivot`` per player, time class and colour.

    Rows are ranked by total games. Ties are broken by opening name, nulls first.
    """
    order = [desc("total_games"), asc_nulls_first("opening")]
    return top_rows(win_loss_pivot(games), [*RATING_KEY, "color_played"], order, count)


def build_gold(
    spark: SparkSession,
    layout: Layout,
    tables: Sequence[str] = tuple(GOLD_TABLES),
    *,
    last_n: int = LAST_N,
    time_classes: Sequence[str] | None = None,
) -> None:
    """Overwrite the given gold tables, optionally filtering silver to ``time_classes``."""
    games = read_silver(spark, layout.silver, time_classes)
    builders = {
        "summary": summary,
        "kpis": partial(kpis, last_n=last_n),
        "top_openings": top_openings,
    }
    writes = (
        partial(write_parquet, builders[name](games), layout.gold(name))
        for name in tables
    )
    run_concurrently(spark, writes)


def read_gold(spark: SparkSession, layout: Layout, table: str) -> DataFrame:
    """Read a gold table by name."""
    return read_parquet(spark, layout.gold(table), GOLD_TABLES[table])
