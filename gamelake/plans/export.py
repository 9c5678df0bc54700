"""CSV exports for dashboards."""

import posixpath
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when
from pyspark.sql.types import StructType

from gamelake.operators.concurrent import run_concurrently
from gamelake.operators.ordered import with_index
from gamelake.operators.ranking import descending
from gamelake.plans.gold import read_gold
from gamelake.plans.layout import Layout
from gamelake.schemas import GOLD_TABLES, LONG, OPENING, SILVER_GAME, schema
from gamelake.sources.csv_files import (
    publish_csv,
    publish_csv_parts,
    get_latest_published_path,
    read_csv_file,
    read_header,
    write_csv,
)
from gamelake.sources.files import FileSystem
from gamelake.sources.tables import has_parquet_data

SILVER_CSV_SCHEMA = schema(schema(game_rank=LONG), SILVER_GAME)


def export_gold(spark: SparkSession, layout: Layout) -> list[str]:
    """Export each gold table as sorted single-file or multipart CSV; return the exported names.

    Tables without Parquet data are skipped. Single-player exports omit the ``username`` column.
    """

    def export_table(table: str) -> None:
        sorted_df = read_gold(spark, layout, table).orderBy(
            "username", *export_sort_order(table)
        )
        export_df = sorted_df.select(*_exported_schema(layout, table).names)
        if _is_multipart_export(spark, layout):
            publish_csv_parts(export_df, layout.export_folder(table))
        else:
            publish_csv(export_df, layout.export(table))

    existing_tables = [
        table for table in GOLD_TABLES if has_parquet_data(spark, layout.gold(table))
    ]
    run_concurrently(spark, (partial(export_table, table) for table in existing_tables))
    return existing_tables


def export_path(spark: SparkSession, layout: Layout, table: str) -> str:
    """Return the path of a table's CSV file, or the directory of its latest multipart export."""
    if _is_multipart_export(spark, layout):
        return get_latest_published_path(spark, layout.export_folder(table))
    return layout.export(table)


def export_sort_order(table: str) -> list[Column | str]:
    """Return a gold table's per-player sort order. A total order keeps exports deterministic."""
    return {
        "summary": [
            *descending(["time_class", "win_loss", "game_count"]),
            *OPENING.names,
        ],
        "kpis": ["time_class"],
        "top_openings": ["time_class", "color_played", desc("total_games"), "opening"],
    }[table]


def read_export(
    spark: SparkSession, layout: Layout, table: str, *, numbered: bool = False
) -> DataFrame:
    """Read an exported gold table with its schema, adding ``line_no`` if ``numbered`` is set."""
    return read_csv_file(
        spark,
        export_path(spark, layout, table),
        _exported_schema(layout, table),
        numbered=numbered,
    )


def compute_control_totals(
    spark: SparkSession, layout: Layout, tables: Sequence[str]
) -> DataFrame:
    """Compute control totals per file and player by reading back the exported files."""

    def compute_table_totals(table: str) -> DataFrame:
        path = export_path(spark, layout, table)
        wins = col("win_count")
        if table == "summary":
            wins = when(col("win_loss") == "win", col("game_count")).otherwise(0)
        return (
            read_export(spark, layout, table)
            .groupBy(
                lit(posixpath.basename(layout.export(table))).alias("file_name"),
                "username",
                lit(read_header(spark, path)).alias("header"),
            )
            .agg(count(lit(1)).alias("row_count"), F.sum(wins).alias("win_total"))
        )

    totals = run_concurrently(
        spark, (partial(compute_table_totals, table) for table in tables)
    )
    return reduce(DataFrame.unionByName, totals)


def export_silver(
    games: DataFrame, arrival_order: Sequence[str], output_dir: str
) -> None:
    """Export materialized silver rows as CSV.

    The first column, ``game_rank``, is the game's 0-based arrival index per player.
    """
    ranked_df = with_index(games, ["username"], arrival_order, "game_rank", first=0)
    write_csv(ranked_df.select(*SILVER_CSV_SCHEMA.names), output_dir)


def _is_multipart_export(spark: SparkSession, layout: Layout) -> bool:
    if layout.export_parts is None:
        return not FileSystem(spark, layout.root).can_join(layout.root)
    return layout.export_parts


def _exported_schema(layout: Layout, table: str) -> StructType:
    full_schema = GOLD_TABLES[table]
    return full_schema if layout.player is None else StructType(full_schema.fields[1:])
