"""Jobs for end-to-end pipeline runs and file exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gamelake.functions.results import game_count, outcome_counts
from gamelake.operators.concurrent import run_concurrently
from gamelake.operators.lineage import checkpoint, new_scratch_dir
from gamelake.plans import export, gold, run, silver
from gamelake.queries import inputs
from gamelake.queries.bronze import AS_OF
from gamelake.queries.gold import FAST_TIME_CLASSES
from gamelake.schemas import SILVER
from gamelake.settings import Settings
from gamelake.sources.csv_files import read_csv_folder, write_csv
from gamelake.sources.tables import WriteMode, read_input, read_parquet, write_parquet


def archives_to_exports(
    spark: SparkSession,
    data_dir: str,
    username: str | None = None,
    all_archives: bool = False,
) -> DataFrame:
    """Run the pipeline from ingesting missing archives to export; return the exported KPIs."""
    settings = Settings(
        data_dir=data_dir,
        lake_dir=inputs.lake_dir(spark),
        now=AS_OF,
        username=username,
        all_archives=all_archives,
    )
    return export.read_export(spark, run.run_all(spark, settings), "kpis")


def raw_folder_run(
    spark: SparkSession, data_dir: str, username: str | None = None
) -> DataFrame:
    """Run the pipeline using only raw files and the CSV book; return the exported summary."""
    settings = Settings(lake_dir=inputs.lake_dir(spark), now=AS_OF, username=username)
    files_df = inputs.archive_files(spark, data_dir)
    book_text_df = read_input(spark, data_dir, "opening_csv")
    return export.read_export(
        spark, run.run_files(files_df, book_text_df, settings), "summary"
    )


def single_player_run(
    spark: SparkSession, data_dir: str, username: str = "quorvexbot"
) -> DataFrame:
    """Build silver, gold and exports for one player; return their summary with line numbers."""
    raw_df = inputs.raw_games(spark, data_dir)
    book = inputs.load_opening_book(spark, data_dir)
    layout = run.run_player(raw_df, book, inputs.lake_dir(spark), username)
    return export.read_export(spark, layout, "summary", numbered=True)


def export_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all players' gold tables as CSV files, and return control totals of those files."""
    layout = inputs.create_lake_with_silver(spark, data_dir)
    gold.build_gold(spark, layout)
    return export.compute_control_totals(
        spark, layout, export.export_gold(spark, layout)
    )


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a CSV export with raw games, including multi-line PGN, and read it back."""
    rating_cols = [
        col(side)["rating"].alias(f"{side}_rating") for side in ("white", "black")
    ]
    games_df = inputs.raw_games(spark, data_dir).select(
        "row_id",
        "username",
        "fetched_at",
        "uuid",
        "pgn",
        "rated",
        "time_class",
        *rating_cols,
    )
    export_dir = f"{inputs.lake_dir(spark)}/export/raw_games"
    for export_df in (games_df.select("row_id", "username"), games_df):
        write_csv(export_df, export_dir)
    return read_csv_folder(spark, export_dir, games_df.schema)


def parquet_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare write modes by writing refetched fast games to an existing silver table."""
    book = inputs.load_opening_book(spark, data_dir)
    existing_df = checkpoint(
        silver.build_silver_games(
            inputs.read_raw_games_for_parsing(spark, data_dir), book
        )
    )
    is_fast = col("time_class").isin(FAST_TIME_CLASSES)
    fast_games_df = inputs.refetched_games(spark, data_dir).filter(is_fast)
    incoming_df = checkpoint(silver.build_silver_games(fast_games_df, book))

    def write_and_summarize(mode: WriteMode) -> DataFrame:
        path = new_scratch_dir(spark, mode)
        partition_by = ["time_class"] if mode == WriteMode.REPLACE_PARTITIONS else []
        write_parquet(existing_df, path, partition_by=partition_by)
        try:
            write_parquet(incoming_df, path, mode=mode, partition_by=partition_by)
            write_rejected = False
        except FileExistsError:
            write_rejected = True
        return (
            read_parquet(spark, path, SILVER)
            .groupBy(lit(mode.value).alias("write_mode"), "time_class")
            .agg(
                game_count(),
                *outcome_counts(("win",)),
                lit(write_rejected).alias("refused"),
            )
        )

    summary_dfs = run_concurrently(
        spark, (partial(write_and_summarize, mode) for mode in WriteMode)
    )
    return reduce(DataFrame.union, summary_dfs)
