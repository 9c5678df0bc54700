"""Incremental streaming jobs for the silver layer. Each processes available data, stops, and can be rerun."""

from pyspark.sql import DataFrame, SparkSession

from gamelake.operators.concurrent import run_concurrently
from gamelake.operators.lineage import checkpoint
from gamelake.operators.prefix import PrefixTree
from gamelake.plans.bronze import explode_games, parse_archive_files, filter_unreadable
from gamelake.plans.layout import Layout
from gamelake.plans.silver import build_silver_games, write_silver
from gamelake.plans.upsert import get_keyed_silver_table, upsert_games
from gamelake.sources.files import FileSystem
from gamelake.sources.raw_folder import read_empty_raw_files, stream_raw_folder
from gamelake.sources.tables import read_parquet, write_parquet
from gamelake.streaming.feeds import drain

QUARANTINE_NAME = "streamed_files"


def append_staged_games(
    files: DataFrame, book: PrefixTree, layout: Layout
) -> DataFrame:
    """Append games from newly arrived files to a silver table and return that table.

    Unreadable files are quarantined. Each micro-batch is parsed once and written to directories
    named after its batch ID, so a retry overwrites its previous output.
    """
    spark = files.sparkSession
    root = layout.stream("staged_games")
    FileSystem(spark, root).make_folder(f"{root}/games")

    def transform_to_silver(parsed_df: DataFrame) -> DataFrame:
        return build_silver_games(
            explode_games(parsed_df), book, keep=["path", "position"]
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(parse_archive_files(batch_df))
        partition = f"batch={batch_id}"
        writes = [
            lambda: write_silver(
                transform_to_silver(parsed_df), f"{root}/games/{partition}"
            ),
            lambda: write_parquet(
                filter_unreadable(parsed_df),
                f"{layout.quarantine(QUARANTINE_NAME)}/{partition}",
            ),
        ]
        run_concurrently(spark, writes)

    drain(files, f"{root}/checkpoint", write_batch)
    return read_parquet(
        spark, f"{root}/games", transform_to_silver(parse_archive_files(files)).schema
    )


def ingest_raw_folder(
    spark: SparkSession, raw_dir: str, book: PrefixTree, layout: Layout
) -> DataFrame:
    """Run ``append_staged_games`` on a raw directory and also quarantine its zero-byte files."""
    games_df = append_staged_games(stream_raw_folder(spark, raw_dir), book, layout)
    write_parquet(
        read_empty_raw_files(spark, raw_dir),
        f"{layout.quarantine(QUARANTINE_NAME)}/batch=-1",
    )
    return games_df


def merge_refetched_games(
    refetched: DataFrame, book: PrefixTree, layout: Layout
) -> DataFrame:
    """Upsert newly arrived games into the keyed silver table and return that table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_games(batch_df, book, layout, batch_id)

    drain(refetched, f"{layout.stream('refetched_games')}/checkpoint", upsert_batch)
    return get_keyed_silver_table(refetched.sparkSession, layout).read()
