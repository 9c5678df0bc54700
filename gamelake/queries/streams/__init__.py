"""Streaming jobs, run by replaying a stored table in batches with a restart for each batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from gamelake.operators.lineage import new_scratch_dir
from gamelake.plans import upsert
from gamelake.queries import inputs
from gamelake.schemas import SILVER
from gamelake.streaming import feeds, gold, mirrors, silver


def stream_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest staged files into silver as they arrive, processing each file exactly once."""
    layout = inputs.create_lake(spark, data_dir)
    book = inputs.load_opening_book(spark, data_dir)
    job = partial(silver.append_staged_games, book=book, layout=layout)
    return _replay_stream(
        inputs.archive_files(spark, data_dir), job, feeds.assign_even_batches("path")
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refetched games into keyed silver, handling duplicate and out-of-order records."""
    layout = inputs.create_lake(spark, data_dir)
    book = inputs.load_opening_book(spark, data_dir)
    upsert.load_games(inputs.read_raw_games_for_parsing(spark, data_dir), book, layout)
    job = partial(silver.merge_refetched_games, book=book, layout=layout)
    return _replay_stream(inputs.refetched_games(spark, data_dir), job).select(
        *SILVER.names
    )


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the opening summary from a stream of games."""
    layout = inputs.create_lake(spark, data_dir)
    book = inputs.load_opening_book(spark, data_dir)
    job = partial(gold.keep_summary, book=book, layout=layout)
    return _replay_stream(inputs.read_raw_games_for_parsing(spark, data_dir), job)


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the KPIs from an out-of-order stream of games."""
    job = partial(gold.keep_kpis, layout=inputs.create_lake(spark, data_dir))
    return _replay_stream(inputs.raw_games(spark, data_dir), job)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and active players by event date, including and reporting late arrivals."""
    job = partial(gold.keep_daily_activity, layout=inputs.create_lake(spark, data_dir))
    return _replay_stream(inputs.raw_games(spark, data_dir).drop("pgn"), job)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain player sessions, extending and merging them as late games arrive."""
    job = partial(gold.keep_sessions, layout=inputs.create_lake(spark, data_dir))
    return _replay_stream(inputs.raw_games(spark, data_dir), job)


def stream_mirror_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match both archive owners' copies of a game as they are fetched and check consistency."""
    raw = inputs.raw_games(spark, data_dir).drop("pgn")
    job = partial(mirrors.match_mirrors, layout=inputs.create_lake(spark, data_dir))
    return _replay_stream(
        raw, job, feeds.assign_chronological_batches(raw, "fetched_at")
    )


def _replay_stream(
    df: DataFrame, job: Callable[[DataFrame], DataFrame], batch: Column | None = None
) -> DataFrame:
    batch = feeds.assign_even_batches("row_id") if batch is None else batch
    return feeds.replay(df, batch, new_scratch_dir(df.sparkSession, "replay"), job)
