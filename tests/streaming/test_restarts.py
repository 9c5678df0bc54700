"""Streaming tests for restarts, batch replays and late data. All games and files are synthetic."""

import datetime
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from gamelake.schemas import RAW_GAMES
from gamelake.streaming import feeds, gold, mirrors, silver
from tests.support.compare import collect_sorted_tuples
from tests.support.games import (
    DEFAULT_FETCHED_AT,
    make_archive_file,
    to_game_object,
    raw_game,
    write_files,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a feed as one Parquet file and returns the stream."""
    feed_dir = tmp_path / "feed"
    file_counter = count()
    feed_dir.mkdir()

    def append_rows(*rows: dict):
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_GAMES))
        pq.write_table(table, feed_dir / f"{next(file_counter)}.parquet")
        return feeds.read_feed(spark, str(feed_dir), RAW_GAMES)

    return append_rows


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a runner that fails a job between the batch write and the checkpoint commit."""

    def process_batches_with_failure(stream, checkpoint, apply):
        def apply_and_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            raise RuntimeError("stopped")

        feeds.drain(stream, checkpoint, apply_and_fail)

    def run_with_failure(job) -> None:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            for module in (gold, mirrors, silver):
                patch.setattr(module, "drain", process_batches_with_failure)
            job()

    return run_with_failure


@pytest.mark.parametrize(
    ("job", "needs_book", "column", "expected"),
    [
        (gold.keep_summary, True, "game_count", [1, 2]),
        (gold.keep_kpis, False, "win_count", [1, 2]),
        (gold.keep_sessions, False, "row_count", [1, 2]),
        (gold.keep_daily_activity, False, "row_count", [3]),
        (mirrors.match_mirrors, False, "second_row_id", [3]),
        (silver.merge_refetched_games, True, "row_id", [1, 2, 3]),
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    deliver, stop_after_writing, book, layout, job, needs_book, column, expected
):
    job = partial(job, layout=layout, **({"book": book} if needs_book else {}))
    stream_df = deliver(raw_game(1), raw_game(3, "bob", uuid="game-1"))
    stop_after_writing(lambda: job(stream_df))
    assert [
        value for (value,) in collect_sorted_tuples(job(deliver(raw_game(2))), column)
    ] == expected


def test_late_game_merges_two_sessions(deliver, layout):
    assert gold.keep_sessions(deliver(raw_game(0), raw_game(62)), layout).count() == 2
    assert collect_sorted_tuples(
        gold.keep_sessions(deliver(raw_game(31)), layout), "row_count"
    ) == [(3,)]


def test_rows_without_end_time_are_quarantined(spark, deliver, layout):
    late_game = raw_game(
        2, fetched_at=DEFAULT_FETCHED_AT + datetime.timedelta(days=400), uuid="game-1"
    )
    daily_df = gold.keep_daily_activity(
        deliver(raw_game(1), late_game, raw_game(3, end_time=None)), layout
    )
    assert collect_sorted_tuples(daily_df, "row_count", "game_count", "late_rows") == [
        (2, 1, 1)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(layout.quarantine("streamed_without_end")), "row_id"
    ) == [(3,)]


def test_each_raw_file_is_ingested_exactly_once(spark, book, layout, tmp_path):
    def ingest_files(*files: dict):
        root = write_files(tmp_path / "raw", list(files))
        return collect_sorted_tuples(
            silver.ingest_raw_folder(spark, root, book, layout), "username", "game_id"
        )

    first_file = make_archive_file(
        "ann/2024/03/games.json", [to_game_object(raw_game(1))]
    )
    old_file = make_archive_file(
        "007/2020/01/games.json", [to_game_object(raw_game(2))]
    )
    old_file["modified_at"] = datetime.datetime(2020, 2, 1)

    assert ingest_files(
        first_file, make_archive_file("ann/2024/04/games.json", "[{")
    ) == [("ann", "game-1")]
    assert ingest_files() == [("ann", "game-1")]
    assert ingest_files(old_file) == [("007", "game-2"), ("ann", "game-1")]
    hidden_file = make_archive_file(
        "_bob/2024/03/games.json", [to_game_object(raw_game(3))]
    )
    assert ("_bob", "game-3") in ingest_files(
        hidden_file, make_archive_file("_bob/2024/04/games.json", "")
    )
    quarantined = collect_sorted_tuples(
        spark.read.parquet(layout.quarantine("streamed_files")), "path"
    )
    assert quarantined == [("_bob/2024/04/games.json",), ("ann/2024/04/games.json",)]


def test_file_batch_replay_after_failure_is_idempotent(
    spark, stop_after_writing, book, layout, tmp_path
):
    root = write_files(
        tmp_path / "raw", [make_archive_file("ann/games.json", [{"uuid": "a"}])]
    )
    stop_after_writing(lambda: silver.ingest_raw_folder(spark, root, book, layout))
    assert collect_sorted_tuples(
        silver.ingest_raw_folder(spark, root, book, layout), "game_id"
    ) == [("a",)]


def test_batch_reads_only_affected_month_partitions(spark, tmp_path):
    def store_and_read_history(batch_id: int, *days: str):
        batch_df = spark.createDataFrame(
            [[datetime.date.fromisoformat(day)] for day in days], ["day"]
        )
        return feeds.store_batch_and_read_history(
            batch_df, batch_id, str(tmp_path), "day"
        )

    store_and_read_history(0, "1970-01-02", "2023-06-01", "2024-02-29", "2024-03-01")
    history_df = store_and_read_history(1, "1970-01-01", "2024-03-31")
    assert [batch_id for _, batch_id in collect_sorted_tuples(history_df)] == [
        1,
        0,
        0,
        1,
    ]
    assert len({path.split("/")[-3] for path in history_df.inputFiles()}) == 2
