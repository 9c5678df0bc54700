"""Resumable month-by-month backfill of the silver table."""

import json
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from gamelake.functions.results import game_count
from gamelake.operators.prefix import PrefixTree
from gamelake.plans.silver import build_silver_games
from gamelake.schemas import ARCHIVE_MONTH, INT, SILVER, schema
from gamelake.sources.files import FileSystem
from gamelake.sources.tables import WriteMode, read_parquet, write_parquet

MONTHS_PER_WRITE = 12
MONTH_SCHEMA = schema(archive_year=INT, archive_month=INT)
PROGRESS_SCHEMA = schema(MONTH_SCHEMA, attempt=INT)


class Backfill:
    """A backfill that stores its silver table, attempts and completed months under ``root``.

    A month is marked complete only after it is written, and each write overwrites its partition.
    Retries are therefore idempotent: partial output from an interrupted attempt is replaced.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._files = FileSystem(spark, root)
        self._games = f"{root}/games"
        self._progress = f"{root}/progress"
        self._attempts = f"{root}/attempts"
        for directory in (self._games, self._progress):
            self._files.make_folder(directory)

    def run(
        self,
        raw_df: DataFrame,
        book: PrefixTree,
        *,
        before: tuple[int, int] | None = None,
        months_per_write: int = MONTHS_PER_WRITE,
    ) -> int:
        """Load the pending months of ``raw_df`` in one attempt and return how many were loaded.

        ``before`` is an exclusive (year, month) upper bound; months at or after it stay pending.
        """
        previous_attempts = [
            name for name in self._files.names(self._attempts) if name.isdigit()
        ]
        attempt = len(previous_attempts) + 1
        self._files.write_text(f"{self._attempts}/{attempt}", "")

        available = raw_df.select(*ARCHIVE_MONTH).distinct().collect()
        completed = self.progress().select(*ARCHIVE_MONTH).collect()
        pending = [
            m
            for m in sorted(set(available) - set(completed))
            if not before or m < before
        ]
        for batch_id, batch in enumerate(batched(pending, months_per_write)):
            self.write_months(raw_df, book, batch)
            records = (
                json.dumps(month.asDict() | {"attempt": attempt}) for month in batch
            )
            self._files.write_text(
                f"{self._progress}/{attempt}-{batch_id}.json", "\n".join(records)
            )
        return len(pending)

    def write_months(
        self, raw_df: DataFrame, book: PrefixTree, months: Sequence[tuple[int, int]]
    ) -> None:
        """Overwrite the given (year, month) partitions without marking them complete."""
        month_filter = reduce(
            operator.or_,
            (
                (col("archive_year") == year) & (col("archive_month") == month)
                for year, month in months
            ),
        )
        write_parquet(
            build_silver_games(
                raw_df.filter(month_filter), book, keep=["row_id", *ARCHIVE_MONTH]
            ),
            self._games,
            mode=WriteMode.REPLACE_PARTITIONS,
            partition_by=ARCHIVE_MONTH,
        )

    def games(self) -> DataFrame:
        """Return the silver rows written so far."""
        return read_parquet(self._spark, self._games, schema(SILVER, MONTH_SCHEMA))

    def progress(self) -> DataFrame:
        """Return the completed months and the attempt that completed each."""
        return self._spark.read.schema(PROGRESS_SCHEMA).json(self._progress)

    def report(self) -> DataFrame:
        """Count games, players and classified games per month; ``attempt`` is null if pending."""
        monthly_counts = (
            self.games()
            .groupBy(*ARCHIVE_MONTH)
            .agg(
                game_count(),
                count_distinct("username").alias("player_count"),
                count("opening").alias("classified_count"),
            )
        )
        return monthly_counts.join(self.progress(), ARCHIVE_MONTH, "left")
