"""Landing zone for fetched archives, stored as UTF-8 JSON Lines with one record per game.

One folder per archive would produce billions of small files. The data is instead partitioned by
``archive_year=/archive_month=/player_bucket=``, so a single archive can still be read without a
full scan. Each write commits a new layer of these partitions (see ``layers``). Commits are atomic
and never modify existing files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import DataType

from gamelake.functions.archives import (
    VARIANT_MAP_TYPE,
    GAME_VARIANT_SCHEMA,
    allow_duplicate_json_keys,
    extract_game_fields,
)
from gamelake.operators.ordered import partition_ordered_groups, row_count
from gamelake.schemas import (
    ARCHIVE,
    ARCHIVE_KEY,
    ARCHIVE_MONTH,
    BOOLEAN,
    TIMESTAMP_NTZ,
    INT,
    LONG,
    schema,
)
from gamelake.sources.layers import LayerStore
from gamelake.sources.tables import DEFAULT_BUCKETS

LANDING_METADATA = schema(
    ARCHIVE, position=LONG, fetched_at=TIMESTAMP_NTZ, refetched=BOOLEAN
)
PARTITION_COLUMNS = [*ARCHIVE_MONTH, "player_bucket"]
JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class LandingZone:
    """Reads and writes the landed archives under ``root``.

    Input records have the ``LANDING_METADATA`` columns plus ``game``, a struct or map of game
    fields. ``position`` is the game's zero-based index in its archive. Inputs without it are
    numbered by the ``order`` columns and should be materialized or cheap to recompute. The first
    write fixes the number of ``buckets``.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        allow_duplicate_json_keys(spark)
        self._layers = LayerStore(spark, root, buckets)

    def games(self) -> DataFrame:
        """Return all games with the ``LANDING_METADATA`` columns and the declared game fields."""
        return self._typed(self._read())

    def archive(self, username: str, year: int, month: int) -> DataFrame:
        """Return the ``games`` of one archive, scanning only its partitions."""
        archive_filter = (
            (col("archive_year") == year)
            & (col("archive_month") == month)
            & (col("player_bucket") == self._bucket(lit(username)))
            & (col("username") == username)
        )
        return self._typed(self._read().filter(archive_filter))

    def holds_any(self, archives: DataFrame) -> bool:
        """Return whether the landing zone contains a game from any of ``archives``."""
        if not self._layers.used_folders():
            return False
        month = concat_ws("/", *ARCHIVE_MONTH)
        # Safe to collect: the result is bounded by the number of calendar months.
        months = archives.agg(collect_set(month)).first()[0]
        existing_keys = self._read().filter(month.isin(months)).select(*ARCHIVE_KEY)
        return not archives.join(existing_keys.distinct(), ARCHIVE_KEY).isEmpty()

    def append(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Append archives that are not yet in the landing zone."""
        self._layers.commit(self._writer(df, order).json)

    def replace(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Overwrite the archives present in ``df``, leaving all others unchanged."""
        self._layers.commit(
            self._writer(df, order).json, df.select(*ARCHIVE_KEY).distinct()
        )

    def compact(self) -> list[str]:
        """Compact the landing zone into one layer and return the unreferenced folders."""
        self._layers.commit(
            self._writer(self._read(VARIANT_MAP_TYPE), ()).json, alone=True
        )
        return self._layers.unused_folders()

    def _bucket(self, username: Column) -> Column:
        return pmod(xxhash64(username), lit(self._layers.manifest()["buckets"])).cast(
            "int"
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("player_bucket", self._bucket(col("username")))

    def _read(self, game_type: DataType = GAME_VARIANT_SCHEMA) -> DataFrame:
        read_schema = schema(LANDING_METADATA, game=game_type, player_bucket=INT)
        return self._layers.read(read_schema, "json", **JSON_OPTIONS)

    def _writer(self, df: DataFrame, order: Sequence[str]) -> DataFrameWriter:
        """Build a writer that shuffles once to limit the file count and split large archives."""
        df = self._bucketed(df)
        if order:
            archives = partition_ordered_groups(
                df, [*PARTITION_COLUMNS, "username"], order
            ).gathered_by(*PARTITION_COLUMNS)
            numbered = archives.running(number=row_count()).rows()
            df = numbered.withColumn("position", col("number") - 1)
        else:
            df = df.hint("rebalance", *PARTITION_COLUMNS)
        df = df.select(*LANDING_METADATA.names, "game", "player_bucket")
        return df.write.options(**JSON_OPTIONS).partitionBy(*PARTITION_COLUMNS)

    @staticmethod
    def _typed(df: DataFrame) -> DataFrame:
        return df.select(*LANDING_METADATA.names, *extract_game_fields(col("game")))
