"""A versioned Parquet table with atomic, incremental updates. See ``layers``."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gamelake.operators.joins import Lookup, total_bytes
from gamelake.schemas import LONG, schema
from gamelake.sources.files import FileSystem
from gamelake.sources.layers import LayerStore
from gamelake.sources.tables import DEFAULT_BUCKETS, WriteMode, write_parquet

BUCKET_COLUMN = "bucket"
TARGET_FILE_BYTES = 128 << 20


class CompactionResult(NamedTuple):
    """File counts and sizes before and after compaction, and superseded folders left to delete."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int
    unused_folders: list[str]


class VersionedTable:
    """A table under ``root`` with schema ``columns``, hash-bucketed on the ``bucket_by`` column.

    The first write fixes the number of ``buckets``. A ``keys`` argument holds distinct rows over a
    subset of the columns that includes ``bucket_by``. Keys are matched with null-safe equality and
    should be materialized or cheap to recompute.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: StructType,
        *,
        bucket_by: str = "username",
        partition_by: Sequence[str] = (),
        buckets: int = DEFAULT_BUCKETS,
    ):
        self._columns = columns
        self._bucket_by = bucket_by
        self._partition_by = partition_by
        self._files = FileSystem(spark, root)
        self._layers = LayerStore(spark, root, buckets)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "VersionedTable":
        """Open an existing table using the schema and layout in its manifest."""
        manifest = LayerStore(spark, root, DEFAULT_BUCKETS).manifest()
        if "columns" not in manifest:
            raise FileNotFoundError(f"there is no versioned table at {root}")
        return cls(
            spark, root, StructType.fromJson(manifest["columns"]), **manifest["layout"]
        )

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self._layers.manifest()["number"] > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later updates do not affect the returned DataFrame."""
        return self._bucketed_rows().drop(BUCKET_COLUMN)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return rows matching ``keys``, using bucket pruning. Small key sets avoid a shuffle."""
        bucket_ids, key_bytes = keys.agg(
            collect_set(self._bucket()), total_bytes(keys)
        ).first()
        df = (
            self._bucketed_rows()
            .filter(col(BUCKET_COLUMN).isin(bucket_ids))
            .drop(BUCKET_COLUMN)
        )
        strategy = Lookup.choose(df, keys, keys.columns, key_bytes)
        return strategy.join(df, keys, keys.columns, "left_semi")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, alone=True)

    def append(self, df: DataFrame) -> None:
        self._commit(df)

    def replace(
        self, keys: DataFrame, df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Delete the rows matching ``keys`` and insert ``df``, without reading existing data.

        A streaming ``batch_id`` is committed with the data, so replayed batches are skipped.
        """
        if batch_id is None:
            self._commit(df, replaced=keys)
        elif batch_id > self._layers.manifest()["last_batch"]:
            self._commit(df, replaced=keys, last_batch=batch_id)

    def update(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Apply ``transform`` to the rows matching ``keys`` and replace them with the result."""
        self.replace(keys, transform(self.rows_of(keys)), batch_id)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
        """Compact the table into one layer with files of about ``target_bytes``, if needed.

        After the commit, superseded layers written by this run are deleted, so DataFrames read
        earlier must not be reused. Superseded layers from earlier runs are only reported.
        """
        usage_before = self._usage()
        if self._layers.manifest().get("compacted_to") != target_bytes:
            range_cols = [self._bucket(), *self._partition_by, self._bucket_by]
            num_files = max(math.ceil(usage_before[1] / target_bytes), 1)
            df = self.read().repartitionByRange(
                num_files, *range_cols, xxhash64(*self._columns.names)
            )
            self._commit(df, alone=True, compacted_to=target_bytes)
        self._layers.remove_own_unused()
        return CompactionResult(
            *usage_before, *self._usage(), self._layers.unused_folders()
        )

    def _usage(self) -> tuple[int, int]:
        sizes = (self._files.size(folder) for folder in self._layers.used_folders())
        return len(self.read().inputFiles()), sum(sizes)

    def _bucketed_rows(self) -> DataFrame:
        return self._layers.read(
            schema(self._columns, **{BUCKET_COLUMN: LONG}), "parquet"
        )

    def _commit(self, df: DataFrame, compacted_to: int | None = None, **kwargs) -> None:
        def write(folder: str) -> None:
            write_parquet(
                df.select(*self._columns.names, self._bucket().alias(BUCKET_COLUMN)),
                folder,
                mode=WriteMode.FAIL_IF_EXISTS,
                partition_by=[BUCKET_COLUMN, *self._partition_by],
                rebalance=compacted_to is None,
            )

        layout = {
            "bucket_by": self._bucket_by,
            "partition_by": list(self._partition_by),
        }
        schema_json = self._columns.jsonValue()
        self._layers.commit(
            write,
            columns=schema_json,
            layout=layout,
            compacted_to=compacted_to,
            **kwargs,
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._bucket_by), lit(self._layers.manifest()["buckets"]))
