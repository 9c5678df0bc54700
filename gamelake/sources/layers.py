"""Merge-on-read storage with atomic commits whose cost is proportional to the change.

Data files are immutable. A commit writes a new *layer* containing its rows and the delete keys that
invalidate matching rows in all earlier layers. It then publishes a small manifest listing the
layers. Readers see the previous snapshot until the manifest exists, and filter out the replaced
rows afterwards. A store supports only one writer at a time.
"""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import AtomicType, StructType

from gamelake.operators.joins import Lookup, total_bytes
from gamelake.schemas import STRING, schema
from gamelake.sources.files import FileSystem
from gamelake.sources.tables import create_empty_df, materialize_table

# Layer folders use Hive-style partition names, so scans expose each row's layer in this column.
LAYER = "write"
REPLACED_KEYS_DIR = "_replaced"

_written_by_this_run: set[str] = set()


class LayerStore:
    """Manages the layers under ``root``. The first commit fixes the number of ``buckets``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self._spark = spark
        self._root = root
        self._files = FileSystem(spark, root)
        self._unwritten = {
            "number": 0,
            "buckets": buckets,
            "last_batch": -1,
            "layers": [],
        }

    def manifest(self) -> dict:
        """Return the latest manifest: ``number``, ``buckets``, ``last_batch`` and ``layers``."""
        names = self._files.names(f"{self._root}/_versions")
        published = [name for name in names if name.endswith(".json")]
        if not published:
            return self._unwritten
        return json.loads(
            self._files.read_text(f"{self._root}/_versions/{published[-1]}")
        )

    def read(self, columns: StructType, data_format: str, **options) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        layers = self.manifest()["layers"]
        if not layers:
            return create_empty_df(self._spark, columns)
        reader = self._spark.read.schema(schema(columns, **{LAYER: STRING})).format(
            data_format
        )
        df = reader.load(
            list(map(self._folder, layers)), basePath=self._root, **options
        )
        for key in sorted({tuple(layer["key"]) for layer in layers if layer["key"]}):
            layers_for_key = [layer for layer in layers if tuple(layer["key"]) == key]
            df = self._without_replaced(df, list(key), layers_for_key)
        return df.select(*columns.names)

    def commit(
        self,
        write_layer: Callable[[str], None],
        replaced: DataFrame | None = None,
        *,
        alone: bool = False,
        **metadata,
    ) -> None:
        """Commit a new layer written by ``write_layer`` and record ``metadata`` in the manifest.

        ``replaced`` holds distinct delete keys: earlier rows that match one on all its columns are
        superseded. If ``alone`` is set, the new layer replaces all earlier layers.
        """
        manifest = self.manifest()
        version = manifest["number"] + 1
        layer = {"name": f"v{version:012}-{uuid4().hex}", "key": []}
        folder = self._folder(layer)
        _written_by_this_run.add(folder)
        write_layer(folder)
        if replaced is not None and manifest["layers"]:
            keys = replaced.withColumn("replaced_by", lit(layer["name"]))
            keys = materialize_table(keys, f"{folder}/{REPLACED_KEYS_DIR}/keys")
            layer |= {
                "key": replaced.columns,
                "key_bytes": keys.agg(total_bytes(keys)).first()[0],
            }
        layers = [layer] if alone else [*manifest["layers"], layer]
        self._files.write_text(
            f"{self._root}/_versions/{version:012}.json",
            json.dumps(manifest | metadata | {"number": version, "layers": layers}),
        )

    def used_folders(self) -> list[str]:
        return [self._folder(layer) for layer in self.manifest()["layers"]]

    def unused_folders(self) -> list[str]:
        """Return the unreferenced layer folders left by older versions and aborted commits."""
        names = (
            name
            for name in self._files.names(self._root)
            if name.startswith(f"{LAYER}=")
        )
        return sorted(
            {f"{self._root}/{name}" for name in names} - set(self.used_folders())
        )

    def remove_own_unused(self) -> None:
        """Delete unreferenced layers written by this run, never those written by other runs."""
        for folder in _written_by_this_run.intersection(self.unused_folders()):
            self._files.remove(folder)
            _written_by_this_run.remove(folder)

    def _folder(self, layer: dict) -> str:
        return f"{self._root}/{LAYER}={layer['name']}"

    def _without_replaced(
        self, df: DataFrame, key: list[str], layers: list[dict]
    ) -> DataFrame:
        paths = (f"{self._folder(layer)}/{REPLACED_KEYS_DIR}/keys" for layer in layers)
        key_schema = schema(df.select(key).schema, replaced_by=STRING)
        keys = self._spark.read.schema(key_schema).parquet(*paths)
        if len(layers) > 1:
            keys = keys.groupBy(key).agg(F.max("replaced_by").alias("replaced_by"))
        strategy = Lookup.choose(
            df, keys, key, sum(layer["key_bytes"] for layer in layers)
        )
        is_live = col("replaced_by").isNull() | (col(LAYER) >= col("replaced_by"))
        salt_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        return (
            strategy.join(df, keys, key, spread_by=salt_cols)
            .filter(is_live)
            .drop("replaced_by")
        )
