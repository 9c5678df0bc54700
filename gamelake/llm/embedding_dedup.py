"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, cosine similarity maps to Euclidean distance. Each hash table bins several
Gaussian projections, and vectors that fall in the same bin for all of them share a bucket. Exact
cosine similarity is computed only within buckets, and only in the first table where a pair collides.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from gamelake.llm.support.arrays import (
    concat_ranges,
    run_ends,
    hash_uint64,
    slice_by_size,
    rebatch_by_key,
)
from gamelake.llm.support.links import (
    LINK_REPORT_SCHEMA,
    build_link_report,
    with_clusters,
)
from gamelake.llm.support.storage import SaveFn, write_and_reload, scratch
from gamelake.llm.support.vectors import (
    to_matrix,
    get_max_dimension,
    is_valid_vector,
    normalise_vectors,
    rescale_vectors,
    vector_key,
)

# Bucket width as a multiple of the maximum distance between linked vectors.
BUCKET_WIDTH_FACTOR = 5
# Vectors and directions are rounded to multiples of this. Their dot products are then exact, so
# bucket assignment is identical on every machine regardless of summation order.
QUANTIZATION_STEP = 2.0**-20
PAIRS_PER_BATCH = 1 << 18
COMPONENTS_PER_BATCH = 1 << 20


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    num_projections: int = 10,
    miss_probability: float = 1e-4,
    page_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns each row's ``vec_id``, ``n_links``, ``component_id`` (the minimum ``vec_id`` in its
    connected component) and ``kept`` (whether the row has that ID). Uses enough hash tables, each
    with ``num_projections`` projections, to miss a pair exactly at the threshold with at most
    ``miss_probability``. Each extra projection makes random collisions about four times rarer and
    requires 20% more tables. Buckets larger than ``page_rows`` are split into pages, which are
    compared pairwise across tasks.

    Rows are never linked if the label is null or the vector is null, empty, zero or has a null or
    non-finite component. Short vectors are zero-padded. Duplicate rows link to each other. A row
    with a null ``vec_id`` links normally, but never supplies the component ID and is not kept.
    Empty input gives empty output, and other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vector = when(
        is_valid_vector("embedding") & col("label").isNotNull(), col("embedding")
    )
    rows = embeddings.select("vec_id", "label", vector.alias("vector"))
    rows = rows.withColumn("key", vector_key("label", "vector"))
    with scratch(rows.sparkSession) as save:
        distinct_vectors = save(
            rows.filter(col("vector").isNotNull())
            .groupBy("key", "label", "vector")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first"))
            .withColumn("item", monotonically_increasing_id())
        )
        dimension = get_max_dimension(distinct_vectors)
        tables = HashTables.draw(
            dimension, threshold, num_projections, miss_probability, seed
        )
        link_reports = _compare_tiles(
            _build_tiles(distinct_vectors, tables, page_rows, save), tables, threshold
        )
        clusters = save(
            with_clusters(distinct_vectors, link_reports, save).select(
                "key", "leader", "n_links"
            )
        )
        component_id = coalesce("leader", "vec_id")
        return write_and_reload(
            rows.join(clusters, "key", "left").select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
            )
        )


@dataclass(frozen=True)
class HashTables:
    """LSH tables: Gaussian ``directions`` (dimension, table, projection) and random ``shifts``."""

    directions: np.ndarray
    shifts: np.ndarray
    step: float

    @classmethod
    def draw(
        cls,
        dimension: int,
        threshold: float,
        num_projections: int,
        miss_probability: float,
        seed: int,
    ) -> "HashTables":
        table_collision_prob = (
            collision_probability(BUCKET_WIDTH_FACTOR) ** num_projections
        )
        num_tables = math.ceil(
            math.log(miss_probability) / math.log1p(-table_collision_prob)
        )
        rng = np.random.default_rng(seed)
        directions = _quantize(
            rng.standard_normal((dimension, num_tables, num_projections))
        )
        bucket_width = BUCKET_WIDTH_FACTOR * math.sqrt(2 - 2 * threshold)
        return cls(directions, rng.random((num_tables, num_projections)), bucket_width)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table, as a hash of its binned projections."""
        unit_vectors = _quantize(normalise_vectors(vectors))
        multipliers = hash_uint64(
            np.arange(1, self.shifts.shape[1] + 1, dtype=np.uint64)
        ).view(np.int64)
        buckets = [
            np.floor(
                unit_vectors @ self.directions[:, table] / self.step + shifts
            ).astype(int)
            @ multipliers
            for table, shifts in enumerate(self.shifts)
        ]
        return np.stack(buckets, axis=1)


def collision_probability(bucket_width: float) -> float:
    """Return the probability that two points at distance 1 collide under a single projection."""
    boundary_term = (
        -math.sqrt(2 / math.pi) * math.expm1(-(bucket_width**2) / 2) / bucket_width
    )
    return math.erf(bucket_width / math.sqrt(2)) - boundary_term


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values / QUANTIZATION_STEP) * QUANTIZATION_STEP


def _build_tiles(
    distinct_vectors: DataFrame, tables: HashTables, page_rows: int, save: SaveFn
) -> DataFrame:
    """Split non-singleton buckets into pages and emit each vector once per tile (page pair) it is in."""

    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        buckets = tables.buckets(to_matrix(vectors, len(tables.directions)))
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), buckets.shape[1]
        )
        return bucket_lists.cast(pa.list_(pa.int64()))

    entries = save(
        distinct_vectors.select(
            "item", "label", compute_buckets("vector").alias("buckets")
        )
    )
    entries = entries.select(
        "item", "label", posexplode("buckets").alias("table", "steps")
    )
    entries = entries.select(
        "item", "table", xxhash64("label", "table", "steps").alias("bucket")
    )
    shared_buckets = save(entries.groupBy("bucket").count().filter("count > 1"))
    num_pages = ceil(col("count") / page_rows)
    return (
        entries.join(shared_buckets, "bucket")
        .join(distinct_vectors.select("item", "copies", "vector"), "item")
        .withColumn("page", pmod(xxhash64("item"), num_pages))
        .withColumn("other_page", explode(sequence(lit(0), num_pages - 1)))
        .withColumn("tile", xxhash64("bucket", array_sort(array("page", "other_page"))))
        .drop("bucket", "count")
    )


def _compare_tiles(tiles: DataFrame, tables: HashTables, threshold: float) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            names = ("tile", "page", "other_page", "table", "item", "copies")
            tile, page, other_page, table_ids, items, copies = (
                batch[n].to_numpy() for n in names
            )
            vectors = rescale_vectors(
                to_matrix(batch["vector"], len(tables.directions))
            )
            buckets = tables.buckets(vectors)
            row_indices = np.arange(len(batch))
            candidate_starts = np.where(
                page == other_page, row_indices + 1, run_ends(tile, page)
            )
            candidate_counts = run_ends(tile) - candidate_starts
            for chunk in slice_by_size(candidate_counts, PAIRS_PER_BATCH):
                left = np.repeat(row_indices[chunk], candidate_counts[chunk])
                pairs = np.stack(
                    [
                        left,
                        concat_ranges(candidate_starts[chunk], candidate_counts[chunk]),
                    ]
                )
                pairs = _filter_first_collisions(pairs, table_ids, buckets)
                yield build_link_report(
                    items,
                    copies,
                    pairs[:, _cosine_similarities(vectors, pairs) >= threshold],
                )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "page")
    return sorted_tiles.mapInArrow(compare_partition, LINK_REPORT_SCHEMA)


def _filter_first_collisions(
    pairs: np.ndarray, table_ids: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Drop pairs that already collided in an earlier hash table."""
    for table_id, bucket in enumerate(buckets.T):
        left, right = pairs
        pairs = pairs[
            :, (table_ids[left] <= table_id) | (bucket[left] != bucket[right])
        ]
    return pairs


def _cosine_similarities(vectors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    batches = np.array_split(
        pairs, 1 + pairs.shape[1] * vectors.shape[1] // COMPONENTS_PER_BATCH, 1
    )
    dot_products = [
        np.einsum("ij,ij->i", vectors[left], vectors[right]) for left, right in batches
    ]
    return np.concatenate(dot_products) / norms[pairs].prod(axis=0)
