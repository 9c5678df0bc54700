"""Blocking: partition a corpus so that no link crosses blocks and each can have its own R-tree.

In a single tree over the whole corpus, nearly all bounding boxes would overlap and search would
take quadratic time. Both steps here are prefix filters with no false negatives: if two sets share
enough shingles, their prefixes overlap under any common ordering of the shingles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, octet_length, row_number

from gamelake.llm.jaccard.shingles import Similarity, build_shingle_sets
from gamelake.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    chunk_batches,
    concat_ranges,
    find_duplicate_values,
)
from gamelake.llm.support.storage import SaveFn
from gamelake.operators.graph import connected_components
from gamelake.operators.joins import get_shuffle_partitions

# The candidate filter extends each prefix by the minimum overlap divided by this value, and
# requires correspondingly more shared shingles.
EXTRA_PREFIX_DIVISOR = 5
# Each candidate filter task sorts the prefixes of this much text: about a million shingles.
BUCKET_TEXT_BYTES = 16 << 20
NO_HOLDER = 0
OVERLAP_COUNT_SCHEMA = "holder long, shared long, needed long"
BUCKET_PAYLOAD_SCHEMA = f"bucket int, shingles array<long>, holders array<long>, tallies array<struct<{OVERLAP_COUNT_SCHEMA}>>"


def find_candidate_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``holder`` ID of each ``text`` that shares enough prefix shingles with others.

    Shingles are shuffled as one list per input chunk and bucket. A shingle repeated within a chunk
    is counted map-side and emitted once with ``NO_HOLDER``, so frequent shingles do not cause skew.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts), math.ceil(total_bytes / BUCKET_TEXT_BYTES)
    )

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text"):
            yield _build_bucket_payloads(batch, similarity, num_buckets)

    return (
        texts.select("holder", "text")
        .mapInArrow(emit_payloads, BUCKET_PAYLOAD_SCHEMA)
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_shared_shingles, OVERLAP_COUNT_SCHEMA)
        .groupBy("holder")
        .agg((F.sum("shared") >= F.min("needed")).alias("may_link"))
        .filter("may_link")
    )


def assign_blocks(sets: DataFrame, similarity: Similarity, save: SaveFn) -> DataFrame:
    """Assign a block (``neighbourhood``) to each ``item`` sharing one of its rarest ``shingles``.

    Shingles are ordered by the number of sets containing them, so boilerplate only connects sets
    that consist almost entirely of it.
    """
    postings = sets.select("item", "size", explode("shingles").alias("shingle"))
    shared_shingles = save(postings.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("item").orderBy(desc("count"), "shingle")
    numerator, denominator = similarity.threshold.as_integer_ratio()
    prefixes = save(
        postings.join(shared_shingles, "shingle")
        .withColumn("place", row_number().over(frequency_window).cast("long"))
        .filter(col("place") * denominator >= col("size") * numerator)
        .select("item", "shingle")
    )
    hubs = save(prefixes.groupBy("shingle").agg(F.min("item").alias("hub")))
    item_hub_pairs = prefixes.join(hubs, "shingle").filter("item != hub")
    edges = save(
        item_hub_pairs.selectExpr("item AS source", "hub AS target").distinct()
    )
    return connected_components(edges).toDF("item", "neighbourhood")


def _build_bucket_payloads(
    batch: pa.RecordBatch, similarity: Similarity, num_buckets: int
) -> pa.RecordBatch:
    """Group prefix shingles, their text IDs and each distinct text's partial counts by bucket."""

    def extra_prefix_length(size: np.ndarray) -> np.ndarray:
        return -(-similarity.least_overlap(size) // EXTRA_PREFIX_DIVISOR)

    shingles, offsets = build_shingle_sets(batch["text"], similarity.width)
    sizes = np.diff(offsets)
    text_ids = batch["holder"].to_numpy()
    min_overlaps = similarity.least_overlap(sizes)
    prefix_lengths = sizes - min_overlaps + extra_prefix_length(sizes)
    shingles = shingles[concat_ranges(offsets[:-1], prefix_lengths)]
    text_indices = parent_indices(lengths_to_offsets(prefix_lengths))
    is_duplicate, distinct_indices = find_duplicate_values(shingles)
    partial_counts = pa.record_batch(
        {
            "holder": text_ids,
            "shared": np.bincount(text_indices[is_duplicate], minlength=len(batch)),
            "needed": np.maximum(extra_prefix_length(min_overlaps), 1),
        }
    ).take(find_duplicate_values(text_ids)[1])

    shingle_buckets = shingles[distinct_indices] % num_buckets
    count_buckets = partial_counts["holder"].to_numpy() % num_buckets
    used_buckets = np.union1d(shingle_buckets, count_buckets)

    def group_by_bucket(bucket_ids: np.ndarray, *columns: pa.Array) -> list[pa.Array]:
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        bounds = np.append(np.searchsorted(bucket_ids[order], used_buckets), len(order))
        return [
            to_list_array(pa.array(column).take(order), bounds) for column in columns
        ]

    shingle_text_ids = np.where(
        is_duplicate[distinct_indices],
        NO_HOLDER,
        text_ids[text_indices[distinct_indices]],
    )
    list_columns = group_by_bucket(
        shingle_buckets, shingles[distinct_indices], shingle_text_ids
    )
    list_columns += group_by_bucket(count_buckets, partial_counts.to_struct_array())
    names = ["bucket", "shingles", "holders", "tallies"]
    return pa.record_batch([used_buckets.astype(np.int32), *list_columns], names)


def _count_shared_shingles(parcels: pa.Table) -> pa.Table:
    """Return the map-side counts, plus a count of 1 per text and shingle repeated across payloads."""
    shingles, text_ids, partial_counts = (
        parcels[name].combine_chunks().flatten()
        for name in ("shingles", "holders", "tallies")
    )
    matched_ids = text_ids.filter(find_duplicate_values(shingles.to_numpy())[0])
    partial_table = pa.Table.from_struct_array(partial_counts)
    increments = [
        matched_ids,
        np.ones(len(matched_ids), np.int64),
        pa.nulls(len(matched_ids), pa.int64()),
    ]
    return pa.concat_tables(
        [partial_table, pa.table(increments, schema=partial_table.schema)]
    )
