"""Test the invariants of the external shuffle used for sharding. Test texts are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import crc32, create_map, least, lit, octet_length

from gamelake.llm import queries
from gamelake.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpora import make_documents_df, generate_text, find_python_operators

ROWS = [
    *((doc_id, generate_text(doc_id % 9, doc_id)) for doc_id in range(500)),
    *[(7, "a row that is repeated")] * 300,
    *[(None, None), (None, ""), (600, None), (601, generate_text(100_000, 1))],
]


def get_shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


@pytest.mark.parametrize("shards", [1, 7, 1000])
def test_rows_get_unique_slots_in_balanced_shards(huge_spark, shards):
    corpus = make_documents_df(huge_spark, ROWS).withColumn(
        "tags", create_map(lit("id"), "doc_id")
    )
    rows = shuffle_into_shards(corpus, shards, bucket_rows=16).collect()
    assert Counter((row.tags["id"], row.text) for row in rows) == Counter(ROWS)
    assert {(row.lot, row.bucket, row["a.b"]) for row in rows} == {("own",) * 3}
    sizes = [get_shard_sizes(rows).get(shard, 0) for shard in range(shards)]
    assert sum(sizes) == len(ROWS)
    assert max(sizes) - min(sizes) <= 1


def test_order_depends_on_seed_but_not_partitioning(spark):
    def get_shuffled_ids(num_partitions, seed):
        corpus = make_documents_df(spark, ROWS).repartition(num_partitions)
        sharded_df = shuffle_into_shards(corpus, 3, seed=seed)
        rows = sharded_df.select("shard", "slot", "doc_id").collect()
        return [row.doc_id for row in sorted(rows)]

    assert (
        get_shuffled_ids(1, seed=5)
        == get_shuffled_ids(6, seed=5)
        != get_shuffled_ids(6, seed=6)
    )


def test_ids_and_duplicates_are_uniformly_distributed(spark):
    sharded_df = shuffle_into_shards(
        spark.range(6000).select(least("id", lit(4000)).alias("id")), 6
    )
    counts = np.zeros((6, 5))
    for row in sharded_df.collect():
        counts[row.shard, row.id // 1000] += 1
    expected = counts.mean(axis=0)
    assert ((counts - expected) ** 2 / expected).sum() < 50


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(900), 3, bucket_rows=8), str(tmp_path / "out")
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(300))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    sharded_df = shuffle_into_shards(make_documents_df(spark, []), 4)
    assert write_shards(sharded_df, str(tmp_path / "out")).collect() == []


def test_sample_corpus_is_sharded_without_python_operators(spark, sample_dir):
    corpus = queries.read_table(spark, sample_dir, "documents")
    assert find_python_operators(shuffle_into_shards(corpus, 40)) == []
    rows = queries.document_shards(spark, sample_dir).collect()
    assert get_shard_sizes(rows) == dict.fromkeys(range(40), corpus.count() // 40)
    checksums = corpus.select(
        "doc_id", octet_length("text") + 16, crc32("text")
    ).collect()
    assert sorted(row[:3] for row in rows) == sorted(map(tuple, checksums))
