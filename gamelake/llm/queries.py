"""Predefined jobs that run the corpus operators on whole tables and return one row per item."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    assert_true,
    coalesce,
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    when,
)

from gamelake.llm import mixing, sharding
from gamelake.llm.archives import warc
from gamelake.llm.embedding_dedup import find_near_duplicate_vectors
from gamelake.llm.jaccard.join import find_near_duplicates
from gamelake.llm.neighbours.search import find_nearest_neighbours
from gamelake.llm.packing.sequences import pack_pieces
from gamelake.llm.packing.tokens import tokenize_into_pieces
from gamelake.llm.ppm.scoring import compute_language_model_scores
from gamelake.llm.repeats.removal import remove_byte_runs, with_repeats
from gamelake.llm.support.rows import utf8, word_count
from gamelake.llm.support.storage import write_and_reload
from gamelake.llm.toxicity.scoring import fit_toxicity, with_toxicity
from gamelake.llm.toxicity.svm import ToxicityModel
from gamelake.operators.lineage import new_scratch_dir
from gamelake.sources.tables import input_path

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
PASSAGE_WORDS = 51
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
NUM_NEIGHBOURS = 20
ROWS_PER_QUERY = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus, write it as 40 shards and return each document's shard and slot."""
    sharded = sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    return sharding.write_shards(sharded, new_scratch_dir(spark, "shards")).select(
        "doc_id",
        (length(utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def compute_word_targets(documents: DataFrame) -> DataFrame:
    """Compute default per-source targets: 150% of all words, with round-robin weights 3, 1, 2."""
    sizes = mixing.compute_source_sizes(documents, word_count("text"))
    weighted = mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    return mixing.compute_source_targets(weighted, MIX_SHARE, MAX_REPEATS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target under the default mix."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    with_copies = mixing.with_copy_counts(documents, compute_word_targets(documents))
    return with_copies.withColumn("size", word_count("text")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        "source",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated spans of at least 400 bytes and hash the remaining text.

    Passages of more than 50 words are often shorter than 400 bytes, so ``n_passage_bytes``
    separately reports the bytes covered by repeats of more than 50 words.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = with_repeats(documents, least_words=PASSAGE_WORDS).withColumn(
        "bytes", utf8("text")
    )
    deduplicated = annotated.withColumn("rest", remove_byte_runs("bytes", "repeats"))
    passage_bytes = aggregate(
        "passages", lit(0), lambda acc, span: acc + (span["stop"] - span["start"])
    )
    return deduplicated.select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        (length("bytes") - length("rest")).cast("long").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("rest", 256).alias("kept_sha256"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    return compute_language_model_scores(
        read_table(spark, data_dir, "documents"), held_out=assign_fold(7) == 2
    )


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the labels from two of three folds."""
    return fit_toxicity(documents, labels.filter(assign_fold(3) != 1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is at least 0.7."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return with_toxicity(documents, model).select(
        "doc_id",
        assign_fold(3).eqNullSafe(1).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Split documents into pieces of at most 2048 token ids using the default tokenizer."""
    return tokenize_into_pieces(
        documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def tokenize_and_pack(documents: DataFrame) -> DataFrame:
    """Tokenise documents and return each piece's ``ids`` and placement in 2048-token sequences."""
    pieces = write_and_reload(
        tokenize_documents(documents).withColumn("item", monotonically_increasing_id())
    )
    # Packing only needs lengths, so join the token ids back afterwards to shuffle them just once.
    placements = pack_pieces(pieces.select("item", "length")).drop("length")
    return pieces.join(placements.hint("merge"), "item").drop("item")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's placement in 2048-token sequences, without its token ids."""
    return pack_pieces(
        tokenize_documents(read_table(spark, data_dir, "documents")).drop("ids")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % ROWS_PER_QUERY == 0)
    return find_nearest_neighbours(embeddings, queries, NUM_NEIGHBOURS)


def rearchive_pages(arc_records: DataFrame, page_id: Column) -> DataFrame:
    """Convert ARC records to WARC files, then read them back and return one row per page.

    Duplicate payloads are stored once, under the smallest ``page_id``. The other pages become
    revisit records, reported with that id as ``refers_to`` and with the stored payload's size and
    digest. A corrupt file fails the job.
    """
    spark = arc_records.sparkSession
    warc_dir = new_scratch_dir(spark, "warc")
    warc.write_warc(
        warc.with_revisits(warc.convert_arc_to_warc(arc_records), precedence=page_id),
        warc_dir,
    )

    is_valid = assert_true(col("error").isNull(), col("error")).isNull()
    captures = write_and_reload(
        warc.read_warc(spark, warc_dir)
        .filter(is_valid & ~col("record_type").eqNullSafe("warcinfo"))
        .select(
            page_id.alias("page_id"),
            "record_type",
            coalesce("refers_to", "record_id").alias("response"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    )
    responses = captures.filter("record_type = 'response'").select(
        "response", "payload_bytes", "payload_digest", col("page_id").alias("stored_as")
    )
    return (
        captures.select("page_id", "record_type", "response")
        .join(responses, "response")
        .withColumn(
            "refers_to", when(col("record_type") == "revisit", col("stored_as"))
        )
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def assign_fold(num_folds: int) -> Column:
    """Assign each document a fold for train/held-out splits by hashing its ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % num_folds
