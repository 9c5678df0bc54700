"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gamelake.llm import queries
from gamelake.llm.jaccard.join import remove_near_duplicates
from gamelake.llm.mixing import mixed
from gamelake.llm.repeats.removal import remove_repeats
from gamelake.llm.support.storage import write_and_reload, scratch
from gamelake.llm.toxicity.scoring import remove_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and filter out the documents it flags."""
    model = queries.train_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return remove_toxic_documents(docs, model, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates."""
    return remove_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes or 51 words, then recompute ``n_chars``."""
    deduplicated_df = remove_repeats(docs, least_words=queries.PASSAGE_WORDS)
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the standard source mix. Copies keep their ``doc_id``."""
    return mixed(docs, queries.compute_word_targets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each chunk."""
    return queries.tokenize_and_pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with scratch(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_and_reload(final_stage(spark, docs, sf_dir))
