"""Builders for small test corpora. All texts and vectors are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row key lot item size count bytes rank bucket stripe index first start task turn part
    holder row_key text_key vector point draw rate shard slot copies target repeats toxicity
    sequence_id offset a.b
""".split()


def generate_words(num_words: int, seed: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def generate_text(num_words: int, seed: int, vocabulary: int = 10**6) -> str:
    return " ".join(generate_words(num_words, seed, vocabulary))


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    values = [[row[i] for row in rows] for i in range(len(columns))]
    return spark.createDataFrame(
        pa.table(values, schema=pa.schema(columns))
    ).repartition(3)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return add_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    columns = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    return add_conflicting_columns(table(spark, rows, **columns))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("own").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def is_valid_vector(vector: list | None) -> bool:
    return (
        bool(vector)
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def find_python_operators(df: DataFrame) -> list[str]:
    return re.findall(
        r"\w*(?:Python|Pandas|Arrow)\w*",
        df._jdf.queryExecution().executedPlan().toString(),
    )
