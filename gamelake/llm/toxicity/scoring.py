"""Sample training data for the toxicity model and score a full corpus with it."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from gamelake.llm.support.arrays import byte_lengths, slice_by_size
from gamelake.llm.support.rows import unpack_row_struct, row_struct
from gamelake.llm.toxicity.svm import ToxicityModel, fit

TEXT_BYTES_PER_BATCH = 6 << 20
MODEL_SCHEMA = (
    "landmarks array<string>, coefficients array<double>, calibration array<double>"
)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4000,
    sample_bytes: int = 6 << 20,
    landmarks: int = 512,
    cost: float = 5.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Each class is sampled by hash, up to ``sample_rows`` distinct, untruncated texts totalling at
    most ``sample_bytes``. ``cost`` trades off training error against margin width.

    Null ids, labels and texts are ignored, and a text with conflicting labels is treated as toxic.
    If a class is missing, the model always predicts the smoothed toxic rate (0.5 with no labels).
    """
    texts = documents.select("doc_id", xxhash64(lit(seed), "text").alias("lot"), "text")
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    candidates = (
        texts.select("doc_id", "lot", octet_length("text").alias("size"))
        .filter(col("size") <= sample_bytes)
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("lot", "size")
        .agg(F.max("toxic").alias("toxic"))
    )
    clean, toxic = (
        candidates.filter(col("toxic") == label).orderBy("lot").limit(sample_rows)
        for label in (0, 1)
    )
    running_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("lot"))
    sampled_keys = (
        clean.union(toxic)
        .withColumn("so_far", running_bytes)
        .filter(col("so_far") <= sample_bytes)
    )
    sample = texts.join(broadcast(sampled_keys), "lot").select(
        "lot", "toxic", _to_valid_utf8("text")
    )
    return _fit_on_executor(
        sample.distinct(), partial(fit, landmarks=landmarks, cost=cost, seed=seed)
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that each row's ``text`` is toxic, without a shuffle.

    Long texts are scored on every sentence, and null or empty texts score as completely clean.
    The score depends only on the text, so duplicate texts and rows get the same score. Empty input
    returns no rows, and an existing ``toxicity`` column is replaced.
    """

    @arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel_table = model.table()
        for texts in batches:
            chunks = slice_by_size(byte_lengths(texts), TEXT_BYTES_PER_BATCH)
            yield pa.array(
                np.concatenate(
                    [model.chances(texts[chunk], kernel_table) for chunk in chunks]
                )
            )

    # Nondeterministic so the optimizer does not run the UDF once for a filter and again for output.
    return documents.withColumn(
        "toxicity", predict_toxicity.asNondeterministic()(_to_valid_utf8("text"))
    )


def remove_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows with toxicity below ``threshold``, leaving all columns unchanged."""
    scored = with_toxicity(documents.select(row_struct(), "text"), model)
    return unpack_row_struct(scored.filter(col("toxicity") < threshold))


def _fit_on_executor(
    sample: DataFrame, fit_fn: Callable[..., ToxicityModel]
) -> ToxicityModel:
    """Fit on the bounded sample in a single task, so only the model is collected to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.concat_batches(batches).sort_by("lot")
            model = fit_fn(rows["text"], rows["toxic"].to_numpy() == 1)
            yield pa.record_batch(
                {name: [value.tolist()] for name, value in vars(model).items()}
            )

    model_rows = sample.repartition(1).mapInArrow(fit_partition, MODEL_SCHEMA).collect()
    if not model_rows:
        return fit_fn(pa.array([], pa.string()), np.zeros(0, bool))
    landmarks, *numeric_fields = model_rows[0]
    return ToxicityModel(
        pa.array(landmarks, pa.string()), *map(np.array, numeric_fields)
    )


def _to_valid_utf8(col_name: str) -> Column:
    return make_valid_utf8(col_name).alias(col_name)
