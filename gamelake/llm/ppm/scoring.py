"""Compute each document's code length under a language model trained on the corpus itself.

The first pass counts all n-grams and tokens, and Spark turns the counts into an unpruned table of
log probabilities. The second pass sums them per document. The most frequent keys use a broadcast
lookup to avoid join skew; all other keys are joined.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from gamelake.llm.ppm.events import MAX_ORDER, Events, extract_ngrams, extract_tokens
from gamelake.llm.ppm.trie import with_ngram_probabilities
from gamelake.llm.support.arrays import to_list_array, chunk_batches
from gamelake.llm.support.storage import write_and_reload, scratch

# A task merges its buffered counts above this many rows, and flushes them if the number of
# distinct keys exceeds half this limit.
KEYS_PER_TASK = 1 << 21
FREQUENCY_CLASS_RATIO = 1.1
TOTALS_SCHEMA = "struct<events long, known long, value double, rare array<long>>"


def compute_language_model_scores(
    documents: DataFrame,
    held_out: Column,
    *,
    order: int = 4,
    frequent_keys: int = 1 << 20,
) -> DataFrame:
    """Score each ASCII-lowercased ``text`` with a model trained on the rows not ``held_out``.

    Returns one row per input row with ``doc_id``, ``held_out`` and:

    - ``score``: the log10 probability of the bytes and end marker, with ``order`` bytes of context;
    - ``bits_per_byte``: the equivalent code length, counting the end marker as a byte;
    - ``base_score``: the log10 probability of the tokens under an add-one smoothed unigram model;
    - ``n_tokens``: the number of tokens (words plus the end marker);
    - ``n_known``: how many of those tokens were seen in training;
    - ``train_tokens``: the total number of training tokens.

    At most ``frequent_keys`` values are broadcast; this does not affect the result. Null text is
    treated as empty and has only the end marker, and long text is not truncated. Duplicate rows are
    each trained on and scored, a null ``held_out`` is false, and a null ``doc_id`` stays null.
    Without training rows, all symbols are equally likely. Empty input gives an empty result, and
    other columns are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = documents.select(col("doc_id").cast("long"), held_out, "text")
    is_token = col("key") < 0
    with scratch(documents.sparkSession) as save:
        counts = save(_count_keys(texts, order))
        vocabulary = counts.filter(is_token & (col("count") > 0))
        train_tokens, vocabulary_size = vocabulary.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        ngram_counts = counts.filter(~is_token).withColumnRenamed("key", "gram")
        log_values = save(
            counts.filter(is_token)
            .select("key", "uses", log10(col("count") + 1).alias("value"))
            .union(
                with_ngram_probabilities(ngram_counts, order).select(
                    "gram", "uses", log10("probability")
                )
            )
        )

        frequent_lookup = documents.sparkSession.sparkContext.broadcast(
            _collect_frequent_keys(log_values, frequent_keys)
        )
        partial_totals = _compute_partial_totals(texts, order, frequent_lookup)
        partial_totals = save(
            partial_totals.withColumn("line", monotonically_increasing_id())
        )
        frequent_lookup.destroy()
        rare_totals = (
            partial_totals.select(
                "line", explode(concat("tokens.rare", "grams.rare")).alias("key")
            )
            .join(log_values, "key")
            .groupBy("line")
            .agg(
                count_if(is_token & (col("value") > 0)).alias("rare_known"),
                F.sum(when(is_token, col("value"))).alias("rare_tokens"),
                F.sum(when(~is_token, col("value"))).alias("rare_grams"),
            )
        )
        log_numerator = col("tokens.value") + zeroifnull("rare_tokens")
        log_denominator = col("tokens.events") * float(
            np.log10(train_tokens + vocabulary_size + 1)
        )
        score = col("grams.value") + zeroifnull("rare_grams")
        return write_and_reload(
            partial_totals.join(rare_totals, "line", "left").select(
                "doc_id",
                "held_out",
                col("tokens.events").alias("n_tokens"),
                (col("tokens.known") + zeroifnull("rare_known")).alias("n_known"),
                lit(train_tokens).cast("long").alias("train_tokens"),
                (log_numerator - log_denominator).alias("base_score"),
                score.alias("score"),
                (-score * float(np.log2(10)) / col("grams.events")).alias(
                    "bits_per_byte"
                ),
            )
        )


def _collect_frequent_keys(
    log_values: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``limit`` of the most frequent keys and their values, sorted by key.

    Keys are bucketed by log frequency, and only whole buckets are included.
    """
    bucketed = log_values.withColumn("class", floor(log(FREQUENCY_CLASS_RATIO, "uses")))
    bucket_sizes = sorted(bucketed.groupBy("class").count().collect(), reverse=True)
    running_totals = np.cumsum([row["count"] for row in bucket_sizes])
    top_buckets = [
        row["class"]
        for row, total in zip(bucket_sizes, running_totals, strict=True)
        if total <= limit
    ]
    lookup = (
        bucketed.filter(col("class").isin(top_buckets)).select("key", "value").toArrow()
    )
    lookup = lookup.sort_by("key")
    return lookup["key"].to_numpy(), lookup["value"].to_numpy()


def _compute_partial_totals(
    texts: DataFrame, order: int, frequent_lookup: Broadcast
) -> DataFrame:
    def compute_batch_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text"):
            totals = [
                _sum_frequent_keys(events, *frequent_lookup.value)
                for events in _extract_events(batch, order)
            ]
            names = ["doc_id", "held_out", "tokens", "grams"]
            yield pa.record_batch([batch["doc_id"], batch["held_out"], *totals], names)

    schema = (
        f"doc_id long, held_out boolean, tokens {TOTALS_SCHEMA}, grams {TOTALS_SCHEMA}"
    )
    return texts.mapInArrow(compute_batch_totals, schema)


def _sum_frequent_keys(
    events: Events, keys: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Sum the values of the frequent ``keys`` for each text, and list its remaining rare keys."""
    sort_order = np.argsort(events.keys)
    lookup_idx = np.empty_like(sort_order)
    lookup_idx[sort_order] = np.searchsorted(keys, events.keys[sort_order])
    is_frequent = lookup_idx < len(keys)
    is_frequent[is_frequent] = keys[lookup_idx[is_frequent]] == events.keys[is_frequent]
    matched_values = np.zeros(len(lookup_idx))
    matched_values[is_frequent] = values[lookup_idx[is_frequent]]
    rare_idx = np.flatnonzero(~is_frequent[events.codes])
    totals = {
        "events": np.diff(events.offsets),
        "known": events.sums(matched_values > 0, np.int64),
        "value": events.sums(matched_values),
        "rare": to_list_array(
            events.keys[events.codes[rare_idx]],
            np.searchsorted(rare_idx, events.offsets),
        ),
    }
    return pa.record_batch(totals).to_struct_array()


def _extract_events(batch: pa.RecordBatch, order: int) -> tuple[Events, Events]:
    texts = pc.ascii_lower(batch["text"])
    return extract_tokens(texts), extract_ngrams(texts, order)


def _count_keys(texts: DataFrame, order: int) -> DataFrame:
    """Count occurrences of each ``key`` in training rows (``count``) and in all rows (``uses``)."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = groups.aggregate([("count", "sum"), ("uses", "sum")])
        return sums.rename_columns({"count_sum": "count", "uses_sum": "uses"})

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in chunk_batches(batches, "text"):
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            for keys, codes, offsets in _extract_events(batch, order):
                total_counts = np.bincount(codes)
                is_held_out = np.repeat(held_out, np.diff(offsets))
                held_out_counts = np.bincount(codes[is_held_out], minlength=len(keys))
                pending.append(
                    pa.table(
                        {
                            "key": keys,
                            "count": total_counts - held_out_counts,
                            "uses": total_counts,
                        }
                    )
                )
            if sum(map(len, pending)) > KEYS_PER_TASK:
                pending = [merge_counts(pending)]
                if len(pending[0]) > KEYS_PER_TASK // 2:
                    yield from pending.pop().to_batches()
        if pending:
            yield from merge_counts(pending).to_batches()

    counts = texts.mapInArrow(
        count_partition_keys, "key long, count long, uses long"
    ).groupBy("key")
    return counts.agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
