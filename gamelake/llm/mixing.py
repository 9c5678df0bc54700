"""Repeating and thinning the documents of each source until the sources meet target weights.

``source_sizes`` measures the sources. Give each a ``weight``, by a join of your own or with
``cycled_weights``; ``source_targets`` turns the weights into rates, and ``mixed`` applies them.
Everything is SQL functions, and the number of sources may grow with the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from gamelake.llm.support.rows import ROW_COLUMN, uniform, unpack_row_struct, row_struct
from gamelake.llm.support.storage import write_and_reload
from gamelake.operators.joins import lookup
from gamelake.operators.ordered import (
    Frame,
    partition_ordered_groups,
    total,
    with_index,
)

# Weights are summed as whole numbers of this many parts of the greatest, so that sums are exact.
WEIGHT_SCALE = 720720 << 12


def compute_source_sizes(
    documents: DataFrame, size: Column, source: str = "source"
) -> DataFrame:
    """The ``source_size`` of each ``source``. Null is a source too, and a null size counts as 0."""
    sources = documents.select(col(source).alias("source"), size.alias("size")).groupBy(
        "source"
    )
    return write_and_reload(sources.agg(zeroifnull(F.sum("size")).alias("source_size")))


def assign_round_robin_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Hand out the weights of ``cycle`` in turn to the sources, by code point and null last."""
    by_name = [col("source").isNull(), "source"]
    ranked = with_index(
        sizes.withColumn("corpus", lit(0)), ["corpus"], by_name, "turn", first=0
    )
    weight = get(lit(list(cycle)), (col("turn") % len(cycle)).cast("int"))
    return write_and_reload(
        ranked.select("source", "source_size", weight.alias("weight"))
    )


def compute_source_targets(
    weighted: DataFrame, share: float, most_repeats: float
) -> DataFrame:
    """Each source's ``target`` size and the ``rate`` at which its documents are to be repeated.

    The sources divide ``share`` times their total size by weight. No target exceeds
    ``most_repeats`` times its source; what a source cannot take goes to the others, again by
    weight. A source without size, or whose weight is null or not positive, gets nothing.
    """
    greatest = weighted.filter("weight > 0").agg(F.max("weight")).first()[0] or 1
    parts = F.round(F.greatest("weight", lit(0)) / greatest * WEIGHT_SCALE).cast("long")
    sources = weighted.select("source", "source_size", parts.alias("parts"))

    # Sources fill up in the order of size per weight. Assuming that too few or too many of them
    # are full only ever leaves less for the others, so the true level is the highest one.
    takers = sources.filter("parts > 0").withColumn("corpus", lit(0))
    filling = partition_ordered_groups(
        takers, ["corpus"], [try_divide("source_size", "parts"), "source"]
    )
    sums = filling.running(
        full_size=total(col("source_size"), Frame.BEFORE_ROW),
        full_parts=total(col("parts"), Frame.BEFORE_ROW),
    ).rows()
    all_size, all_parts = sources.agg(F.sum("source_size"), F.sum("parts")).first()
    left_over = share * lit(all_size) - float(most_repeats) * zeroifnull("full_size")
    level = sums.agg(
        F.max(left_over / (lit(all_parts) - zeroifnull("full_parts")))
    ).first()[0]

    target = least(
        (level or 0.0) * col("parts"), float(most_repeats) * col("source_size")
    )
    rate = least(zeroifnull(try_divide(target, "source_size")), lit(most_repeats))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_copy_counts(
    documents: DataFrame,
    targets: DataFrame,
    *,
    source: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Every document with its ``source_size``, ``target`` and the ``copies`` that the mix takes.

    That is the whole part of its source's rate, and one more with the fraction as its chance. The
    draw hashes ``seed`` and ``identity``, so reruns agree and repeated rows get equal counts. The
    text plays no other part and may be null, empty or long. A source without a target gets no
    copies. No rows give no rows, and input columns named like the three new ones are replaced.
    """
    drawn = _sample_copy_counts(documents, targets, source, identity, seed)
    return unpack_row_struct(drawn, "source_size", "target", "copies")


def mixed(
    documents: DataFrame,
    targets: DataFrame,
    *,
    source: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each document, unchanged, as often as ``with_copies`` says."""
    drawn = _sample_copy_counts(documents, targets, source, identity, seed).filter(
        "copies > 0"
    )
    return unpack_row_struct(
        drawn.select(ROW_COLUMN, explode(sequence(lit(1), "copies")))
    )


def _sample_copy_counts(
    documents: DataFrame,
    targets: DataFrame,
    source: str,
    identity: Sequence[str],
    seed: int,
) -> DataFrame:
    draw = uniform(lit(seed), *identity).alias("draw")
    rows = documents.select(row_struct(), col(source).alias("source"), draw)
    rate = zeroifnull("rate")
    copies = floor(rate) + (col("draw") < rate - floor(rate)).cast("long")
    return lookup(rows, targets, ["source"], spread_by=["draw"]).withColumn(
        "copies", copies
    )
