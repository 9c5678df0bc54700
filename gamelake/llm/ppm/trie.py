"""PPM method C probabilities (Moffat, 1990), with the context trie stored as one table per depth.

In a context with ``n`` observed symbols, ``d`` of them distinct, a symbol seen ``c`` times has
probability ``c / (n + d)``. The model escapes to the next shorter context with probability
``d / (n + d)``. There, symbols seen in the longer context are excluded and the remaining
probabilities are renormalised.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftright, when

from gamelake.llm.ppm.events import SYMBOL_BITS, ALPHABET_SIZE


def with_ngram_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Add the ``probability`` of each ``gram``'s last symbol. Unseen n-grams have a ``count`` of 0.

    A node has at most 257 children and 257 longer contexts, so joins and windows have no hot keys.
    """
    counts = counts.withColumn("shorter", col("gram") % (1 << SYMBOL_BITS * order))
    if order:
        lower_order = counts.groupBy(col("shorter").alias("gram")).agg(
            F.sum("count").alias("count")
        )
        lower_order = with_ngram_probabilities(lower_order, order - 1)
        fallbacks = lower_order.selectExpr("gram AS shorter", "probability AS fallback")
        counts = counts.join(fallbacks, "shorter")
    else:
        counts = counts.withColumn("fallback", lit(1 / ALPHABET_SIZE))

    context_window = Window.partitionBy("context")
    is_seen = col("count") > 0
    nodes = counts.withColumn("context", shiftright("gram", SYMBOL_BITS)).withColumns(
        {
            "seen": F.sum("count").over(context_window),
            "distinct": count_if(is_seen).over(context_window),
            "excluded": F.sum(when(is_seen, col("fallback"))).over(context_window),
        }
    )
    escape_count = when(col("distinct") < ALPHABET_SIZE, col("distinct")).otherwise(0)
    total_count = col("seen") + escape_count
    probability = (
        when(is_seen, col("count") / total_count)
        .when(
            total_count > 0,
            escape_count / total_count * col("fallback") / (1 - col("excluded")),
        )
        .otherwise(col("fallback"))
    )
    return nodes.withColumn("probability", probability)
