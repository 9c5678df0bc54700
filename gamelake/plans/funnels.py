"""Funnel classification of event sequences, reusing the longest-prefix matcher for openings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from gamelake.operators.prefix import match_prefix, build_prefix_tree
from gamelake.operators.ranking import top_rows

FUNNELS = {
    "browse": ["view"],
    "engage": ["view", "click"],
    "convert": ["view", "click", "purchase"],
    "onboard": ["signup", "view"],
    "activate": ["signup", "view", "click", "purchase"],
    "stuck": ["error", "error"],
}
VISIT_KEY = ["user_id", "day"]
EVENT_ORDER = ["ts", "event_id", "event_type"]


def label_days(
    events: DataFrame, funnels: Mapping[str, Sequence[str]] = FUNNELS
) -> DataFrame:
    """Label each user-day with the longest funnel that is a prefix of its event sequence.

    Events beyond the longest funnel cannot change a label, so they are counted but not collected.
    """
    entries = [
        struct(
            lit(label).alias("label"), _encode_tokens(lit(list(steps))).alias("tokens")
        )
        for label, steps in funnels.items()
    ]
    tree = build_prefix_tree(
        events.sparkSession.sql("SELECT 1").select(inline(array(*entries)))
    )

    valid_events = events.dropna(subset=["user_id", "ts", "event_type"])
    valid_events = valid_events.withColumn("day", col("ts").cast("date"))
    event_sequence = sort_array(collect_list(struct(*EVENT_ORDER)))["event_type"]
    first_events = top_rows(valid_events, VISIT_KEY, EVENT_ORDER, tree.depth)
    sequences = first_events.groupBy(*VISIT_KEY).agg(
        _encode_tokens(event_sequence).alias("types")
    )
    event_counts = valid_events.groupBy(*VISIT_KEY).agg(
        count("ts").alias("event_count")
    )
    return match_prefix(sequences.join(event_counts, VISIT_KEY), "types", tree).select(
        *VISIT_KEY,
        "event_count",
        "entry.label",
        zeroifnull("entry.length").alias("matched_events"),
    )


def _encode_tokens(event_types: Column) -> Column:
    """Hex-encode event types with a ``#`` prefix, as tokens cannot be empty or contain spaces."""
    return transform(
        event_types, lambda event_type: concat(lit("#"), F.hex(event_type))
    )
