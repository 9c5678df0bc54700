import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from gamelake.operators import ordered
from gamelake.operators.medians import compute_medians
from gamelake.operators.ordered import (
    Frame,
    partition_ordered_groups,
    with_index,
    with_rolling_aggregates,
)
from gamelake.operators.ranking import descending, top_rows
from tests.support.compare import (
    assert_same_rows,
    largest_partition_share,
    get_physical_plan,
    collect_sorted_tuples,
)

ORDER_COLUMNS = ["time", "id"]


def reference_window():
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


@pytest.fixture(scope="module")
def values():
    """Return rows with one hot key, many tied times, and nulls in every column except id."""
    rng = random.Random(5)
    keys = ["hot"] * 14 + ["a", "z", None]
    times = [None] * 9 + list(range(9))
    return [
        (rng.choice(keys), rng.choice(times), row_id, rng.choice([None, -4, 1, 2, 9]))
        for row_id in range(600)
    ]


@pytest.fixture(scope="module")
def rows(huge_spark, values):
    return huge_spark.createDataFrame(
        values, "key string, time int, id int, value long"
    )


@pytest.mark.parametrize("frame", Frame)
def test_running_aggregates_match_native_window(rows, frame):
    value = col("value")
    window = reference_window().rowsBetween(*frame.value)
    aggregated = partition_ordered_groups(rows, ["key"], ORDER_COLUMNS).running(
        sum=ordered.total(value, frame),
        max=ordered.max_value(value, frame),
        min=ordered.min_value(value, frame),
    )
    expected_columns = {
        name: getattr(F, name)(value).over(window) for name in ("sum", "max", "min")
    }
    assert_same_rows(aggregated.rows(), rows.withColumns(expected_columns))


def test_skewed_group_is_indexed_across_partitions(rows):
    indexed_df = with_index(rows, ["key"], ORDER_COLUMNS, "place", first=0)
    expected_df = rows.withColumn(
        "place", row_number().over(reference_window()).cast("long") - 1
    )
    assert_same_rows(indexed_df, expected_df)
    assert largest_partition_share(indexed_df.filter("place >= 0")) < 0.4


def test_slices_are_independent_of_input_partitioning_and_order(rows):
    reshuffled_df = rows.repartition(7).sortWithinPartitions(desc("id"))
    assert_same_rows(
        *(
            partition_ordered_groups(df, ["key"], ORDER_COLUMNS).sliced
            for df in (rows, reshuffled_df)
        )
    )


def test_row_numbering_and_repartitioning_share_one_shuffle(either_spark):
    df = either_spark.range(200).selectExpr("id", "id % 2 AS folder", "id % 4 AS key")
    groups = partition_ordered_groups(df, ["folder", "key"], ["id"]).gathered_by(
        "folder"
    )
    plan = get_physical_plan(groups.running(place=ordered.row_count()).rows())
    main_branch_plan = plan[: plan.index("Range (")]
    assert main_branch_plan.count("Exchange") == 1


def test_rolling_aggregates_span_block_boundaries(rows):
    indexed_df = rows.withColumn("place", row_number().over(reference_window()))
    rolling_df = with_rolling_aggregates(
        indexed_df, ["key"], "place", 5, {"sum": F.sum("value")}, block_rows=7
    )
    expected_df = indexed_df.withColumn(
        "sum", F.sum("value").over(reference_window().rowsBetween(-4, 0))
    )
    assert_same_rows(rolling_df, expected_df)


def test_top_rows_applies_partial_limit_before_shuffle(rows):
    top_df = top_rows(rows, ["key"], descending(ORDER_COLUMNS), 2, "rank")
    group_size = F.count("id").over(Window.partitionBy("key"))
    descending_rank = group_size - row_number().over(reference_window()) + 1
    assert_same_rows(
        top_df, rows.withColumn("rank", descending_rank.cast("int")).filter("rank <= 2")
    )
    assert "Partial" in get_physical_plan(top_df)


def test_medians_are_exact(huge_spark, values):
    samples = [(key, float(row_id // 7)) for key, _, row_id, _ in values]
    samples += [("pair", 1.0), ("pair", 4.0)]
    histogram = [(*sample, count) for sample, count in Counter(samples).items()]
    medians_df = compute_medians(
        huge_spark.createDataFrame(histogram, "key string, value double, count long"),
        ["key"],
        "value",
        "count",
    )
    assert dict(collect_sorted_tuples(medians_df)) == {
        key: statistics.median(
            value for sample_key, value in samples if sample_key == key
        )
        for key, _ in samples
    }
