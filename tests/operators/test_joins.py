import pytest
from pyspark.sql.functions import col, when

from gamelake.operators.joins import Lookup, lookup, null_safe_join
from tests.support.compare import (
    assert_same_rows,
    largest_partition_share,
    get_physical_plan,
    collect_sorted_tuples,
)


def skewed_df(spark):
    """Return a DataFrame where two thirds of the rows share one join key and some keys are null."""
    key = when(col("id") < 600, 0).when(col("id") < 850, col("id") - 599)
    return spark.range(900, numPartitions=3).select("id", key.alias("key"))


def table(spark):
    lookup_rows = [(0, "a"), (0, "b"), (7, "c"), (None, "d")]
    return spark.createDataFrame(lookup_rows, "key long, name string")


def test_null_keys_match_each_other(spark):
    joined_df = null_safe_join(
        skewed_df(spark).filter("id >= 899"), table(spark), ["key"], "inner"
    )
    assert collect_sorted_tuples(joined_df) == [(899, None, "d")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_lookup_matches_null_safe_join(huge_spark, how):
    df = skewed_df(huge_spark)
    lookup_df = table(huge_spark)
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how), null_safe_join(df, lookup_df, ["key"], how)
    )


def test_lookup_table_is_broadcast_only_if_measured_size_is_small(spark, huge_spark):
    assert Lookup.choose(skewed_df(spark), table(spark), ["key"]).broadcast
    assert "Broadcast" not in get_physical_plan(
        lookup(skewed_df(huge_spark), table(huge_spark), ["key"])
    )


def test_hot_key_is_split_across_partitions(huge_spark):
    df = skewed_df(huge_spark)
    lookup_df = table(huge_spark)
    assert (
        largest_partition_share(null_safe_join(df, lookup_df, ["key"], "left_semi"))
        > 0.9
    )
    assert largest_partition_share(lookup(df, lookup_df, ["key"], "left_semi")) < 0.6
