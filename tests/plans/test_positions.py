"""Tests for position-based opening classification on the sample games with legal moves."""

from pyspark.sql.functions import col, count, count_if

from gamelake.plans.book import build_opening_book, with_opening
from gamelake.plans.positions import match_openings_by_position


def test_position_matching_improves_depth_over_move_order_matching(spark, sample_dir):
    games, lines = (
        spark.read.parquet(f"{sample_dir}/legal_{n}.parquet")
        for n in ("games", "lines")
    )
    move_order_matches = with_opening(games, build_opening_book(lines)).selectExpr(
        "row_id", "matched_plies AS plain"
    )
    depth_gain = col("matched_plies") - col("plain")
    comparison = match_openings_by_position(games, lines).join(
        move_order_matches, "row_id"
    )
    deeper, shallower, total = comparison.agg(
        count_if(depth_gain > 0), count_if(depth_gain < 0), count(depth_gain)
    ).first()
    assert total == games.count()
    assert deeper > total / 5
    assert shallower <= total / 100
