import random
from datetime import datetime, timedelta

import pytest

from gamelake.operators.intervals import overlap_counts, with_sessions
from gamelake.operators.ordered import partition_ordered_groups
from tests.support.compare import collect_sorted_tuples

SCHEMA = "key string, id int, start timestamp_ntz, end timestamp_ntz"


@pytest.fixture(scope="module")
def intervals():
    rng = random.Random(8)
    starts = [
        datetime(2024, 3, 10) + timedelta(minutes=rng.randrange(900))
        for _ in range(200)
    ]
    return [
        (
            rng.choice("aaab"),
            interval_id,
            start,
            start + timedelta(minutes=rng.choice([1, 2, 30])),
        )
        for interval_id, start in enumerate(starts)
    ]


def test_overlap_counts_match_brute_force(huge_spark, intervals):
    intervals_df = huge_spark.createDataFrame(intervals, SCHEMA)
    counts_df = overlap_counts(intervals_df, ["key"], "id", "start", "end")
    assert collect_sorted_tuples(
        counts_df, "id", "overlap_count", "running_at_start"
    ) == [
        (
            interval_id,
            sum(k == key and s < end and start < e for k, _, s, e in intervals) - 1,
            sum(k == key and s <= start < e for k, _, s, e in intervals),
        )
        for key, interval_id, start, end in intervals
    ]


def test_sessionization_matches_sequential_scan(huge_spark, intervals):
    gap = timedelta(minutes=3)
    expected = []
    latest_end = {}
    session_start = {}
    for key, interval_id, start, end in sorted(
        intervals, key=lambda interval: interval[2]
    ):
        if key not in latest_end or start > latest_end[key] + gap:
            session_start[key] = start
        latest_end[key] = max(end, latest_end.get(key, end))
        expected.append((interval_id, session_start[key]))

    groups = partition_ordered_groups(
        huge_spark.createDataFrame(intervals, SCHEMA), ["key"], ["start", "id"]
    )
    sessions_df = with_sessions(groups, "start", "end", gap.seconds)
    assert collect_sorted_tuples(sessions_df, "id", "session_start") == sorted(expected)
