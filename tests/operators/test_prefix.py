import random

from gamelake.operators.prefix import match_prefix, build_prefix_tree
from tests.support.compare import get_physical_plan

# Some tokens are prefixes of others; a partial token must not count as a match.
TOKENS = ["a", "ab", "b", "é"]


def run_prefix_match(spark, entries: list, sequences: list):
    dictionary_df = spark.createDataFrame(entries, "tokens array<string>, label int")
    sequences_df = spark.createDataFrame(
        [(tokens,) for tokens in sequences], "tokens array<string>"
    )
    return match_prefix(sequences_df, "tokens", build_prefix_tree(dictionary_df))


def test_longest_prefix_matches_brute_force(either_spark):
    rng = random.Random(3)
    entries = [
        (rng.choices(TOKENS[:3], k=rng.randint(0, 6)), label) for label in range(40)
    ]
    sequences = [rng.choices(TOKENS, k=rng.randint(0, 9)) for _ in range(500)]
    sequences += [tokens for tokens, _ in entries] + [None, None]

    rows = run_prefix_match(either_spark, [*entries, (None, 99)], sequences).collect()

    assert sorted(str(row["tokens"]) for row in rows) == sorted(map(str, sequences))
    for row in rows:
        tokens = row["tokens"] or []
        matching_entries = [
            (len(e), label) for e, label in entries if e and e == tokens[: len(e)]
        ]
        common_prefix_lengths = [
            n for e, _ in entries for n in range(len(e) + 1) if e[:n] == tokens[:n]
        ]
        assert row["node_depth"] == max(common_prefix_lengths)
        assert row["entry"] == max(matching_entries, default=None)


def test_empty_dictionary_returns_all_rows_unmatched(spark):
    rows = run_prefix_match(spark, [], [["a"], ["a"], []]).collect()
    assert [(row["node_depth"], row["entry"]) for row in rows] == [(0, None)] * 3


def test_matching_uses_one_broadcast_join_without_shuffle(spark):
    plan = get_physical_plan(run_prefix_match(spark, [(["a", "b"], 1)], [["a"]]))
    assert plan.count("BroadcastHashJoin") == 1
    assert "hashpartitioning" not in plan
