"""Longest-prefix matching of token sequences against a dictionary, using a single hash join.

Each prefix of an entry is a trie node that stores its possible next tokens and the longest entry
ending at that node or an ancestor. A sequence is joined on each of its own prefixes, and exactly
one of them is the deepest match: the node with no child for the sequence's next token. This yields
one row per sequence without an aggregation. When the nodes are broadcast, the sequences are not
shuffled, need no ID, and can be a streaming DataFrame.

Tokens must be non-empty and contain no spaces. Joined by spaces they form a *path*, an exact join
key that is far cheaper to slice and hash than an array.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    call_function,
    col,
    collect_set,
    explode,
    get,
    greatest,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gamelake.operators.joins import (
    MAX_HOT_KEYS,
    Lookup,
    get_broadcast_threshold,
    total_bytes,
)
from gamelake.operators.lineage import checkpoint


@dataclass(frozen=True)
class PrefixTree:
    """A trie of dictionary entries. ``depth`` is the length of its longest entry."""

    nodes: DataFrame
    depth: int
    lookup: Lookup


def tokens_to_path(tokens: Column | str) -> Column:
    """Join a token array into a space-separated path."""
    return array_join(tokens, " ")


def first_tokens(path: Column | str, count: Column) -> Column:
    """Return the first ``count`` tokens as a path, or the last ones if ``count`` is negative."""
    return call_function("substring_index", path, lit(" "), count)


def explode_prefixes(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per non-empty prefix of its ``tokens``.

    Adds the entry's ``path``, the ``prefix`` and its ``depth``, and ``next_token``, which is null
    when the prefix is the full entry.
    """
    depth = col("depth")
    return (
        entries.withColumn("path", tokens_to_path("tokens"))
        .withColumn("depth", _explode_lengths(array_size("tokens")))
        .withColumns(
            {"prefix": first_tokens("path", depth), "next_token": get("tokens", depth)}
        )
        .filter(depth <= array_size("tokens"))
    )


def build_prefix_tree(entries: DataFrame) -> PrefixTree:
    """Build a prefix tree keyed by ``tokens``. The other columns are returned on a match.

    Entries with identical tokens are deduplicated by keeping the maximum over those columns.
    """
    value_cols = [column for column in entries.columns if column != "tokens"]
    terminal_entry = when(
        col("next_token").isNull(), struct(col("depth").alias("length"), *value_cols)
    )
    node_window = Window.partitionBy("branch", "prefix")
    ancestor_window = Window.partitionBy("branch", "path").orderBy("depth")
    # A node and its ancestors share the same first token, so every step reuses one shuffle.
    nodes = checkpoint(
        explode_prefixes(
            entries.withColumn("branch", get("tokens", 0)).repartition("branch")
        )
        .withColumn("own", F.max(terminal_entry).over(node_window))
        .withColumn("entry", last("own", ignorenulls=True).over(ancestor_window))
        .groupBy("branch", "prefix", "depth", "entry")
        .agg(collect_set("next_token").alias("continuations"))
        .select(
            col("prefix").alias("_prefix"),
            struct("depth", "continuations", "entry").alias("_node"),
        )
    )
    depth, size_bytes = nodes.agg(
        zeroifnull(F.max("_node.depth")), total_bytes(nodes)
    ).first()
    if size_bytes <= get_broadcast_threshold(nodes):
        return PrefixTree(nodes, depth, Lookup(broadcast=True))
    # Lookups are skewed toward the root, so treat the shallowest nodes as hot keys.
    hot_key_rows = (
        nodes.orderBy("_node.depth").select(xxhash64("_prefix")).take(MAX_HOT_KEYS)
    )
    hot_key_hashes = tuple(row[0] for row in hot_key_rows)
    return PrefixTree(
        nodes, depth, Lookup(broadcast=False, hot_key_hashes=hot_key_hashes)
    )


def match_prefix(df: DataFrame, tokens_col: str, tree: PrefixTree) -> DataFrame:
    """Find the longest prefix match for ``tokens_col``, keeping all rows and adding two columns.

    ``node_depth`` is the number of leading tokens found in the tree. ``entry`` is the longest
    entry that is a prefix of the tokens, including its ``length``, or null if none matches.
    """
    length, node = col("_length"), col("_node")
    probes = (
        df.withColumn("_path", tokens_to_path(tokens_col))
        .withColumn(
            "_length", _explode_lengths(least(array_size(tokens_col), lit(tree.depth)))
        )
        .withColumn("_prefix", first_tokens("_path", length))
    )
    next_token_matches = array_contains(
        node["continuations"], get(tokens_col, length)
    ).eqNullSafe(True)
    # If the first token is not in the tree, keep the length-1 probe so the row is not dropped.
    is_deepest_match = when(node.isNull(), length == 1).otherwise(~next_token_matches)
    return (
        tree.lookup.join(probes, tree.nodes, ["_prefix"])
        .filter(is_deepest_match)
        .select(
            *df.columns,
            zeroifnull(node["depth"]).alias("node_depth"),
            node["entry"].alias("entry"),
        )
    )


def _explode_lengths(max_length: Column) -> Column:
    """Generate one row per length from 1 to ``max_length``, always at least one."""
    return explode(sequence(lit(1), greatest(max_length, lit(1))))
