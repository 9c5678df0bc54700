"""Iterative graph algorithms built on joins and aggregations.

Edges have the columns ``source``, ``target`` and, where needed, ``weight``. Vertex ids are non-null
strings or numbers. Vertex values are joined to edges through a ``Lookup`` and partially aggregated
before the shuffle, so even a vertex incident to a third of all edges causes no straggler tasks.
Vertex tables grow with the graph and change on every iteration, so they are never broadcast.
"""

from collections.abc import Callable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gamelake.operators.joins import Lookup
from gamelake.operators.lineage import checkpoint, fold, new_scratch_dir, materialize
from gamelake.sources.files import FileSystem
from gamelake.sources.tables import materialize_table

# Arrow batches a task holds in memory at once: a million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = [("source", "target"), ("target", "source")]
    pairs = [
        struct(col(src).alias("source"), col(dst).alias("target"))
        for src, dst in directions
    ]
    other_cols = [column for column in edges.columns if column not in directions[0]]
    return edges.select(inline(array(*pairs)), *other_cols)


def choose_vertex_lookup(edges: DataFrame) -> Lookup:
    """Return a strategy for joining vertex values to bidirectional ``edges``."""
    return Lookup.shuffled(edges, ["source"])


def with_endpoint_values(
    edges: DataFrame, vertices: DataFrame, value_col: str, strategy: Lookup
) -> DataFrame:
    """Join ``vertices`` on ``vertex`` to add ``source_<value_col>`` and ``target_<value_col>``."""
    for endpoint in ("source", "target"):
        values = vertices.select(
            col("vertex").alias(endpoint),
            col(value_col).alias(f"{endpoint}_{value_col}"),
        )
        edges = strategy.join(edges, values, [endpoint])
    return edges


def index_vertices(
    edges: DataFrame, vertices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return materialized ``edges`` with integer endpoints and the ``vertex``-to-``number`` table.

    Over many iterations, integer ids shuffle far fewer bytes than vertex names.
    """
    vertices = materialize(vertices.withColumn("number", monotonically_increasing_id()))
    strategies = {
        endpoint: Lookup.shuffled(edges, [endpoint])
        for endpoint in ("source", "target")
    }
    for endpoint, strategy in strategies.items():
        edges = strategy.join(
            edges, vertices.select(col("vertex").alias(endpoint), "number"), [endpoint]
        )
        edges = edges.withColumn(endpoint, col("number")).drop("number")
    return materialize(edges), vertices


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return a connected component ``label`` for each ``vertex``. Expects materialized ``edges``.

    Uses randomised contraction (Bögeholz et al., "In-database connected component analysis", 2020):
    each vertex merges into the locally reachable vertex with the lowest hash until no edges remain.
    Each iteration shrinks the graph by a constant factor, so even long chains converge quickly.
    """
    edges = edges.select("source", "target")
    label_cols = ["source_label", "target_label"]
    contractions = []
    for seed in count():
        contraction = materialize(
            _local_component_minima(edges, seed, batches_per_chunk)
            .groupBy("vertex")
            .agg(F.min(struct("lot", "name"))["name"].alias("label"))
        )
        contractions.append(contraction)
        edges = materialize(
            with_endpoint_values(
                edges,
                contraction,
                "label",
                choose_vertex_lookup(add_reverse_edges(edges)),
            )
            .select(
                least(*label_cols).alias("source"),
                greatest(*label_cols).alias("target"),
            )
            .filter(col("source") != col("target"))
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        joined = _join_on_label(contraction, labels.toDF("label", "later_label"))
        labels = materialize(
            joined.select("vertex", coalesce("later_label", "label").alias("label"))
        )
    return labels


def least_connected(edges: np.ndarray, num_vertices: int) -> np.ndarray:
    """Return the minimum vertex index in each vertex's component. ``edges`` has shape (2, n)."""
    root = np.arange(num_vertices)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges[:, root[edges[0]] != root[edges[1]]]]
    return root


def relabel_by_min_vertex(
    labels: DataFrame, output_col: str, *aggregates: Column
) -> DataFrame:
    """Replace each ``label`` with its minimum ``vertex``, ``member_count`` and ``aggregates``."""
    labels = checkpoint(labels)
    groups = labels.groupBy("label").agg(
        F.min("vertex").alias(output_col),
        F.count("vertex").alias("member_count"),
        *aggregates,
    )
    return _join_on_label(labels, groups).drop("label")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``vertex`` with its PageRank as ``rank``.

    Dangling vertices distribute their rank uniformly. A virtual vertex with a null id holds the
    baseline rank shared by all vertices, and each real vertex stores only its rank above that.
    Each iteration is then a single join and sum, with no separate pass for global totals.
    """
    edges = checkpoint(edges)
    endpoints = edges.select("source", "weight").union(edges.select("target", lit(0)))
    out_weights = endpoints.groupBy(col("source").alias("vertex")).agg(
        F.sum("weight").alias("out_weight")
    )
    edges, vertices = index_vertices(edges, out_weights)
    vertices = vertices.withColumnRenamed("number", "source")
    uniform_prob = 1 / max(vertices.count(), 1)

    virtual_vertex = lit(None).cast("long")
    weighted_edges = Lookup.shuffled(edges, ["source"]).join(
        edges, vertices, ["source"]
    )
    edge_transitions = weighted_edges.select(
        "source", "target", (damping * col("weight") / col("out_weight")).alias("share")
    )
    teleport_prob = (
        when(col("out_weight") > 0, 1 - damping).otherwise(1.0) * uniform_prob
    )
    vertex_transitions = edge_transitions.union(
        vertices.select("source", virtual_vertex, teleport_prob)
    )
    virtual_transitions = vertex_transitions.groupBy(
        virtual_vertex.alias("source"), "target"
    ).agg(F.sum("share"))
    transitions = materialize(vertex_transitions.union(virtual_transitions))

    def propagate_ranks(ranks: DataFrame, _: int) -> DataFrame:
        return (
            join_on_source(ranks)
            .groupBy(col("target").alias("source"))
            .agg(F.sum(col("share") * col("value")).alias("value"))
        )

    initial_ranks = (
        edges.sparkSession.range(1)
        .select(virtual_vertex, lit(uniform_prob))
        .toDF("source", "value")
    )
    with Lookup.shuffled(transitions, ["source"]).repeatedly(
        transitions, ["source"]
    ) as join_on_source:
        ranks = fold(
            initial_ranks, range(iterations), propagate_ranks, steps_per_write=5
        )
    baseline_rank = ranks.filter(col("source").isNull()).agg(F.sum("value")).scalar()
    return vertices.join(ranks.hint("merge"), "source", "left").select(
        "vertex", (zeroifnull("value") + baseline_rank).alias("rank")
    )


def detect_communities(edges: DataFrame, tolerance: float) -> DataFrame:
    """Return a community ``label`` for each ``vertex``. ``edges`` must be bidirectional.

    Each vertex is first grouped with its highest-weight neighbour. In each pass, half of the
    vertices may move to the neighbouring community with the largest modularity gain, as in the
    Louvain method. Simultaneous moves can conflict, so a pass is accepted only if modularity
    increases. A sweep of two passes covers every vertex, and sweeps repeat until the gain is at
    most ``tolerance``. Only the best pass's tables are retained in the checkpoint directory.
    """
    best_neighbour = F.min(struct(-col("weight"), "target"))["target"].alias("target")
    vertices = checkpoint(
        edges.groupBy("source").agg(best_neighbour, F.sum("weight").alias("degree"))
    )
    total_degree = vertices.agg(F.sum("degree")).first()[0] or 1
    degrees = vertices.select(col("source").alias("vertex"), "degree")
    spark = edges.sparkSession
    best_dir = new_scratch_dir(spark, "step")
    labels = connected_components(vertices).join(degrees.hint("merge"), "vertex")
    labels = materialize_table(labels, f"{best_dir}/labels")
    strategy = choose_vertex_lookup(edges)
    edges = edges.select("source", "target", "weight")
    edges = strategy.join(edges, vertices.select("source", "degree"), ["source"])
    with strategy.repeatedly(edges, ["target"]) as join_on_target:
        weights, modularity = _community_weights_and_modularity(
            join_on_target, labels, total_degree, best_dir
        )
        for sweep in count():
            previous_modularity = modularity
            for half in (True, False):
                can_move = (xxhash64("source", lit(sweep)) < 0) == half
                scratch_dir = new_scratch_dir(spark, "step")
                new_labels = materialize_table(
                    _best_moves(weights, total_degree, can_move),
                    f"{scratch_dir}/labels",
                )
                new_weights, new_modularity = _community_weights_and_modularity(
                    join_on_target, new_labels, total_degree, scratch_dir
                )
                if new_modularity > modularity:
                    labels, weights, modularity = (
                        new_labels,
                        new_weights,
                        new_modularity,
                    )
                    best_dir, scratch_dir = scratch_dir, best_dir
                FileSystem(spark, scratch_dir).remove(scratch_dir)
            if modularity - previous_modularity <= tolerance:
                return labels.drop("degree")


def _join_on_label(members: DataFrame, groups: DataFrame) -> DataFrame:
    return Lookup.shuffled(members, ["label"]).join(members, groups, ["label"])


def _local_component_minima(
    edges: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    """Map each ``vertex`` to the connected ``name`` with the lowest hash (``lot``), per chunk."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_per_chunk):
            endpoints = pa.chunked_array([batch[i] for i in (0, 1) for batch in chunk])
            endpoints = pa.Table.from_struct_array(endpoints)
            vertices = endpoints.group_by(
                endpoints.column_names, use_threads=False
            ).aggregate([])
            vertices = vertices.sort_by("lot")
            pairs = (
                pc.index_in(endpoints["name"], vertices["name"])
                .to_numpy()
                .reshape(2, -1)
            )
            root = least_connected(pairs, len(vertices))
            yield from vertices.take(root).append_column(
                "vertex", vertices["name"]
            ).to_batches()

    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("name")
        ).alias(endpoint)
        for endpoint in ("source", "target")
    ]
    vertex_type = edges.schema["source"].dataType.simpleString()
    return edges.select(*hashed_endpoints).mapInArrow(
        find_local_components, f"lot long, name {vertex_type}, vertex {vertex_type}"
    )


def _community_weights_and_modularity(
    join_on_target: Callable[[DataFrame], DataFrame],
    labels: DataFrame,
    total_degree: int,
    output_dir: str,
) -> tuple[DataFrame, float]:
    """Return each vertex's edge weight to its own and neighbouring communities, and the modularity.

    The edges joined by ``join_on_target`` already include the source ``degree``, and community
    volume is joined along with the label, so the aggregation is the only step that shuffles them.
    """
    members = _join_on_label(
        labels, labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    )
    group_cols = ["source", "degree", "label", "volume"]
    labelled_edges = join_on_target(
        members.select(col("vertex").alias("target"), "label", "volume")
    )
    own_community = members.withColumnRenamed("vertex", "source").select(
        *group_cols, lit(0), lit(True)
    )
    weights = (
        labelled_edges.select(*group_cols, "weight", lit(False).alias("is_own"))
        .union(own_community)
        .groupBy(*group_cols)
        .agg(F.sum("weight").alias("weight"), bool_or("is_own").alias("is_own"))
    )
    community_weights = materialize_table(weights, f"{output_dir}/ties")
    modularity_term = col("weight") - col("degree") * (col("volume") / total_degree)
    return (
        community_weights,
        (community_weights.filter("is_own").agg(F.sum(modularity_term)).first()[0] or 0)
        / total_degree,
    )


def _best_moves(
    community_weights: DataFrame, total_degree: int, can_move: Column
) -> DataFrame:
    volume_without_vertex = col("volume") - when(
        col("is_own"), col("degree")
    ).otherwise(0)
    gain = col("weight") - col("degree") * (volume_without_vertex / total_degree)
    return (
        community_weights.filter(col("is_own") | can_move)
        .groupBy(col("source").alias("vertex"), "degree")
        .agg(F.max(struct(gain, "is_own", "label"))["label"].alias("label"))
    )
