"""Approximate nearest neighbour search over several Hilbert curves, reranked by exact score.

Queries and candidates are sorted along each curve using range partitioning. Each query is compared
with the pages of candidates within a window around its position. The required window size depends
on the data, so it is first estimated from a brute-force search on a sample of the queries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    percentile,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from gamelake.llm.neighbours.curves import Curves
from gamelake.llm.support.arrays import to_list_array, top_n_per_group
from gamelake.llm.support.storage import SaveFn, write_and_reload, scratch
from gamelake.llm.support.vectors import (
    to_matrix,
    get_max_dimension,
    is_valid_vector,
    vector_key,
)
from gamelake.operators.ranking import top_rows

MIN_PAGE_ROWS = 128
MAX_PAGE_ROWS = 8192
PAGES_PER_WINDOW = 2
QUERIES_PER_BLOCK = 4096
ELEMENTS_PER_BATCH = 1 << 21
# Rounding in a matrix product can make equal scores differ by this much, relative to vector norms.
ROUNDING_TOLERANCE = 1e-12
MATCH_SCHEMA = "query_id long, vec_id long, score double, query_point long, point long"


def find_nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    num_curves: int = 16,
    num_axes: int = 12,
    target_recall: float = 0.93,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours of each query by largest inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the smaller id, and a query
    never matches its own id. The curves are fitted to ``sample_size`` candidates, and the window is
    the smallest that reaches ``target_recall`` on ``sample_size`` sampled queries. Small windows
    are rounded up to whole pages.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or
    non-finite component. Short vectors are zero-padded. Rows with the same id are treated as one
    item with their best score. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    with scratch(candidates.sparkSession) as save:
        points = save(_build_distinct_points(candidates, queries, k))
        dimension = get_max_dimension(points)
        candidate_sample, query_sample = (
            _sample_points(points, is_query, sample_size, seed)
            for is_query in (False, True)
        )
        if not len(candidate_sample) or not len(query_sample):
            empty_matches = points.sparkSession.createDataFrame([], MATCH_SCHEMA)
            return _select_top_k(empty_matches, k).drop("query_point", "point")

        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        radius = (
            points.filter("NOT is_query").agg(sqrt(F.max(squared_norm))).first()[0]
            or 1.0
        )
        curves = Curves.fit(
            to_matrix(candidate_sample["vector"], dimension),
            radius,
            num_curves,
            num_axes,
            seed,
        )
        positions = _compute_curve_positions(points, curves, dimension, save)
        window_size = max(
            _estimate_window_size(
                target_recall, query_sample, points, positions, dimension, k
            ),
            k + 1,
        )
        matches = _search_windows(points, positions, window_size, dimension, k, save)
        return write_and_reload(_select_top_k(matches, k).drop("query_point", "point"))


def _build_distinct_points(
    candidates: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Union the valid, deduplicated rows of both inputs and assign each a ``point`` id.

    Among candidates with equal vectors, only the ``k + 1`` smallest ids can reach the top ``k``,
    so the rest are dropped.
    """

    def prepare_points(df: DataFrame, is_query: bool) -> DataFrame:
        valid_rows = df.filter(is_valid_vector("embedding") & col("vec_id").isNotNull())
        vectors = valid_rows.select(
            col("vec_id").cast("long"), col("embedding").alias("vector")
        )
        return vectors.distinct().withColumn("is_query", lit(is_query))

    duplicate_rank = row_number().over(
        Window.partitionBy(vector_key("vector")).orderBy("vec_id")
    )
    pruned_candidates = (
        prepare_points(candidates, False)
        .withColumn("turn", duplicate_rank)
        .filter(col("turn") <= k + 1)
    )
    points = pruned_candidates.drop("turn").union(prepare_points(queries, True))
    return points.withColumn("point", monotonically_increasing_id())


def _sample_points(
    points: DataFrame, is_query: bool, size: int, seed: int
) -> pa.RecordBatch:
    hash_ordered = points.filter(col("is_query") == is_query).orderBy(
        xxhash64(lit(seed), "vec_id")
    )
    table = hash_ordered.limit(size).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def _compute_curve_positions(
    points: DataFrame, curves: Curves, dimension: int, save: SaveFn
) -> DataFrame:
    """Compute each point's ``position`` on each curve as the number of candidates before it."""

    @arrow_udf("array<long>")
    def compute_curve_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        keys = curves.keys(
            to_matrix(vectors, dimension), is_query.to_numpy(zero_copy_only=False)
        )
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    def count_preceding_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_count = 0
        for batch in batches:
            is_candidate = ~batch["is_query"].to_numpy(zero_copy_only=False)
            partition_ids = np.full(len(batch), TaskContext.get().partitionId())
            num_preceding = running_count + np.cumsum(is_candidate) - is_candidate
            yield batch.append_column("task", partition_ids).append_column(
                "before", num_preceding
            )
            running_count += is_candidate.sum()

    keyed_points = save(
        points.withColumn("keys", compute_curve_keys("vector", "is_query")).drop(
            "vector"
        )
    )
    sort_columns = ["curve", "key", "vec_id", "is_query", "point"]
    local_positions = save(
        keyed_points.select(
            "vec_id", "is_query", "point", posexplode("keys").alias("curve", "key")
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("point", "is_query", "curve")
        .mapInArrow(
            count_preceding_candidates,
            "point long, is_query boolean, curve int, task long, before long",
        )
    )
    # Each range partition gets one row per curve that it contains.
    partition_stats = local_positions.groupBy("curve", "task").agg(
        count_if(~col("is_query")).alias("size"), F.min("before").alias("first")
    )
    partition_start = F.sum("size").over(
        Window.partitionBy("curve").orderBy("task")
    ) - col("size")
    partition_offsets = save(
        partition_stats.select(
            "curve", "task", (partition_start - col("first")).alias("shift")
        )
    )
    with_offsets = local_positions.join(broadcast(partition_offsets), ["curve", "task"])
    return with_offsets.selectExpr(
        "point", "is_query", "curve", "before + shift AS position"
    )


def _estimate_window_size(
    target_recall: float,
    query_sample: pa.RecordBatch,
    points: DataFrame,
    positions: DataFrame,
    dimension: int,
    k: int,
) -> int:
    """Estimate the window size needed to reach ``target_recall`` on the sampled queries.

    The distance from a query to each true neighbour is measured on the curve where it is smallest.
    """

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_best_matches(query_sample, batch, dimension, k)

    matches = points.filter("NOT is_query").mapInArrow(search_brute_force, MATCH_SCHEMA)
    ground_truth = top_rows(matches, ["query_point"], [desc("score"), "vec_id"], k)
    query_positions = positions.selectExpr(
        "point AS query_point", "curve", "position AS asked_at"
    )
    neighbour_pairs = query_positions.join(broadcast(ground_truth), "query_point")
    gaps = (
        positions.join(broadcast(neighbour_pairs), ["point", "curve"])
        .groupBy("query_point", "point")
        .agg(F.min(F.abs(col("position") - col("asked_at"))).alias("gap"))
    )
    return gaps.agg(ceil(percentile("gap", target_recall))).first()[0] or 0


def _search_windows(
    points: DataFrame,
    positions: DataFrame,
    window_size: int,
    dimension: int,
    k: int,
    save: SaveFn,
) -> DataFrame:
    """Find each query's top ``k`` matches in every page that overlaps one of its windows.

    Pages with many queries are salted: the queries are hashed into blocks, and the page's
    candidates are replicated to every block.
    """

    def search_block(block: pa.Table) -> pa.Table:
        (block,) = block.combine_chunks().to_batches()
        is_query = block["is_query"].to_numpy(zero_copy_only=False)
        queries = block.filter(is_query)
        candidates = block.filter(~is_query)
        return pa.Table.from_batches(
            _find_best_matches(queries, candidates, dimension, k)
        )

    page_rows = min(max(window_size // PAGES_PER_WINDOW, MIN_PAGE_ROWS), MAX_PAGE_ROWS)
    max_position = points.filter("NOT is_query").count() - 1
    search_radius = when(col("is_query"), window_size).otherwise(0)
    first_page = floor(greatest(col("position") - search_radius, lit(0)) / page_rows)
    last_page = floor(
        least(col("position") + search_radius, lit(max_position)) / page_rows
    )
    point_pages = positions.withColumn("page", explode(sequence(first_page, last_page)))
    block_counts = point_pages.filter("is_query").groupBy("curve", "page")
    block_counts = save(
        block_counts.agg(ceil(count("*") / QUERIES_PER_BLOCK).alias("blocks"))
    )
    query_block = array(pmod(xxhash64("point"), "blocks"))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(col("is_query"), query_block).otherwise(all_blocks)
    block_assignments = (
        point_pages.join(block_counts, ["curve", "page"])
        .withColumn("block", explode(blocks))
        .groupBy("point")
        .agg(collect_list(struct("curve", "page", "block")).alias("cells"))
    )
    block_points = points.join(block_assignments, "point").select(
        *points.columns, inline("cells")
    )
    return block_points.groupBy("curve", "page", "block").applyInArrow(
        search_block, MATCH_SCHEMA
    )


def _find_best_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates for each query by inner product.

    Candidates are shortlisted with a matrix product, then rescored by summing element-wise
    products, so that a pair gets the same score in every batch.
    """
    ids = candidates["vec_id"].to_numpy()
    vectors = to_matrix(candidates["vector"], dimension)
    margin = ROUNDING_TOLERANCE * np.linalg.norm(vectors, axis=1).max()
    batch_size = 1 + ELEMENTS_PER_BATCH // max(len(ids), k * dimension)
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size]
        query_vectors = to_matrix(query_batch["vector"], dimension)
        is_not_self = query_batch["vec_id"].to_numpy()[:, None] != ids
        approx_scores = np.where(is_not_self, query_vectors @ vectors.T, -np.inf)
        kth_idx = max(len(ids) - k, 0)
        threshold = np.partition(approx_scores, kth_idx, axis=1)[
            :, kth_idx
        ] - margin * np.linalg.norm(query_vectors, axis=1)
        query_idx, candidate_idx = np.nonzero(
            is_not_self & (approx_scores >= threshold[:, None])
        )
        pairs = np.stack([query_idx, candidate_idx])
        chunks = np.array_split(
            pairs, 1 + len(query_idx) * dimension // ELEMENTS_PER_BATCH, axis=1
        )
        scores = np.concatenate(
            [
                (query_vectors[q_idx] * vectors[c_idx]).sum(axis=1)
                for q_idx, c_idx in chunks
            ]
        )
        top_idx = top_n_per_group(query_idx, k, -scores, ids[candidate_idx])
        yield pa.record_batch(
            {
                "query_id": query_batch["vec_id"].take(query_idx[top_idx]),
                "vec_id": ids[candidate_idx[top_idx]],
                "score": scores[top_idx],
                "query_point": query_batch["point"].take(query_idx[top_idx]),
                "point": candidates["point"].take(candidate_idx[top_idx]),
            }
        )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches and keep the top ``k`` per query.

    The input has at most ``k`` matches per query and page.
    """
    best_first = [desc("score"), "vec_id"]
    is_duplicate = (
        row_number().over(Window.partitionBy("query_id", "vec_id").orderBy(*best_first))
        > 1
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy(*best_first))
    return (
        matches.repartition("query_id")
        .withColumn("again", is_duplicate)
        .filter("NOT again")
        .select(
            "query_id", rank.alias("rank"), "vec_id", "score", "query_point", "point"
        )
        .filter(col("rank") <= k)
    )
