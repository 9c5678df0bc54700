"""Approximate nearest neighbours by cosine similarity, in time linear in the number of points."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gamelake.operators.lineage import checkpoint
from gamelake.operators.ordered import with_index
from gamelake.operators.ranking import top_rows

POINTS_PER_BLOCK = 64
NUM_SORT_PASSES = 6
SIGNATURE_LENGTH = 8


def nearest_neighbours(
    points: DataFrame,
    k: int,
    block_points: int = POINTS_PER_BLOCK,
    num_passes: int = NUM_SORT_PASSES,
) -> DataFrame:
    """Return ``k`` neighbours for each ``id``, as ``neighbour``, ``similarity`` and ``rank``.

    Expects materialized ``points`` with a string ``id`` and a non-zero, non-negative ``vector``.
    Each pass sorts points by their dominant dimensions under random weights, which places similar
    points close together. The sorted points are split into evenly sized blocks, even if a third
    of them are identical, and each block is searched exhaustively. A block emits only the top
    ``k`` candidates per point, excluding the point itself.
    """
    num_points = points.count()
    num_blocks = max(1, num_points // max(block_points, k + 1))
    sort_pass = explode(sequence(lit(1), lit(num_passes))).alias("sorting")
    hashed_points = points.select("id", "vector", sort_pass).withColumn(
        "signature", _wta_hash()
    )
    indexed_points = with_index(
        checkpoint(hashed_points), ["sorting"], ["signature", "id"], "place", first=0
    )

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        vectors = np.stack(block["vector"].to_numpy())
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        similarity = vectors @ vectors.T
        np.fill_diagonal(similarity, -np.inf)
        num_neighbours = min(k, len(block) - 1)
        neighbour_idx = np.argpartition(-similarity, num_neighbours, axis=1)[
            :, :num_neighbours
        ].ravel()
        query_idx = np.repeat(np.arange(len(block)), num_neighbours)
        ids = block["id"].to_numpy()
        return pd.DataFrame(
            {
                "id": ids[query_idx],
                "neighbour": ids[neighbour_idx],
                "similarity": similarity[query_idx, neighbour_idx],
            }
        )

    block_number = floor(col("place") * num_blocks / num_points)
    candidates = (
        indexed_points.select("id", "vector", "sorting", block_number.alias("block"))
        .groupBy("sorting", "block")
        .applyInPandas(search_block, "id string, neighbour string, similarity double")
        .groupBy("id", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_rows(candidates, ["id"], [desc("similarity"), "neighbour"], k, "rank")


def _wta_hash() -> Column:
    """Return the top dimensions by weighted value: a winner-take-all hash (Yagnik et al., 2011)."""

    def apply_weight(value: Column, dimension: Column) -> Column:
        weight = F.pow(3.0, xxhash64("sorting", dimension) / 2.0**63)
        return struct((value * weight).alias("value"), dimension.alias("dimension"))

    ranked = sort_array(transform("vector", apply_weight), asc=False)
    return F.slice(ranked["dimension"], 1, SIGNATURE_LENGTH)
