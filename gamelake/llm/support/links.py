"""Build near-duplicate clusters from the links that tasks find between distinct items.

Instead of emitting every pair, a task reports each linked item once, with the number of rows it
links to and the root of its local connected component. That is enough to rebuild the components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from gamelake.llm.support.storage import SaveFn
from gamelake.operators.graph import connected_components, least_connected

LINK_REPORT_SCHEMA = "item long, root long, links long"


def build_link_report(
    item_ids: np.ndarray, copies: np.ndarray, pairs: np.ndarray
) -> pa.RecordBatch:
    """Summarise ``pairs`` (2 x N indices into ``item_ids``). Each item represents ``copies`` rows."""
    unique_ids, inverse = np.unique(item_ids, return_inverse=True)
    link_counts = np.bincount(
        inverse[pairs].ravel(), copies[pairs[::-1]].ravel(), len(unique_ids)
    )
    roots = unique_ids[least_connected(inverse[pairs], len(unique_ids))]
    report = pa.record_batch(
        {"item": unique_ids, "root": roots, "links": link_counts.astype(np.int64)}
    )
    return report.filter(link_counts > 0)


def with_clusters(items: DataFrame, reports: DataFrame, save: SaveFn) -> DataFrame:
    """Add ``n_links`` (links per row) and ``leader`` (the cluster's minimum ``first``) to each item.

    Each link must appear in exactly one of the ``reports``. An item's ``copies`` link to each other.
    """
    reports = save(reports)
    edges = reports.filter("item != root").selectExpr(
        "item AS source", "root AS target"
    )
    labels = connected_components(edges).toDF("item", "group")
    leaders = save(
        items.join(labels, "item").groupBy("group").agg(F.min("first").alias("leader"))
    )
    link_counts = reports.groupBy("item").agg(F.sum("links").alias("links"))
    return (
        items.join(
            labels.join(leaders, "group").join(link_counts, "item"), "item", "left"
        )
        .withColumn("leader", coalesce("leader", "first"))
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
    )
