"""Cluster near-duplicate documents by the Jaccard similarity of their shingle sets.

Identical sets are deduplicated into one item, and candidate items are partitioned into blocks. Each
block is indexed in an R-tree whose top level is a table of pages. Spark joins the pages on their
bounding boxes, then a task searches each remaining page pair and verifies the candidates it finds.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gamelake.llm.jaccard.blocking import assign_blocks, find_candidate_texts
from gamelake.llm.jaccard.rtree import RTree, compute_overlaps, find_candidate_pairs
from gamelake.llm.jaccard.shingles import (
    Similarity,
    build_count_vectors,
    build_shingle_sets,
)
from gamelake.llm.support.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    chunk_batches,
    concat_ranges,
)
from gamelake.llm.support.links import (
    LINK_REPORT_SCHEMA,
    build_link_report,
    with_clusters,
)
from gamelake.llm.support.rows import fingerprint, unpack_row_struct, utf8, row_struct
from gamelake.llm.support.storage import SaveFn, write_and_reload, scratch

COUNT_GROUPS = 64
PAGE_SHINGLES = 1 << 18
MEMBER_SCHEMA = "doc_id long, row_key binary, size long, set_key binary, shingles array<long>, point array<int>"


def find_near_duplicates(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    page_rows: int = 512,
) -> DataFrame:
    """Link all documents whose sets of ``width``-word shingles meet the Jaccard ``threshold``.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in its
    connected component) and ``n_links`` (the number of other rows it links to). Shingles are
    compared as 64-bit hashes. An index page is expected to hold at most ``page_rows`` sets.

    A text shorter than ``width`` words yields one shingle. Null or blank texts yield none and are
    never linked, and long texts are not truncated. Each row is compared on its own text, so
    duplicate rows link to each other. A row with a null ``doc_id`` links normally but never
    supplies the component ID. Empty input gives empty output, and other columns are ignored.
    """
    return _cluster_documents(documents, width, threshold, page_rows).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def remove_near_duplicates(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    page_rows: int = 512,
) -> DataFrame:
    """Keep one row, with all its columns, from each ``find_near_duplicates`` cluster.

    Keeps the row with the lowest ``doc_id``, nulls last. Rows with the same ID and text count as one.
    """
    clusters = _cluster_documents(documents, width, threshold, page_rows)
    representatives = clusters.filter("row_key = leader.row_key").select("row_key")
    rows = documents.select(_row_key(), row_struct()).dropDuplicates(["row_key"])
    return unpack_row_struct(rows.join(representatives.distinct(), "row_key"))


def _row_key() -> Column:
    doc_id = concat_ws("", col("doc_id").cast("string"), isnull("text").cast("string"))
    return fingerprint(concat(doc_id.cast("binary"), utf8("text"))).alias("row_key")


def _cluster_documents(
    documents: DataFrame, width: int, threshold: float, page_rows: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    similarity = Similarity(width, Fraction(threshold).limit_denominator())
    texts = documents.select(
        col("doc_id").cast("long"), _row_key(), xxhash64("text").alias("holder"), "text"
    )
    sort_key = struct(isnull("doc_id").alias("is_nameless"), "doc_id", "row_key")
    with scratch(documents.sparkSession) as save:
        # Candidates grow with the corpus, so avoid a broadcast join whatever their estimated size.
        candidates = save(find_candidate_texts(texts, similarity)).hint("merge")
        flagged_texts = texts.join(candidates, "holder", "left")
        members = save(_with_shingle_sets(flagged_texts, width))
        sets = save(
            members.filter(size("shingles") > 0)
            .groupBy("set_key", "size")
            .agg(
                *(first(name).alias(name) for name in ("shingles", "point")),
                count("*").alias("copies"),
                F.min(sort_key).alias("first"),
            )
            .withColumn("item", monotonically_increasing_id())
        )
        blocked_sets = sets.join(assign_blocks(sets, similarity, save), "item")
        pages = _assign_pages(blocked_sets, similarity, page_rows, save)
        link_reports = _compare_page_pairs(
            _find_candidate_page_pairs(pages, similarity, save), pages, similarity
        )
        clusters = save(
            with_clusters(sets, link_reports, save).select(
                "set_key", "leader", "n_links"
            )
        )
        return write_and_reload(
            members.join(clusters, "set_key", "left").select(
                "doc_id",
                "row_key",
                "size",
                coalesce("leader", sort_key).alias("leader"),
                zeroifnull("n_links").alias("n_links"),
            )
        )


def _with_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute each row's set size and key, plus the shingles and count vector for candidate rows."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text"):
            shingles, offsets = build_shingle_sets(batch["text"], width)
            is_candidate = (
                batch["may_link"].fill_null(False).to_numpy(zero_copy_only=False)
            )
            sizes = np.diff(offsets)
            count_vectors = build_count_vectors(shingles, offsets, COUNT_GROUPS)[
                is_candidate
            ]
            candidate_shingles = shingles[
                concat_ranges(offsets[:-1], sizes * is_candidate)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "size": sizes,
                    "set_key": list(
                        map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                    ),
                    "shingles": to_list_array(
                        candidate_shingles, lengths_to_offsets(sizes * is_candidate)
                    ),
                    "point": to_list_array(
                        count_vectors.ravel(),
                        lengths_to_offsets(COUNT_GROUPS * is_candidate),
                    ),
                }
            )

    return texts.select("doc_id", "row_key", "text", "may_link").mapInArrow(
        shingle_partition, MEMBER_SCHEMA
    )


def _assign_pages(
    sets: DataFrame, similarity: Similarity, page_rows: int, save: SaveFn
) -> DataFrame:
    """Assign each set to a ``page``: a bounded group of similarly sized sets within its block.

    Size classes are wide enough that matching sets fall in the same or adjacent classes.
    """
    size_class = floor(log(1.25 / similarity.threshold, "size"))
    sets = sets.withColumn("size_class", size_class)
    group_keys = ["neighbourhood", "size_class"]
    pages_needed = greatest(count("*") / page_rows, F.sum("size") / PAGE_SHINGLES)
    page_counts = save(sets.groupBy(*group_keys).agg(ceil(pages_needed).alias("pages")))
    page = struct(
        *group_keys, pmod(xxhash64("set_key"), "pages").alias("number")
    ).alias("page")
    paged_sets = sets.join(page_counts, group_keys).select(
        page, "item", "copies", "size", "shingles", "point"
    )
    return save(paged_sets)


def _find_candidate_page_pairs(
    pages: DataFrame, similarity: Similarity, save: SaveFn
) -> DataFrame:
    """Return the (``left``, ``right``) page pairs whose bounding boxes do not rule out a link."""
    corner_sql = ", ".join(f"max(point[{group}])" for group in range(COUNT_GROUPS))
    boxes = save(
        pages.groupBy("page").agg(
            expr(f"array({corner_sql})").alias("corner"),
            F.min("size").alias("least_size"),
            F.max("size").alias("greatest_size"),
        )
    )
    size_class = col("page.size_class")
    probe_class = explode(array(size_class, size_class + 1)).alias("size_class")
    left_boxes = boxes.select(
        "page.neighbourhood", probe_class, struct("*").alias("ours")
    )
    right_boxes = boxes.select(
        "page.neighbourhood", "page.size_class", struct("*").alias("theirs")
    )
    minima = zip_with("ours.corner", "theirs.corner", lambda a, b: least(a, b))
    minima_sum = aggregate(minima, lit(0).cast("long"), lambda acc, x: acc + x)
    max_overlap = least(minima_sum, "ours.greatest_size", "theirs.greatest_size")
    return (
        left_boxes.join(right_boxes, ["neighbourhood", "size_class"])
        .filter("ours.page <= theirs.page")
        .filter(
            similarity.is_reached(
                max_overlap, expr("ours.least_size + theirs.least_size")
            )
        )
        .selectExpr("ours.page AS left", "theirs.page AS right")
    )


def _compare_page_pairs(
    page_pairs: DataFrame, pages: DataFrame, similarity: Similarity
) -> DataFrame:
    def find_links(sets: pa.Table) -> pa.Table:
        shingles, offsets = flatten_lists(sets["shingles"].combine_chunks())
        count_vectors = flatten_lists(sets["point"].combine_chunks())[0].reshape(
            len(sets), COUNT_GROUPS
        )
        is_left = sets["is_left"].to_numpy()
        left = RTree.load(count_vectors, np.flatnonzero(is_left))
        right = (
            left
            if is_left.all()
            else RTree.load(count_vectors, np.flatnonzero(~is_left))
        )
        pairs = find_candidate_pairs(left, right, similarity)
        size_sums = np.diff(offsets)[pairs].sum(axis=0)
        links = pairs[
            :,
            similarity.is_reached(
                compute_overlaps(shingles, offsets, pairs), size_sums
            ),
        ]
        return pa.table(
            build_link_report(sets["item"].to_numpy(), sets["copies"].to_numpy(), links)
        )

    return (
        page_pairs.withColumn("page", explode(array_distinct(array("left", "right"))))
        .join(pages, "page")
        .withColumn("is_left", col("page") == col("left"))
        .groupBy("left", "right")
        .applyInArrow(find_links, LINK_REPORT_SCHEMA)
    )
