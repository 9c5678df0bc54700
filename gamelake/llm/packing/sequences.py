"""Assign pieces to sequences and assemble the packed sequences."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    inline,
    sort_array,
    struct,
    when,
)

from gamelake.llm.packing.patterns import PackingPlan, build_packing_plan
from gamelake.llm.support.rows import (
    number_rows_by_key,
    repeat_rows,
    unpack_row_struct,
    row_struct,
)

PLACEMENT_TYPE = pa.struct(
    {name: pa.int64() for name in ("turn", "sequence_id", "offset", "repeats")}
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both 0-based and without gaps.

    Only the ``length`` histogram is collected to the driver. The packing plan fitted to it places
    each piece by its length and its row number among pieces of that length.

    Pieces of equal length are interchangeable, and duplicate rows each get their own slot.
    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. Other columns may be
    null and pass through, unless their names clash with the two new ones. Empty input gives an
    empty result.
    """
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    numbered_rows, length_counts = number_rows_by_key(
        pieces.select(row_struct(), length.alias("length")), "length", "turn"
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in length_counts.collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    placements = _build_placements(pieces.sparkSession, build_packing_plan(histogram))
    return unpack_row_struct(
        numbered_rows.join(placements, ["length", "turn"]), "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            flatten("parts.ids").alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_placements(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Expand the plan into a ``sequence_id`` and ``offset`` per ``(length, turn)`` join key.

    ``turn`` is a piece's row number among pieces of the same length.
    """
    runs = defaultdict(list)
    next_row_number = defaultdict(int)
    sequence_id = 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            runs[length].append((next_row_number[length], sequence_id, offset, repeats))
            next_row_number[length] += repeats
            offset += length
        sequence_id += repeats
    schema = pa.schema({"length": pa.int64(), "runs": pa.list_(PLACEMENT_TYPE)})
    runs_df = spark.createDataFrame(
        pa.table([list(runs), list(runs.values())], schema=schema)
    )
    placements = repeat_rows(
        runs_df.select("length", inline("runs")), "repeats", "step"
    ).selectExpr(
        "length", "turn + step AS turn", "sequence_id + step AS sequence_id", "offset"
    )
    # Use a sort-merge join: the packing plan is small, so Spark underestimates its expanded size.
    return placements.hint("merge")
