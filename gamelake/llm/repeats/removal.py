"""Exact substring deduplication: find and remove every repeated passage in a corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from gamelake.llm.repeats.doubling import find_tied_suffixes
from gamelake.llm.repeats.flanks import find_repeated_windows
from gamelake.llm.repeats.sampling import SamplingGrid, find_candidate_stretches
from gamelake.llm.repeats.wording import (
    WORD_HASH_BYTES,
    hash_words,
    map_runs_to_text_spans,
)
from gamelake.llm.support.rows import (
    ROW_COLUMN,
    fingerprint,
    unpack_row_struct,
    utf8,
    row_struct,
)
from gamelake.llm.support.storage import write_and_reload, scratch

MIN_REPEAT_BYTES = 400
DOUBLING_ROUNDS = 2
PART_ROWS = 20_000
MAX_UTF8_CHAR_BYTES = 4


def with_repeats(
    documents: DataFrame,
    *,
    least_bytes: int = MIN_REPEAT_BYTES,
    least_words: int | None = None,
    doublings: int = DOUBLING_ROUNDS,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Add ``repeats``: the sorted, maximal byte runs covered by repeated substrings.

    A substring is repeated if it spans at least ``least_bytes`` bytes of the UTF-8 ``text`` and
    also occurs at another position, in the same row or another. Occurrences may overlap, and all
    are reported. Each run has a zero-based ``start`` and an exclusive ``stop``. The result is exact
    for any ``doublings`` and ``part_rows``: more doublings sample suffixes on a finer grid, and
    ``part_rows`` limits how many suffixes a task compares at once.

    If ``least_words`` is set, also add ``passages``: the runs where that many consecutive words
    occur more than once, regardless of byte length. Each extends from its first word to its last,
    including the whitespace between them. This does not affect ``repeats``.

    Null, empty and short texts have no runs, and long texts are searched in full. Each row is a
    separate document, so duplicate rows count as repeats of each other; only ``text`` is compared.
    Empty input yields empty output. Input columns with the same name as an added one are replaced.
    """
    texts = _select_keyed_texts(documents)
    runs = _find_runs_by_text(texts, SamplingGrid(least_bytes, doublings), part_rows)
    if least_words is not None:
        passages = write_and_reload(
            _merge_spans(
                _find_repeated_word_spans(texts, least_words, doublings, part_rows)
            )
        )
        runs = runs.join(passages.toDF("text_key", "passages"), "text_key", "full")
    return unpack_row_struct(
        _join_runs(documents, runs), *runs.drop("text_key").columns
    )


def remove_byte_runs(content: Column | str, runs: Column | str) -> Column:
    """Concatenate the bytes of ``content`` that fall outside ``runs``."""
    starts = array_prepend(transform(runs, lambda run: run["stop"]), 0)
    stops = array_append(transform(runs, lambda run: run["start"]), length(content))
    segments = zip_with(
        starts, stops, lambda start, stop: substring(content, start + 1, stop - start)
    )
    return array_join(segments.cast("array<string>"), "").cast("binary")


def remove_repeats(
    documents: DataFrame,
    *,
    least_bytes: int = MIN_REPEAT_BYTES,
    least_words: int | None = None,
) -> DataFrame:
    """Remove the runs found by ``with_repeats`` from each document's ``text``.

    If ``least_words`` is set, also remove repeated sequences of that many words, regardless of byte
    length. Words are split on ASCII whitespace, whose type and amount are ignored when matching.

    A character is removed entirely if any of its bytes is covered, so texts stay valid UTF-8.
    Documents left empty are dropped. Those without repeats are unchanged, even if null or empty.
    """
    texts = _select_keyed_texts(documents)
    runs = _find_runs_by_text(
        texts, SamplingGrid(least_bytes, DOUBLING_ROUNDS), PART_ROWS
    )
    if least_words is not None:
        passages = _find_repeated_word_spans(
            texts, least_words, DOUBLING_ROUNDS, PART_ROWS
        )
        runs = write_and_reload(
            _merge_spans(runs.select("text_key", inline("repeats")).union(passages))
        )
    annotated = _join_runs(documents, runs).withColumn(
        "bytes", utf8(f"{ROW_COLUMN}.text")
    )

    def align_to_char_boundary(offset: Column, direction: int) -> Column:
        def skip_continuation_byte(pos: Column, _: Column) -> Column:
            is_continuation = substring("bytes", pos + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            return pos + is_continuation.cast("int") * direction

        return aggregate(
            array_repeat(lit(0), MAX_UTF8_CHAR_BYTES - 1),
            offset,
            skip_continuation_byte,
        )

    def align_run(run: Column) -> Column:
        start = align_to_char_boundary(run["start"], -1)
        stop = align_to_char_boundary(run["stop"], 1)
        return struct(start.alias("start"), stop.alias("stop"))

    remaining_text = remove_byte_runs("bytes", transform("repeats", align_run)).cast(
        "string"
    )
    cleaned = annotated.withColumn("rest", when(size("repeats") > 0, remaining_text))
    row = col(ROW_COLUMN).withField("text", coalesce("rest", f"{ROW_COLUMN}.text"))
    return unpack_row_struct(
        cleaned.filter(~col("rest").eqNullSafe("")).select(row.alias(ROW_COLUMN))
    )


def _text_key() -> Column:
    return fingerprint(utf8("text")).alias("text_key")


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(_text_key(), utf8("text").alias("bytes"))


def _join_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    # The runs grow with the corpus, so avoid a broadcast join even if their estimated size is small.
    joined = documents.select(row_struct(), _text_key()).join(
        runs.hint("merge"), "text_key", "left"
    )
    run_cols = runs.drop("text_key").columns
    return joined.withColumns({name: coalesce(name, array()) for name in run_cols})


def _find_repeated_word_spans(
    texts: DataFrame, min_words: int, doublings: int, part_rows: int
) -> DataFrame:
    """Find repeated word spans in the original texts, as earlier removal could hide a duplicate."""
    grid = SamplingGrid(min_words * WORD_HASH_BYTES, doublings)
    with scratch(texts.sparkSession) as save:
        return map_runs_to_text_spans(
            texts, _find_runs_by_text(save(hash_words(texts)), grid, part_rows)
        )


def _find_runs_by_text(
    texts: DataFrame, grid: SamplingGrid, part_rows: int
) -> DataFrame:
    """Find each text's repeated runs. Identical stretches are full repeats and are sorted once."""
    with scratch(texts.sparkSession) as save:
        candidates, known_repeats = find_candidate_stretches(texts, grid, save)
        occurrences = save(
            candidates.withColumn("stretch_key", fingerprint(col("bytes")))
        )
        stretches = save(
            occurrences.groupBy("stretch_key", "bytes", "phase")
            .count()
            .withColumn("stretch", monotonically_increasing_id())
        )
        tied_suffixes = find_tied_suffixes(stretches, grid, save)
        singletons = (
            stretches.filter("count = 1").select("stretch", "stretch_key").hint("merge")
        )
        partial_repeats = find_repeated_windows(
            tied_suffixes, stretches, grid, part_rows, save
        ).join(singletons, "stretch")
        full_repeats = stretches.filter("count > 1").select(
            "stretch_key", lit(0), length("bytes")
        )
        spans = save(
            partial_repeats.select("stretch_key", "start", "stop").union(full_repeats)
        )
        stretch_offsets = occurrences.select(
            "text_key", "stretch_key", col("start").alias("base")
        )
        text_spans = stretch_offsets.join(spans, "stretch_key").selectExpr(
            "text_key", "base + start AS start", "base + stop AS stop"
        )
        return write_and_reload(_merge_spans(text_spans.union(known_repeats)))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    text_window = Window.partitionBy("text_key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("is_new", col("start") > prev_max_stop)
        .withColumn("run", count_if("is_new").over(text_window))
        .groupBy("text_key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("text_key")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("repeats"))
    )
