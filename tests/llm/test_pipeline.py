"""End-to-end corpus pipeline tests. All documents, including the insults, are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from gamelake.llm.packing.sequences import assemble_sequences
from gamelake.llm.support.storage import write_and_reload
from tests.llm.corpora import generate_text, table, add_conflicting_columns

SHARED_PASSAGE = generate_text(70, 0)
CLEAN_DOCS = {doc_id: generate_text(60, doc_id) for doc_id in range(1, 90)} | {
    90: generate_text(30_000, 90)
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(9, doc_id)} blockhead. {generate_text(5, -doc_id)}"
    for doc_id in range(100, 140)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: CLEAN_DOCS[2] + " and more"}
SHARED_PASSAGE_DOCS = {
    300: f"<{SHARED_PASSAGE}>",
    301: f"{generate_text(200, 301)}({SHARED_PASSAGE})",
}
ROWS = [
    *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS).items(),
    (3, CLEAN_DOCS[3]),
    (400, None),
    (401, ""),
    (None, "x"),
]


def write_tables(spark, data_dir, rows):
    corpus = table(spark, rows, doc_id=pa.int64(), text=pa.string()).withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": when(col("doc_id") % 2 == 0, "even"),
            "n_chars": length("text").cast("long"),
        }
    )
    add_conflicting_columns(corpus).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = corpus.select(
        "doc_id", col("doc_id").isin(*TOXIC_DOCS).cast("int").alias("toxic")
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = write_and_reload(stage(spark, docs_df, data_dir))
        stage_outputs[name] = docs_df.collect()
    return stage_outputs


def ids(rows):
    return Counter(row[0] for row in rows)


def test_toxicity_stage_removes_only_toxic_documents(results):
    assert ids(ROWS) - ids(results["toxicity"]) == Counter(list(TOXIC_DOCS))


def test_jaccard_join_removes_only_duplicates(results):
    assert ids(results["toxicity"]) - ids(results["jaccard_join"]) == Counter(
        [*DUPLICATE_DOCS, 3]
    )


def test_suffix_array_dedup_removes_only_shared_passage(results):
    expected = {
        row.doc_id: row.text and row.text.replace(SHARED_PASSAGE, "")
        for row in results["jaccard_join"]
    }
    rows = results["suffix_array_dedup"]
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)


def test_packing_includes_every_upsampled_copy(results):
    copy_counts = ids(results["source_mixing"])
    assert max(copy_counts.values()) == 2
    assert ids(row for row in results["packing"] if row.piece == 0) == copy_counts


def test_pipeline_output_assembles_into_deduplicated_sequences(
    spark, tmp_path, tokenizer_file
):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, list(SHARED_PASSAGE_DOCS.items()))
    )
    actual = {
        (doc_id, tuple(row.ids[start:stop]))
        for row in assemble_sequences(result_df).collect()
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    }
    encode = Tokenizer.from_file(tokenizer_file).encode
    assert actual == {
        (
            doc_id,
            (
                *encode(text.replace(SHARED_PASSAGE, ""), add_special_tokens=False).ids,
                0,
            ),
        )
        for doc_id, text in SHARED_PASSAGE_DOCS.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
