"""Compare repeat removal with brute-force sliding window counts. Test texts are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from gamelake.llm import queries
from gamelake.llm.repeats.removal import with_repeats, remove_repeats
from tests.llm.corpora import make_documents_df, generate_text


def brute_force_repeats(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    starts_by_text = [range(len(content) - length + 1) for content in encoded_texts]
    counts = Counter(
        hash(c[pos : pos + length])
        for c, starts in zip(encoded_texts, starts_by_text, strict=True)
        for pos in starts
    )
    for content, starts in zip(encoded_texts, starts_by_text, strict=True):
        repeat_mask = bytearray(len(content))
        for pos in starts:
            if counts[hash(content[pos : pos + length])] > 1:
                repeat_mask[pos : pos + length] = b"x" * length
        yield tuple(match.span() for match in re.finditer(b"x+", repeat_mask))


def count_repeated_word_bytes(texts, length):
    words_by_text = [list(re.finditer(rb"\S+", text.encode())) for text in texts]

    def iter_window_hashes(words):
        tokens = tuple(word[0] for word in words)
        for pos in range(len(words) - length + 1):
            yield hash(tokens[pos : pos + length])

    counts = Counter(
        key for words in words_by_text for key in iter_window_hashes(words)
    )
    for words in words_by_text:
        repeat_mask = bytearray(len(words))
        for pos, key in enumerate(iter_window_hashes(words)):
            if counts[key] > 1:
                repeat_mask[pos : pos + length] = b"x" * length
        spans = (match.span() for match in re.finditer(b"x+", repeat_mask))
        yield sum(words[stop - 1].end() - words[start].start() for start, stop in spans)


def make_edge_case_texts(length):
    rng = random.Random(length)
    source = generate_text(length, 1) + " déjà €" + generate_text(length, 2)

    def sample_excerpt():
        start = rng.randrange(4 * length)
        return source[start : start + rng.randint(length - 3, length + length // 4)]

    too_short = generate_text(length, 3)[: length - 1]
    exact_length = generate_text(length, 4)[:length]
    return [
        *[
            None,
            "",
            too_short,
            too_short,
            exact_length,
            exact_length,
            f"<{too_short}>",
            f"({exact_length})",
        ],
        *["a" * length, "b" * (length + 1), "é" * 3 * length],
        *["-" + "pqr" * length + "+", "\0" * length],
        *[
            generate_text(length, 5) * 2,
            generate_text(30_000, 6) + exact_length,
            generate_text(9, 7) * length,
        ],
        *[
            f"{generate_text(length, 8)}{exact_length[:-1]}",
            f"{exact_length[-1]}{generate_text(length, 9)}",
        ],
        *(
            f"{generate_text(seed % 9, seed)}#{sample_excerpt()}#{generate_text(seed % 5, -seed)}"
            for seed in range(20, 45)
        ),
        *(f"{chr(40 + seed)}{too_short}{chr(40 + seed % 25)}" for seed in range(30)),
        *("".join(rng.choices("ab", k=3 * length)) for _ in range(10)),
    ]


@pytest.mark.parametrize(
    ("length", "doublings", "part_rows"),
    [(400, 2, 1000), (400, 3, 4), (57, 1, 3), (16, 2, 5)],
)
def test_repeat_spans_match_brute_force(huge_spark, length, doublings, part_rows):
    texts = make_edge_case_texts(length)
    corpus = make_documents_df(
        huge_spark, [(i % 7 or None, text) for i, text in enumerate(texts)]
    )
    repeats_df = with_repeats(
        corpus, least_bytes=length, doublings=doublings, part_rows=part_rows
    )
    rows = repeats_df.collect()
    actual = Counter((row.text, tuple(map(tuple, row.repeats))) for row in rows)
    assert actual == Counter(
        zip(texts, brute_force_repeats(texts, length), strict=True)
    )
    assert sorted(repeats_df.columns) == sorted(corpus.columns)
    assert {row.text_key for row in rows} == {"own"}


def test_sample_corpus_report_matches_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "documents").collect()
    texts = [row.text for row in rows]
    expected = set()
    reference_results = brute_force_repeats(texts, 400), count_repeated_word_bytes(
        texts, 51
    )
    for row, spans, passage_bytes in zip(rows, *reference_results, strict=True):
        remaining = bytearray(content := row.text.encode())
        for start, stop in reversed(spans):
            del remaining[start:stop]
        digest = hashlib.sha256(remaining).hexdigest()
        removed_bytes = len(content) - len(remaining)
        expected.add(
            (row.doc_id, len(content), removed_bytes, len(spans), digest, passage_bytes)
        )
    assert (
        set(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )


def test_report_includes_51_word_repeats_under_400_bytes(spark, tmp_path):
    passage = generate_text(51, 1, 10**4)
    boilerplate = generate_text(50, 2, 10**4)
    repeated_texts = enumerate([passage, boilerplate] * 2)
    rows = [
        (doc_id, f"before{doc_id} {text} after{doc_id}")
        for doc_id, text in repeated_texts
    ]
    make_documents_df(spark, [*rows, (4, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_passage_bytes for row in report] == [
        len(passage),
        0,
        len(passage),
        0,
        0,
    ]
    assert [row.n_removed for row in report] == [0] * 5


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(10, 1)
    rows = [
        (1, f"1é{passage}€."),
        (2, f"2ĩ{passage}₭!"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "ok"),
    ]
    deduplicated_df = remove_repeats(make_documents_df(spark, rows), least_bytes=40)
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "1."),
        (2, "2!"),
        *rows[3:],
    ]


def test_pipeline_removes_short_51_word_repeats_but_keeps_50_word_repeats(spark):
    passage = generate_text(51, 1, 10**4)
    boilerplate = generate_text(50, 2, 10**4)
    letters = " ".join(random.Random(3).choices("abcdefgh", k=51))
    assert 290 < len(passage) < 310
    repeated_texts = enumerate([passage, letters, boilerplate] * 2)
    rows = [
        (doc_id, f"before{doc_id} {text} after{doc_id}")
        for doc_id, text in repeated_texts
    ]
    deduplicated_df = corpus_pipeline.cut_repeats(
        spark, make_documents_df(spark, rows), ""
    )
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (doc_id, text.replace(passage, "").replace(letters, ""))
        for doc_id, text in rows
    ]


def test_removal_matches_brute_force_over_word_and_byte_windows(huge_spark):
    overlap_words = generate_text(9, 50).split()
    long_text = generate_text(30, 51)
    texts = [
        *make_edge_case_texts(57),
        *[
            " ".join(overlap_words),
            " ".join(overlap_words[:5]),
            " ".join(overlap_words[2:7]),
            " ".join(overlap_words[4:]),
        ],
        *[long_text, long_text, f"own {long_text[:60]} end", "a " * 6, "b " * 7, " \n"],
        *["é 1 2 3 4 €", "\té  1\r\n2\v3\f4 € ", "é 1 2 3 4\xa0€"],
    ]
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        (
            tuple(word[0] for word in words[pos : pos + 6]),
            doc_id,
            words[pos].start(),
            words[pos + 5].end(),
        )
        for doc_id, words in enumerate(
            list(re.finditer(rb"\S+", content)) for content in encoded_texts
        )
        for pos in range(len(words) - 5)
    ]
    counts = Counter(key for key, *_ in windows)
    spans = list(map(list, brute_force_repeats(texts, 100)))
    for key, doc_id, start, stop in windows:
        if counts[key] > 1:
            spans[doc_id].append((start, stop))
    expected = {}
    for doc_id, content in enumerate(map(bytearray, encoded_texts)):
        for start, stop in spans[doc_id]:
            content[start:stop] = b"\xff" * (stop - start)
        if (remaining := content.decode(errors="ignore")) or not spans[doc_id]:
            expected[doc_id] = remaining or texts[doc_id]
    corpus = make_documents_df(huge_spark, list(enumerate(texts)))
    deduplicated_df = remove_repeats(corpus, least_bytes=100, least_words=6)
    assert dict(row[:2] for row in deduplicated_df.collect()) == expected


def test_empty_corpus_returns_no_rows(spark):
    assert with_repeats(make_documents_df(spark, [])).collect() == []
