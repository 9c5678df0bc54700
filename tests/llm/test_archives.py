"""ARC to WARC conversion and round-trip tests. Archives are synthetic and some are deliberately corrupt."""

import gzip
import hashlib
import uuid
from collections import Counter

import pytest

from gamelake.llm.archives.arc import read_arc
from gamelake.llm.archives.warc import (
    WARC_FIELDS,
    convert_arc_to_warc,
    read_warc,
    with_revisits,
    write_warc,
)
from tests.llm.corpora import add_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made up\r\n\r\n"
# A payload that resembles both ARC and WARC records and is not valid UTF-8.
HEADER_LIKE_PAYLOAD = (
    b"\xff\0\r\n\r\nWARC/1.1\r\n\nhttp://x.example/ 1.2.3.4 19990101000000 text/html 3\n"
    * 2
)
LARGE_PAYLOAD = bytes(range(256)) * 40_000


def make_arc_record(header_prefix: str, block: bytes) -> bytes:
    return f"{header_prefix} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Tests\nURL ...\n"
    ),
    make_arc_record(
        "http://a.example/a page 10.0.0.1 19961104142103 text/html; charset=x",
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
    ),
    make_arc_record(
        "http://a.example/empty 10.0.0.1 199611041421 no-type", HTTP_HEADER
    ),
    make_arc_record(
        "ftp://a.example/file 10.0.0.1 19961104142104 no-type", LARGE_PAYLOAD
    ),
    make_arc_record(
        "dns:a.example 10.0.0.2 19960407023000 text/dns", b"a.example. IN A 10.0.0.1"
    ),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Tests\n",
    ),
    make_arc_record(
        "http://b.example/ 10.0.0.3 19951104142103 text/html 302 abc /to 99 two.arc",
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
    ),
    *[
        make_arc_record(
            "http://b.example/99 - 19971104142103 a/b 200 - - 0 two.arc",
            HTTP_HEADER + b"x" * 99,
        )
    ]
    * 2,
    *[
        make_arc_record(
            "http://b.example/100 - 19971104142103 a/b 200 - - 0 two.arc",
            HTTP_HEADER + b"x" * 100,
        )
    ]
    * 3,
]


@pytest.fixture(scope="module")
def arc_records(spark, tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("arc")
    (arc_dir / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    return read_arc(spark, str(arc_dir))


def test_parses_version_specific_header_fields(arc_records):
    rows_by_url = {row.url: row for row in arc_records.collect()}
    v1 = rows_by_url["http://a.example/a page"]
    v2 = rows_by_url["http://b.example/"]
    assert (v1.version, v1.content_type, v1.result_code) == (
        "1",
        "text/html; charset=x",
        None,
    )
    assert (v2.version, v2.result_code, v2.checksum, v2.location) == (
        "2",
        "302",
        "abc",
        "/to",
    )
    assert (v1.offset, v1.http_head, v1.payload) == (
        len(ARC_V1_RECORDS[0]),
        HTTP_HEADER,
        HEADER_LIKE_PAYLOAD,
    )
    assert {row.error for row in rows_by_url.values()} == {None}


def test_conversion_generates_ids_dates_types_and_digests(arc_records):
    rows = convert_arc_to_warc(add_conflicting_columns(arc_records)).collect()
    expected_ids = {
        uuid.uuid5(uuid.NAMESPACE_URL, f"{row.path}#{row.offset}")
        for row in arc_records.collect()
    }
    assert sorted(row.record_id for row in rows) == sorted(
        f"<{record_id.urn}>" for record_id in expected_ids
    )
    checked_rows = [row for row in rows if "b.example" not in str(row.url)]
    assert {(row.url, row.record_type, row.date) for row in checked_rows} == {
        (None, "warcinfo", "1996-09-23T14:21:03Z"),
        ("http://a.example/a%20page", "response", "1996-11-04T14:21:03Z"),
        ("http://a.example/empty", "response", "1996-11-04T14:21:00Z"),
        ("ftp://a.example/file", "resource", "1996-11-04T14:21:04Z"),
        ("dns:a.example", "response", "1996-04-07T02:30:00Z"),
    }
    for row in (row for row in rows if row.url):
        assert row.payload_digest == f"sha256:{hashlib.sha256(row.payload).hexdigest()}"


def test_later_duplicates_of_at_least_100_bytes_become_revisits(arc_records):
    rows_by_id = {
        row.record_id: row
        for row in with_revisits(
            add_conflicting_columns(convert_arc_to_warc(arc_records))
        ).collect()
    }
    revisits = [row for row in rows_by_id.values() if row.record_type == "revisit"]
    assert Counter((row.url, row.refers_to_url) for row in revisits) == {
        ("http://a.example/a%20page", "http://b.example/"): 1,
        ("http://b.example/100", "http://b.example/100"): 2,
    }
    for row in revisits:
        original = rows_by_id[row.refers_to]
        assert (original.record_type, original.payload_digest) == (
            "response",
            row.payload_digest,
        )
        assert (row.http_head, row.payload, row.key) == (HTTP_HEADER, b"", "own")


def test_warc_round_trip_preserves_records(spark, arc_records, tmp_path):
    records_df = with_revisits(convert_arc_to_warc(arc_records))
    write_warc(records_df, str(tmp_path / "warc"))
    reloaded_df = read_warc(spark, str(tmp_path / "warc")).filter("error IS NULL")
    assert Counter(
        reloaded_df.select(*WARC_FIELDS, "http_head", "payload").collect()
    ) == Counter(records_df.collect())
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("warc/*.warc.gz")
    )
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: ")
    block = HTTP_HEADER + HEADER_LIKE_PAYLOAD
    assert b"\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block) in content


def test_reports_corrupt_records_and_reads_valid_ones(spark, tmp_path):
    invalid_date_record = make_arc_record("http://a.example/ - 19961304142103 a/b", b"")
    (tmp_path / "a.arc").write_bytes(
        b"noise\nmore\n"
        + invalid_date_record
        + ARC_V1_RECORDS[4]
        + ARC_V1_RECORDS[1][:-9]
    )
    (tmp_path / "b.arc.gz").write_bytes(
        gzip.compress(ARC_V1_RECORDS[2]) + gzip.compress(ARC_V1_RECORDS[3])[:-99]
    )
    (tmp_path / "c.arc").write_bytes(b"")
    records_df = read_arc(spark, str(tmp_path))
    assert Counter(row.error for row in records_df.collect()) == {
        None: 2,
        "no header line": 1,
        "impossible date": 1,
        "shorter than its declared length": 1,
        "damaged gzip data": 1,
    }
    assert convert_arc_to_warc(records_df).count() == 2


def test_detects_block_digest_mismatch(spark, tmp_path):
    header = (
        f"WARC/1.0\r\nwarc-block-digest: sha256:{'0' * 64}\r\ncontent-length: 1\r\n\r\n"
    )
    (tmp_path / "a.warc").write_bytes(f"{header}x\r\n\r\nWARC/1.0\r\n".encode())
    errors = [row.error for row in read_warc(spark, str(tmp_path)).collect()]
    assert errors == ["block differs from its digest", "no declared length"]


def test_empty_directory_returns_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    write_warc(
        with_revisits(convert_arc_to_warc(read_arc(spark, str(tmp_path / "arc")))),
        str(tmp_path / "warc"),
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []
