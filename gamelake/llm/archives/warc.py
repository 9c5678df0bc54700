"""WARC 1.1 records: conversion from ARC, payload deduplication, and file reading and writing."""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from gamelake.llm.archives.arc import FILEDESC_PREFIX
from gamelake.llm.archives.framing import (
    MAX_LINE_BYTES,
    Frame,
    read_frame,
    read_frames,
    write_frames,
)
from gamelake.llm.support.rows import ROW_COLUMN, unpack_row_struct, row_struct
from gamelake.llm.support.storage import write_and_reload

# Maps each string column of a record to its standard WARC header field.
WARC_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The RFC 4122 namespace for UUIDs derived from URLs.
URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")
CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*(\d{1,18})\s*$")


def convert_arc_to_warc(arc_records: DataFrame) -> DataFrame:
    """Convert ``read_arc`` rows to WARC records: ``WARC_FIELDS``, ``http_head`` and ``payload``.

    A file description becomes a ``warcinfo`` record, an HTTP or DNS response a ``response`` and
    anything else a ``resource``. Blocks are unchanged, including empty and large ones. Record IDs
    are derived from the file path and offset, so they are stable across reruns and distinct for
    repeated captures. Rows with an ``error`` and all other columns are dropped.
    """
    is_filedesc = col("url").startswith(FILEDESC_PREFIX)
    is_http = length("http_head") > 0
    is_response = is_http | col("url").startswith("dns:")
    content_type = nullif("content_type", lit("no-type"))
    values = {
        "record_type": when(is_filedesc, "warcinfo")
        .when(is_response, "response")
        .otherwise("resource"),
        "record_id": _make_record_id(concat_ws("#", "path", "offset")),
        "date": concat(translate(col("date").cast("string"), " ", "T"), lit("Z")),
        "url": when(~is_filedesc, replace("url", lit(" "), lit("%20"))),
        "ip_address": when(~is_filedesc, nullif("ip_address", lit("0.0.0.0"))),
        "payload_digest": when(~is_filedesc, sha256_digest("payload")),
        "content_type": when(is_http, "application/http; msgtype=response").otherwise(
            coalesce(content_type, lit("application/octet-stream"))
        ),
    }
    fields = (
        values.get(name, lit(None)).cast("string").alias(name) for name in WARC_FIELDS
    )
    return arc_records.filter(col("error").isNull()).select(
        *fields, "http_head", "payload"
    )


def with_revisits(
    records: DataFrame, min_payload_bytes: int = 100, precedence: Column | str = "date"
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_payload_bytes`` using revisit records.

    The response with the lowest ``precedence`` is kept as the original, with nulls last and ties
    broken by record ID. Its duplicates become revisits, which retain their HTTP headers and the
    digest of the full payload. Other columns pass through.
    """
    is_eligible = (col("record_type") == "response") & (
        length("payload") >= min_payload_bytes
    )
    rank = struct(
        isnull(precedence).alias("is_null"), coalesce(precedence).alias("value")
    )
    keyed = records.select(
        row_struct(),
        when(is_eligible, col("payload_digest")).alias("key"),
        struct(rank.alias("rank"), "record_id", "url", "date").alias("capture"),
    )
    originals = write_and_reload(
        keyed.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("capture").alias("original"), count("*").alias("captures"))
        .filter("captures > 1")
    )
    revisit = (
        col(ROW_COLUMN)
        .withField("record_type", lit("revisit"))
        .withField("profile", lit(REVISIT_PROFILE))
        .withField("refers_to", col("original.record_id"))
        .withField("refers_to_url", col("original.url"))
        .withField("refers_to_date", col("original.date"))
        .withField("payload", lit(b""))
    )
    is_revisit = col("capture.record_id") != col("original.record_id")
    output_row = when(is_revisit, revisit).otherwise(col(ROW_COLUMN)).alias(ROW_COLUMN)
    return unpack_row_struct(keyed.join(originals, "key", "left").select(output_row))


def write_warc(records: DataFrame, path: str) -> None:
    """Write one ``.warc.gz`` file per task to a new directory, omitting null header fields."""
    block = concat("http_head", "payload")
    values = {field: translate(name, "\r\n", "") for name, field in WARC_FIELDS.items()}
    values |= {
        "WARC-Block-Digest": sha256_digest(block),
        "Content-Length": length(block),
    }
    lines = (concat(lit(f"{field}: "), value) for field, value in values.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))
    write_frames(
        records.select(concat(header.cast("binary"), block)), path, "\r\n\r\n", "warc"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path``, one row per record.

    Returns the ``WARC_FIELDS`` columns and those of ``read_frames``. Sets ``error`` if a record is
    truncated or its block does not match its declared SHA-256 digest.
    """
    declared_digest = extract_header_field("header", "WARC-Block-Digest")
    has_digest_mismatch = declared_digest.rlike("^sha256:[0-9a-f]{64}$") & (
        declared_digest != sha256_digest(concat("http_head", "payload"))
    )
    fields = {
        name: extract_header_field("header", field)
        for name, field in WARC_FIELDS.items()
    }
    error = coalesce(
        "error", when(has_digest_mismatch, "block differs from its digest")
    )
    return read_frames(spark, path, _parse_frames).withColumns(
        fields | {"error": error}
    )


def extract_header_field(header_col: str, field: str) -> Column:
    """Extract a field's value from WARC or HTTP headers, or null if it is missing or empty."""
    value = regexp_extract(
        col(header_col).cast("string"), rf"(?i)\n{field}:[ \t]*([^\r\n]*)", 1
    )
    return nullif(value, lit(""))


def sha256_digest(content: Column | str) -> Column:
    return concat(lit("sha256:"), sha2(content, 256))


def _make_record_id(name: Column) -> Column:
    """Build a version 5 UUID from ``name``, formatted as a WARC record ID."""
    digest = sha1(concat(lit(URL_NAMESPACE), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = r"^(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _parse_frames(stream: BinaryIO) -> Iterator[Frame]:
    is_resyncing = False
    while first_line := stream.readline(MAX_LINE_BYTES):
        offset = stream.tell() - len(first_line)
        if first_line.startswith(b"WARC/"):
            lines = [first_line]
            while lines[-1].strip():
                lines.append(stream.readline(MAX_LINE_BYTES))
            header = b"".join(lines)
            version = first_line[5:].strip().decode(errors="replace")
            length_match = CONTENT_LENGTH_PATTERN.search(header)
            is_resyncing = length_match is None
            if length_match:
                yield read_frame(stream, offset, version, header, int(length_match[1]))
            else:
                yield Frame(offset, version, header, error="no declared length")
        elif first_line.strip() and not is_resyncing:
            yield Frame(offset, None, first_line, error="no header line")
            is_resyncing = True
