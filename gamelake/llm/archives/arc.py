"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC."""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rpad,
    when,
)

from gamelake.llm.archives.framing import MAX_LINE_BYTES, Frame, read_frame, read_frames

# Every header line has a URL, an IP address and a date, and ends with the block length.
# Legacy crawlers left spaces in URLs and wrote dates without minutes or seconds.
HEADER_LINE_PATTERN = (
    r"(?i)^([a-z][a-z0-9+.-]*:[^\n]*?) ([0-9a-f.:-]+) (\d{8,14}) ([^\n]*) (\d{1,18})$"
)
# Version-specific header fields between the date and the length.
VERSION_FIELDS = {
    "1": ["content_type"],
    "2": [
        "content_type",
        "result_code",
        "checksum",
        "location",
        "stated_offset",
        "stated_file",
    ],
}
FILEDESC_PREFIX = "filedesc:"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files under ``path`` as one row per record, including ``filedesc`` records.

    Extends the ``read_frames`` schema with ``url``, ``ip_address``, ``date`` (UTC) and the version 2
    fields, which are null if absent from version 1 or written as ``-``. Unparseable sections,
    truncated records and invalid dates each produce a row with ``error`` set, and parsing resumes
    at the next header line. Empty files produce no rows.
    """
    groups = (
        regexp_extract("header", HEADER_LINE_PATTERN, group) for group in range(1, 5)
    )
    url, ip_address, date_digits, raw_fields = groups
    timestamp_str = regexp_replace(
        rpad(date_digits, 14, "0"), "(....)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:"
    )
    records_df = read_frames(spark, path, _parse_frames).withColumns(
        {
            "url": nullif(url, lit("")),
            "ip_address": nullif(ip_address, lit("-")),
            "date": timestamp_str.try_cast("timestamp_ntz"),
            "middle": raw_fields,
        }
    )
    error = coalesce("error", when(col("date").isNull(), "impossible date"))
    fields = {name: _get_versioned_field(name) for name in VERSION_FIELDS["2"]}
    return records_df.withColumns(fields | {"error": error}).drop("middle")


def _get_versioned_field(name: str) -> Column:
    """Extract a version-specific header field. Only the content type may contain spaces."""
    values = []
    for version, field_names in VERSION_FIELDS.items():
        if name in field_names:
            pattern = "^(.*)" + r" (\S+)" * (len(field_names) - 1) + "$"
            value = regexp_extract("middle", pattern, field_names.index(name) + 1)
            values.append(
                when((col("version") == version) & ~value.isin("", "-"), value)
            )
    return coalesce(*values)


def _parse_frames(stream: BinaryIO) -> Iterator[Frame]:
    """Yield ARC frames, taking the version from the latest ``filedesc`` record (default 1)."""
    header_regex = re.compile(HEADER_LINE_PATTERN.encode())
    version, is_resyncing = "1", False
    while line := stream.readline(MAX_LINE_BYTES):
        offset = stream.tell() - len(line)
        if header_match := header_regex.match(line.rstrip()):
            frame = read_frame(stream, offset, version, line, int(header_match[5]))
            if line.startswith(FILEDESC_PREFIX.encode()):
                version = frame.block.partition(b" ")[0].decode(errors="replace")
            version_error = None if version in VERSION_FIELDS else "unknown version"
            yield frame._replace(version=version, error=frame.error or version_error)
            is_resyncing = False
        elif line.strip() and not is_resyncing:
            yield Frame(offset, version, line, error="no header line")
            is_resyncing = True
