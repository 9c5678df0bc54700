"""Record framing for archive files. Each record is a header and a block of the declared length."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from gamelake.sources.files import FileSystem

GZIP_MAGIC = b"\x1f\x8b"
MAX_LINE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
HTTP_HEAD_END_PATTERN = re.compile(rb"\n\r?\n")
FRAME_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "version": pa.string(),
        "header": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


class Frame(NamedTuple):
    """A record or parse error at a byte ``offset`` in the uncompressed file."""

    offset: int
    version: str | None
    header: bytes
    block: bytes = b""
    error: str | None = None


FrameParser = Callable[[BinaryIO], Iterator[Frame]]


def read_frame(
    stream: BinaryIO, offset: int, version: str, header: bytes, length: int
) -> Frame:
    """Read a ``length``-byte block in chunks, so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    error = "shorter than its declared length" if length else None
    return Frame(offset, version, header, b"".join(chunks), error)


def read_frames(spark: SparkSession, path: str, frame_parser: FrameParser) -> DataFrame:
    """Read records from all plain or gzipped files under ``path`` using ``FRAME_SCHEMA``.

    Each task loads the stored file into memory (Spark's limit is 2 GB) and decompresses it
    incrementally. HTTP response blocks are split into ``http_head`` and ``payload``.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for frame in _parse_file_frames(content.as_py(), frame_parser):
                    rows.append(_frame_to_row(file_path, frame))
                    buffered_bytes += len(frame.header) + len(frame.block)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.record_batch(
                            list(zip(*rows, strict=True)), FRAME_SCHEMA
                        )
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), FRAME_SCHEMA)

    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(FRAME_SCHEMA)
    )


def write_frames(
    records_df: DataFrame, path: str, terminator: str, extension: str
) -> None:
    """Write one binary column as gzip files in a new directory, with ``terminator`` after each row."""
    (
        records_df.toDF("record")
        .selectExpr("cast(record AS string)")
        .write.option("zlib.compress.level", "BEST_SPEED")
        .text(path, compression="gzip", lineSep=terminator)
    )
    fs = FileSystem(records_df.sparkSession, path)
    for name in fs.names(path):
        if name.endswith(".txt.gz"):
            fs.move(
                f"{path}/{name}", f"{path}/{name.removesuffix('txt.gz')}{extension}.gz"
            )


def _parse_file_frames(content: bytes, frame_parser: FrameParser) -> Iterator[Frame]:
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    end_offset = 0
    try:
        for frame in frame_parser(stream):
            end_offset = frame.offset + len(frame.header) + len(frame.block)
            yield frame
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield Frame(end_offset, None, b"", error="damaged gzip data")


def _frame_to_row(path: str, frame: Frame) -> tuple:
    block = frame.block
    head_end_match = (
        HTTP_HEAD_END_PATTERN.search(block) if block.startswith(b"HTTP/") else None
    )
    payload_start = head_end_match.end() if head_end_match else 0
    header = frame.header.decode(errors="replace").rstrip()
    return (
        path,
        frame.offset,
        frame.version,
        header,
        block[:payload_start],
        block[payload_start:],
        frame.error,
    )
