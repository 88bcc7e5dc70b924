"""Read plain or gzip-compressed WARC files (ISO 28500) into a DataFrame of records."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    instr,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

BATCH_BYTES = 8 << 20
MAX_RECORD_BYTES = 1 << 30
# The two-byte gzip magic number, followed by the byte for its only compression method (DEFLATE).
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\s*")
CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)\s*$", re.IGNORECASE | re.MULTILINE
)
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
FRAME_SCHEMA = pa.schema(
    [
        ("warc_head", pa.binary()),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` and parse them with ``parse_warc``. Each may be up to 2 GB."""
    return parse_warc(spark.read.format("binaryFile").load(path))


def parse_warc(files_df: DataFrame) -> DataFrame:
    """Parse the binary ``content`` column into one row per WARC record.

    The columns are ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``,
    ``payload_digest``, the WARC fields ``etag``, ``refers_to`` and ``refers_to_date``,
    ``is_partial`` (the crawler truncated or segmented the record), ``status``, ``http_head``
    (the status line and the headers), ``payload`` and ``error``. Missing fields are null.

    Corrupt data or a record over 1 GB produces a row with only ``error`` set, and parsing resumes
    at the next record or gzip member. Null or empty content produces no rows.
    """
    frames_df = files_df.select("content").mapInArrow(
        _split_files_into_frames, from_arrow_schema(FRAME_SCHEMA)
    )
    warc_head, http_head = (
        make_valid_utf8(frames_df[name].cast("string"))
        for name in FRAME_SCHEMA.names[:2]
    )
    return frames_df.select(
        header(warc_head, "WARC-Record-ID").alias("record_id"),
        lower(header(warc_head, "WARC-Type")).alias("record_type"),
        btrim(header(warc_head, "WARC-Target-URI"), lit("<>")).alias("url"),
        header(warc_head, "WARC-Date").try_cast("timestamp").alias("captured_at"),
        header(warc_head, "WARC-Profile").alias("profile"),
        header(warc_head, "WARC-Payload-Digest").alias("payload_digest"),
        header(warc_head, "WARC-Etag").alias("etag"),
        header(warc_head, "WARC-Refers-To").alias("refers_to"),
        header(warc_head, "WARC-Refers-To-Date")
        .try_cast("timestamp")
        .alias("refers_to_date"),
        warc_head.rlike(r"\n(?i:WARC-Truncated|WARC-Segment-Number):").alias(
            "is_partial"
        ),
        regexp_extract(http_head, r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        http_head.alias("http_head"),
        "payload",
        "error",
    )


def header(head: Column, name: str) -> Column:
    """Extract the first ``name`` header's value (case-insensitive), or null if missing or empty."""
    value = regexp_extract(head, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def headers(head: Column) -> Column:
    """Parse all headers after the first line, in order, into lowercase ``name`` and ``value``."""
    unfolded = regexp_replace(head, r"\r?\n[ \t]+", " ")
    lines = regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)"))

    def parse_line(line: Column) -> Column:
        name = lower(substring_index(line, ":", 1))
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    return transform(lines, parse_line)


def _split_files_into_frames(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_frames, buffered_bytes = [], 0
    for batch in batches:
        for content in batch["content"].drop_null():
            for frame in _iter_frames(content.as_py()):
                buffered_frames.append(frame)
                buffered_bytes += sum(map(len, frame.values()))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_frames, FRAME_SCHEMA)
                    buffered_frames, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_frames, FRAME_SCHEMA)


class _GzipMemberReader(io.RawIOBase):
    """Decompress consecutive gzip members. ``start`` is the byte offset of the current member."""

    def __init__(self, content: bytes, start: int):
        self._content = content
        self._at = start
        self._inflater = None
        self.start = start

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while self._inflater or self._at < len(self._content):
            if not self._inflater:
                self._inflater, self.start = (
                    zlib.decompressobj(16 + zlib.MAX_WBITS),
                    self._at,
                )
            compressed = self._content[self._at : self._at + io.DEFAULT_BUFFER_SIZE]
            data = self._inflater.decompress(compressed, len(buffer))
            member_ended = self._inflater.eof
            unconsumed = (
                self._inflater.unused_data
                if member_ended
                else self._inflater.unconsumed_tail
            )
            self._at += len(compressed) - len(unconsumed)
            if member_ended:
                self._inflater = None
            elif not compressed and not data:
                raise EOFError("the file ends inside a gzip member")
            if data:
                buffer[: len(data)] = data
                return len(data)
        return 0


def _iter_frames(content: bytes) -> Iterator[dict]:
    if not content.startswith(GZIP_MAGIC):
        yield from _iter_records(io.BytesIO(content))
        return
    start = 0
    while start >= 0:
        reader = _GzipMemberReader(content, start)
        start = -1
        try:
            yield from _iter_records(io.BufferedReader(reader))
        except (EOFError, zlib.error) as exc:
            yield {"error": str(exc)}
            start = content.find(GZIP_MAGIC, reader.start + 1)


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record, and one error for each unparseable section between records."""
    is_resyncing = False
    while line := stream.readline():
        if VERSION_LINE_PATTERN.fullmatch(line):
            frame, unparsed_bytes = _read_record(line, stream)
            if unparsed_bytes:
                stream = io.BytesIO(unparsed_bytes)
        elif line.strip() and not is_resyncing:
            frame = {"error": "a record doesn't start with a WARC version"}
        else:
            continue
        is_resyncing = "error" in frame
        yield frame


def _read_record(first_line: bytes, stream: BinaryIO) -> tuple[dict, bytes]:
    """Return a record or an error, plus the bytes to rescan if Content-Length runs past EOF."""
    lines = [first_line]
    while (line := stream.readline()).strip():
        lines.append(line)
    warc_head = b"".join(lines)
    length_match = CONTENT_LENGTH_PATTERN.search(warc_head)
    if not length_match or (length := float(length_match[1])) > MAX_RECORD_BYTES:
        return {"error": "a record has no Content-Length of up to 1 GB"}, b""
    block = stream.read(int(length))
    if len(block) < length:
        return {"error": "the file ends inside a record"}, block

    if not block.startswith(b"HTTP/"):
        return {"warc_head": warc_head, "payload": block}, b""
    http_head, *payload = BLANK_LINE_PATTERN.split(block, maxsplit=1)
    return {
        "warc_head": warc_head,
        "http_head": http_head,
        "payload": b"".join(payload),
    }, b""
