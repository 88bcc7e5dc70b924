"""Read lines from text members of zip archives.

A compressed member is not splittable: it can only be decompressed from the start. The task that
reads an archive therefore checks the central directory first and, for a large archive, distributes
the still-compressed members to other tasks. The decompression stage only streams text chunks into
a scratch table, so lines can be split and parsed in parallel regardless of member size.
"""

import io
import lzma
import math
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    input_file_name,
    lit,
    posexplode,
    split,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.operators.lookup import attach
from halfstar.operators.skew import MAX_TASKS
from halfstar.session import get_shuffle_partitions, create_small_dataframe, union_all
from halfstar.storage.scratch import materialize
from halfstar.storage.sized import Sized

ZIP_GLOB = "*.[zZ][iI][pP]"
CHUNK_CHARACTERS = 1 << 18
BATCH_CHARACTERS = 1 << 23
# Maximum uncompressed size of the members grouped into one task. A larger member gets its own.
PART_BYTES = 16 << 20
CHUNK_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("file_name", pa.string()),
        ("member", pa.string()),
        ("first_line_no", pa.int64()),
        ("n_lines", pa.int64()),
        ("text", pa.string()),
        ("reason", pa.string()),
        ("part_no", pa.int32()),
        ("zip_bytes", pa.binary()),
    ]
)
MISSING_MEMBER_REASON = "missing member"
IS_CORRUPT_ARCHIVE = "member IS NULL AND reason IS NOT NULL"
# Exceptions raised by zipfile and its codecs for corrupt, encrypted or unsupported content.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class ExtractedArchives:
    """Text chunks extracted from archive members, along with any extraction errors."""

    chunks: DataFrame

    def lines(self, member: str) -> DataFrame:
        """Return one row per line of a member, with ``line_no`` starting at 1 in each archive."""
        return (
            self.chunks.where(col("member") == member)
            .select("*", posexplode(split("text", "\n")).alias("offset", "raw_line"))
            .withColumn("line_no", col("first_line_no") + col("offset"))
            .select("archive_id", "file_name", "member", "line_no", "raw_line")
        )

    def problems(self) -> DataFrame:
        """One row per unreadable archive, with a null ``member``, and per missing member."""
        errors = self.chunks.where(col("reason").isNotNull())
        reason = F.min("reason").alias("reason")
        return errors.groupBy("archive_id", "file_name", "member").agg(reason)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.zip`` files as ``archive_id``, ``file_name`` and ``zip_bytes``.

    ``archive_id`` starts at 1 and follows file name order. Spark can read files of up to 2 GB each.
    The scan skips empty files, so they are added back from the file listing with null content.
    """
    scan = spark.read.load(folder, format="binaryFile", pathGlobFilter=ZIP_GLOB)
    listing = [
        (uri, n, unquote(uri)) for n, uri in enumerate(sorted(scan.inputFiles()), 1)
    ]
    schema = "uri string, archive_id long, file_name string"
    file_index = materialize(create_small_dataframe(spark, listing, schema))
    uri = input_file_name().alias("uri")
    contents = scan.select(uri, col("content").alias("zip_bytes"))
    contents = attach(contents, {"uri": file_index}, like=file_index.rows)
    empty_files = file_index.rows.join(scan.select(uri), "uri", "left_anti")
    return contents.unionByName(empty_files, allowMissingColumns=True).select(
        "archive_id", "file_name", "zip_bytes"
    )


def extract_archives(
    archives: DataFrame, members: Sequence[str], part_bytes: int = PART_BYTES
) -> ExtractedArchives:
    """Decompress the given members of every complete, readable archive.

    Text is decoded as UTF-8, with invalid bytes replaced by U+FFFD. Lines end at LF, CR or CRLF.
    ``part_bytes`` only affects how the work is distributed across tasks.
    """
    n_partitions = get_shuffle_partitions(archives.sparkSession)
    is_corrupt = expr(IS_CORRUPT_ARCHIVE)
    chunk_tables = [
        _extract_chunks(
            archives, partial(read_archive, members=members, part_bytes=part_bytes)
        )
    ]
    if n_parts := chunk_tables[0].totals["n_parts"]:
        parts = chunk_tables[0].rows.where("part_no IS NOT NULL")
        parts = parts.repartitionByRange(
            min(n_parts, MAX_TASKS), "archive_id", "part_no"
        )
        chunk_tables.append(
            _extract_chunks(parts, partial(_read_part, members=members))
        )
    chunks = union_all(
        table.rows.where("part_no IS NULL").drop("zip_bytes") for table in chunk_tables
    )

    # Corruption may be detected after some of an archive's chunks were written, so discard those.
    if n_corrupt := sum(table.totals["n_damaged"] for table in chunk_tables):
        corrupt_ids = chunks.where(is_corrupt).select(
            "archive_id", lit(True).alias("is_damaged")
        )
        corrupt_ids = Sized(
            corrupt_ids.distinct() if n_parts else corrupt_ids, n_corrupt
        )
        flagged_chunks = attach(chunks, {"archive_id": corrupt_ids})
        chunks = flagged_chunks.where(is_corrupt | col("is_damaged").isNull()).drop(
            "is_damaged"
        )

    is_skewed = any(
        (table.totals["largest_share"] or 0) > 1 / n_partitions
        for table in chunk_tables
    )
    return ExtractedArchives(chunks.repartition(n_partitions) if is_skewed else chunks)


def _extract_chunks(
    archives: DataFrame, read: Callable[[bytes | None], Iterator[dict]]
) -> Sized:
    chunks = archives.select("archive_id", "file_name", "zip_bytes").mapInArrow(
        partial(_extract_batches, read=read), from_arrow_schema(CHUNK_SCHEMA)
    )
    return materialize(
        chunks,
        largest_share=expr("(max(first_line_no) - 1) / sum(n_lines)"),
        n_damaged=count_if(expr(IS_CORRUPT_ARCHIVE)),
        n_parts=count("part_no"),
    )


def _extract_batches(
    batches: Iterable[pa.RecordBatch], read: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, buffer_size = [], 0
        for archive_id, file_name, content in zip(*batch.columns, strict=True):
            source_fields = {
                "archive_id": archive_id.as_py(),
                "file_name": file_name.as_py(),
            }
            for record in read(content.as_py()):
                buffer.append(source_fields | record)
                buffer_size += len(record.get("text") or record.get("zip_bytes", ""))
                if buffer_size >= BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
                    buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)


def read_archive(
    content: bytes | None, members: Collection[str], part_bytes: float = math.inf
) -> Iterator[dict]:
    """Decompress each entry once, yielding text for ``members`` and verifying all checksums.

    If the archive splits into multiple parts, yield each part as a standalone zip file instead.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        if len(parts := _group_entries_into_parts(archive, part_bytes)) > 1:
            for part_no, zip_bytes in enumerate(
                _split_archive(content, parts, archive.start_dir)
            ):
                yield {"part_no": part_no, "zip_bytes": zip_bytes}
        else:
            yield from _read_entries(archive, set(members))
    except CORRUPT_ARCHIVE_ERRORS as error:
        yield {"reason": f"unreadable archive: {error}"}
        return
    for member in sorted(set(members).difference(archive.namelist())):
        yield {"member": member, "reason": MISSING_MEMBER_REASON}


def _read_part(content: bytes, members: Collection[str]) -> Iterator[dict]:
    return (
        record
        for record in read_archive(content, members)
        if record.get("reason") != MISSING_MEMBER_REASON
    )


def _group_entries_into_parts(
    archive: zipfile.ZipFile, part_bytes: float
) -> list[list[zipfile.ZipInfo]]:
    """Group entries by size. Duplicate names stay together and in order, as only the last is used."""
    parts = []
    remaining_bytes = -1
    get_filename = attrgetter("filename")
    for _, same_name_entries in groupby(
        sorted(archive.infolist(), key=get_filename), get_filename
    ):
        entries = list(same_name_entries)
        if (size := sum(entry.file_size for entry in entries)) > remaining_bytes:
            parts.append([])
            remaining_bytes = part_bytes
        parts[-1] += entries
        remaining_bytes -= size
    return parts


def _split_archive(
    content: bytes, parts: list[list[zipfile.ZipInfo]], directory_start: int
) -> Iterator[bytes]:
    """Yield one zip file per part: its still-compressed entries plus a new central directory."""
    start_offsets = sorted({entry.header_offset for part in parts for entry in part})
    end_offsets = dict(pairwise([*start_offsets, directory_start]))
    for part in parts:
        buffer = io.BytesIO()
        for entry in part:
            start, entry.header_offset = entry.header_offset, buffer.tell()
            buffer.write(memoryview(content)[start : end_offsets[start]])
        with zipfile.ZipFile(buffer, "w") as part_archive:
            part_archive.infolist().extend(part)
        yield buffer.getvalue()


def _read_entries(archive: zipfile.ZipFile, members: set[str]) -> Iterator[dict]:
    for entry in archive.infolist():
        if entry.filename in members and entry is archive.getinfo(entry.filename):
            yield from _read_member(archive, entry.filename)
            continue
        with archive.open(entry) as stream:
            while stream.read(CHUNK_CHARACTERS):
                pass


def _read_member(archive: zipfile.ZipFile, member: str) -> Iterator[dict]:
    line_no = 1
    with io.TextIOWrapper(
        archive.open(member), encoding="utf-8", errors="replace"
    ) as stream:
        while chunk := stream.read(CHUNK_CHARACTERS) + stream.readline():
            text = chunk.removesuffix("\n")
            n_lines = text.count("\n") + 1
            yield {
                "member": member,
                "first_line_no": line_no,
                "n_lines": n_lines,
                "text": text,
            }
            line_no += n_lines
