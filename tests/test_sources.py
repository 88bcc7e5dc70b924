"""Tests for text file and zip archive sources. The files are synthetic and corrupted on purpose."""

import gzip
import zipfile
from unittest.mock import Mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import input_file_name, spark_partition_id, substring_index

from halfstar.sources.archives import (
    CHUNK_CHARACTERS,
    read_archive,
    read_archives,
    extract_archives,
)
from halfstar.sources.delimited import (
    parse_movies,
    parse_ratings,
    read_lines,
    read_movie_files,
    read_rating_files,
)
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import make_line_rows, table, make_zip_bytes


def extract_test_archives(spark, *contents):
    rows = [(i, f"{i}.zip", content) for i, content in enumerate(contents)]
    return extract_archives(table(spark, "rating_archives", rows), ["a.dat"])


def test_each_rating_line_is_accepted_or_rejected_with_a_reason(spark):
    parsed = parse_ratings(
        table(spark, "rating_lines", make_line_rows(made_up.RATING_LINES))
    )
    assert_same_rows(
        parsed.accepted.drop("file_name"),
        [
            (1, 1, 2, 3.5, 4),
            (2, 1, 2, 3.5, 4),
            (3, 7, 2, -1.0, -5),
            (4, 1, 3, None, None),
            (5, 1, 4, None, None),
            (6, made_up.LARGEST_ID, made_up.SMALLEST_ID, 5.0, 0),
            (7, 9, 2, 1.0, 1),
        ],
    )
    reasons = {row.raw_line: row.reason for row in parsed.rejected.collect()}
    assert set(reasons) == set(made_up.RATING_LINES[7:])
    expected = {
        None: "null line",
        "": "empty line",
        "1::2::3": "not 4 fields",
        "::2::3::4": "invalid user_id",
        "1::2.0::3::4": "invalid movie_id",
        "1::2::NaN::4": "invalid rating",
        "1::2::3::4\r\r": "invalid rated_secs",
    }
    assert expected.items() <= reasons.items()


def test_nearly_well_formed_lines_are_validated_per_field(spark):
    malformed = [
        f"{'9' * 19}::2::3::4",
        "1::2::3::4\n",
        "1::2::3.::4",
        "١::2::3::4",
        "1::2::3::4::5",
    ]
    lines = table(
        spark, "rating_lines", make_line_rows([f"{'9' * 18}::2::3.25::4", *malformed])
    )
    parsed = parse_ratings(lines)
    assert_same_rows(parsed.accepted.select("user_id", "rating"), [(10**18 - 1, 3.25)])
    assert_same_rows(
        parsed.rejected.select("raw_line"), [(line,) for line in malformed]
    )


def test_movie_parsing_preserves_text_fields(spark):
    parsed = parse_movies(
        table(spark, "movie_lines", make_line_rows(made_up.MOVIE_LINES))
    )
    assert_same_rows(
        parsed.accepted.drop("line_id", "file_name"),
        [
            (2, "First (1995)", "Comedy", 1995),
            (2, "Second (1996)", "Drama", 1996),
            (3, '"Open (2001)', " padded ", 2001),
            (4, "X", "Y::Z", None),
            (5, "Short", "", None),
            (6, "", "", None),
            (7, ":Colon (2000)", ":", 2000),
        ],
    )
    assert parsed.rejected.count() == 4


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_line_ids_follow_file_order_regardless_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    long_file_lines = [f"line {i}" for i in range(900)]
    (tmp_path / "a.dat").write_bytes(b"one\r\n\ntwo\rstill two \xff")
    (tmp_path / "b.dat").write_text("\n".join(long_file_lines) + "\n")
    (tmp_path / "c.dat.gz").write_bytes(gzip.compress(b"packed\n"))
    expected = ["one\r", "", "two\rstill two �", *long_file_lines, "packed"]
    assert_same_rows(
        read_lines(spark, str(tmp_path)).drop("file_name"), enumerate(expected, 1)
    )


def test_reads_directory_as_typed_rows(spark, tmp_path):
    (tmp_path / "a.dat").write_text("1::2::3.5::4\r\nheader\n")
    assert_same_rows(read_rating_files(spark, str(tmp_path)), [(1, 2, 3.5, 4)])
    assert_same_rows(read_movie_files(spark, str(tmp_path)), [(1, "2", "3.5::4", None)])


def test_archive_members_are_split_on_universal_newlines(spark):
    cases = {
        b"a\r\nb\rc\n\nd": ["a", "b", "c", "", "d"],
        b"a\n": ["a"],
        b"\n": [""],
        b"": [],
        b"\xef\xbb\xbfa\x0b\xe2\x80\xa8\xff\xe2\x82": ["﻿a\x0b ��"],
    }
    lines = extract_test_archives(
        spark, *(make_zip_bytes(("a.dat", content)) for content in cases)
    ).lines("a.dat")
    assert_same_rows(
        lines.select("archive_id", "line_no", "raw_line"),
        [
            (i, *line)
            for i, expected in enumerate(cases.values())
            for line in enumerate(expected, 1)
        ],
    )


def test_line_numbers_continue_across_chunks_of_large_member(spark):
    lines = [
        "x" * (CHUNK_CHARACTERS - 1),
        "",
        *map(str, range(60_000)),
        "y" * 2 * CHUNK_CHARACTERS,
    ]
    result = extract_test_archives(spark, make_zip_bytes(("a.dat", "\r\n".join(lines))))
    assert result.lines("a.dat").select(spark_partition_id()).distinct().count() > 2
    assert_same_rows(
        result.lines("a.dat").select("line_no", "raw_line"), enumerate(lines, 1)
    )


def test_invalid_archives_are_reported_and_yield_no_lines(spark):
    valid_zip = make_zip_bytes(
        ("a.dat", "shadowed"), ("a.dat", "last"), method=zipfile.ZIP_STORED
    )
    misnamed_zip = make_zip_bytes(("A.dat", "1"), ("backup/a.dat", "1"))
    result = extract_test_archives(
        spark,
        valid_zip,
        misnamed_zip,
        valid_zip[:-9],
        valid_zip.replace(b"last", b"lost"),
        b"text",
        None,
    )
    assert_same_rows(
        result.lines("a.dat").select("archive_id", "raw_line"), [(0, "last")]
    )
    reasons = {
        row.archive_id: row.reason.split(":")[0] for row in result.problems().collect()
    }
    assert reasons == {1: "missing member"} | dict.fromkeys(
        [2, 3, 4, 5], "unreadable archive"
    )


def test_corrupt_later_member_discards_earlier_lines_and_members_are_opened_once(
    spark, monkeypatch
):
    valid_zip = make_zip_bytes(
        ("a.dat", "line"), ("b.dat", "other"), method=zipfile.ZIP_STORED
    )
    result = extract_test_archives(spark, valid_zip.replace(b"other", b"wrong"))
    assert result.lines("a.dat").isEmpty() and result.problems().count() == 1

    open_spy = Mock(wraps=zipfile.ZipExtFile)
    monkeypatch.setattr(zipfile, "ZipExtFile", open_spy)
    assert [chunk["text"] for chunk in read_archive(valid_zip, ["a.dat"])] == ["line"]
    assert open_spy.call_count == 2


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2])
def test_large_archive_members_are_decompressed_in_parallel(spark, method):
    lines_by_member = {
        f"é{n}.dat": [f"{n}:{line}" for line in range(500)] for n in range(24)
    }
    entries = [(name, "\n".join(lines)) for name, lines in lines_by_member.items()]
    content = b"a launcher" + make_zip_bytes(
        ("é7.dat", "shadowed"), *entries, ("x", ""), method=method
    )
    archives = table(spark, "rating_archives", [(1, "big.zip", content)])
    result = extract_archives(archives, [*lines_by_member, "absent"], part_bytes=3000)
    text_chunks = result.chunks.dropna(subset="text")
    assert_same_rows(text_chunks.select("member", "text"), entries)
    assert text_chunks.select(input_file_name()).distinct().count() >= 20
    assert_same_rows(
        result.problems().select("member", "reason"), [("absent", "missing member")]
    )


def test_corrupt_parts_invalidate_whole_archive_and_are_reported_once(spark):
    valid_zip = make_zip_bytes(
        ("a.dat", "line"), ("b", "other"), ("c", "other"), method=zipfile.ZIP_STORED
    )
    rows = [
        (1, "good.zip", valid_zip),
        (2, "bad.zip", valid_zip.replace(b"other", b"wrong")),
    ]
    result = extract_archives(
        table(spark, "rating_archives", rows), ["a.dat"], part_bytes=1
    )
    assert_same_rows(
        result.lines("a.dat").select("archive_id", "raw_line"), [(1, "line")]
    )
    assert_same_rows(result.problems().select("archive_id", "member"), [(2, None)])


@given(st.integers(0, 299), st.integers(1, 255))
@example(254, 8)
@settings(max_examples=500, deadline=None)
def test_corrupt_byte_gives_same_result_for_whole_and_split_archive(offset, xor_mask):
    # The archive is corrupted on purpose.
    content = bytearray(
        make_zip_bytes(("a.dat", "first line"), ("b.dat", "second"), ("c.dat", "third"))
    )
    content[offset] ^= xor_mask

    def get_texts(records: list[dict]) -> list | None:
        is_unreadable = any(
            record.get("reason", "").startswith("unreadable") for record in records
        )
        return (
            None
            if is_unreadable
            else sorted(record["text"] for record in records if "text" in record)
        )

    members = ["a.dat", "b.dat"]
    parts = list(read_archive(bytes(content), members, part_bytes=1))
    extracted = [
        r
        for p in parts
        if "zip_bytes" in p
        for r in read_archive(p["zip_bytes"], members)
    ]
    assert get_texts(parts + extracted) == get_texts(
        list(read_archive(bytes(content), members))
    )


def test_archive_ids_follow_file_name_order_and_include_empty_files(spark, tmp_path):
    contents = {
        "c %é.zip": b"third",
        "a.ZIP": b"first",
        "b.zip": b"",
        "notes.txt": b"notes",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    name = substring_index("file_name", "/", -1)
    assert_same_rows(
        read_archives(spark, str(tmp_path)).select("archive_id", name, "zip_bytes"),
        [(1, "a.ZIP", b"first"), (2, "b.zip", None), (3, "c %é.zip", b"third")],
    )
