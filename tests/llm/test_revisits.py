"""Test WARC record framing and revisit resolution. All captures are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, isnotnull, unix_micros

from halfstar.llm import warc
from halfstar.llm.revisits import canonical_url, resolve_revisits
from halfstar.llm.warc import parse_warc, read_warc
from tests.compare import assert_same_rows
from tests.llm.made_up import documents

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"


def make_warc_record(
    record_type: str,
    record_id: str,
    url: str,
    micros: int | None,
    block: bytes,
    *extra_fields: str,
) -> bytes:
    captured_at = datetime(1970, 1, 2, tzinfo=UTC) + timedelta(microseconds=micros or 0)
    date = "soon" if micros is None else f"{captured_at:%Y-%m-%dT%H:%M:%S.%fZ}"
    fields = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: {record_id}",
        f"WARC-Target-URI: {url}",
    ]
    fields += [f"WARC-Date: {date}", *extra_fields, f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def response(record_id, url, micros, *headers, status=200, body=None, warc=()) -> bytes:
    http_head = "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode()
    return make_warc_record(
        "response",
        record_id,
        url,
        micros,
        http_head + (body or record_id.encode()),
        *warc,
    )


def revisit(record_id, url, micros, *headers, warc=()) -> bytes:
    http_head = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    profile = f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/server-not-modified"
    return make_warc_record(
        "revisit", record_id, url, micros, http_head if headers else b"", profile, *warc
    )


def parse_warc_contents(spark, *contents: bytes | None):
    return parse_warc(
        documents(spark, [(content,) for content in contents], "content binary")
    )


def test_records_are_framed_by_content_length_in_plain_and_gzip_files(spark, tmp_path):
    nested = response("inner", "http://a/", 0) + bytes(range(256)) * 40_000
    records = [
        response("one", "<http://a/>", 5, body=nested),
        revisit("two", "http://a/", 6),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    micros = unix_micros("captured_at") % 1000
    actual = read_warc(spark, str(tmp_path)).select(
        "record_id", "url", micros, "status", "payload"
    )
    expected = [
        ("one", "http://a/", 5, 200, nested),
        ("two", "http://a/", 6, None, b""),
    ]
    assert_same_rows(actual, expected * 2)


def test_corrupt_file_yields_preceding_records_and_error_row(spark):
    # These files are corrupted on purpose.
    valid = response("good", "http://a/", 0)
    corrupt_files = [
        valid + valid[:-9],
        valid + b"junk",
        gzip.compress(valid) + gzip.compress(valid)[:30],
    ]
    actual = parse_warc_contents(spark, *corrupt_files, b"", None).select(
        "record_id", isnotnull("error")
    )
    assert_same_rows(actual, [("good", False), (None, True)] * 3)


def test_parser_recovers_from_corruption_and_reports_each_skipped_range(spark):
    # These files are corrupted on purpose.
    response_record = response("page", "a", 1, "ETag: 1")
    revisit_record = revisit("again", "a", 2, "ETag: 1")
    padded, overlong = (
        response_record.replace(b"Length: ", b"Length: " + n)
        for n in (b"0" * 30, b"99")
    )
    corrupt_gzip = bytearray(gzip.compress(response_record))
    corrupt_gzip[20:40] = bytes(20)
    files = [
        padded + revisit_record,
        b"two lines\nof junk\n" + revisit_record,
        overlong + revisit_record,
        response_record.replace(b"Length: ", b"Length: " + b"9" * 5000)
        + revisit_record,
        gzip.compress(response_record)
        + bytes(corrupt_gzip)
        + gzip.compress(revisit_record),
    ]
    for content in files:
        errors = [frame for frame in warc._iter_frames(content) if "error" in frame]
        assert bool(errors) == (content is not files[0])
    outcomes = dict(
        resolve_revisits(parse_warc_contents(spark, *files))
        .groupBy("outcome")
        .count()
        .collect()
    )
    assert (
        outcomes.pop("resolved") == 5 and outcomes.pop("damaged") >= 4 and not outcomes
    )


def test_skips_partial_responses_and_validates_warc_fields(spark):
    cases = {
        "WARC-Etag: 1": "resolved",
        "WARC-Etag: 2": "validator_mismatch",
        "WARC-Refers-To: whole": "resolved",
        "WARC-Refers-To: cut": "validator_mismatch",
        "WARC-Refers-To-Date: 1970-01-02T00:00:00Z": "resolved",
        "WARC-Refers-To-Date: 1970-01-01T00:00:00Z": "validator_mismatch",
    }
    records = [
        response("whole", "a", 0, "ETag: 1"),
        response("cut", "a", 1, "ETag: 1", warc=["WARC-Truncated: length"]),
        response("part", "a", 2, "ETag: 1", warc=["WARC-Segment-Number: 1"]),
        *(revisit(field, "a", 3, warc=[field]) for field in cases),
    ]
    actual = resolve_revisits(parse_warc_contents(spark, *records)).select(
        "record_id", "outcome", "original_id"
    )
    assert_same_rows(actual, [(*case, "whole") for case in cases.items()])


def test_canonical_url_normalizes_url_variants(spark):
    cases = {
        "HTTP://user@WWW.Example.com:80/Path?b=2&utm_source=x&a=1#top": "example.com/Path?a=1&b=2",
        " https://example.com:443/ ": "example.com",
        "https://example.com.?gclid=1": "example.com",
        "http://example.com:443/a/": "example.com:443/a/",
        "ftp://Example.com/a": "ftp://example.com/a",
        "dns:example.com": "dns:example.com",
        "": None,
        None: None,
    }
    urls = documents(spark, enumerate(cases)).select("text", canonical_url(col("text")))
    assert dict(urls.collect()) == cases


def test_validators_determine_outcome(spark):
    url = "http://a/"
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    cases = {
        "tag": ("resolved", 'etag: "1"', "Last-Modified: other"),
        "weak": ("resolved", 'ETag: W/"1"'),
        "date": ("resolved", last_modified),
        "bare": ("unchecked",),
        "new tag": ("validator_mismatch", 'ETag: "2"', last_modified),
        "new date": ("validator_mismatch", "Last-Modified: other"),
    }
    records = [revisit(name, url, 9, *headers) for name, (_, *headers) in cases.items()]
    records += [
        response(
            "page",
            "https://A",
            1,
            'ETag: "1"',
            last_modified,
            warc=["WARC-Payload-Digest: sha1:A"],
        ),
        response("outage", url, 2, status=503),
        response("untagged", "http://b/", 1),
        revisit(
            "new digest", url, 9, 'ETag: "1"', warc=["WARC-Payload-Digest: sha1:B"]
        ),
        revisit("no counterpart", "http://b/", 9, 'ETag: "1"'),
        revisit("same instant", url, 1),
        revisit("no time", url, None),
        revisit("no url", "", 9),
        make_warc_record(
            "revisit",
            "-",
            url,
            9,
            b"",
            f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/identical-payload-digest",
        ),
    ]
    expected = {name: case[0] for name, case in cases.items()}
    expected |= {"new digest": "validator_mismatch", "no counterpart": "unverifiable"}
    expected |= dict.fromkeys(["same instant", "no time", "no url"], "no_original")
    conflicting_df = parse_warc_contents(spark, *records, *records).selectExpr(
        "*", "1 AS outcome", "2 AS original"
    )
    assert_same_rows(
        resolve_revisits(conflicting_df).select("record_id", "outcome", "payload"),
        [
            (*case, b"page" if case[1] == "resolved" else None)
            for case in expected.items()
        ]
        * 2,
    )


def test_merges_only_allowed_headers_from_revisit(spark):
    stored_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Vary: x,\r\n y",
        "TE: z",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "SET-COOKIE: c",
        "Connection: X-Hop",
        "X-Hop: 1",
        "Age: 7",
    ]
    revisit_record = revisit(
        "again", "a", 2, *revisit_headers, warc=["WARC-Refers-To: page"]
    )
    records = parse_warc_contents(
        spark, response("page", "a", 1, *stored_headers), revisit_record
    )
    assert list(map(tuple, resolve_revisits(records).first().headers)) == [
        ("content-length", "4"),
        ("vary", "x, y"),
        ("set-cookie", "c"),
        ("age", "7"),
    ]


def test_finds_latest_prior_response_across_second_and_day_boundaries(
    spark, no_broadcast
):
    rng = random.Random(0)

    def make_capture(record_id: str) -> tuple:
        micros = sum(rng.randint(-3, 3) * unit for unit in (1, 10**6, 86_400 * 10**6))
        return record_id, rng.choice(["hot", "hot", f"page{rng.randrange(30)}"]), micros

    responses = [make_capture(f"r{n}") for n in range(200)]
    revisits = [make_capture(f"v{n}") for n in range(4000)]

    def find_original_id(url: str, micros: int) -> str | None:
        candidates = [
            (ts, record_id)
            for record_id, response_url, ts in responses
            if response_url == url and ts < micros
        ]
        return max(candidates, default=(0, None))[1]

    records = [response(*capture) for capture in responses] + [
        revisit(*capture) for capture in revisits
    ]
    actual = resolve_revisits(parse_warc_contents(spark, *records)).select(
        "record_id", "original_id"
    )
    assert_same_rows(
        actual,
        [
            (record_id, find_original_id(url, micros))
            for record_id, url, micros in revisits
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_warc_contents(spark)).collect() == []
