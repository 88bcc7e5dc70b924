"""Resolve a crawl's "304 Not Modified" revisit records to their original responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    timestamp_micros,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from halfstar.llm.tables import stage
from halfstar.llm.warc import header, headers
from halfstar.operators.lookup import attach
from halfstar.storage.scratch import discard

URL_PARTS_PATTERN = (
    r"^\s*(?:([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s]*))?([^?#]*)\??([^#]*)"
)
# Query parameters used only for referral tracking.
TRACKING_PARAMETER_PATTERN = r"(?i)^(?:utm_\w*|gclid|fbclid|msclkid)(?:=|$)"
# Connection-specific headers, which are excluded from stored responses (RFC 9111, section 3.1).
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "upgrade",
)
# Headers that describe the stored payload, which a 304 must not update (RFC 9111, section 3.2).
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "trailer",
    "transfer-encoding",
)
# Microseconds per second and seconds per day.
TIME_BUCKET_SIZES = (1_000_000, 86_400)


def canonical_url(url: Column) -> Column:
    """Normalize a URL into a join key shared by its common variants; null if null or blank.

    Strips the http or https scheme and its default port, any user info, ``www.``, the fragment and
    tracking parameters. Lowercases the host and sorts the remaining query parameters.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), URL_PARTS_PATTERN, n) for n in range(1, 5)
    )
    origin = lower(concat(scheme, lit("://"), host))
    origin = regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    origin = regexp_replace(origin, r"^(?:https?)?://(?:www\.)?|\.$", "")
    query_params = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
    )
    base_url = concat(origin, regexp_replace(path, "^/$", ""))
    key = concat(base_url, lit("?"), array_join(sort_array(query_params), "&"))
    return when(trim(url) != "", regexp_replace(key, r"\?$", ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """As-of join each not-modified revisit to the latest prior full response for its canonical URL.

    ``records`` is the output of ``parse_warc``; extra columns are ignored. Returns one row per
    revisit, duplicates included, with ``record_id``, ``url``, ``canonical_url``, ``captured_at``,
    ``outcome``, and the ``original_id`` and ``original_at`` of the matched response. Resolved rows
    also have the merged ``headers`` and that response's ``payload``. The outcomes are:

    - ``resolved``: the strongest validator present in both records matches. In order of precedence:
      the ETag (from the HTTP response or the WARC record, compared weakly), WARC-Refers-To,
      Last-Modified, WARC-Refers-To-Date and the payload digest.
    - ``validator_mismatch``: that validator or the payload digest differs.
    - ``unverifiable``: the response has none of the revisit's validators.
    - ``unchecked``: the revisit has no validators.
    - ``no_original``: there is no strictly earlier full response, or the URL or timestamp is
      missing. A full response has status 200 and is neither truncated nor segmented.
    - ``damaged``: the row represents an unparseable record, and only ``error`` is populated.

    Ties between responses with the same timestamp go to the greatest ``record_id``. Payloads are
    never truncated, and empty input produces empty output.
    """
    captures = stage(_select_captures(records))
    responses_df = captures.rows.filter("is_response").select(
        col("row_number").alias("original"),
        col("record_id").alias("original_id"),
        col("captured_at").alias("original_at"),
        col("payload_digest").alias("original_digest"),
        col("etag").alias("original_etag"),
        col("http_head").alias("original_head"),
        "payload",
    )
    originals = stage(_find_original_responses(captures.rows))
    revisits = captures.rows.filter("NOT is_response").drop("payload")
    revisits = stage(attach(revisits, {("canonical_url", "captured_at"): originals}))
    discard(originals)

    joined_df = attach(revisits.rows, {"original": captures.derive(responses_df)})
    joined_df = joined_df.withColumns(
        {
            "outcome": _classify_outcome(),
            "stored": headers(col("original_head")),
            "fresh": headers(col("http_head")),
        }
    )
    is_resolved = col("outcome") == "resolved"
    return _with_merged_headers(joined_df).select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        "original_id",
        "original_at",
        when(is_resolved, col("headers")).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
        "error",
    )


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses, not-modified revisits and unparseable records, and assign row IDs."""
    record_type = col("record_type")
    status = col("status")
    is_response = (record_type == "response") & (status == 200) & ~col("is_partial")
    is_not_modified = col("profile").contains("server-not-modified") | (status == 304)
    is_relevant = (
        is_response | (record_type == "revisit") & is_not_modified | isnotnull("error")
    )
    return records.filter(is_relevant).select(
        "record_id",
        "url",
        canonical_url(col("url")).alias("canonical_url"),
        "captured_at",
        "payload_digest",
        "etag",
        "refers_to",
        "refers_to_date",
        "error",
        coalesce("http_head", lit("")).alias("http_head"),
        "payload",
        record_type.eqNullSafe("response").alias("is_response"),
        xxhash64("http_head", "payload").alias("tie_break"),
        # These IDs are only read after being materialized, so a task retry can't change them.
        monotonically_increasing_id().alias("row_number"),
    )


def _find_original_responses(captures_df: DataFrame) -> DataFrame:
    """Map each revisit's URL and timestamp to the row number of its ``original`` response."""
    response = struct("captured_at", "record_id", "tie_break", "row_number")
    timeline_df = (
        captures_df.dropna(subset=["canonical_url", "captured_at"])
        .groupBy("canonical_url", unix_micros("captured_at").alias("time"))
        .agg(F.max(when(col("is_response"), response)).alias("latest"))
    )
    return _with_latest_before(timeline_df, TIME_BUCKET_SIZES).select(
        "canonical_url",
        timestamp_micros("time").alias("captured_at"),
        col("before.row_number").alias("original"),
    )


def _with_latest_before(
    timeline_df: DataFrame, bucket_sizes: Sequence[int]
) -> DataFrame:
    """Add ``before``: the maximum ``latest`` for the same URL at any earlier ``time``.

    Each window partition covers one bucket of ``bucket_sizes[0]`` time units. Values from earlier
    buckets are carried forward by recursing on per-bucket aggregates. This avoids skew, since no
    single task sorts all the captures of a popular URL.
    """
    preceding_window = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    partition_keys = ["canonical_url", "period"] if bucket_sizes else ["canonical_url"]
    running_max = F.max("latest").over(preceding_window.partitionBy(*partition_keys))
    if not bucket_sizes:
        return timeline_df.withColumn("before", running_max)

    timeline_df = timeline_df.withColumn("period", expr(f"time div {bucket_sizes[0]}"))
    buckets_df = timeline_df.groupBy(*partition_keys).agg(
        F.max("latest").alias("latest")
    )
    buckets_df = _with_latest_before(
        buckets_df.withColumnRenamed("period", "time"), bucket_sizes[1:]
    )
    carryover_df = buckets_df.selectExpr(
        "canonical_url", "time AS period", "before AS carried"
    )
    return timeline_df.join(carryover_df, partition_keys).withColumn(
        "before", coalesce(running_max, "carried")
    )


def _classify_outcome() -> Column:
    def extract_validators(head_col: str, etag_col: str) -> tuple[Column, Column]:
        etag = regexp_replace(
            coalesce(header(col(head_col), "ETag"), etag_col), "^W/", ""
        )
        return etag, header(col(head_col), "Last-Modified")

    etag, last_modified = extract_validators("http_head", "etag")
    stored_etag, stored_last_modified = extract_validators(
        "original_head", "original_etag"
    )
    digest = lower("payload_digest")
    stored_digest = lower("original_digest")
    same_algorithm = substring_index(digest, ":", 1) == substring_index(
        stored_digest, ":", 1
    )
    digests_match = when(same_algorithm, digest == stored_digest)
    validators_match = coalesce(
        etag == stored_etag,
        col("refers_to") == col("original_id"),
        last_modified == stored_last_modified,
        col("refers_to_date") == col("original_at"),
        digests_match,
    )
    revisit_validator = coalesce(
        etag, "refers_to", last_modified, col("refers_to_date").cast("string"), digest
    )
    return (
        when(col("error").isNotNull(), "damaged")
        .when(col("original").isNull(), "no_original")
        .when(~validators_match | ~digests_match, "validator_mismatch")
        .when(validators_match, "resolved")
        .when(revisit_validator.isNull(), "unchecked")
        .otherwise("unverifiable")
    )


def _with_merged_headers(joined_df: DataFrame) -> DataFrame:
    """Add ``headers``: the ``stored`` headers updated with the allowed ``fresh`` headers."""

    def get_hop_by_hop_names(headers_col: str) -> Column:
        connection_values = F.filter(
            headers_col, lambda field: field["name"] == "connection"
        )["value"]
        listed_names = split(lower(array_join(connection_values, ",")), r"\s*,\s*")
        return concat(lit(list(HOP_BY_HOP_HEADERS)), listed_names)

    def drop_headers(headers_col: str, names_col: str) -> Column:
        return F.filter(
            headers_col, lambda field: ~array_contains(names_col, field["name"])
        )

    return (
        joined_df.withColumn(
            "barred", concat(get_hop_by_hop_names("fresh"), lit(list(PAYLOAD_HEADERS)))
        )
        .withColumn("updates", drop_headers("fresh", "barred"))
        .withColumn(
            "outdated", concat(get_hop_by_hop_names("stored"), col("updates.name"))
        )
        .withColumn("headers", concat(drop_headers("stored", "outdated"), "updates"))
    )
