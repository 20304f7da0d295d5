"""Resolve WARC "not modified" revisit records to their original content.

A crawler stores no payload for a 304 response. The content comes from the latest prior full
response for the same canonical URL, provided that their cache validators match. The stored headers
are updated with those of the 304 response (RFC 9111, section 4.3.4).

The as-of join runs on a timeline of just URLs and timestamps, partitioned by URL and hour to handle
skew from frequently captured URLs. Payloads are joined once, at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    last,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    when,
    xxhash64,
)

from kindred.plans.joins import try_prefilter_by_keys, salted_join
from kindred.plans.scratch import materialize

# Headers that a 304 response may update. All others describe the stored payload or the connection.
UPDATABLE_HEADERS = [
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
]

# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

_URL_PARTS_PATTERN = r"^<?([^:/?#]+://[^/?#>]+)([^?#>]*)\??([^#>]*)"


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if its scheme or host is missing.

    Lowercases the scheme and host, replaces an empty path with `/` and sorts the query parameters.
    Default ports, tracking parameters and the fragment are removed.
    """
    origin, path, query = (
        nullif(regexp_extract(trim(url), _URL_PARTS_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    origin = regexp_replace(
        lower(origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = F.filter(
        split(query, "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = concat(lit("?"), nullif(array_join(sort_array(parameters), "&"), lit("")))
    return concat(origin, coalesce(path, lit("/")), coalesce(query, lit("")))


def _get_header_name(line: Column) -> Column:
    return lower(trim(substring_index(line, ":", 1)))


def _get_header_value(headers: str, name: str) -> Column:
    """Return the value of the first header called `name`, or null if it is missing or empty."""
    line = get(F.filter(headers, lambda line: _get_header_name(line) == name), 0)
    return regexp_substr(regexp_replace(line, "^[^:]*:?", ""), lit(r"\S(.*\S)?"))


def _validators_match(new_headers: str, stored_headers: str) -> Column:
    """Check whether a 304 response's validators match a stored response's; null if they have none in common.

    ETags take precedence when both have one. A strong ETag in the 304 matches only the same strong ETag;
    a weak one matches its weak or strong form. Otherwise, the Last-Modified values must be equal.
    """
    new_etag = _get_header_value(new_headers, "etag")
    stored_etag = _get_header_value(stored_headers, "etag")
    same_date = _get_header_value(new_headers, "last-modified") == _get_header_value(
        stored_headers, "last-modified"
    )
    return coalesce(
        new_etag.isin(stored_etag, concat(lit("W/"), stored_etag)), same_date
    )


def _merge_headers(stored_headers: str, new_headers: str) -> Column:
    """Upsert the new headers listed in `UPDATABLE_HEADERS` into the stored headers, matching by name."""
    updates = F.filter(
        new_headers, lambda line: _get_header_name(line).isin(UPDATABLE_HEADERS)
    )
    updated_names = transform(updates, _get_header_name)
    return concat(
        F.filter(
            stored_headers,
            lambda line: ~array_contains(updated_names, _get_header_name(line)),
        ),
        updates,
    )


def _find_latest_prior_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit's URL and time (`moment`) to the latest prior response (`original`), if any."""
    time_keys = ["canonical_url", "time"]
    hour_keys = ["canonical_url", "hour"]
    valid_captures = captures.dropna(subset=time_keys)
    timeline = valid_captures.groupBy(time_keys).agg(
        expr("any(is_revisit) AS asked"),
        expr("max_by(capture, content_hash) FILTER (WHERE NOT is_revisit) AS capture"),
    )
    timeline = materialize(
        timeline.selectExpr("*", "floor(unix_seconds(time) / 3600) AS hour")
    )

    def get_previous_capture(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("capture", ignorenulls=True).over(window)

    hourly_latest = timeline.groupBy(hour_keys).agg(
        expr("max_by(capture, time) FILTER (WHERE capture IS NOT NULL) AS capture")
    )
    forward_filled = hourly_latest.select(
        *hour_keys, get_previous_capture("hour", "canonical_url").alias("carried")
    )
    matched = timeline.join(forward_filled, hour_keys).withColumn(
        "original", coalesce(get_previous_capture("time", *hour_keys), "carried")
    )
    return matched.filter("asked AND original IS NOT NULL").select(
        struct(time_keys).alias("moment"), "original"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, as produced by `kindred.llm.warc`.

    Each row has the revisit's `record_id`, `url`, `canonical_url` and `time`, its `outcome`, the
    `original_record_id` and `original_time`, and the resolved `status`, `headers` and `payload`.
    A full response has status 200 and is not truncated. Timestamp ties between responses are broken
    by content hash. The outcomes are:

    - `resolved`: the validators match.
    - `unverified`: there is no validator to compare, so the content is returned without validation.
    - `mismatch`: the validators differ, so no content is returned. Older responses are not tried.
    - `no_original`: there is no strictly earlier full response.
    - `invalid`: the URL or the date is null or malformed.

    Duplicate revisits are preserved, while responses are deduplicated. Null headers and payloads are
    treated as empty, extra columns are ignored, and empty input returns no rows. The records are read
    once, eagerly, during this call.
    """
    is_revisit = f"warc_type = 'revisit' AND coalesce(endswith(profile, '{_NOT_MODIFIED_PROFILE}'), status = 304)"
    is_full_response = "warc_type = 'response' AND status = 200 AND truncated IS NULL"
    captures = materialize(
        records.filter(f"({is_revisit}) OR ({is_full_response})").select(
            monotonically_increasing_id().alias("capture"),
            expr("warc_type = 'revisit' AS is_revisit"),
            "record_id",
            "url",
            canonical_url("url").alias("canonical_url"),
            try_to_timestamp("warc_date").alias("time"),
            coalesce(array_compact("headers"), array()).alias("headers"),
            coalesce("payload", lit(b"")).alias("payload"),
            xxhash64("record_id", "headers", "payload").alias("content_hash"),
        )
    )
    original_lookup = materialize(_find_latest_prior_response(captures))
    revisits = captures.filter("is_revisit").withColumn(
        "moment", struct("canonical_url", "time")
    )
    revisits = revisits.select("capture", "record_id", "url", "headers", "moment")
    matched = materialize(
        salted_join(revisits, original_lookup, "moment", "capture", "left")
    )
    originals = captures.filter("NOT is_revisit").selectExpr(
        "capture AS original",
        *(f"{name} AS original_{name}" for name in ("record_id", "time", "headers")),
        "payload",
    )
    joined = salted_join(
        matched,
        try_prefilter_by_keys(originals, original_lookup, "original"),
        "original",
        "capture",
        "left",
    )
    outcome_expr = """CASE
        WHEN moment.canonical_url IS NULL OR moment.time IS NULL THEN 'invalid'
        WHEN original_time IS NULL THEN 'no_original'
        WHEN agree THEN 'resolved'
        WHEN NOT agree THEN 'mismatch'
        ELSE 'unverified'
    END"""
    validated = joined.withColumn(
        "agree", _validators_match("headers", "original_headers")
    )
    has_content = col("outcome").isin("resolved", "unverified")
    return validated.withColumn("outcome", expr(outcome_expr)).select(
        "record_id",
        "url",
        "moment.*",
        "outcome",
        "original_record_id",
        "original_time",
        when(has_content, 200).alias("status"),
        when(has_content, _merge_headers("original_headers", "headers")).alias(
            "headers"
        ),
        when(has_content, col("payload")).alias("payload"),
    )
