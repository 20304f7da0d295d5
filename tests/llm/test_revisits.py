import gzip
import random
from datetime import UTC, datetime, timedelta

from kindred.llm.revisits import canonical_url, resolve_revisits
from kindred.llm.warc import parse_archives, read_archives

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(
    record_type, record_id, url, minute, status, headers=(), payload=b"", fields=()
) -> bytes:
    date = (
        "soon"
        if minute is None
        else (datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)).isoformat()
    )
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
    )
    warc_headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        *fields,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *warc_headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(record_id, url, minute, *headers) -> bytes:
    return make_warc_record(
        "response", record_id, url, minute, 200, headers, record_id.encode()
    )


def revisit(record_id, url, minute, *headers) -> bytes:
    return make_warc_record(
        "revisit", record_id, url, minute, 304, headers, fields=[NOT_MODIFIED]
    )


def parse_archive_contents(spark, *contents):
    rows = [("name", content) for content in contents]
    return parse_archives(
        spark.createDataFrame(rows, "file_name string, content binary")
    )


def test_reads_plain_gzipped_and_corrupt_files(spark, tmp_path):
    payload = b"\x00\xff\r\n\r\nWARC/1.1\r\n" * 200_000
    first = make_warc_record(
        "response", "a", "u", 0, 200, ["X: 1", "\tfolded"], payload
    )
    second = revisit("b", "u", 1)
    contents = {
        "plain.warc": first + second,
        "zipped.warc.gz": gzip.compress(first) + gzip.compress(second),
        "cut.warc": first + second[:-20],
        "cut.warc.gz": gzip.compress(first) + gzip.compress(second)[:-30],
        "foreign.txt": b"hello",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = sorted(read_archives(spark, str(tmp_path)).collect())
    assert {
        name: [
            row.record_id or bool(row.fault) for row in rows if row.file_name == name
        ]
        for name in contents
    } == {
        "plain.warc": ["a", "b"],
        "zipped.warc.gz": ["a", "b"],
        "cut.warc": ["a", True],
        "cut.warc.gz": ["a", True],
        "foreign.txt": [True],
    }
    response_rows = [row for row in rows if row.record_id == "a"]
    assert all(
        (row.status, row.headers, row.payload) == (200, ["X: 1 folded"], payload)
        for row in response_rows
    )


def test_parsing_resumes_after_corrupt_record(spark):
    # Each case corrupts the second of four records.
    random_payload = random.Random(1).randbytes(100_000)
    plain = [
        make_warc_record("response", record_id, "u", 0, 200, payload=random_payload)
        for record_id in "abcd"
    ]
    gzipped = [gzip.compress(record) for record in plain]
    cases = {
        "bad checksum": (gzipped, gzipped[1][:-6] + b"??" + gzipped[1][-4:]),
        "bad member header": (gzipped, b"??" + gzipped[1][2:]),
        "cut member": (gzipped, gzipped[1][:50_000]),
        "bad record in a member": (
            gzipped,
            gzip.compress(plain[1].replace(b"content-length", b"length")),
        ),
        "no version": (plain, plain[1][3:]),
        "cut block": (plain, plain[1][:50_000]),
        "short length": (plain, plain[1].replace(b"length: 1", b"length: ")),
        "endless length": (plain, plain[1].replace(b"length: ", b"length: 999")),
    }
    archives = [
        (name, b"".join([valid_records[0], corrupt_record, *valid_records[2:]]))
        for name, (valid_records, corrupt_record) in cases.items()
    ]
    rows = sorted(
        parse_archives(
            spark.createDataFrame(archives, "file_name string, content binary")
        ).collect()
    )
    actual = {
        name: [
            row.record_id or bool(row.fault) for row in rows if row.file_name == name
        ]
        for name in cases
    }
    assert actual == dict.fromkeys(cases, ["a", True, "c", "d"])
    assert {row.payload for row in rows} == {random_payload, None}


def test_decodes_chunked_transfer_encoding(spark):
    chunked_header = "Transfer-Encoding: Chunked"
    expected = {
        b"3\r\nabc\r\nA;name=value\r\n\r\n0\r\n56789\r\n0\r\nTrailer: x\r\n\r\n": (
            [],
            b"abc\r\n0\r\n56789",
        ),
        b"3\r\nabc\r\nff\r\ncut off": ([], b"abccut off"),
        b"0\r\n\r\n": ([], b""),
        b"<p>decoded by the crawler": ([chunked_header], b"<p>decoded by the crawler"),
        b"1\nline\nby\nline": ([chunked_header], b"1\nline\nby\nline"),
    }
    archive = b"".join(
        make_warc_record("response", "a", "u", 0, 200, [chunked_header], body)
        for body in expected
    )
    assert [
        (row.headers, row.payload)
        for row in sorted(parse_archive_contents(spark, archive).collect())
    ] == list(expected.values())


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://Example.ORG:80": "http://example.org/",
        "<https://a.org:443/P?b=2&utm_source=x&a=1&#top>": "https://a.org/P?a=1&b=2",
        "http://a.org:443/?gclid=1": "http://a.org:443/",
        "a.org/p": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_resolves_by_cache_validators_and_merges_allowed_headers(spark):
    stored_headers = [
        'ETag: "2"',
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Cache-Control: old",
    ]
    revisit_headers = [
        'etag:  "2" ',
        "Content-Type: text/plain",
        "cache-control: new",
        "Connection: close",
        "Expires: 0",
    ]
    archive = [
        response("first", "http://a.org/", 0, 'ETag: "1"'),
        *[response("second", "http://a.org/", 100, *stored_headers)] * 2,
        make_warc_record("response", "error", "http://a.org/", 110, 500),
        make_warc_record(
            "response",
            "partial",
            "http://a.org/",
            120,
            200,
            fields=["WARC-Truncated: length"],
        ),
        make_warc_record(
            "revisit",
            "by digest",
            "http://a.org/",
            130,
            200,
            fields=["WARC-Profile: identical-payload-digest"],
        ),
        response(
            "dated",
            "http://b.org/",
            0,
            'ETag: W/"1"',
            "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT",
        ),
        *[revisit("fresh", "HTTP://A.org:80#x", 9000, *revisit_headers)] * 2,
        revisit("weak", "http://a.org/", 101, 'ETag: W/"2"'),
        revisit("same instant", "http://a.org/", 100, 'ETag: "1"'),
        revisit("stale", "http://a.org/", 200, 'ETag: "1"'),
        revisit("bare", "http://a.org/", 200),
        revisit("early", "http://a.org/", -1, 'ETag: "1"'),
        revisit("strong on weak", "http://b.org/", 5, 'ETag: "1"'),
        revisit(
            "same date",
            "http://b.org/",
            5,
            "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT",
        ),
        revisit(
            "other date",
            "http://b.org/",
            5,
            "Last-Modified: Mon, 01 Jan 2024 00:00:01 GMT",
        ),
        revisit("no url", "", 5),
        revisit("no date", "http://a.org/", None),
    ]
    records_df = parse_archive_contents(
        spark, b"".join(archive), None, b"", b"damaged"
    ).selectExpr("*", "1 AS time", "2 AS key")
    rows = resolve_revisits(records_df).collect()
    assert sorted(
        (row.record_id, row.outcome, row.original_record_id, row.payload)
        for row in rows
    ) == [
        ("bare", "unverified", "second", b"second"),
        ("early", "no_original", None, None),
        *[("fresh", "resolved", "second", b"second")] * 2,
        ("no date", "invalid", None, None),
        ("no url", "invalid", None, None),
        ("other date", "mismatch", "dated", None),
        ("same date", "resolved", "dated", b"dated"),
        ("same instant", "resolved", "first", b"first"),
        ("stale", "mismatch", "second", None),
        ("strong on weak", "mismatch", "dated", None),
        ("weak", "resolved", "second", b"second"),
    ]
    merged_headers = next(row.headers for row in rows if row.record_id == "fresh")
    assert merged_headers == [
        *stored_headers[1:4],
        revisit_headers[0],
        "cache-control: new",
        "Expires: 0",
    ]


def test_as_of_join_matches_brute_force_with_skewed_urls(spark, any_limits):
    rng = random.Random(0)
    urls = ["http://hot.org/"] * 5 + [f"http://{name}.org/" for name in "abcde"]
    responses = {(rng.choice(urls), rng.randrange(3000)) for _ in range(60)}
    revisits = [(rng.choice(urls), rng.randrange(3000)) for _ in range(300)]
    archives = [response(f"{url}{minute}", url, minute) for url, minute in responses]
    archives += [
        revisit(record_id, *capture) for record_id, capture in enumerate(revisits)
    ]

    def get_latest_prior_response_id(url, minute):
        prior_minutes = [
            response_minute
            for response_url, response_minute in responses
            if response_url == url and response_minute < minute
        ]
        return f"{url}{max(prior_minutes)}" if prior_minutes else None

    actual_df = resolve_revisits(parse_archive_contents(spark, *archives)).selectExpr(
        "int(record_id)", "original_record_id"
    )
    assert sorted(actual_df.collect()) == [
        (record_id, get_latest_prior_response_id(*capture))
        for record_id, capture in enumerate(revisits)
    ]


def test_handles_null_columns_and_empty_input(spark):
    records_df = parse_archive_contents(
        spark, response("a", "http://a.org/", 0) + revisit("b", "http://a.org/", 1)
    )
    for column in ("record_id", "profile", "headers", "payload"):
        records_df = records_df.selectExpr(
            f"* EXCEPT ({column})", f"if(false, {column}, null) AS {column}"
        )
    assert resolve_revisits(records_df)["outcome", "headers", "payload"].collect() == [
        ("unverified", [], b"")
    ]
    assert resolve_revisits(parse_archive_contents(spark)).collect() == []
