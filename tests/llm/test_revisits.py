"""Tests for reading WARC records and resolving revisits. All records and URLs are synthetic."""

import gzip
import random

import pytest

from ratewright.llm import warc
from ratewright.llm.revisits import resolve_revisits
from ratewright.operators.small import create_small_df
from tests.helpers import index_by, collect_rows, settings

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)
TAG = 'ETag: "1"'
TIME = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"


def record(
    warc_type: str,
    name,
    url: str,
    second,
    http_lines: list[str],
    body: bytes = b"",
    more=(),
) -> bytes:
    block = "\r\n".join([*http_lines, "", ""]).encode() + body if http_lines else b""
    date = (
        f"2024-01-02T00:{second // 60:02}:{second % 60:02}Z"
        if isinstance(second, int)
        else second
    )
    fields = [
        f"WARC-Type: {warc_type}",
        f"warc-record-id:{name}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        *more,
    ]
    return (
        "\r\n".join(
            ["WARC/1.0", *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def response(
    name, page, second, *headers: str, body: bytes = b"body", status: int = 200, more=()
) -> bytes:
    return record(
        "response",
        name,
        f"http://a.example/{page}",
        second,
        [f"HTTP/1.1 {status} X", *headers],
        body,
        more,
    )


def revisit(name, page, second, *headers: str, more=(NOT_MODIFIED,)) -> bytes:
    http_lines = ["HTTP/1.1 304 Not Modified", *headers] if headers else []
    return record(
        "revisit",
        name,
        f"<HTTP://A.example:80/{page}#top>",
        second,
        http_lines,
        more=more,
    )


def resolve_records(spark, records: list) -> list[dict]:
    raw_df = create_small_df(spark, zip(records), "record binary")
    parsed_df = warc.parse_records(raw_df.selectExpr("*", "1 AS head", "2 AS block"))
    return collect_rows(
        resolve_revisits(
            parsed_df.selectExpr(
                "*", "1 AS url", "2 AS slice", "3 AS original", "4 AS outcome"
            )
        )
    )


def test_canonicalises_urls(spark):
    expected = {
        "HTTPS://User:Pw@WWW.Example.org:443": "https://www.example.org/",
        "http://a.example:443/Path/?b=2&utm_source=x&a=1&#f?x": "http://a.example:443/Path/?a=1&b=2",
        "http://a.example:80?gclid=7": "http://a.example/",
        " http://a.example/x#?y=1 ": "http://a.example/x",
        "http://a.example/r?to=https://b.example/c": "http://a.example/r?to=https://b.example/c",
        "no url": None,
        "": None,
        None: None,
    }
    result_df = create_small_df(spark, zip(expected), "url string").selectExpr(
        "url", warc.canonicalise_url("url")
    )
    assert dict(result_df.collect()) == expected


def test_edge_case_records_produce_expected_outcomes(spark):
    long_body = b"\xff\x00\r\n\r\n" * 500_000
    records = [
        *[
            response("old", "p", 1, TAG),
            response("new", "p", 2, 'ETag: "2"', body=long_body),
        ]
        * 2,
        response("error", "p", 3, TAG, status=503),
        response("cut", "p", 3, TAG, more=["WARC-Truncated: length"]),
        response("short", "p", 3, TAG)[:-1],
        response("future", "p", 9, TAG),
        response("timeless", "p", "never", TAG),
        *[revisit("weak tag", "p", 4, 'etag: W/"2"')] * 2,
        revisit("tag of an older one", "p", 4, TAG),
        revisit("at the same time", "p", 1, TAG),
        revisit("without time", "p", "never", TAG),
        record("revisit", "without url", "", 4, [], more=[NOT_MODIFIED]),
        revisit(
            "other profile",
            "p",
            4,
            TAG,
            more=["WARC-Profile: x/revisit/identical-payload-digest"],
        ),
        *(
            response(
                f"tie {n}",
                "q",
                1,
                TAG,
                TIME,
                body=b"",
                more=["WARC-Payload-Digest: sha1:A"],
            )
            for n in (1, 2)
        ),
        revisit("by time", "q", 2, TIME),
        revisit("tag before time", "q", 2, 'ETag: "9"', TIME),
        revisit(
            "by digest", "q", 2, more=[NOT_MODIFIED, "WARC-Payload-Digest: sha1:A"]
        ),
        revisit(
            "other digest",
            "q",
            2,
            TAG,
            more=[NOT_MODIFIED, "WARC-Payload-Digest: sha1:B"],
        ),
        revisit("bare", "q", 2),
        None,
        b"",
        b"\xff\xfe no record",
    ]
    rows = resolve_records(spark, records)
    assert sorted(
        (row["record_id"], row["outcome"], row["original_id"], row["payload"])
        for row in rows
    ) == [
        ("at the same time", "no_earlier_response", None, None),
        ("bare", "no_common_validator", "tie 2", None),
        ("by digest", "resolved", "tie 2", b""),
        ("by time", "resolved", "tie 2", b""),
        ("other digest", "validator_mismatch", "tie 2", None),
        ("tag before time", "validator_mismatch", "tie 2", None),
        ("tag of an older one", "validator_mismatch", "new", None),
        *[("weak tag", "resolved", "new", long_body)] * 2,
        ("without time", "invalid", None, None),
        ("without url", "invalid", None, None),
    ]


def test_only_permitted_headers_are_refreshed(spark):
    original_headers = (
        TAG,
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "Content-Type: text/html;\r\n charset=utf-8",
    )
    revisit_headers = (
        "VARY: c",
        TAG,
        "Content-Length: 0",
        "Set-Cookie: x=1",
        "Expires: 0",
    )
    (row,) = resolve_records(
        spark,
        [response(1, "p", 1, *original_headers), revisit(2, "p", 2, *revisit_headers)],
    )
    assert [tuple(field.values()) for field in row["headers"]] == [
        ("content-length", "4"),
        ("content-type", "text/html; charset=utf-8"),
        ("vary", "c"),
        ("etag", '"1"'),
        ("expires", "0"),
    ]


def test_skewed_url_is_resolved_across_slices(spark):
    rng = random.Random(0)
    captures = [
        (rng.randrange(300), f"{n:04}", rng.choice("hhhhab"), rng.random() < 0.02)
        for n in range(900)
    ]
    records = [
        (response if is_response else revisit)(record_id, page, second, TAG)
        for second, record_id, page, is_response in captures
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        rows_by_id = index_by(resolve_records(spark, records), "record_id")
    assert {record_id: row["original_id"] for record_id, row in rows_by_id.items()} == {
        record_id: max(
            (c for c in captures if c[3] and c[2] == page and c[0] < second),
            default=(0, None),
        )[1]
        for second, record_id, page, is_response in captures
        if not is_response
    }


def test_splits_plain_and_compressed_archives_into_records(spark, tmp_path):
    records = [
        response(1, "p", 1, TAG, body=b"\r\n\r\nWARC/1.0\r\n"),
        revisit(2, "p", 2),
        revisit(3, "p", 3, TAG),
    ]
    (tmp_path / "a b.warc").write_bytes(
        b"".join(content + b"\r\n\r\n" for content in records)
    )
    (tmp_path / "c.warc.gz").write_bytes(
        b"".join(gzip.compress(content + b"\r\n\r\n") for content in records)
    )
    assert sorted(
        row["record"] for row in collect_rows(warc.read_records(spark, str(tmp_path)))
    ) == sorted(records * 2)


@pytest.mark.parametrize(
    "records", [[], [response(1, "p", 1)]], ids=["no records", "no revisits"]
)
def test_input_without_revisits_returns_no_rows(spark, records):
    assert resolve_records(spark, records) == []
