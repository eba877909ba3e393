"""Tests for WARC derivatives, validated with standard library parsers. All records are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import uuid
from email.parser import BytesHeaderParser

import pytest
from pyspark.sql.functions import col, lit

from loamstar.llm.derivatives import build_derivatives
from loamstar.llm.warc import read_warc, split_records, write_warc
from loamstar.llm.web_pages import Page, read_page
from tests.helpers import sort_rows, collect_sorted_rows

PAGE = """<!DOCTYPE html><html><head><title>Tea &amp; cake</title><script>if (a<b) x = "</p>"</script></head>
<body><!-- <p>hidden</p> --><P class="a>b">One <b>bold</b>ly
written&nbsp;line<br>1 < 2 &eacute;<a HREF='/x?a=1&amp;b=2'>link</a><img src=pic.png></body></html>"""
TEXT = "Tea & cake\nOne boldly written line\n1 < 2 élink"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    name, body, http_headers="Content-Type: text/html", kind="response", stated=None
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode("latin-1") + body
    warc_header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://example.com/{name}\r\nWARC-Block-Digest: {stated or sha1(block)}\r\n"
        f"X-Note: folded\r\n\tvalue\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse(record):
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    version, _, header_lines = warc_header.partition(b"\r\n")
    fields = BytesHeaderParser().parsebytes(header_lines)
    block = rest[: int(fields["Content-Length"])]
    assert (version, rest[len(block) :], fields["WARC-Block-Digest"]) == (
        b"WARC/1.1",
        b"\r\n\r\n",
        sha1(block),
    )
    return fields, block.decode()


GZIPPED_PAGE = gzip.compress(PAGE.encode())
SOURCES = {
    "page": response(
        "page",
        PAGE.encode(),
        "Content-Type: text/html\r\nLink: a\r\nLink: b: c\r\nServer: caf\xe9",
    ),
    "latin": response(
        "latin",
        "<p>crème\r\n\r\nbrûlée".encode("latin-1"),
        "content-type: text/html; charset=Latin1",
    ),
    "packed": response(
        "packed",
        b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n"
        % (GZIPPED_PAGE[:5], len(GZIPPED_PAGE) - 5, GZIPPED_PAGE[5:]),
        "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
    ),
    "plain": response(
        "plain", b"a <b> c", "Content-Type: text/plain; charset=unheard-of"
    ),
    "empty": response("empty", b""),
    "long": response("long", b"<p>word</p>" * 200_000),
    "image": response(
        "image", bytes(range(256)), "Content-Type: image/png", stated="sha256:abc"
    ),
    "damaged": response(
        "damaged", GZIPPED_PAGE[:20], "Content-Encoding: gzip", stated=sha1(b"other")
    ),
    "request": response("request", b"", kind="request"),
}


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        *SOURCES.items(),
        ("again", SOURCES["page"]),
        ("null", None),
        ("junk", b"\xff\r\n\r\n"),
        (None, b""),
    ]
    colliding_columns = {
        name: lit("extra") for name in ("text", "block", "carried", "refers_to")
    }
    return spark.createDataFrame(rows, "name string, record binary").withColumns(
        colliding_columns
    )


@pytest.fixture(scope="module")
def derived(records):
    rows = build_derivatives(records, ["name", "text", "refers_to"]).collect()
    return {(row.name, row.warc_type): row for row in rows}


def test_builds_metadata_for_all_responses_and_conversions_for_text(derived):
    assert {
        name for name, warc_type in derived if warc_type == "metadata"
    } == SOURCES.keys() - {"request"} | {"again"}
    assert {
        name: parse(row.record)[1]
        for (name, warc_type), row in derived.items()
        if warc_type == "conversion"
    } == {
        "page": TEXT,
        "again": TEXT,
        "packed": TEXT,
        "latin": "crème brûlée",
        "plain": "a <b> c",
        "empty": "",
        "long": "\n".join(["word"] * 200_000),
    }


def test_derivatives_reference_source_and_concurrent_records(derived):
    for (name, warc_type), row in derived.items():
        fields = parse(row.record)[0]
        source = name.replace("again", "page")
        assert fields["WARC-Type"] == warc_type
        assert fields["WARC-Refers-To"] == row.refers_to == f"<urn:test:{source}>"
        assert fields["WARC-Target-URI"] == f"http://example.com/{source}"
        assert fields["WARC-Date"] == "2020-01-02T03:04:05Z"
        assert (
            fields["WARC-Record-ID"]
            == row.record_id
            == derived[source, warc_type].record_id
        )
        assert uuid.UUID(row.record_id.strip("<>")).version == 8
        conversion = (
            derived.get((name, "conversion")) if warc_type == "metadata" else None
        )
        assert fields["WARC-Concurrent-To"] == (conversion and conversion.record_id)
        assert row.text == "extra"
    assert len({row.record_id for row in derived.values()}) == len(derived) - 2


def test_metadata_preserves_all_headers_and_digests(derived):
    envelope = json.loads(parse(derived["page", "metadata"].record)[1])["Envelope"]
    assert {"name": "X-Note", "value": "folded value"} in envelope[
        "WARC-Header-Metadata"
    ]
    assert len(envelope["WARC-Header-Metadata"]) == 7
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert [header["value"] for header in http_metadata["Headers"]] == [
        "text/html",
        "a",
        "b: c",
        "caf�",
    ]
    assert (http_metadata["Status"], http_metadata["Entity-Digest"]) == (
        200,
        sha1(PAGE.encode()),
    )
    assert http_metadata["HTML-Metadata"] == {
        "Title": "Tea & cake",
        "Links": [
            {"path": "A@/href", "url": "/x?a=1&b=2"},
            {"path": "IMG@/src", "url": "pic.png"},
        ],
    }
    integrity_flags = {
        name: derived[name, "metadata"].source_intact
        for name in ("latin", "damaged", "image")
    }
    assert integrity_flags == {"latin": True, "damaged": False, "image": None}
    assert derived["damaged", "metadata"].source_block_digest == sha1(b"other")


def test_empty_input_returns_no_rows(records):
    assert build_derivatives(records.limit(0)).collect() == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_files_round_trip(spark, records, tmp_path, compression):
    write_warc(
        records.filter(col("name").isin(*SOURCES, "null")),
        path := str(tmp_path / "warc"),
        compression,
    )
    assert collect_sorted_rows(read_warc(spark, path).select("record")) == sort_rows(
        zip(SOURCES.values())
    )


def test_split_records_supports_per_record_gzip_and_rejects_truncation():
    assert list(split_records(b"".join(map(gzip.compress, SOURCES.values())))) == list(
        SOURCES.values()
    )
    with pytest.raises(ValueError, match="damaged"):
        list(split_records(SOURCES["page"][:-30]))


@pytest.mark.parametrize(
    "opening", ["<!--", "<script>", "<a ", '<a b="', "<", "<a b=c "]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert isinstance(read_page(opening.encode() * 100_000, "text/html", ""), Page)
    assert time.process_time() - start_time < 2
