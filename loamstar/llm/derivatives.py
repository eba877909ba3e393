"""Deriving metadata and plain-text records from a web archive's responses, as in WAT and WET files.

Headers, digests, JSON and the new records are built-in expressions. Only the payload goes to Python.
Each response is converted where it is read, so nothing is shuffled and a hot host doesn't matter.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    instr,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)

from loamstar.functions.columns import quoted
from loamstar.llm.frames import with_computed_columns
from loamstar.llm.warc import (
    build_record,
    digest,
    get_header_field,
    extract_header,
    record_id,
)
from loamstar.llm.web_pages import read_page

_PAGE_SCHEMA = (
    "text string, title string, links array<struct<path: string, url: string>>"
)


def _as_text(head: str) -> Column:
    return make_valid_utf8(col(head).cast("string"))


def _parse_header_fields(head: str) -> Column:
    """The fields after a head's first line, as a list, because names can repeat."""
    lines = regexp_extract_all(
        regexp_replace(head, r"\r?\n[ \t]+", " "), lit(r"\n([^\r\n:]++:[^\r\n]*+)")
    )

    def named(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    return transform(lines, named)


def _build_struct(members: dict[str, Column | str]) -> Column:
    return struct(
        *[
            (col(v) if isinstance(v, str) else v).alias(name)
            for name, v in members.items()
        ]
    )


def _parse_responses(records: DataFrame) -> DataFrame:
    """The responses, taken apart. A source without id or digests gets computed ones."""
    warc = col("warc_head")
    http = col("http_head")
    length = coalesce(
        get_header_field(warc, "Content-Length").try_cast("int"),
        expr("length(record) - length(raw_head) - 8"),
    )
    is_http = expr("substring(block, 1, 5) = binary('HTTP/')")
    return (
        records.withColumn("raw_head", extract_header(col("record")))
        .withColumn("warc_head", _as_text("raw_head"))
        .filter(warc.rlike(r"(?is)\AWARC/.*?\nWARC-Type:[ \t]*response\b"))
        .withColumn("block", substring("record", F.length("raw_head") + 5, length))
        .withColumn("raw_head", when(is_http, extract_header(col("block"))))
        .withColumns(
            {"http_head": _as_text("raw_head"), "computed_digest": digest(col("block"))}
        )
        .withColumn("payload", expr("substring(block, nvl(length(raw_head) + 5, 1))"))
        .select(
            "carried",
            "warc_head",
            "http_head",
            "payload",
            "computed_digest",
            coalesce(
                get_header_field(warc, "WARC-Record-ID"),
                record_id(warc, col("computed_digest")),
            ).alias("refers_to"),
            get_header_field(warc, "WARC-Target-URI").alias("target_uri"),
            get_header_field(warc, "WARC-Date").alias("warc_date"),
            coalesce(
                get_header_field(warc, "WARC-Block-Digest"), "computed_digest"
            ).alias("source_block_digest"),
            coalesce(
                get_header_field(warc, "WARC-Payload-Digest"), digest(col("payload"))
            ).alias("source_payload_digest"),
            get_header_field(http, "Content-Type").alias("content_type"),
            concat_ws(
                ",",
                get_header_field(http, "Transfer-Encoding"),
                get_header_field(http, "Content-Encoding"),
            ).alias("codings"),
        )
    )


def _read_pages(*columns: pa.Array) -> list:
    pages = map(
        read_page, *(column.to_numpy(zero_copy_only=False) for column in columns)
    )
    return [list(values) for values in zip(*pages)]


def _build_metadata_json() -> Column:
    response = {
        "Status": regexp_extract("http_head", r"\AHTTP/\S+ +(\d{3})", 1).try_cast(
            "int"
        ),
        "Headers": _parse_header_fields("http_head"),
        "Entity-Length": F.length("payload"),
        "Entity-Digest": "source_payload_digest",
        "HTML-Metadata": when(
            col("links").isNotNull(),
            _build_struct({"Title": "title", "Links": "links"}),
        ),
    }
    payload = {
        "Block-Digest": "source_block_digest",
        "Block-Digest-Valid": "source_intact",
        "HTTP-Response-Metadata": _build_struct(response),
    }
    envelope = {
        "WARC-Header-Metadata": _parse_header_fields("warc_head"),
        "Payload-Metadata": _build_struct(payload),
    }
    return to_json(
        _build_struct({"Envelope": _build_struct(envelope)}),
        {"ignoreNullFields": "true"},
    )


def build_derivatives(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """From a binary column ``record`` to a ``metadata`` and a ``conversion`` record for each response.

    The metadata is JSON with all WARC and HTTP headers of the source, its digests, title and links. The
    conversion is the page's plain text. Both refer to the source by its id, address and date, and have
    ids that follow from the source's. Gives the columns in ``carry``, then ``warc_type``, ``record_id``,
    ``refers_to``, ``target_uri``, ``warc_date``, ``block_digest``, ``source_block_digest``,
    ``source_payload_digest``, ``source_intact`` (null for other digests than SHA-1 in base 32) and ``record``.

    Null values and records of other types give nothing. A payload that isn't text, or can't be
    unpacked, gets only metadata. An empty one converts to empty text, and a long one whole. A repeated
    response gives the same records again. Other columns are ignored, a carried one that is named like
    a result is replaced, and an empty table stays empty.
    """
    carried = struct(
        lit(0),
        *[col(quoted(name)).alias(f"carried{n}") for n, name in enumerate(carry)],
    )
    responses = _parse_responses(records.select(carried.alias("carried"), "record"))
    pages = with_computed_columns(
        responses,
        [col("payload"), col("content_type"), col("codings")],
        _read_pages,
        _PAGE_SCHEMA,
    )
    comparable = col("source_block_digest").rlike("^sha1:[A-Z2-7]{32}$")
    pages = pages.withColumn(
        "source_intact", when(comparable, expr("source_block_digest = computed_digest"))
    )

    def derivative(
        kind: str, media_type: str, block: Column, sibling: Column
    ) -> Column:
        members = {
            "warc_type": lit(kind),
            "media_type": lit(media_type),
            "block": block.cast("binary"),
        }
        return _build_struct(
            members
            | {"record_id": record_id(lit(kind), col("refers_to")), "sibling": sibling}
        )

    conversion_id = when(
        col("text").isNotNull(), record_id(lit("conversion"), col("refers_to"))
    )
    both = array(
        derivative(
            "metadata", "application/json", _build_metadata_json(), conversion_id
        ),
        derivative(
            "conversion",
            "text/plain; charset=utf-8",
            col("text"),
            lit(None).cast("string"),
        ),
    )
    source = ["refers_to", "target_uri", "warc_date"]
    checks = ["source_block_digest", "source_payload_digest", "source_intact"]
    derived = pages.select("carried", *source, *checks, inline(both)).filter(
        "block IS NOT NULL"
    )
    fields = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "warc_date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "sibling",
        "WARC-Block-Digest": "block_digest",
        "WARC-Source-Payload-Digest": "source_payload_digest",
        "Content-Type": "media_type",
    }
    record = build_record(
        {name: col(column) for name, column in fields.items()}, col("block")
    )
    results = ["warc_type", "record_id", *source, "block_digest", *checks, "record"]
    kept = [
        col(f"carried.carried{n}").alias(name)
        for n, name in enumerate(carry)
        if name.lower() not in results
    ]
    digested = derived.withColumn("block_digest", digest(col("block")))
    return digested.withColumn("record", record).select(*kept, *results)
