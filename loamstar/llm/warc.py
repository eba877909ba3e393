"""Column expressions for WARC records (ISO 28500), and a DataFrame reader and writer for WARC files.

A record is one binary value: a version line, named fields, a blank line, the content block, and two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    trim,
)

from loamstar.llm.frames import BATCH_BYTES, map_batches

VERSION = "WARC/1.1"
CRLF = "\r\n"

# The Base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CONTENT_LENGTH_PATTERN = re.compile(rb"^content-length:[ \t]*(\d+)", re.I | re.M)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def digest(content: Column) -> Column:
    """Return the Base32 SHA-1 digest of ``content`` with the ``sha1:`` prefix, as crawlers write it."""

    def to_base32(hex_digest: Column) -> Column:
        groups = [
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        ]
        return concat(
            lit("sha1:"),
            translate(concat(*groups), _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET),
        )

    return _evaluate_once(sha1(content), to_base32)


def record_id(*keys: Column) -> Column:
    """Derive a deterministic record id (a version 8 UUID) from ``keys``, so ids are stable across reruns."""
    hex_digest = sha2(to_json(array(*[key.cast("string") for key in keys])), 256)
    return regexp_replace(
        hex_digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def extract_header(message: Column) -> Column:
    """Return the bytes of a WARC record or HTTP message before its first blank line."""
    return substring_index(message.cast("string"), CRLF * 2, 1).cast("binary")


def get_header_field(header: Column, name: str) -> Column:
    """Return the first value of a header field (case-insensitive) with lines unfolded, or null if missing or empty."""
    value = regexp_extract(
        header, rf"(?i)\n{name}:([^\r\n]*+(?:\r?\n[ \t][^\r\n]*+)*+)", 1
    )
    return _evaluate_once(
        trim(regexp_replace(value, r"[\r\n\t]\s*", " ")),
        lambda text: nullif(text, lit("")),
    )


def build_record(fields: dict[str, Column], block: Column) -> Column:
    """Build a WARC record, omitting null fields and replacing line breaks in field values with spaces."""
    fields = fields | {"Content-Length": octet_length(block)}
    values = {
        name: translate(value.cast("string"), CRLF, "  ")
        for name, value in fields.items()
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in values.items()]
    blank_line = lit((CRLF * 2).encode())
    return concat(
        concat_ws(CRLF, lit(VERSION), *lines).cast("binary"),
        blank_line,
        block,
        blank_line,
    )


def split_records(content: bytes) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped WARC file. Raise on corrupt input rather than silently truncating."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    for line in stream:
        if not line.strip():
            continue
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        length = _CONTENT_LENGTH_PATTERN.search(header)
        if not (header.startswith(b"WARC/") and length) or len(
            block := stream.read(int(length[1]))
        ) < int(length[1]):
            raise ValueError(f"damaged WARC record: {header[:200]!r}")
        yield header + block + (CRLF * 2).encode()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into ``path`` and ``record`` columns. Each task holds one file in memory, as stored on disk."""

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for file_path, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            records, buffered_bytes = [], 0
            for record in split_records(content.as_py()):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES:
                    yield [file_path.as_py()] * len(records), records
                    records, buffered_bytes = [], 0
            yield [file_path.as_py()] * len(records), records

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, parse_records, "path string, record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory, one WARC file per partition, with whole-file compression."""
    # The text writer passes bytes through unchanged and appends each record's final line feed.
    lines = records.filter("record IS NOT NULL").selectExpr(
        "string(substring(record, 1, length(record) - 1))"
    )
    lines.write.text(path, compression=compression, lineSep="\n")
