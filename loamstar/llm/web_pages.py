"""Extract the text, title and links of an HTTP payload.

Implemented in Python because the JVM lacks support for HTML5 entities and content codings.
"""

import html
import re
import zlib
from typing import NamedTuple

_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w:.-]+)""", re.I)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)[^\r\n]*\r\n")

# Unclosed constructs match to the end of the input, so no pattern scans the same text twice.
_INVISIBLE_CONTENT_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))", re.I | re.S
)
_TAG_PATTERN = re.compile(
    r"""<(/?[a-zA-Z][^\s/>]*|[!?])([^>=]*(?:=\s*(?:"[^"]*"?|'[^']*'?)?[^>=]*)*)>?"""
)
_URL_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(href|src|action)\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.I
)

# The elements that begin or end a line of text.
_BLOCK_TAGS = """address article aside blockquote br caption dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr li main nav ol option p pre section table td th title tr ul""".split()
_LINE_BREAK = "\0"
_TAG_REPLACEMENTS = {
    slash + name: _LINE_BREAK for name in _BLOCK_TAGS for slash in ("", "/")
}


class Page(NamedTuple):
    """A parsed page. ``text`` is None if the payload isn't text or can't be decompressed. Links are ``(path, url)``."""

    text: str | None = None
    title: str | None = None
    links: list[tuple[str, str]] | None = None


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store the decoded body but keep the header, so unchunked bodies are returned unchanged.
    """
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(body, position)) and int(
        size_match[1], 16
    ):
        position = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if size_match else body


def _decode_body(body: bytes, content_type: str) -> str:
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(body, 0, 1024)
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return (
        text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        .encode(errors="replace")
        .decode()
    )


def _normalize_lines(text: str) -> str:
    lines = (
        " ".join(line.split())
        for line in html.unescape(text).split(_LINE_BREAK)
        if line
    )
    return "\n".join(filter(None, lines))


def _parse_html(markup: str) -> Page:
    parts = _TAG_PATTERN.split(
        _INVISIBLE_CONTENT_PATTERN.sub("", markup.replace(_LINE_BREAK, ""))
    )
    tags = [tag.lower() for tag in parts[1::3]]
    attributes = parts[2::3]
    title = (
        _normalize_lines(parts[3 * tags.index("title") + 3])
        if "title" in tags
        else None
    )
    links = [
        (f"{tag.upper()}@/{match[1].lower()}", html.unescape(match[match.lastindex]))
        for tag, tag_attributes in zip(tags, attributes)
        if tag_attributes
        for match in _URL_ATTRIBUTE_PATTERN.finditer(tag_attributes)
    ]
    parts[1::3] = [_TAG_REPLACEMENTS.get(tag, "") for tag in tags]
    del parts[2::3]
    return Page(_normalize_lines("".join(parts)), title, links)


def read_page(body: bytes, content_type: str | None, codings: str) -> Page:
    """Decode the transfer coding, content coding and charset of a payload, and strip the markup if it is HTML."""
    content_type = (content_type or "text/html").lower()
    codings = set(re.findall(r"[\w-]+", codings.lower()))
    compression = codings - {"chunked", "identity"}
    if not (
        content_type.startswith("text/") or "html" in content_type
    ) or compression - {"gzip", "x-gzip", "deflate"}:
        return Page()
    if "chunked" in codings:
        body = _decode_chunked(body)
    try:
        text = _decode_body(
            zlib.decompress(body, zlib.MAX_WBITS | 32) if compression else body,
            content_type,
        )
    except zlib.error:
        return Page()
    return _parse_html(text) if "html" in content_type else Page(text)
