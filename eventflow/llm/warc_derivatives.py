"""Metadata and plain-text records derived from web archive responses.

Each response record gives a ``metadata`` record, which keeps its HTTP
headers, digests, title and links, and each HTML or plain-text response also
a ``conversion`` record with the readable text.  Both refer to the response
by its record id.  Record ids follow from the source's id, so a repeated
task writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.session import ship_package

VERSION = "WARC/1.0"
_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|svg|head)\b.*?</\1\s*>", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|pre|blockquote|title|td)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n\s*")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LINK = re.compile(r"<a\s[^>]*?href\s*=\s*[\"']?([^\"'\s>]+)", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.-]+)", re.I)

RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("warc_date", pa.string()),
        ("content_type", pa.string()),
        ("content_length", pa.int64()),
        ("block_digest", pa.string()),
        ("block", pa.string()),
    ]
)
RECORD_DDL = ", ".join(f"{f.name} {'long' if f.name == 'content_length' else 'string'}" for f in RECORD)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def readable_text(page: str) -> str:
    """The text a reader sees, one line for each block of the page."""
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text))).strip()


def _http(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split("\r\n")
    return first, [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines) if k.strip()], body


def _unchunked(body: bytes) -> bytes:
    """The body of a chunked transfer; one that isn't chunked, though its headers say so, stays."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"\s*([0-9a-fA-F]+)\s*(?:;.*)?", body[at:end]) if end >= 0 else None
        if not size:
            return b"".join(parts) if parts else body
        n = int(size[1], 16)
        if not n:
            break
        parts.append(body[end + 2 : end + 2 + n])
        at = end + 2 + n + 2
    return b"".join(parts)


def _inflated(body: bytes, coding: str) -> bytes:
    """The unpacked body, as far as it goes where it is cut off; one that isn't packed stays."""
    for bits in (31,) if "gzip" in coding else (15, -15):  # deflate comes with and without a header
        made, rest = [], body
        try:
            while rest:  # gzip bodies can have several members
                unpack = zlib.decompressobj(bits)
                made.append(unpack.decompress(rest))
                rest = unpack.unused_data
        except zlib.error:
            if not made:
                continue
        return b"".join(made)
    return body


def _plain(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The body without the transfer and content codings that its headers name."""

    def codings(name: str) -> list[str]:
        return [c.strip().lower() for k, v in headers if k.lower() == name for c in v.split(",")][::-1]

    for coding in codings("transfer-encoding") + codings("content-encoding"):
        if coding == "chunked":
            body = _unchunked(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body, coding)
    return body


def _decoded(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:  # an unknown character set
        return body.decode("utf-8", "replace")


def _derive(record_id: str | None, uri: str | None, date: str | None, message: bytes | None) -> Iterator[tuple]:
    message = message or b""
    status, headers, body = _http(message)
    content_type = next((v for k, v in headers if k.lower() == "content-type"), "")
    kind = content_type.partition(";")[0].strip().lower()
    page = _decoded(_plain(body, headers), content_type) if kind in ("text/html", "application/xhtml+xml", "text/plain") else None
    is_html = page is not None and kind != "text/plain"
    title = _TITLE.search(page) if is_html else None
    about = {
        "status": status,
        "headers": headers,
        "source-block-digest": digest(message),
        "source-payload-digest": digest(body),
        "title": html.unescape(title[1]).strip() if title else None,
        "links": [_joined(uri, html.unescape(x)) for x in _LINK.findall(page)] if is_html else [],
    }
    made = [("metadata", "application/json", json.dumps(about, ensure_ascii=False))]
    if page is not None:
        made.append(("conversion", "text/plain", readable_text(page) if is_html else page))
    for record_type, as_type, block in made:
        data = block.encode("utf-8", "replace")
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{record_id}|{uri}|{date}|{record_type}")
        yield f"<urn:uuid:{name}>", record_type, record_id, uri, date, as_type, len(data), digest(data), data.decode()


def _joined(uri: str | None, link: str) -> str:
    try:
        return urljoin(uri or "", link)
    except ValueError:  # such as an unclosed bracket in the host
        return link


def derive_records(responses: DataFrame) -> DataFrame:
    """One metadata record per response, and one conversion record per readable one.

    ``responses`` has record_id, target_uri, warc_date and block, the whole
    HTTP message in bytes; other columns are left out.  A null block counts
    as an empty message, which gives a metadata record alone.  Chunked, gzip
    and deflate bodies are unpacked for the text; digests are over the stored
    bytes.  Null ids,
    addresses and dates are carried on, and repeated responses give repeated
    records.  Text that its character set can't decode keeps replacement
    characters.
    """
    ship_package(responses.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 64):
                rows = zip(*(c.to_pylist() for c in whole.slice(at, 64).columns))
                made = [x for row in rows for x in _derive(*row)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), RECORD)], schema=RECORD)

    return responses.select("record_id", "target_uri", "warc_date", F.col("block").cast("binary")).mapInArrow(run, RECORD_DDL)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed archive files to any file system that Spark reaches."""

    def line(name: str, column: str):
        return F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit("\r\n"))

    optional = [
        F.coalesce(line(n, c), F.lit(""))
        for n, c in (("WARC-Refers-To", "refers_to"), ("WARC-Target-URI", "target_uri"), ("WARC-Date", "warc_date"))
    ]
    value = F.concat(
        F.lit(f"{VERSION}\r\n"),
        line("WARC-Type", "record_type"),
        line("WARC-Record-ID", "record_id"),
        *optional,
        line("WARC-Block-Digest", "block_digest"),
        line("Content-Type", "content_type"),
        line("Content-Length", "content_length"),
        F.lit("\r\n"),
        "block",
    )
    records.select(value.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of text archives written by ``write_warc``, as ``derive_records`` returned them."""
    separator = f"\r\n\r\n{VERSION}\r\n"
    value = F.regexp_replace("value", rf"\A{VERSION}\r\n", "")
    rows = spark.read.option("lineSep", separator).text(path).select(value.alias("value"))
    head = F.concat(F.lit("\r\n"), F.substring_index("value", "\r\n\r\n", 1), F.lit("\r\n"))

    def header(name: str):
        found = F.regexp_extract(head, rf"\r\n{name}: (.*?)\r\n", 1)
        return F.when(found != "", found)

    length = header("Content-Length").cast("long")
    block = F.substr("value", F.instr("value", "\r\n\r\n") + 4)
    # The last record of a file still has its closing line breaks.
    whole = F.when(F.octet_length(block) > length, F.substr(block, F.lit(1), F.length(block) - 4)).otherwise(block)
    return rows.select(
        header("WARC-Record-ID").alias("record_id"),
        header("WARC-Type").alias("record_type"),
        header("WARC-Refers-To").alias("refers_to"),
        header("WARC-Target-URI").alias("target_uri"),
        header("WARC-Date").alias("warc_date"),
        header("Content-Type").alias("content_type"),
        length.alias("content_length"),
        header("WARC-Block-Digest").alias("block_digest"),
        whole.alias("block"),
    )
