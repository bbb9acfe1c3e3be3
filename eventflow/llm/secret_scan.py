"""Secrets in documents, told from examples by who owns them.

A password in a tutorial is copied from place to place, while a live one
stays with its owner.  Each candidate value is hashed, and the corpus says in
how many repositories and with how many owners it occurs.

Named patterns (assignments, access keys, hexadecimal runs) always give a
span.  Looser ones (long mixed tokens, private key blocks) would catch too
much on their own: they give a span only where the value stays with few owners.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from eventflow.operators.joins import broadcast_if_small
from eventflow.session import materialize, ship_package

# Named patterns: kind, pattern, the group that holds the value, and its least length.
# A match with a shorter value is dropped, and the search goes on behind it.
NAMED = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
# Looser patterns: whole tokens with small and capital letters and digits, and private keys.
LOOSE = (
    (
        "mixed",
        r"(?<![\w+/=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}(?![\w+/=-])",
        0,
        24,
    ),
    ("key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 64),
)
KINDS = tuple(p[0] for p in (*NAMED, *LOOSE))

_SPAN = "kind: string, start: int, end: int, value: binary"


def find_spans(text: str) -> list[tuple[str, int, int, bytes]]:
    """Candidate spans in code points, each with its value's digest, by start and then kind.

    Where spans of loose patterns overlap one of a named pattern, that one stands alone.
    """
    named, loose = [], []
    for patterns, found in ((_NAMED, named), (_LOOSE, loose)):
        for number, kind, pattern, group, least in patterns:
            for m in pattern.finditer(text):
                if m.end(group) - m.start(group) >= least:
                    digest = hashlib.sha256(m[group].encode()).digest()[:16]
                    found.append((m.start(), number, m.end(), kind, digest))
    if loose:
        loose = [s for s in loose if not any(s[0] < n[2] and n[0] < s[2] for n in named)]
    return [(kind, start, end, digest) for start, _, end, kind, digest in sorted(named + loose)]


_NAMED = [(i, kind, re.compile(p, re.ASCII), g, least) for i, (kind, p, g, least) in enumerate(NAMED)]
_LOOSE = [(i, kind, re.compile(p, re.ASCII), g, least) for i, (kind, p, g, least) in enumerate(LOOSE, len(NAMED))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.binary())])
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end", "value"), s)) for s in find_spans(t or "")] for t in batch.column(3).to_pylist()]
        rows = pa.array(range(row, row + batch.num_rows), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [rows, *batch.columns[:3], pa.array(spans, pa.list_(kind))], names=["row", "id", "repository", "owner", "spans"]
        )
        row += batch.num_rows


def ownership(found: DataFrame) -> DataFrame:
    """``value``, ``repositories`` and ``owners``: where each candidate value occurs.

    ``found`` has ``value``, ``repository`` and ``owner``; a null owner or
    repository counts as one of its own.  Each step combines before it
    shuffles, so a value that a third of all documents hold is no burden.
    """
    places = found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = places.groupBy("value", "owner").agg(F.count("one").alias("n"))
    return owners.groupBy("value").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners"))


def scan_secrets(
    docs: DataFrame,
    repository: Column | str,
    owner: Column | str,
    few_owners: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, example).

    Spans are ordered by start, then kind, and count code points, ends
    exclusive.  ``example`` marks values with more than ``few_owners`` owners.
    Such values of loose patterns are left out.

    A null or empty text has no spans.  Repeated rows are scanned one by one
    and belong to one repository; null ids are kept, and other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    column = lambda c: F.col(c) if isinstance(c, str) else c
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("id"),
        column(repository).cast("string").alias("repository"),
        column(owner).cast("string").alias("owner"),
        F.col(text_col).cast("string").alias("text"),
    )
    schema = f"row long, id {id_type}, repository string, owner string, spans array<struct<{_SPAN}>>"
    found = materialize(texts.mapInArrow(_scan, schema), "secret-candidates")
    each = found.where(F.size("spans") > 0).select("row", "repository", "owner", F.inline("spans"))
    copied = ownership(each).where(F.col("owners") > few_owners).select("value", F.lit(True).alias("copied"))

    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    example = F.coalesce("copied", F.lit(False))
    judged = (
        each.join(broadcast_if_small(materialize(copied, "copied-values")), "value", "left")
        .where(F.col("kind").isin([p[0] for p in NAMED]) | ~example)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "end", "kind", example.alias("example")))).alias("judged"))
    )
    spans = F.transform("judged", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.example.alias("example")))
    none = F.array().cast("array<struct<kind: string, start: int, end: int, example: boolean>>")
    return found.select("row", "id").join(judged, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce(spans, none).alias("spans")
    )
