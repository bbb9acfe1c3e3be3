"""Documents that share most of their five-word shingles.

Candidates come from an LSH forest.  A text's MinHash signature is cut into
one label per tree, and each tree is a trie of labels in sorted order:

1. Texts meet in a tree where their labels begin alike.  Within such a run the
   signatures tell texts that may be near copies from chance meetings, so
   texts that share only a footer stay apart.
2. What remains falls into small groups, and within them the shingle sets
   themselves are compared, in blocks.
3. The similarities found say how many links this length of prefix must have
   missed.  While that is too many, the prefixes are shortened by one.

Equal texts are compared once, and no pair is ever written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from eventflow.llm.components import connected_components
from eventflow.llm.worker_tables import kept_by
from eventflow.operators.joins import broadcast_if_small
from eventflow.session import materialize, ship_package

WORDS = 5
TREES, LABEL = 36, 7
BLOCK = 256
_NOISE = 0.15  # over four standard deviations of a similarity estimated from a signature

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**32, TREES * LABEL, np.uint32) | np.uint32(1)
_TERMS = _RANDOM.integers(0, 2**32, TREES * LABEL, np.uint32)
_PLACES = _RANDOM.integers(0, 2**63, max(WORDS, LABEL), np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of five words, or of all words where there are fewer."""
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = min(WORDS, len(h))
    return np.unique(_mixed(sum(h[i : len(h) - n + 1 + i] * _PLACES[i] for i in range(n))))


def signature(sh: np.ndarray) -> bytes:
    """One byte per minimum, label after label."""
    x = (sh >> np.uint64(32)).astype(np.uint32)
    least = np.full(TREES * LABEL, 2**32 - 1, np.uint32)
    for at in range(0, len(x), 1024):
        np.minimum(least, (x[at : at + 1024, None] * _FACTORS + _TERMS).min(axis=0), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept_by("near copies")  # The texts need the room that tables of other operators take.
    for batch in batches:
        known: dict[bytes, tuple[bytes, bytes]] = {}
        made = []
        for text, content in zip(batch.column(1), batch.column(2).to_pylist()):
            if content not in known:
                sh = shingles(text.as_py())
                known[content] = hashlib.blake2b(sh.tobytes(), digest_size=16).digest(), signature(sh)
            made.append(known[content])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), *(pa.array([m[i] for m in made], pa.binary()) for i in (0, 1))],
            names=["doc", "content", "node", "signature"],
        )


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first of all rows that edges (a, b) connect a row to, for each of ``n`` rows."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        lower = root.copy()
        for ends in (a, b, root[a], root[b]):
            np.minimum.at(lower, ends, low)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _near(threshold: float):
    """Connect the texts of each run that may be near copies.

    Rows come sorted by prefix.  The first text of a run leads those that
    seem to reach the threshold with it; of the others the first leads next.
    Two near copies are both within twice the allowed distance of the leader
    of either, so each text is connected to all leaders that close.  One edge
    per text then says what it is connected to.  Only leaders are carried
    from batch to batch.
    """
    far = 2 * threshold - 1 - _NOISE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if carried is not None:
                rows = pa.concat_tables([carried, rows])
            prefix = rows.column("prefix").to_numpy()
            marks = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(len(prefix), TREES * LABEL)
            left, leaders, found = np.arange(len(prefix)), [], []
            while len(left):
                opens = np.append(True, np.diff(prefix[left]) != 0)
                lead = left[opens][np.cumsum(opens) - 1]
                alike = (marks[left] == marks[lead]).mean(axis=1)
                others = left != lead
                close = others & (alike >= far)
                found.append((left[close], lead[close]))
                leaders.append(left[opens])
                left = left[others & (alike < threshold)]
            if leaders:
                kept = np.sort(np.concatenate(leaders))
                carried = rows.take(kept[prefix[kept] == prefix[-1]])
                root = _roots(len(prefix), *(np.concatenate(ends) for ends in zip(*found)))
                hung = np.flatnonzero(root != np.arange(len(root)))
                node = rows.column("node").combine_chunks()
                yield pa.RecordBatch.from_arrays([node.take(pa.array(ends)) for ends in (hung, root[hung])], names=["a", "b"])

    return run


def meetings(nodes: DataFrame, length: int, threshold: float) -> DataFrame:
    """Edges (a, b) that connect all near copies whose labels begin alike, for ``length`` minima, in any tree."""
    prefix = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(t, F.substring(F.col("signature"), t * LABEL + 1, F.lit(length)))
    )
    entries = nodes.select("node", F.explode(prefix).alias("prefix"))
    runs = entries.groupBy("prefix").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")
    )
    # The same texts often meet in many trees; one of these runs will do.
    once = runs.where("n > 1").groupBy("n", "x", "y").agg(F.min("prefix").alias("prefix"))
    return (
        entries.join(once.select("prefix"), "prefix")
        .join(nodes.select("node", "signature"), "node")
        .select("prefix", "node", "signature")
        .repartition("prefix")
        .sortWithinPartitions("prefix", "node")
        .mapInArrow(_near(threshold), "a binary, b binary")
    )


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shared shingles of each two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    shared = count[place] > 1
    owner, column = owner[shared], column[place[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        m = np.zeros((len(sets), 4096), np.float32)
        m[owner[a:b], column[a:b] - first] = 1
        total += m @ m.T
    return total


def _verify(threshold: float, length: int):
    """Links and components among the texts of one or two blocks of a group.

    ``missed`` is the number of links that prefixes of this length miss for
    those they find: a link found with probability p stands for 1 / p links.
    """

    def run(table: pa.Table) -> pa.Table:
        sets = [shingles(t.as_py()) for t in table.column("text")]
        block = table.column("block").to_numpy()
        copies = table.column("copies").to_numpy()
        sizes = np.array([len(s) for s in sets], np.float64)
        shared = _overlaps(sets)
        union = sizes[:, None] + sizes - shared
        alike = shared / np.maximum(union, 1)
        linked = shared >= threshold * np.maximum(union, 1)
        if table.column("i")[0] != table.column("j")[0]:
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        unseen = (1 - np.where(linked, alike, 1) ** length) ** TREES
        missed = (unseen / (1 - unseen) * copies).sum(axis=1)
        root = np.arange(len(sets))
        while True:
            lower = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        node = table.column("node").combine_chunks()
        links = (linked * copies).sum(axis=1).astype(np.int64)
        return pa.table({"node": node, "to": node.take(pa.array(root)), "links": pa.array(links), "missed": pa.array(missed)})

    return run


def _links(texts: DataFrame, nodes: DataFrame, length: int, threshold: float) -> DataFrame:
    """Verified links of the texts that meet by prefixes of this length."""
    met = connected_components(meetings(nodes, length, threshold))
    group_size = met.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = (
        met.join(group_size, "root")
        .join(nodes.drop("signature"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    )
    placed = materialize(placed, "groups")
    one_each = (
        texts.select("content", "text")
        .join(broadcast_if_small(placed.select("content").distinct()), "content", "left_semi")
        .groupBy("content")
        .agg(F.first("text").alias("text"))
    )
    pairs = (
        placed.join(one_each, "content")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "copies", "text")
    )
    verified = pairs.groupBy("root", "i", "j").applyInArrow(
        _verify(threshold, length), "node binary, to binary, links long, missed double"
    )
    return materialize(verified, "links")


def near_copies(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard
    similarity of ``threshold`` or more.  Documents linked directly or
    through others share a class, named by its smallest id.  ``recall`` is
    the share of links between different texts that is to be found.  Words are
    lower-cased runs between white space.  A text under five words is one
    shingle, and texts without words, null ones included, equal each other.
    Rows with a null id take part like others.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).withColumn(
        "content", F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    )
    signed = materialize(
        texts.select("doc", "text", "content").mapInArrow(_sign, f"doc {id_type}, content binary, node binary, signature binary"),
        "signatures",
    )
    nodes = materialize(
        signed.groupBy("node").agg(F.count("*").alias("copies"), F.min("content").alias("content"), F.min("signature").alias("signature")),
        "distinct-texts",
    )
    for length in range(LABEL, 0, -1):
        found = _links(texts, nodes, length, threshold)
        seen, missed = found.agg(F.sum("links"), F.sum("missed")).first()
        if not seen or missed <= (1 - recall) * (seen + missed):
            break
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))

    about = nodes.join(links, "node", "left").join(classes, "node", "left").select(
        "node",
        F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    rows = signed.select("doc", "node").join(about, "node")
    names = rows.groupBy("root").agg(F.min("doc").alias("class_id"))
    return rows.join(names, "root").select(F.col("doc").alias(id_col), "class_id", "n_links")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row of each class, with all its columns: one with the smallest id, or any where none has an id.

    Texts stay where they are: only digests of the rows to leave out are
    joined, and rows that occur more than once are the only ones grouped.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct(*docs.columns))))
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), digest.alias("digest"))
    classes = near_copies(docs.withColumn("__key", key), id_col="__key")
    by_row = classes.groupBy(F.col("__key.digest").alias("__digest")).agg(
        F.max(F.col("__key") != F.col("class_id")).alias("other"), F.count("*").alias("n")
    )
    apart = materialize(by_row.where("other OR n > 1").select("__digest", "other"), "near-copies")
    rows = docs.withColumn("__digest", digest)
    single = rows.join(broadcast_if_small(apart.select("__digest")), "__digest", "left_anti").select(docs.columns)
    repeated = (
        rows.join(broadcast_if_small(apart.where("NOT other").select("__digest")), "__digest", "left_semi")
        .groupBy("__digest")
        .agg(F.first(F.struct(*docs.columns)).alias("row"))
    )
    return single.unionByName(repeated.select("row.*"))
