"""Alignment of two tokenizers over a corpus.

Every text is tokenized in full by a byte-level tokenizer (A) and by a
sentencepiece model (B).  Where a token of each ends at the same byte and the
next ones start with a space, the text is cut, which leaves windows of about
a word.  A window's alignment follows from its token ids alone, so it is
worked out once for each distinct pair of id tuples and looked up afterwards.

Two tokens are linked where their bytes overlap.  How many documents hold a
pair of ids linked is counted over the whole corpus, and each document then
learns how many of its links are the most usual ones of their A id.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from eventflow.llm.chunk_codec import model_bytes
from eventflow.llm.word_end_codec import byte_of_char
from eventflow.operators.joins import broadcast_if_small
from eventflow.session import materialize, ship_package

OUTPUTS = {"groups": "string", "groups_sha256": "string"}
_ROWS, _CHARS = 64, 1 << 20  # texts aligned at once
_MEMO_BYTES = 120_000_000

# How byte-level tokenizers cut a text into words before they merge bytes.
_BYTE_LEVEL_WORDS = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)


class _Vocabulary:
    """The bytes of each token id, one after another, with their places, lengths and leading spaces."""

    def __init__(self, tokens: dict[int, bytes]):
        listed = [tokens.get(i, b"\xff") for i in range(max(tokens) + 1)]
        self.size = len(listed)
        self.length = np.array([len(t) for t in listed], np.int32)
        self.start = (np.cumsum(self.length) - self.length).astype(np.int32)
        self.spaced = np.array([t[:1] == b" " for t in listed])
        self._bytes = np.frombuffer(b"".join(listed), np.uint8)

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        spelled = self._bytes[_spread(self.start[ids], self.length[ids])]
        return np.array_equal(spelled, np.frombuffer(text, np.uint8))


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``count[i]`` numbers for each i, in one array."""
    before = np.cumsum(count, dtype=first.dtype) - count
    return np.repeat(first - before, count) + np.arange(count.sum(), dtype=first.dtype)


def _byte_level(model: bytes) -> tuple[_Vocabulary, Callable[[str], np.ndarray]]:
    """Vocabulary and encoder; special tokens inside texts are plain text.

    Where the merges stand in the order of their ids, ranks alone decide, and
    the faster library gives the same ids.
    """
    spec = json.loads(model)
    vocabulary, special = spec["model"]["vocab"], {t["content"] for t in spec["added_tokens"]}
    byte = byte_of_char()
    tokens = {i: bytes(byte[c] for c in t) for t, i in vocabulary.items() if t not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merged = [vocabulary[a + b] for a, b in pairs]
    cut = spec["pre_tokenizer"] or {}
    plain = not spec["normalizer"] and (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex", True)) == ("ByteLevel", False, True)
    if plain and merged == sorted(merged):
        import tiktoken

        ranks = tiktoken.Encoding(
            "ranks", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={}
        )
        return _Vocabulary(tokens), lambda text: ranks.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
    from tokenizers import Tokenizer

    tok = Tokenizer.from_str(model.decode())
    tok.encode_special_tokens = True
    return _Vocabulary(tokens), lambda text: np.array(tok.encode(text, add_special_tokens=False).ids, np.int32)


def _pieces(model: bytes) -> tuple[_Vocabulary, Callable[[str], np.ndarray]]:
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = {
        i: bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode()
        for i in range(sp.get_piece_size())
    }
    return _Vocabulary(tokens), lambda text: np.array(sp.encode(text), np.int32)


class Aligner:
    """Aligned windows by their token ids, kept up to a number of bytes.

    A window is written as its A ids followed by its B ids, which are raised
    by the size of A's vocabulary to tell them apart.
    """

    def __init__(self, model_a: bytes, model_b: bytes, limit: int = _MEMO_BYTES):
        self.a, self.encode_a = _byte_level(model_a)
        self.b, self.encode_b = _pieces(model_b)
        self._limit = limit
        # Every id as text with what may follow it: "," inside a group, "|" and ";" at the end of one.
        ids = [*map(str, range(self.a.size)), *map(str, range(self.b.size))]
        self._names = [i + "," for i in ids] + [i + "|" for i in ids[: self.a.size]] + [i + ";" for i in ids[self.a.size :]]
        self._forget()

    def _forget(self) -> None:
        self._size = 0
        self._known: dict[bytes, int] = {}
        self._texts: list[str] = []
        self._groups = np.zeros(0, np.int64)
        self._starts = np.zeros(0, np.int64)
        self._links = np.zeros(0, np.int64)
        self._pairs, self._used = np.zeros(1 << 16, np.int64), 0

    def _learn(self, windows: list[bytes]) -> None:
        """Align new windows, all at once."""
        ids = np.frombuffer(b"".join(windows), np.int32)
        of_b = ids >= self.a.size
        a, b = ids[~of_b].astype(np.int64), ids[of_b] - self.a.size
        last = np.cumsum([len(w) // 4 for w in windows])
        last_a = last - np.cumsum(of_b)[last - 1]
        ends_a, ends_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])

        first = np.searchsorted(ends_b, ends_a - self.a.length[a], side="right")
        overlaps = np.searchsorted(ends_b, ends_a) - first + 1
        pairs = np.repeat(a * self.b.size, overlaps) + b[_spread(first, overlaps)]
        links = np.diff(np.cumsum(overlaps)[last_a - 1], prepend=0)

        shared, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        groups = np.diff(np.searchsorted(at_a, last_a), prepend=0)
        # A group's A tokens stand behind all earlier groups, its B tokens behind its own A tokens too.
        names, place = np.empty(len(ids), np.int64), np.arange(len(ids))
        ended = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ended[0][at_a], ended[1][at_b] = 1, 1
        group_a, group_b = (np.cumsum(e) - e for e in ended)
        names[place[: len(a)] + np.append(0, at_b + 1)[group_a]] = a + ended[0] * len(self._names) // 2
        names[place[: len(b)] + (at_a + 1)[group_b]] = b + self.a.size + ended[1] * len(self._names) // 2
        written = list(map(self._names.__getitem__, names.tolist()))
        ends = last.tolist()
        self._known.update(zip(windows, range(len(self._texts), len(self._texts) + len(windows))))
        self._texts += ["".join(written[i:j]) for i, j in zip([0, *ends], ends)]

        while self._used + len(pairs) > len(self._pairs):
            self._pairs = np.concatenate([self._pairs, np.zeros_like(self._pairs)])
        self._pairs[self._used : self._used + len(pairs)] = pairs
        self._starts = np.concatenate([self._starts, self._used + np.cumsum(links) - links])
        self._links = np.concatenate([self._links, links])
        self._groups = np.concatenate([self._groups, groups])
        self._used += len(pairs)
        self._size += 250 * len(windows) + 10 * len(ids) + 8 * len(pairs)

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Per text: tokens of both kinds, groups and links, the groups as text, and its linked pairs.

        ``pairs`` holds each text's distinct pairs as ``A id * B's size + B id``,
        ``n_pairs`` of them for each text, and ``times`` how often each occurs.
        """
        if self._size > self._limit:
            self._forget()
        ids_a, ids_b, none = [], [], np.zeros(0, np.int32)
        for text in texts:
            a, b = (self.encode_a(" " + text), self.encode_b(text)) if text else (none, none)
            whole = (" " + text).encode() if text else b""
            same = self.a.spells(a, whole) and self.b.spells(b, whole)
            ids_a.append(a if same else none)
            ids_b.append(b if same else none)
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
        a, b = np.concatenate([none, *ids_a]), np.concatenate([none, *ids_b])
        ends_a, ends_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])

        # Both sides spell the same bytes, so a shared end before a space is one for both.
        opens = np.append(self.a.spaced[a[1:]], True)[: len(a)]
        opens[(np.cumsum(n_a) - 1)[n_a > 0]] = True
        marks = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, bool)
        marks[ends_a[opens]] = True
        cut_b = np.flatnonzero(marks[ends_b]) + 1
        marks[:] = False
        marks[ends_b[cut_b - 1]] = True
        cut_a = np.flatnonzero(marks[ends_a]) + 1

        ids = np.empty(len(a) + len(b), np.int32)
        before = np.append(0, cut_b)[:-1]
        ids[np.arange(len(a)) + np.repeat(before, np.diff(cut_a, prepend=0))] = a
        ids[np.arange(len(b)) + np.repeat(cut_a, np.diff(cut_b, prepend=0))] = b + self.a.size
        raw, ends = ids.tobytes(), (4 * (cut_a + cut_b)).tolist()
        windows = [raw[i:j] for i, j in zip([0, *ends], ends)]
        numbers = list(map(self._known.get, windows))
        new = list(dict.fromkeys(w for w, n in zip(windows, numbers) if n is None))
        if new:
            self._learn(new)
            numbers = list(map(self._known.get, windows))
        used = np.array(numbers, np.int64)

        last = np.searchsorted(cut_a, np.cumsum(n_a), side="right")
        total = lambda per_window: np.diff(np.append(0, np.cumsum(per_window[used]))[last], prepend=0)
        n_links = total(self._links)
        linked = self._pairs[_spread(self._starts[used], self._links[used])]
        span = self.a.size * self.b.size
        distinct, times = np.unique(np.repeat(np.arange(len(texts)), n_links) * span + linked, return_counts=True)
        bounds = last.tolist()
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": total(self._groups),
            "n_links": n_links,
            "groups": ["".join([self._texts[w] for w in numbers[i:j]])[:-1] for i, j in zip([0, *bounds], bounds)],
            "pairs": distinct % span,
            "times": times,
            "n_pairs": np.bincount(distinct // span, minlength=len(texts)),
        }


@lru_cache(maxsize=1)
def _aligner(model_a: bytes, model_b: bytes) -> Aligner:
    """The worker's aligner; it outlives a task, so later tasks find its windows known."""
    return Aligner(model_a, model_b)


def _parts(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are short together; a long one stands alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and (i - start == _ROWS or size + len(text or "") > _CHARS):
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def align_tokenizers(
    docs: DataFrame,
    path_a: str,
    path_b: str,
    outputs: tuple[str, ...] = ("groups",),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``outputs``.

    ``path_a`` is a byte-level tokenizer file and ``path_b`` a sentencepiece
    model that puts a space before each text, so A reads the text behind a
    space too.  ``groups`` writes the token ids between shared ends as
    ``a1,a2|b1;a3|b2,b3``, and ``groups_sha256`` hashes that.  A linked pair
    of ids counts once per document that holds it: ``count_sum`` adds these
    counts up over a document's links, and ``n_best`` is the number of links
    whose count is the highest of their A id, ties included.

    A null or empty text, and one that a tokenizer changes, has no tokens:
    zeros and an empty text.  Repeated rows count as documents of their own,
    null ids are kept, and other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model_a, model_b = model_bytes(path_a), model_bytes(path_b)
    counts = ("n_a", "n_b", "n_groups", "n_links")
    link = pa.struct([("pair", pa.int64()), ("times", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(model_a, model_b)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for i, j in _parts(texts):
                found = aligner.align(texts[i:j])
                made = {
                    "groups": lambda: found["groups"],
                    "groups_sha256": lambda: [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found["groups"]],
                }
                links = pa.StructArray.from_arrays(
                    [pa.array(found["pairs"]), pa.array(found["times"].astype(np.int32))], fields=list(link)
                )
                ends = np.append(0, np.cumsum(found["n_pairs"])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + j - i)),
                        batch.column(0).slice(i, j - i),
                        *(pa.array(found[c]) for c in counts),
                        *(pa.array(made[o](), pa.string()) for o in outputs),
                        pa.ListArray.from_arrays(pa.array(ends), links),
                    ],
                    names=["row", "id", *counts, *outputs, "links"],
                )
                row += j - i

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join(
        [f"row long, id {id_type}", *(f"{c} long" for c in counts), *(f"{o} {OUTPUTS[o]}" for o in outputs)]
        + ["links array<struct<pair: long, times: int>>"]
    )
    aligned = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema),
        "aligned-tokens",
    )
    width = _pieces(model_b)[0].size
    held = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    of_a = Window.partitionBy(F.expr(f"pair div {width}L"))  # no larger than B's vocabulary
    ranked = materialize(
        held.select("pair", "documents", (F.col("documents") == F.max("documents").over(of_a)).alias("best")), "linked-pairs"
    )
    links = aligned.select("row", F.inline("links")).join(broadcast_if_small(ranked, max_rows=2_000_000), "pair")
    sums = links.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return aligned.drop("links").join(sums, "row", "left").select(
        F.col("id").alias(id_col), *counts, zero("n_best"), zero("count_sum"), *outputs
    )
