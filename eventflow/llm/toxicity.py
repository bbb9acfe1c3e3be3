"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled documents: one holds the
words that are typical of toxic text, the other those of ordinary text.
Each word of a document is a window.  It is compressed with both, followed
by a carrier that both dictionaries know, since zstandard stores very short
inputs as they are.  The bytes that the toxic dictionary saves mark a
window as toxic, also for new endings of a known stem.  A logistic curve,
calibrated on labelled documents that the dictionaries haven't seen, turns
the savings of a whole text into a score.  Their density counts, too: some
toxic texts hold no insult but use words thickly that others use rarely.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from eventflow.llm.worker_tables import kept_by
from eventflow.session import ship_package

CARRIER = b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ!#"
ORDINARY_WORDS = 4000
STEMS = (4, 5, 6, 7, 8)  # characters of a word's beginning that can be typical by itself
SIGNIFICANT = (25.0, 32.0)  # log-likelihood ratios from which a word may count as typical of toxic text
LEAST_TEXTS = 5  # toxic texts that a typical word occurs in
MARKED = 3  # bytes saved from which a window counts as toxic
_TABLE_WORDS = 400_000
_SLICE = 256


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and the logistic curve over (largest saving, log of marked windows, log of their share, 1)."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, float, float, float]

    def savings(self) -> Callable[[str], int]:
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)

        def saved(word: str) -> int:
            window = f" {word} ".encode("utf-8", "replace") + CARRIER
            return len(ordinary(window)) - len(toxic(window))

        return saved


def _compressor(words: bytes) -> Callable[[bytes], bytes]:
    content = zstandard.ZstdCompressionDict(words + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    as_set = zstandard.ZstdCompressionParameters.from_level(
        3,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        window_log=17,
        hash_log=13,
        chain_log=13,
        search_log=6,
        target_length=64,
        write_content_size=0,
        write_checksum=0,
        write_dict_id=0,
    )
    content.precompute_compress(compression_params=as_set)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=as_set).compress


def _without_near_copies(texts: list[str]) -> list[list[str]]:
    """Words of each text, leaving out texts that share one of their smallest shingle hashes with an earlier one."""
    seen: set[int] = set()
    kept = []
    for text in texts:
        words = text.lower().split()
        sketch = sorted({zlib.crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4))})[:4]
        if not seen.intersection(sketch):
            kept.append(words)
        seen.update(sketch)
    return kept


def _typical(toxic: list[list[str]], ordinary: list[list[str]], significant: float) -> tuple[list[str], list[str]]:
    """Words of both dictionaries, the most frequent last, where zstandard reaches them at least cost."""

    def stems(word: str) -> set[str]:
        return {word[:n] for n in (*STEMS, len(word))}

    def count(texts: list[list[str]]) -> tuple[Counter, int]:
        """Different words of each text by their beginnings, and how many there are."""
        different = [set(words) for words in texts]
        return Counter(x for words in different for w in words for x in stems(w)), sum(map(len, different))

    (a, n), (b, m) = count(toxic), count(ordinary)
    texts = Counter(x for words in toxic for x in {x for w in words for x in stems(w)})

    def ratio(x: int, y: int) -> float:
        p = (x + y) / (n + m)
        parts = ((x, n * p), (y, m * p), (n - x, n * (1 - p)), (m - y, m * (1 - p)))
        return 2 * sum(seen * math.log(seen / expected) for seen, expected in parts if seen)

    typical = {w for w, x in a.items() if texts[w] >= LEAST_TEXTS and b[w] * n < x * m and ratio(x, b[w]) >= significant}
    common = [w for w in sorted(b, key=lambda w: (-b[w], w))[:ORDINARY_WORDS] if w not in typical]
    return sorted(typical, key=lambda w: (a[w], w)), common[::-1]


def _features(saved: list[int]) -> tuple[float, float, float, float]:
    marked = sum(s >= MARKED for s in saved)
    return float(max(saved, default=0)), math.log1p(marked), math.log((marked + 0.5) / (len(saved) + 20)), 1.0


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, penalty: float = 0.1) -> np.ndarray:
    """Newton's method with a small penalty, so that separable classes keep finite weights."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def fit(toxic: list[str], ordinary: list[str]) -> ToxicityModel | None:
    """A model from labelled texts, or None where a class has fewer than three different ones.

    Two thirds of them train the dictionaries, the rest the curve.  Of the
    levels of significance the one whose curve fits that rest best is taken.
    """
    kinds = [_without_near_copies(t) for t in (toxic, ordinary)]
    if min(map(len, kinds)) < 3:
        return None
    parts = [[t for i, t in enumerate(k) if i % 3] for k in kinds]
    y = np.array([1.0 - i for i, k in enumerate(kinds) for _ in islice(k, 0, None, 3)])
    fitted = []
    for level in SIGNIFICANT:
        toxic_words, ordinary_words = ((" " + " ".join(w) + " ").encode()[-(1 << 15) :] for w in _typical(*parts, level))
        saved = ToxicityModel(toxic_words, ordinary_words, (0.0, 0.0, 0.0, 0.0)).savings()
        x = np.array([_features([saved(w) for w in t]) for k in kinds for t in islice(k, 0, None, 3)])
        curve = _logistic(x, y)
        loss = np.logaddexp(0, (1 - 2 * y) * (x @ curve)).sum()
        fitted.append((loss, ToxicityModel(toxic_words, ordinary_words, tuple(map(float, curve)))))
    return min(fitted, key=lambda f: f[0])[1]


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 1500,
    max_ordinary: int = 3000,
    max_chars: int = 100_000,
) -> ToxicityModel | None:
    """Fit on at most ``max_toxic`` and ``max_ordinary`` labelled documents of up to ``max_chars`` characters.

    ``labels`` has doc_id and ``toxic`` (0 or 1; null rows are left out).
    The rows are chosen by a hash of their id.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [known.where(f"toxic = {x}").orderBy(order, "doc_id").limit(n) for x, n in ((1, max_toxic), (0, max_ordinary))]
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text") <= max_chars)
        .join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
        .select("doc_id", "toxic", "text")
        .limit(2 * (max_toxic + max_ordinary))
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return fit(*([r.text for r in rows if r.toxic == x] for x in (1, 0)))


def _scorer(model: ToxicityModel | None) -> Callable[[pa.Array], np.ndarray]:
    """Scores of a column of texts; windows seen before are looked up."""
    saved = model.savings() if model else None
    tables = kept_by("toxicity")
    if model not in tables:
        tables.clear()
    table = tables.setdefault(model, {})

    def score(texts: pa.Array) -> np.ndarray:
        scores = []
        for text in texts if saved else ():
            words = (text.as_py() or "").lower().split()
            for w in set(words).difference(table):
                table[w] = saved(w)
            x = sum(a * b for a, b in zip(model.weights, _features([table[w] for w in words])))
            scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, x)))))
            if len(table) > _TABLE_WORDS:
                table.clear()
        return np.array(scores) if saved else np.zeros(len(texts))

    return score


def score_documents(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) of every whole text.

    Only the text counts.  Null and empty texts score as texts without a
    toxic window, and without a model every score is 0.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for batch in batches:
            scores = score(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {id_type}, score double, predicted int"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.7) -> DataFrame:
    """The rows whose own text scores under ``threshold``, with all their columns."""
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for whole in batches:
            for start in range(0, whole.num_rows, _SLICE):  # so that the kept texts are never copied all at once
                batch = whole.slice(start, _SLICE)
                yield batch.filter(pa.array(score(batch.column(at)) < threshold))

    return docs.mapInArrow(run, docs.schema)
