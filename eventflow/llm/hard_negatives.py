"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact inner products of every anchor with every vector.  The
vectors are cut into blocks, and all anchors pass by each block:

1. Each block names its best rows of the anchor's own label.  The best of all
   blocks are the anchor's positives, and each opens a window of scores.
2. Each block names the best rows of other labels in each window.
3. Both kinds are sorted by (anchor, descending score, id) within partitions
   that hold whole anchors.  One pass over that order opens a window at each
   positive and hands out the negatives that follow, so no anchor's rows are
   ever gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventflow.session import materialize, ship_package

BLOCK_ROWS = 32_768
_ANCHORS = 64  # anchors multiplied with a block at once
_GROUP = 64  # columns of scores that share one maximum
_NOWHERE = np.iinfo(np.int64).min

_PAIRS = "anchor_id long, vec_id long, score long"
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def labelled_vectors(rows: DataFrame, vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``v``: each component as floor(scale * x).

    Rows whose vector is null or holds null, NaN or infinite components are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.transform(vector, lambda x: F.floor(x * scale)).alias("v")
    )


def _components(batch: pa.RecordBatch) -> np.ndarray:
    """Components as doubles where their products add up exactly, else as integers."""
    m = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return m.astype(np.float64) if not m.size or np.abs(m).max() ** 2.0 * m.shape[1] < 2**52 else m


def _places(score: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Allowed scores as numbers of which the left one is higher at a tie, filled up to whole groups of columns."""
    n = score.shape[1]
    place = np.full((len(score), -(-n // _GROUP) * _GROUP), _NOWHERE)
    place[:, :n] = np.where(allowed, score * n + np.arange(n - 1, -1, -1), _NOWHERE)
    return place


def _highest(place: np.ndarray, k: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest places in each row, made from n scores.

    They lie in the k groups of columns with the highest maxima, so only these few groups are searched.
    """
    groups = place.reshape(len(place), _GROUP, -1)
    top = groups.max(axis=1)
    best = np.argpartition(top, max(top.shape[1] - k, 0), axis=1)[:, max(top.shape[1] - k, 0) :]
    near = np.take_along_axis(groups, best[:, None, :], axis=2).reshape(len(place), -1)
    found = np.partition(near, max(near.shape[1] - k, 0), axis=1)[:, max(near.shape[1] - k, 0) :]
    row, at = np.nonzero(found != _NOWHERE)
    return row, n - 1 - found[row, at] % n


def _by_block(pick: Callable[..., tuple[np.ndarray, np.ndarray]]):
    """Rows come sorted by block, with its vectors (in order of id) before the anchors."""

    def answer(block: tuple, asked: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels, vectors = block
        who = asked.column("vec_id").to_numpy()
        score = (_components(asked) @ vectors.T).astype(np.int64)
        same = asked.column("label").to_numpy(zero_copy_only=False)[:, None] == labels[None, :]
        row, col = pick(score, same, ids[None, :] == who[:, None], asked)
        return pa.RecordBatch.from_arrays(
            [pa.array(who[row]), pa.array(ids[col]), pa.array(score[row, col])], names=["anchor_id", "vec_id", "score"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, block = None, [], None
        for batch in batches:
            places = batch.column("block").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(places) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if places[a] != now:
                    now, held, block = places[a], [], None
                if not asks[a]:
                    held.append(batch.slice(a, b - a))
                elif held or block:
                    if held:
                        block = (
                            np.concatenate([h.column("vec_id").to_numpy() for h in held]),
                            np.concatenate([h.column("label").to_numpy(zero_copy_only=False) for h in held]),
                            np.concatenate([_components(h) for h in held]),
                        )
                        held = []
                    for at in range(a, b, _ANCHORS):
                        yield answer(block, batch.slice(at, min(_ANCHORS, b - at)))

    return run


def _positives(k: int):
    return lambda score, same, own, asked: _highest(_places(score, same & ~own), k, score.shape[1])


def _negatives(k: int, low: int, high: int):
    def pick(score, same, own, asked):
        opened = asked.column("opened")
        ends = opened.offsets.to_numpy()
        flat, count = opened.values.to_numpy(), np.diff(ends)
        n = score.shape[1]
        place = _places(score, ~same & ~own)
        found = [np.zeros(0, np.int64)]
        for nth in range(int(count.max(initial=0))):
            has = count > nth
            positive = np.where(has, flat[np.minimum(ends[:-1] + nth, len(flat) - 1)], 0)
            above = np.where(has, (positive * high // 100 + 1) * n, _NOWHERE)[:, None]
            row, col = _highest(np.where(place < above, place, _NOWHERE), k, n)
            inside = score[row, col] * 100 >= positive[row] * low
            found.append(row[inside] * n + col[inside])
        return np.divmod(np.unique(np.concatenate(found)), n)

    return pick


def _hand_out(positives: int, negatives: int, low: int, high: int):
    """Open a window at each positive and emit the negatives that fall in it, in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen, windows = None, 0, []
        for batch in batches:
            made = []
            for anchor, negative, vec_id, score in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != now:
                    now, seen, windows = anchor, 0, []
                if not negative:
                    if seen < positives:
                        windows.append([vec_id, score, 0])
                    seen += 1
                    continue
                for window in windows:
                    if window[2] < negatives and window[1] * low <= 100 * score <= window[1] * high:
                        window[2] += 1
                        made.append((anchor, window[0], window[2], vec_id, window[1], score))
            columns = list(zip(*made)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"],
            )

    return run


def mine(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.

    Both inputs have ``vec_id``, ``label`` and the integer components ``v``,
    all of one length.  An anchor's positives are its best ``positives``
    other rows of the same label.  Each is followed by the best ``negatives``
    rows of other labels that score from ``low`` to ``high`` percent of it.
    Ties go to the smaller id, and where there are fewer rows all are taken.

    Rows without an id, a label or a vector take no part, and neither do rows
    with an anchor's own id.  Of anchors that share an id, the one with the
    smallest vector counts; other rows that share an id count one by one.
    """
    if not 0 <= low < high <= 100:
        raise ValueError("low and high are percentages, and low is the smaller one")
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull()
    rows = vectors.where(whole).select("vec_id", "label", "v")
    asked = anchors.where(whole).groupBy("vec_id").agg(F.min(F.struct("v", "label")).alias("a")).select("vec_id", "a.label", "a.v")
    n = rows.count()
    # Blocks are small enough for every core to have one, also where there are few rows.
    blocks = max(-(-n // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, -(-n // 2048)), 1)
    place = F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)).cast("int")
    held = rows.select(
        place.alias("block"), F.lit(False).alias("asks"), "vec_id", "label", "v", F.array().cast("array<long>").alias("opened")
    )

    def scan(asking: DataFrame, pick) -> DataFrame:
        everywhere = asking.select(
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "vec_id", "label", "v", "opened"
        )
        return (
            held.unionByName(everywhere)
            .repartition(blocks, "block")
            .sortWithinPartitions("block", "asks", "vec_id")
            .mapInArrow(_by_block(pick), _PAIRS)
        )

    near = materialize(scan(asked.withColumn("opened", F.array().cast("array<long>")), _positives(positives)), "positives")
    best = F.slice(F.sort_array(F.collect_list("score"), asc=False), 1, positives)  # a few rows of each block
    opened = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(best.alias("opened"))
    far = scan(asked.join(opened, "vec_id"), _negatives(negatives, low, high))
    both = near.withColumn("negative", F.lit(False)).unionByName(far.withColumn("negative", F.lit(True)))
    # At equal scores a positive comes first, as its window may begin at its own score of zero.
    return (
        both.select("anchor_id", "negative", "vec_id", "score")
        .repartition("anchor_id")
        .sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
        .mapInArrow(_hand_out(positives, negatives, low, high), _MINED)
    )
