"""Exact search for the highest inner products in three phases.

A vector is cut into segments and its score is the sum over them.

1. Every slice of the vectors lists, for each query and segment, the rows
   with the highest partial scores.  Their full scores give each query a
   cutoff that its k-th best score can't lie under.
2. The cutoff goes back to all slices.  A row that reaches it must reach an
   equal share of it in at least one segment; those rows are collected.
3. Their remaining segments are added up and the k best are kept.

Each slice is one block of vectors; the queries pass by in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from eventflow.session import materialize, ship_package

SLICE_ROWS = 32_768
SEGMENTS = 4
_BATCH = 256


def integer_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``: each component as floor(scale * x).

    Vectors that are null or hold null, NaN or infinite components are left out.
    """
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        rows.select(F.col(id_col).cast("long").alias("vec_id"), v.alias("x"))
        .where(F.col("x").isNotNull() & ~bad)
        .select("vec_id", F.transform("x", lambda x: F.floor(x * scale)).alias("v"))
    )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Components as doubles where sums stay exact in them, else as integers."""
    flat = batch.column("v").flatten().to_numpy(zero_copy_only=False)
    m = flat.reshape(batch.num_rows, -1)
    return m.astype(np.float64) if not m.size or np.abs(m).max() ** 2.0 * m.shape[1] < 2**52 else m


def _best(row: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k first of each row by score, then id."""
    order = np.lexsort((ids, -score, row))
    row = row[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return order[rank < k]


def _scan(k: int, segments: int, collect: bool):
    """Pass the queries of each slice by its vectors.

    Rows come sorted: the vectors of a slice, then its queries.
    """

    def answer(ids: np.ndarray, parts: list[np.ndarray], asked: pa.RecordBatch, ends: list[int]) -> pa.RecordBatch:
        q = _matrix(asked)
        who = asked.column("vec_id").to_numpy()
        partial = [q[:, a:b] @ p.T for a, b, p in zip(ends, ends[1:], parts)]
        if collect:
            cutoff = asked.column("cutoff").to_numpy(zero_copy_only=False).astype(np.float64)[:, None]
            found = np.zeros(partial[0].shape, bool)
            for p in partial:
                found |= p * len(partial) >= cutoff
        else:
            found = np.zeros(partial[0].shape, bool)
            for p in partial:  # k + 1, as the query itself may be among them
                top = np.argpartition(-p, min(k, p.shape[1] - 1), axis=1)[:, : k + 1]
                np.put_along_axis(found, top, True, axis=1)
        found &= ids[None, :] != who[:, None]
        row, col = np.nonzero(found)
        score = sum(p[row, col] for p in partial)
        if collect:
            enough = score >= cutoff[row, 0]
            row, col, score = row[enough], col[enough], score[enough]
        best = _best(row, ids[col], score, k)
        return pa.RecordBatch.from_arrays(
            [pa.array(who[row[best]]), pa.array(ids[col[best]]), pa.array(score[best].astype(np.int64))],
            names=["query_id", "vec_id", "score"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, ready = None, [], None
        for batch in batches:
            places = batch.column("slice").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(places) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                rows = batch.slice(a, b - a)
                if places[a] != now:
                    now, held, ready = places[a], [], None
                if not asks[a]:
                    held.append(rows)
                    continue
                if not held:
                    continue
                if ready is None:
                    ids = np.concatenate([h.column("vec_id").to_numpy() for h in held])
                    m = np.concatenate([_matrix(h) for h in held])
                    ends = [m.shape[1] * i // segments for i in range(segments + 1)]
                    ready = ids, [np.ascontiguousarray(m[:, i:j]) for i, j in zip(ends, ends[1:])], ends
                for at in range(0, rows.num_rows, _BATCH):
                    yield answer(ready[0], ready[1], rows.slice(at, _BATCH), ready[2])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, segments: int = SEGMENTS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best vectors.

    Both inputs have ``vec_id`` and the integer components ``v``, all of one
    length.  A query's own id is no candidate; ties go to the smaller id;
    with fewer than k candidates all are returned.  An empty side gives an
    empty result.
    """
    ship_package(vectors.sparkSession)
    slices = max(1, -(-vectors.count() // SLICE_ROWS))
    place = F.pmod(F.xxhash64("vec_id", "v"), F.lit(slices)).cast("int")
    rows = vectors.select(place.alias("slice"), F.lit(False).alias("asks"), "vec_id", "v")
    schema = "query_id long, vec_id long, score long"

    def scan(asked: DataFrame, collect: bool) -> DataFrame:
        everywhere = asked.select(
            F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(True).alias("asks"), "vec_id", "v", "cutoff"
        )
        both = rows.withColumn("cutoff", F.lit(None).cast("double")).unionByName(everywhere)
        return (
            both.repartition(slices, "slice")
            .sortWithinPartitions("slice", "asks")
            .mapInArrow(_scan(k, segments, collect), schema)
        )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    lists = scan(queries.select("vec_id", "v", F.lit(None).cast("double").alias("cutoff")), collect=False)
    kth = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    cutoffs = materialize(
        kth.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("cutoff")),
        "topk-cutoffs",
    )
    # Without k listed rows there is no cutoff, and every row counts.
    asked = queries.join(cutoffs, "vec_id", "left").select(
        "vec_id", "v", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff")
    )
    return (
        scan(asked, collect=True)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )
