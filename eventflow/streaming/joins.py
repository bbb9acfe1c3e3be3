"""Windowed joins of two streams (stream-stream joins with watermarks).

Both sides are watermarked on their time column and joined on the key and
the same ``F.window`` of that time, which Spark recognises as an event-time
join condition: state for a window is dropped once both watermarks pass
its end.  Inner joins emit a pair as soon as both rows have arrived; left
joins emit matches at once and an unmatched left row once its window has
closed.  ``closing_window_join`` waits for the end of each window instead,
so its pairs are complete when they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.time_windows import stream_window
from eventflow.streaming.window_close import WINDOW, WindowCloser


def window_join_stream(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_left: str,
    time_right: str,
    size_ms: int,
    delay: str,
    how: str = "inner",
) -> DataFrame:
    """Join two streams on ``key`` and the tumbling window of their times.

    Right-side columns must not clash with left-side ones apart from
    ``key``.  Rows more than ``delay`` behind the latest time of their side
    lose their pairs, so choose it by how far out of order rows land.  The result carries ``window_start`` (timestamp).
    """
    lw = left.withWatermark(time_left, delay).withColumn("_lwin", stream_window(time_left, size_ms))
    rw = (
        right.withWatermark(time_right, delay)
        .withColumn("_rwin", stream_window(time_right, size_ms))
        .withColumnRenamed(key, "_rkey")
    )
    cond = (F.col(key) == F.col("_rkey")) & (F.col("_lwin") == F.col("_rwin"))
    joined = lw.join(rw, on=cond, how="left" if how == "left" else "inner")
    return joined.withColumn("window_start", F.col("_lwin.start")).drop("_lwin", "_rwin", "_rkey")


def closing_window_join(
    left: DataFrame, right: DataFrame, key: str, time: str, size_ms: int, output_dir: str, checkpoint_dir: str
) -> WindowCloser:
    """Pairs of the same ``key`` and tumbling window of ``time``, emitted together once the window has ended.

    Returns a job with ``run_available``, ``end`` and ``results``: ``key``,
    ``window_start`` and the other columns of both sides, which must not clash
    apart from ``time``, of which the left one is kept.
    """

    def whole(rows: DataFrame, side: str) -> DataFrame:
        sides = {"left": left, "right": right}
        packed = [
            F.struct("*").alias(s) if s == side else F.lit(None).cast(sides[s].select(F.struct("*")).schema[0].dataType).alias(s)
            for s in sides
        ]
        return rows.select(F.lit(side).alias("side"), F.col(time).alias("at"), F.col(key).alias("key"), *packed)

    own = [f for f in left.schema if f.name != key] + [f for f in right.schema if f.name not in (key, time)]
    others = [f"right.{c}" for c in right.columns if c not in (key, time)]

    def pairs(rows: DataFrame, batch: int) -> DataFrame:
        a = rows.where("side = 'left'").select("key", WINDOW, "left")
        b = rows.where("side = 'right'").select("key", WINDOW, "right")
        mine = [f"left.{c}" for c in left.columns if c != key]
        return a.join(b, ["key", WINDOW]).select(F.col("key").alias(key), WINDOW, *mine, *others)

    schema = ", ".join(
        [f"`{key}` {left.schema[key].dataType.simpleString()}", f"{WINDOW} TIMESTAMP"]
        + [f"`{f.name}` {f.dataType.simpleString()}" for f in own]
    )
    merged = whole(left, "left").unionByName(whole(right, "right"))
    return WindowCloser(merged, ("left", "right"), "at", size_ms, pairs, schema, output_dir, checkpoint_dir)
