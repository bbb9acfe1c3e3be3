"""Tumbling and sliding time windows on epoch-millisecond columns.

Windows are ``[start, start + size)``, aligned to the epoch, and only windows
holding a row appear.  Batch input gets exact BIGINT arithmetic (one
``explode`` of at most ``ceil(size / slide)`` starts per row, no overflow from
timestamp conversion).  Streaming input uses ``F.window`` on an event-time
timestamp so that watermarks can close windows in append mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "window_start_ms"
END = "window_end_ms"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumbling_start(ts_ms: Column | str, size_ms: int) -> Column:
    """Epoch-aligned start of the tumbling window holding ``ts_ms``."""
    ts = _col(ts_ms)
    return ts - F.pmod(ts, F.lit(size_ms))


def sliding_starts(ts_ms: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window holding ``ts_ms``."""
    ts = _col(ts_ms)
    base = ts - F.pmod(ts, F.lit(slide_ms))
    n = math.ceil(size_ms / slide_ms)
    starts = F.array(*[base - F.lit(k * slide_ms) for k in range(n)])
    if size_ms % slide_ms:
        starts = F.filter(starts, lambda s: ts < s + F.lit(size_ms))
    return starts


def assign_windows(
    df: DataFrame,
    ts_ms: str,
    size_ms: int,
    slide_ms: int | None = None,
    start: str = START,
    end: str | None = END,
) -> DataFrame:
    """Add window bounds (epoch ms); sliding windows repeat the row per window."""
    if slide_ms is None or slide_ms == size_ms:
        out = df.withColumn(start, tumbling_start(ts_ms, size_ms))
    else:
        out = df.withColumn(start, F.explode(sliding_starts(ts_ms, size_ms, slide_ms)))
    if end:
        out = out.withColumn(end, F.col(start) + F.lit(size_ms))
    return out


def count_per_window(
    df: DataFrame,
    ts_ms: str,
    size_ms: int,
    slide_ms: int | None = None,
    keys: list[str] | tuple[str, ...] = (),
    count_name: str = "n",
) -> DataFrame:
    """Rows per (keys, window): the tumbling or sliding count aggregate."""
    w = assign_windows(df.select(*keys, ts_ms), ts_ms, size_ms, slide_ms)
    return w.groupBy(*keys, START, END).agg(F.count(F.lit(1)).alias(count_name))


def event_time(ts_ms: Column | str) -> Column:
    """Event-time timestamp from epoch milliseconds."""
    return F.timestamp_millis(_col(ts_ms))


def stream_window(ts: Column | str, size_ms: int, slide_ms: int | None = None) -> Column:
    """``F.window`` over an event-time timestamp, for watermarked streams."""
    size = f"{size_ms} milliseconds"
    if slide_ms is None or slide_ms == size_ms:
        return F.window(_col(ts), size)
    return F.window(_col(ts), size, f"{slide_ms} milliseconds")


def window_bounds_ms(window_col: str = "window") -> list[Column]:
    """Epoch-millisecond start and end columns of a ``F.window`` struct."""
    return [
        F.unix_millis(F.col(f"{window_col}.start")).alias(START),
        F.unix_millis(F.col(f"{window_col}.end")).alias(END),
    ]
