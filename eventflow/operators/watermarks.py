"""Event-time watermarks and late data, replayed row by row on batch input.

A streaming engine moves its watermark per micro-batch.  For audits and
backfills the idealised watermark is used instead: it advances after every
row, so a row's watermark is the largest event time among all rows that
arrived strictly before it, less the allowed delay.  It is null until a row
has been seen, and a null watermark makes nothing late.

With several inputs (ingest lanes), each lane has its own watermark and the
combined one is their minimum: the slowest lane holds everyone back.  It is
null until every lane has delivered a row.

All of it runs on the sliced ordered scan, so no task sees the whole log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.ordering import Prefix, with_prefix
from eventflow.operators.time_windows import END, START, assign_windows


def with_watermark_trace(
    df: DataFrame,
    order_by: Sequence[str | Column],
    ts_ms: str,
    delay_ms: int = 0,
    name: str = "watermark_ms",
    slice_width: int | None = None,
) -> DataFrame:
    """Add the watermark in force when each row arrived (epoch ms)."""
    traced = with_prefix(df, order_by, [Prefix("_seen_max", "max", ts_ms, inclusive=False)], (), slice_width)
    return traced.withColumn(name, F.col("_seen_max") - F.lit(delay_ms)).drop("_seen_max")


def with_lane_watermark(
    df: DataFrame,
    order_by: Sequence[str | Column],
    ts_ms: str,
    lane: str,
    lanes: Sequence[int],
    delay_ms: int = 0,
    name: str = "watermark_ms",
    slice_width: int | None = None,
) -> DataFrame:
    """Add the combined watermark over several input lanes (minimum of lanes)."""
    specs = [
        Prefix(f"_lane_max_{i}", "max", F.when(F.col(lane) == F.lit(v), F.col(ts_ms)), inclusive=False)
        for i, v in enumerate(lanes)
    ]
    traced = with_prefix(df, order_by, specs, (), slice_width)
    lane_cols = [F.col(s.name) for s in specs]
    any_missing = F.lit(False)
    for c in lane_cols:
        any_missing = any_missing | c.isNull()
    combined = F.least(*lane_cols) if len(lane_cols) > 1 else lane_cols[0]
    wm = F.when(~any_missing, combined - F.lit(delay_ms))
    return traced.withColumn(name, wm).drop(*[s.name for s in specs])


def is_late(ts_ms: Column | str, watermark_ms: Column | str) -> Column:
    """True when the event time is behind the watermark; false without one."""
    ts = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    wm = F.col(watermark_ms) if isinstance(watermark_ms, str) else watermark_ms
    return F.coalesce(ts < wm, F.lit(False))


def windows_after_late_drop(
    traced: DataFrame,
    ts_ms: str,
    size_ms: int,
    slide_ms: int | None,
    keys: Sequence[str],
    watermark_ms: str = "watermark_ms",
) -> DataFrame:
    """Window counts where a row is dropped from windows closed on arrival.

    A row counts in a window it falls in only if there is no watermark yet
    or the window ends after the watermark.  Returns ``n`` (counted rows)
    and ``dropped`` (rows of the window that arrived after it closed), for
    windows with at least one counted row.
    """
    keys = list(keys)
    w = assign_windows(traced.select(*keys, ts_ms, watermark_ms), ts_ms, size_ms, slide_ms)
    counted = F.col(watermark_ms).isNull() | (F.col(END) > F.col(watermark_ms))
    out = w.groupBy(*keys, START, END).agg(
        F.sum(counted.cast("bigint")).alias("n"),
        F.sum((~counted).cast("bigint")).alias("dropped"),
    )
    return out.where(F.col("n") >= 1)
