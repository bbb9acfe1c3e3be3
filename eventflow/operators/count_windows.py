"""Count windows: windows of N consecutive rows in arrival order.

Rows are numbered with the sliced ordinal scan (no single-task window),
then grouped by window number.  A tumbling window emits only when full.  A
sliding window fires at every ``slide``-th row and holds up to ``size`` of
the latest rows, so the first firings hold fewer rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.ordering import row_ordinal


def count_tumbling(
    df: DataFrame,
    order_by: Sequence[str | Column],
    size: int,
    value: str,
    keys: Sequence[str] = (),
    window_no: str = "window_no",
    total: str = "total_duration",
    slice_width: int | None = None,
) -> DataFrame:
    """Per key, windows of ``size`` consecutive rows; sum of ``value`` as BIGINT."""
    keys = list(keys)
    r = row_ordinal(df.select(*keys, *[c for c in order_by if isinstance(c, str)], value), order_by, keys, "_r", slice_width)
    grouped = r.withColumn(window_no, F.floor((F.col("_r") - 1) / size) + 1)
    out = grouped.groupBy(*keys, window_no).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(value).cast("bigint")).alias(total),
    )
    return out.where(F.col("n") == size)


def count_sliding(
    df: DataFrame,
    order_by: Sequence[str | Column],
    size: int,
    slide: int,
    value: str,
    keys: Sequence[str] = (),
    firing_no: str = "firing_no",
    total: str = "total_duration",
    slice_width: int | None = None,
) -> DataFrame:
    """Per key, at every ``slide``-th row, the sum of the last ``size`` rows.

    Each row is sent to the (at most ``ceil(size / slide)``) firings that
    hold it, and firings are aggregated; a firing exists only if its own
    row does.
    """
    keys = list(keys)
    r = row_ordinal(df.select(*keys, *[c for c in order_by if isinstance(c, str)], value), order_by, keys, "_r", slice_width)
    rc = F.col("_r")
    first = rc + F.pmod(-rc, F.lit(slide))
    n_fire = math.ceil(size / slide)
    fires = F.filter(
        F.array(*[first + F.lit(k * slide) for k in range(n_fire)]),
        lambda x: x <= rc + F.lit(size - 1),
    )
    exploded = r.withColumn("_fire", F.explode(fires))
    out = exploded.groupBy(*keys, "_fire").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(value).cast("bigint")).alias(total),
        F.max((rc == F.col("_fire")).cast("int")).alias("_own"),
    )
    return out.where(F.col("_own") == 1).select(
        *keys, (F.col("_fire") / F.lit(slide)).cast("bigint").alias(firing_no), "n", total
    )
