"""Ordered funnels: which keys went through three kinds of event in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.joins import broadcast_if_small


def three_step_funnel(events: DataFrame, key: str, kind: str, time: str, steps: Sequence[str]) -> DataFrame:
    """Per key: ``start`` (least time of any row) and whether it reached each of three ``steps`` in order.

    A step counts at or after an earlier one; other events may lie between.
    Returns ``key``, ``start``, ``first``, ``second`` and ``third``.

    No key's rows are put in order.  Least and greatest times per kind, which
    combine before they are shuffled, settle all keys but those whose middle
    events lie on both sides of the span from the first start to the last end.
    Only these are looked at again.
    """
    a, b, c = steps
    at = lambda step: F.when(F.col(kind) == step, F.col(time))
    ends = events.groupBy(key).agg(
        F.min(time).alias("start"),
        F.min(at(a)).alias("_a"),
        F.min(at(b)).alias("_b_min"),
        F.max(at(b)).alias("_b_max"),
        F.max(at(c)).alias("_c"),
    )
    second = F.coalesce(F.col("_b_max") >= F.col("_a"), F.lit(False))
    apart = second & (F.col("_b_min") < F.col("_a")) & (F.col("_b_max") > F.col("_c")) & (F.col("_c") >= F.col("_a"))
    between = F.coalesce(F.greatest("_a", "_b_min") <= F.col("_c"), F.lit(False)) & second
    open_keys = ends.where(apart).select(key, "_a", "_c")
    inside = (
        events.where(F.col(kind) == b)
        .join(broadcast_if_small(open_keys), key)
        .where(F.col(time).between(F.col("_a"), F.col("_c")))
        .groupBy(key)
        .agg(F.lit(True).alias("_inside"))
    )
    third = F.when(apart, F.coalesce("_inside", F.lit(False))).otherwise(between)
    return ends.join(inside, key, "left").select(
        key, "start", F.col("_a").isNotNull().alias("first"), second.alias("second"), third.alias("third")
    )
