"""Joins of two streams: windowed joins, cogroups, lookups and as-of enrichment.

All joins are equi-joins on one key.  Window joins add the window start as
a second join key, so Spark plans an ordinary hash or sort-merge join (or a
symmetric hash join on streams).  Skewed keys are left to adaptive
execution, which splits oversized join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.ordering import Prefix, with_prefix


def tumbling_start_ts(ts: Column | str, size_ms: int) -> Column:
    """Start (as a timestamp) of the epoch-aligned tumbling window holding ``ts``."""
    ms = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_left: str,
    time_right: str,
    size_ms: int,
    how: str = "inner",
    window_col: str = "window_start",
) -> DataFrame:
    """Join rows sharing ``key`` and the same tumbling window of their times.

    Both inputs keep their own columns; right-side columns other than the
    key and window must not clash with left-side ones.
    """
    lw = left.withColumn(window_col, tumbling_start_ts(time_left, size_ms))
    rw = right.withColumn(window_col, tumbling_start_ts(time_right, size_ms))
    return lw.join(rw, on=[key, window_col], how=how)


def cogroup_window(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_left: str,
    time_right: str,
    size_ms: int,
    left_aggs: Sequence[tuple[str, Column]],
    right_aggs: Sequence[tuple[str, Column]],
    window_col: str = "window_start",
) -> DataFrame:
    """Per key and tumbling window, aggregate each side's rows; a side may be empty.

    The two inputs are tagged and unioned, then grouped once; every
    aggregate sees only its own side's rows.  ``left_aggs`` and
    ``right_aggs`` are (name, value column) pairs collected into sorted
    arrays, which are empty, never null, when that side has no rows.
    """
    def tagged(df: DataFrame, time_col: str, side: str, own, other) -> DataFrame:
        cols = [F.col(key).alias(key), tumbling_start_ts(time_col, size_ms).alias(window_col)]
        cols += [c.alias(n) for n, c in own]
        cols += [F.lit(None).cast(df.select(c).schema[0].dataType).alias(n) for n, c in other]
        return df.select(*cols)

    left_rows = tagged(left, time_left, "left", left_aggs, right_aggs)
    right_rows = tagged(right, time_right, "right", right_aggs, left_aggs)
    right_rows = right_rows.select(*left_rows.columns)
    both = left_rows.unionByName(right_rows)
    aggs = [F.array_sort(F.collect_list(n)).alias(n) for n, _ in [*left_aggs, *right_aggs]]
    return both.groupBy(key, window_col).agg(*aggs)


def _row_bytes(dim: DataFrame) -> Column:
    """Approximate bytes of a row: the length of texts, and of nested fields as JSON, plus 8 per other field."""
    parts = []
    for f in dim.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(F.struct(f.name))), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = F.lit(0)
    for p in parts:
        total = total + p
    return total


def broadcast_if_small(dim: DataFrame, max_rows: int = 5_000_000, max_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Broadcast hint for a dimension whose size is checked to be small.

    One aggregate pass counts the rows and their approximate bytes; beyond
    ``max_rows`` or ``max_bytes`` the dimension is joined by shuffle
    instead, so a dimension that grows never exhausts executor memory.
    """
    stats = dim.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(dim)).alias("b")).first()
    rows, size = stats["n"], stats["b"] or 0
    return F.broadcast(dim) if rows <= max_rows and size <= max_bytes else dim


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    max_broadcast_rows: int = 5_000_000,
    max_broadcast_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Left join a static dimension (one row per key); a miss gives nulls.

    Works for batch and streaming facts (a stream-static join); the
    dimension is broadcast only when its checked size allows.
    """
    small = broadcast_if_small(dim, max_broadcast_rows, max_broadcast_bytes)
    return facts.join(small, on=key, how="left")


def asof_enrich(
    facts: DataFrame,
    updates: DataFrame,
    key: str,
    fact_order: Sequence[str],
    update_order: Sequence[str],
    payload: Sequence[str],
    payload_name: str = "_latest",
) -> DataFrame:
    """Attach to each fact the latest update of its key that arrived before it.

    ``fact_order`` and ``update_order`` give arrival order columns of equal
    types (for example arrival time and sequence number); at equal values
    updates are taken to arrive first.  The whole update payload is carried
    as one struct, so a null field in a newer update replaces an older
    value.  The merge runs on the sliced ordered scan, so a hot key is
    spread over many tasks; earlier results never change.
    """
    if len(fact_order) != len(update_order):
        raise ValueError("fact_order and update_order must have the same length")
    order_names = [f"_o{i}" for i in range(len(fact_order))]
    fact_cols = facts.columns
    payload_type = updates.select(F.struct(*payload)).schema[0].dataType
    f = facts.select(
        F.col(key).alias("_key"),
        *[F.col(c).alias(n) for c, n in zip(fact_order, order_names)],
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"),
        F.lit(None).cast(payload_type).alias("_upd"),
    )
    u = updates.select(
        F.col(key).alias("_key"),
        *[F.col(c).alias(n) for c, n in zip(update_order, order_names)],
        F.lit(0).alias("_side"),
        F.lit(None).cast(facts.select(F.struct(*fact_cols)).schema[0].dataType).alias("_fact"),
        F.struct(*payload).alias("_upd"),
    )
    merged = f.unionByName(u)
    order = [order_names[0], "_side", *order_names[1:]]
    scanned = with_prefix(merged, order, [Prefix(payload_name, "last", "_upd")], keys=["_key"])
    return scanned.where(F.col("_side") == 1).select("_fact.*", payload_name)
