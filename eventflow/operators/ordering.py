"""Order-dependent computations (prefix aggregates, sessions) that scale out.

A running total, a row ordinal or an "everything seen so far" watermark
depends on all earlier rows.  Computing it with one window over the whole
table, or over one key, puts every row of that table or key into a single
task; with a hot key that holds a third of the data, that task never ends.

The scan here splits the order instead of the keys:

1. Each row belongs to a slice of the first order column: an hour of a
   timestamp, or a run of whole numbers.  The slice follows from the row
   alone, so nothing is sampled or written out, and a hot key is spread over
   as many tasks as it has slices.
2. Inside each ``(slice, key)`` group, a window computes the local prefix.
3. One row of totals per ``(slice, key)``, combined before the shuffle, gets
   an exclusive prefix over earlier slices of the same key.
4. That carry-in is joined back on ``(slice, key)``, by which the window's
   output is partitioned already, and combined with the local prefix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

SLICE = "_slice"
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000
RUN = 100_000  # whole numbers in a slice

_KINDS = ("sum", "count", "max", "min", "last")


@dataclass(frozen=True)
class Prefix:
    """One prefix aggregate over rows earlier in the order.

    kind: 'sum', 'count', 'max', 'min', or 'last' (latest non-null value).
    value: the column aggregated (ignored by 'count' when None).
    inclusive: whether the current row is part of its own prefix.
    """

    name: str
    kind: str
    value: Column | str | None = None
    inclusive: bool = True

    def column(self) -> Column:
        if self.value is None:
            return F.lit(1)
        return F.col(self.value) if isinstance(self.value, str) else self.value


def order_slice(df: DataFrame, order: str | Column, width: int | None = None) -> Column:
    """Start of the slice of ``order`` that a row falls in; nulls sort first.

    ``width`` is in microseconds for timestamps (an hour by default) and in
    units of the column for whole numbers (100,000 by default).
    """
    order = F.col(order) if isinstance(order, str) else order
    kind = df.select(order).schema[0].dataType
    if isinstance(kind, TimestampType):
        value, width = F.unix_micros(order), width or HOUR_US
    elif isinstance(kind, IntegralType):
        value, width = order.cast("bigint"), width or RUN
    else:
        raise TypeError(f"an ordered scan starts with a timestamp or a whole number, not {kind.simpleString()}")
    return F.coalesce(value - F.pmod(value, F.lit(width)), F.lit(-(1 << 62)))


def fit_slice_width(df: DataFrame, order: str, per_task: int = 8) -> int:
    """Slice width in microseconds at which no slice of a timestamp is a large part of any task's share.

    Rows are counted per minute.  The busiest minute decides the width, so
    that a slice holds at most one ``per_task``-th of the rows per shuffle
    partition, as far as rows differ in time; it is never over an hour.  Only
    one row comes back from the count.
    """
    minute = F.unix_micros(order) - F.pmod(F.unix_micros(order), F.lit(MINUTE_US))
    counts = df.groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    hours = counts.groupBy(F.floor(F.col("minute") / HOUR_US)).agg(F.sum("n").alias("hour"), F.max("n").alias("minute"))
    rows, hour, busiest = hours.agg(F.sum("hour"), F.max("hour"), F.max("minute")).first()
    share = (rows or 0) / (int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * per_task)
    return HOUR_US if not rows or hour <= share else max(1, min(HOUR_US, int(MINUTE_US * share / busiest)))


def distinct_in_slices(
    df: DataFrame, order: str, keys: Sequence[str], slice_width: int | None = None, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rows of ``df``, equal ones once, with each slice of a key together in one task.

    Rows of one key and slice are much alike, so they compress better on
    their way than rows dealt out by all their columns, and a hot key still
    spreads over its slices.  Equal rows meet in a sort, which can spill,
    instead of in a table of all rows.  The sort starts with ``sort_by``, or
    with ``order``, in which most inputs arrive.  The slice (see
    ``order_slice``) stays as a column.
    """
    in_slice = order_slice(df, order, slice_width)
    rows = df.repartition(in_slice, *keys).withColumn(SLICE, in_slice)  # so the slice itself isn't shuffled
    first = list(sort_by or [order])
    equal = Window.partitionBy(*first, *[c for c in rows.columns if c not in first]).orderBy(order)
    return rows.withColumn("_copy", F.row_number().over(equal)).where(F.col("_copy") == 1).drop("_copy")


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Replace nullable keys by non-null stand-ins (value or default, null flag).

    Plain equality on the stand-ins groups null keys together, and lets the
    join back use exactly the columns the rows are partitioned by, so the
    large side is not shuffled again.  Returns the frame, the key columns to
    use, and the helper columns to drop at the end.
    """
    fields = {f.name: f for f in df.schema.fields}
    use: list[str] = []
    helpers: list[str] = []
    for i, k in enumerate(keys):
        if not fields[k].nullable:
            use.append(k)
            continue
        value, flag = f"_kv{i}", f"_kn{i}"
        df = df.withColumn(value, F.coalesce(F.col(k), F.lit(0).cast(fields[k].dataType))).withColumn(
            flag, F.col(k).isNull()
        )
        use += [value, flag]
        helpers += [value, flag]
    return df, use, helpers


def with_prefix(
    df: DataFrame,
    order_by: Sequence[str | Column],
    specs: Sequence[Prefix],
    keys: Sequence[str] = (),
    slice_width: int | None = None,
) -> DataFrame:
    """Add one column per ``Prefix``: aggregates over earlier rows in order.

    ``order_by`` is ascending, starts with a timestamp or a whole number and
    must be a total order within each key (ties make the result depend on
    chance).  With ``keys`` the prefix restarts for every key.  The result
    doesn't depend on ``slice_width`` (see ``order_slice``).
    """
    for s in specs:
        if s.kind not in _KINDS:
            raise ValueError(f"unknown prefix kind {s.kind!r}")
    order_by = list(order_by)
    df, keys, helper_keys = _non_null_keys(df, list(keys))
    rows = df.withColumn(SLICE, order_slice(df, order_by[0], slice_width))

    w_local = Window.partitionBy(SLICE, *keys).orderBy(*order_by)
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])

    local_cols = []
    total_cols = []
    carry_cols = []
    w_carry = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    for s in specs:
        frame = w_local.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        v = s.column()
        local = f"_local_{s.name}"
        total = f"_total_{s.name}"
        carry = f"_carry_{s.name}"
        if s.kind == "sum":
            local_cols.append(F.sum(v).over(frame).alias(local))
            total_cols.append(F.sum(v).alias(total))
            carry_cols.append(F.sum(total).over(w_carry).alias(carry))
        elif s.kind == "count":
            local_cols.append(F.count(v).over(frame).alias(local))
            total_cols.append(F.count(v).alias(total))
            carry_cols.append(F.sum(total).over(w_carry).alias(carry))
        elif s.kind == "max":
            local_cols.append(F.max(v).over(frame).alias(local))
            total_cols.append(F.max(v).alias(total))
            carry_cols.append(F.max(total).over(w_carry).alias(carry))
        elif s.kind == "min":
            local_cols.append(F.min(v).over(frame).alias(local))
            total_cols.append(F.min(v).alias(total))
            carry_cols.append(F.min(total).over(w_carry).alias(carry))
        else:  # last non-null value in order
            local_cols.append(F.last(v, ignorenulls=True).over(frame).alias(local))
            total_cols.append(F.max_by(v, F.when(v.isNotNull(), order_struct)).alias(total))
            carry_cols.append(F.last(total, ignorenulls=True).over(w_carry).alias(carry))

    with_local = rows.select("*", *local_cols)
    totals = rows.groupBy(SLICE, *keys).agg(*total_cols)
    carries = totals.select(SLICE, *keys, *carry_cols)
    joined = with_local.join(carries, [SLICE, *keys])

    out_cols = []
    for s in specs:
        local = F.col(f"_local_{s.name}")
        carry = F.col(f"_carry_{s.name}")
        if s.kind == "count":
            value = F.coalesce(carry, F.lit(0)) + local
        elif s.kind == "sum":
            value = F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
        elif s.kind == "max":
            value = F.greatest(carry, local)
        elif s.kind == "min":
            value = F.least(carry, local)
        else:
            value = F.coalesce(local, carry)
        out_cols.append(value.alias(s.name))
    helper = [f"_{p}_{s.name}" for s in specs for p in ("local", "carry")] + helper_keys
    return joined.select("*", *out_cols).drop(SLICE, *helper)


def row_ordinal(
    df: DataFrame,
    order_by: Sequence[str | Column],
    keys: Sequence[str] = (),
    name: str = "rn",
    slice_width: int | None = None,
) -> DataFrame:
    """1-based position of each row in ``order_by`` (per key when given)."""
    return with_prefix(df, order_by, [Prefix(name, "count")], keys, slice_width)


def with_next(
    df: DataFrame,
    order_by: Sequence[str | Column],
    columns: Sequence[str],
    name: str = "next",
    keys: Sequence[str] = (),
    slice_width: int | None = None,
) -> DataFrame:
    """Add a struct of ``columns`` from the row that follows in order (of the same key); null for the last.

    Rows look ahead within their slice.  The last one of a slice gets the
    first row of the key's next slice, of which there is one per slice and key.
    The result doesn't depend on ``slice_width`` (see ``order_slice``).  Rows
    that ``distinct_in_slices`` has placed by the same order and keys, none
    of them nullable, keep their slices and stay where they are.
    """
    order_by = list(order_by)
    df, keys, helper_keys = _non_null_keys(df, list(keys))
    rows = df if SLICE in df.columns else df.withColumn(SLICE, order_slice(df, order_by[0], slice_width))
    own = F.struct(*columns)
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    ahead = F.lead(own).over(Window.partitionBy(SLICE, *keys).orderBy(*order_by))
    firsts = rows.groupBy(SLICE, *keys).agg(F.min_by(own, order).alias("_first"))
    later = firsts.select(SLICE, *keys, F.lead("_first").over(Window.partitionBy(*keys).orderBy(SLICE)).alias("_later"))
    joined = rows.withColumn("_ahead", ahead).join(later, [SLICE, *keys])
    return joined.withColumn(name, F.coalesce("_ahead", "_later")).drop(SLICE, "_ahead", "_later", *helper_keys)


def _session_cells(df: DataFrame, time_col: str, gap_ms: int, keys: Sequence[str], sub: Sequence[str], start: str) -> DataFrame:
    """Cells one gap long per key (and ``sub``), each with the start time of its session.

    Two rows of a cell are never more than a gap apart, so only whole cells
    are put in order, and a hot key costs one row per gap of time instead of
    one per event.
    """
    t = F.col(time_col)
    cells = (
        df.where(t.isNotNull())
        .groupBy(*keys, *sub, _cell(time_col, gap_ms).alias("_cell"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min(t).alias("_first"), F.max(t).alias("_last"))
    )
    order = Window.partitionBy(*keys).orderBy("_first", "_last")
    reached = F.max("_last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col("_first") - reached > gap_ms)
    return cells.withColumn("_opens", F.when(opens, F.col("_first"))).withColumn(
        start, F.max("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )


def _cell(time_col: str, gap_ms: int) -> Column:
    return F.col(time_col) - F.pmod(F.col(time_col), F.lit(gap_ms + 1))


def with_sessions(
    df: DataFrame,
    time_col: str,
    gap_ms: int,
    keys: Sequence[str] = (),
    session_col: str = "session_start_ms",
) -> DataFrame:
    """Tag each row with the start time of its gap-based session.

    A gap greater than ``gap_ms`` to the key's previous row starts a new
    session, so rows exactly ``gap_ms`` apart share one.  A row without a
    time has no session.
    """
    df, keys, helper_keys = _non_null_keys(df, list(keys))
    starts = _session_cells(df, time_col, gap_ms, keys, [], session_col).select(*keys, "_cell", session_col)
    tagged = df.withColumn("_cell", _cell(time_col, gap_ms)).join(starts, [*keys, "_cell"], "left")
    return tagged.drop("_cell", *helper_keys)


def session_summary(
    df: DataFrame,
    time_col: str,
    gap_ms: int,
    keys: Sequence[str] = (),
    start: str = "session_start_ms",
    end: str = "session_end_ms",
    count_name: str = "n",
    count_by: str | None = None,
    count_by_name: str = "kinds",
) -> DataFrame:
    """One row per session: start, end (last time + gap) and row count.

    With ``count_by`` a map column ``count_by_name`` counts each non-null
    value of that column in the session.  Rows without a time are left out.
    """
    tagged = _session_cells(df, time_col, gap_ms, keys, [count_by] if count_by else [], start)
    totals = [(F.max("_last") + gap_ms).alias(end), F.sum("_n").alias(count_name)]
    if not count_by:
        return tagged.groupBy(*keys, start).agg(*totals)
    merged = tagged.groupBy(*keys, start, count_by).agg(F.sum("_n").alias("_n"), F.max("_last").alias("_last"))
    entries = F.collect_list(F.when(F.col(count_by).isNotNull(), F.struct(F.col(count_by), F.col("_n"))))
    return merged.groupBy(*keys, start).agg(*totals, F.map_from_entries(entries).alias(count_by_name))
