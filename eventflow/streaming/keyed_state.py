"""Order-dependent operators on streams, as keyed state across micro-batches.

Spark rejects row numbering and running frames on streams, so these
operators keep per-key state with ``applyInPandasWithState``.  Within a
micro-batch a key's rows arrive as one or more pandas chunks; they are
combined and sorted by the arrival-order columns before use, and all work
per key is vectorised with numpy.  Arrival order across micro-batches is
the micro-batch order, so results do not depend on how the input is cut
into files or batches.  State lives in the query checkpoint and survives
restarts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from eventflow.session import ship_package

KEY_GROUPS = 4096  # groups that share the keys of idle sessions


def _combined(chunks: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    pdf = pd.concat(list(chunks), ignore_index=True)
    return pdf.sort_values(list(order), kind="mergesort", ignore_index=True)


def _plain(value, data_type: T.DataType):
    """A pandas cell as a plain Python value of the column's Spark type."""
    if value is None or (not isinstance(value, (list, dict)) and pd.isna(value)):
        return None
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int(value)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return float(value)
    return value.item() if hasattr(value, "item") else value


def _fields(df: DataFrame, names: Sequence[str]) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [by_name[n] for n in names]


def running_sum_stream(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per key running total after every row (append mode); state: the total."""
    ship_package(events.sparkSession)
    out_schema = T.StructType([*_fields(events, [*carry, key]), T.StructField(name, T.LongType())])
    cols = [*carry, key]

    def step(k, chunks, state):
        pdf = _combined(chunks, order)
        total = state.get[0] if state.exists else 0
        sums = pdf[value].astype("int64").cumsum().to_numpy() + total
        state.update((int(sums[-1]),))
        out = pdf[cols].copy()
        out[name] = sums
        yield out

    return events.groupBy(key).applyInPandasWithState(
        step, out_schema, "total LONG", "append", GroupStateTimeout.NoTimeout
    )


def count_windows_stream(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    size: int,
    slide: int | None = None,
) -> DataFrame:
    """Per key count windows over a stream.

    Tumbling (``slide`` None): every ``size`` rows emit (key, window_no, n,
    total); state keeps the row count and the rows of the open window.
    Sliding: at every ``slide``-th row emit (key, firing_no, n, total) over
    the last ``size`` rows; state keeps the row count and the last
    ``size - 1`` values.
    """
    ship_package(events.sparkSession)
    key_field = _fields(events, [key])[0]
    label = "window_no" if slide is None else "firing_no"
    out_schema = T.StructType(
        [
            key_field,
            T.StructField(label, T.LongType()),
            T.StructField("n", T.LongType()),
            T.StructField("total_duration", T.LongType()),
        ]
    )

    def step(k, chunks, state):
        pdf = _combined(chunks, order)
        seen, kept = (state.get[0], list(state.get[1])) if state.exists else (0, [])
        new = pdf[value].astype("int64").to_numpy()
        values = np.concatenate([np.asarray(kept, dtype="int64"), new])
        first = seen - len(kept)  # ordinal (0-based) of values[0]
        ords = np.arange(first + 1, first + len(values) + 1)  # 1-based ordinals
        csum = np.concatenate([[0], np.cumsum(values)])
        if slide is None:
            ends = ords[(ords % size == 0) & (ords > seen)]
            idx = ends - first
            totals = csum[idx] - csum[idx - size]
            out = pd.DataFrame({key: k[0], label: ends // size, "n": size, "total_duration": totals})
            done = int(ends[-1]) if len(ends) else first
            keep_from = done - first
            state.update((int(seen + len(new)), values[keep_from:].tolist()))
        else:
            fire = ords[(ords % slide == 0) & (ords > seen)]
            idx = fire - first
            lo = np.maximum(idx - size, 0)
            totals = csum[idx] - csum[lo]
            counts = np.minimum(fire, size)
            out = pd.DataFrame({key: k[0], label: fire // slide, "n": counts, "total_duration": totals})
            state.update((int(seen + len(new)), values[-(size - 1):].tolist() if size > 1 else []))
        yield out

    return events.groupBy(key).applyInPandasWithState(
        step, out_schema, "seen LONG, kept ARRAY<LONG>", "append", GroupStateTimeout.NoTimeout
    )


def asof_enrich_stream(
    merged: DataFrame,
    key: str,
    order: Sequence[str],
    side: str,
    fact_cols: Sequence[str],
    payload: Sequence[str],
    update_side: int = 0,
) -> DataFrame:
    """Enrich facts with the latest earlier update of their key, as keyed state.

    ``merged`` holds both streams: rows with ``side == update_side`` are
    updates carrying ``payload``; the others are facts carrying
    ``fact_cols``.  Only the latest update per key is kept as state; facts
    are emitted once and never revised.
    """
    ship_package(merged.sparkSession)
    out_schema = T.StructType([*_fields(merged, [*fact_cols]), *_fields(merged, payload)])
    payload_types = [f.dataType for f in _fields(merged, payload)]
    state_schema = T.StructType([T.StructField("has", T.BooleanType()), *_fields(merged, payload)])

    def step(k, chunks, state):
        pdf = _combined(chunks, order)
        is_update = (pdf[side] == update_side).to_numpy()
        latest = pd.DataFrame(index=pdf.index)
        prior = state.get if state.exists else None
        for i, col in enumerate(payload):
            s = pdf[col].where(is_update)
            marks = pd.Series(is_update, index=pdf.index)
            group = marks.cumsum()
            filled = s.groupby(group).transform("first")
            if prior is not None and prior[0]:
                filled = filled.where(group > 0, prior[i + 1])
            else:
                filled = filled.where(group > 0, None)
            latest[col] = filled
        if is_update.any():
            last = pdf[is_update].iloc[-1]
            state.update((True, *[_plain(last[c], t) for c, t in zip(payload, payload_types)]))
        facts = pdf[~is_update]
        out = facts[list(fact_cols)].copy()
        for col in payload:
            out[col] = latest.loc[facts.index, col]
        yield out

    return merged.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _merged_sessions(parts: Sequence[pd.DataFrame], key: str, gap_ms: int) -> pd.DataFrame:
    """Sessions of ``parts`` (key, first, last, n, due) by key and time; those up to a gap apart become one."""
    rows = pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]
    owner = pd.factorize(rows[key], use_na_sentinel=False)[0]
    order = np.lexsort((rows["first"], owner))
    rows, owner = rows.iloc[order], owner[order]
    first, last = rows["first"].to_numpy(), rows["last"].to_numpy()
    reached = pd.Series(last).groupby(owner).cummax().to_numpy()
    opens = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (first[1:] - reached[:-1] > gap_ms)))
    return pd.DataFrame(
        {
            key: rows[key].to_numpy()[opens],
            "first": first[opens],
            "last": np.maximum.reduceat(last, opens),
            "n": np.add.reduceat(rows["n"].to_numpy(), opens),
            "due": np.maximum.reduceat(rows["due"].to_numpy(), opens),
            "newest": np.append(owner[opens][1:] != owner[opens][:-1], True),
        }
    )


def idle_sessions_stream(
    events: DataFrame,
    key: str,
    time_ms: str,
    gap_ms: int,
    timeout: str = "processing",
) -> DataFrame:
    """Per key sessions that close after ``gap_ms`` without arrivals.

    ``timeout='processing'`` closes a session when no row of its key has
    arrived for ``gap_ms`` of wall-clock time, also while the whole input is
    idle (the query keeps running empty batches).  ``timeout='event'``
    replays recorded times instead: a session closes once the watermark
    passes its last time plus the gap (``events`` must carry a watermark).
    A gap inside the data closes a session at once.  Emits (key,
    session_start_ms, session_end_ms = last + gap, n).

    Keys are dealt over ``KEY_GROUPS`` groups.  Each keeps the open sessions
    of its keys and the time at which the first of them is due, so many keys
    cost one call, and rows are folded into sessions as they come in.
    """
    ship_package(events.sparkSession)
    key_field = _fields(events, [key])[0]
    out_schema = T.StructType(
        [
            key_field,
            T.StructField("session_start_ms", T.LongType()),
            T.StructField("session_end_ms", T.LongType()),
            T.StructField("n", T.LongType()),
        ]
    )
    kept = [key, "first", "last", "n", "due"]
    types = [key_field.dataType, *[T.LongType()] * 4]
    state_schema = T.StructType([T.StructField(f"c{i}", T.ArrayType(t)) for i, t in enumerate(types)])
    by_clock = timeout == "processing"
    conf = GroupStateTimeout.ProcessingTimeTimeout if by_clock else GroupStateTimeout.EventTimeTimeout

    def step(_, chunks, state):
        now = state.getCurrentProcessingTimeMs() if by_clock else state.getCurrentWatermarkMs()
        sessions = []
        if state.exists:
            sessions = [pd.DataFrame({c: list(v) for c, v in zip(kept, state.get)})]
        for pdf in () if state.hasTimedOut else chunks:
            t = pdf[time_ms].astype("int64").to_numpy()
            due = np.full(len(t), now + gap_ms) if by_clock else t + gap_ms
            rows = pd.DataFrame({key: pdf[key].to_numpy(), "first": t, "last": t, "n": 1, "due": due})
            sessions = [_merged_sessions([*sessions, rows], key, gap_ms)]
        found = sessions[0]
        is_open = (found["due"] >= now).to_numpy()
        if "newest" in found:
            is_open &= found["newest"].to_numpy()
        left, closed = found[is_open], found[~is_open]
        if len(left):
            state.update(tuple([_plain(v, t) for v in left[c]] for c, t in zip(kept, types)))
            if by_clock:
                state.setTimeoutDuration(max(1, int(left["due"].min()) - now))
            else:
                state.setTimeoutTimestamp(int(left["due"].min()))
        else:
            state.remove()
        if len(closed):
            yield pd.DataFrame(
                {key: closed[key], "session_start_ms": closed["first"], "session_end_ms": closed["last"] + gap_ms, "n": closed["n"]}
            )

    # Null keys have a group of their own, as they would turn whole numbers beside them into floats.
    group = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)))
    return events.withColumn("_group", group).groupBy("_group").applyInPandasWithState(
        step, out_schema, state_schema, "append", conf
    )


def watermark_trace_stream(events: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Each row with the event-time watermark in force in its micro-batch.

    ``events`` must carry a watermark (``withWatermark``).  The watermark a
    streaming engine applies moves once per micro-batch, so all rows of a
    batch report the same value (null before the first watermark is set).
    Keying only spreads the work; no state is kept.
    """
    ship_package(events.sparkSession)
    out_schema = T.StructType([*_fields(events, columns), T.StructField("watermark_ms", T.LongType())])
    cols = list(columns)

    def step(k, chunks, state):
        wm = state.getCurrentWatermarkMs()
        for pdf in chunks:
            out = pdf[cols].copy()
            out["watermark_ms"] = None if wm <= 0 else wm
            yield out

    return events.groupBy(key).applyInPandasWithState(
        step, out_schema, "unused LONG", "append", GroupStateTimeout.NoTimeout
    )
