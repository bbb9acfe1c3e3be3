"""The sliced scans equal a plain sequential model for any data and slice width."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventflow.operators.ordering import Prefix, session_summary, with_prefix

rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(min_value=0, max_value=200), st.one_of(st.none(), st.integers(-5, 50))),
    min_size=1,
    max_size=40,
)


def _model_prefix(rows):
    """Sequential reference: per key running sum, count, exclusive max and last non-null."""
    out = {}
    state = {}
    for seq, (k, t, v) in sorted(enumerate(rows), key=lambda x: (x[1][0], x[0])):
        s = state.setdefault(k, {"sum": None, "count": 0, "max": None, "last": None})
        excl_max = s["max"]
        if v is not None:
            s["sum"] = v if s["sum"] is None else s["sum"] + v
            s["last"] = v
        s["count"] += 1
        out[seq] = (s["sum"], s["count"], excl_max, s["last"])
        s["max"] = t if s["max"] is None else max(s["max"], t)
    return out


def _model_sessions(rows, gap):
    by_key = {}
    for k, t, _ in rows:
        by_key.setdefault(k, []).append(t)
    out = []
    for k, ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last > gap:
                out.append((k, start, last + gap, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((k, start, last + gap, n))
    return sorted(out)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, width=st.sampled_from([1, 2, 5, 13, None]))
def test_prefix_matches_model(spark, rows, width):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq BIGINT, k BIGINT, t BIGINT, v BIGINT")
    specs = [
        Prefix("s", "sum", "v"),
        Prefix("c", "count"),
        Prefix("m", "max", "t", inclusive=False),
        Prefix("l", "last", "v"),
    ]
    got = {r["seq"]: (r["s"], r["c"], r["m"], r["l"]) for r in with_prefix(df, ["seq"], specs, keys=["k"], slice_width=width).collect()}
    assert got == _model_prefix(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, gap=st.sampled_from([0, 5, 30]))
def test_sessions_match_model(spark, rows, gap):
    df = spark.createDataFrame(rows, "k BIGINT, t BIGINT, v BIGINT")
    got = session_summary(df, "t", gap, keys=["k"]).collect()
    assert sorted((r["k"], r["session_start_ms"], r["session_end_ms"], r["n"]) for r in got) == _model_sessions(rows, gap)
    unkeyed = session_summary(df.select("t"), "t", gap).collect()
    want = _model_sessions([(0, t, None) for _, t, _ in rows], gap)
    assert sorted((0, r["session_start_ms"], r["session_end_ms"], r["n"]) for r in unkeyed) == want


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, gap=st.sampled_from([0, 10]))
def test_row_session_tags_match_model(spark, rows, gap):
    from eventflow.operators.ordering import with_sessions

    data = [(i, k, t) for i, (k, t, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "rid BIGINT, k BIGINT, t BIGINT")
    got = {r["rid"]: r["s"] for r in with_sessions(df, "t", gap, keys=["k"], session_col="s").collect()}
    sessions = _model_sessions(rows, gap)
    for rid, k, t in data:
        starts = [s for kk, s, e, _ in sessions if kk == k and s <= t <= e - gap]
        assert got[rid] == starts[0]
