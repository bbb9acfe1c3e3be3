"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb


def register_tables(con: duckdb.DuckDBPyConnection, tables_dir: str, names: list[str]) -> None:
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")


def _norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        # DuckDB returns MAP values as lists of key/value pairs in some paths
        return tuple(_norm(x) for x in v)
    return v


def _json_norm(s):
    if s is None:
        return None

    def strip(o):
        if isinstance(o, dict):
            return {k: strip(v) for k, v in o.items() if v is not None}
        if isinstance(o, list):
            return [strip(x) for x in o]
        return o

    return json.dumps(strip(json.loads(s)), sort_keys=True)


def spark_rows(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        row = []
        for c in cols:
            v = r[c]
            row.append(_json_norm(v) if c in json_cols else _norm(v))
        out.append(tuple(row))
    return cols, out


def duck_rows(con, sql, cols, json_cols=()):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    idx = [names.index(c) for c in cols]
    out = []
    for r in data:
        row = []
        for c, i in zip(cols, idx):
            v = r[i]
            row.append(_json_norm(v) if c in json_cols else _norm(v))
        out.append(tuple(row))
    return out


def _key(t):
    return tuple((x is None, repr(x)) for x in t)


def diff(a, b, limit=5):
    """Return a short description of the multiset difference, or '' if equal."""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    if not only_a and not only_b:
        return ""
    return (
        f"spark rows {len(a)} vs reference {len(b)}; only spark {len(only_a)}: {sorted(only_a, key=_key)[:limit]}; "
        f"only reference {len(only_b)}: {sorted(only_b, key=_key)[:limit]}"
    )
