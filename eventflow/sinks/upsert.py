"""Idempotent upsert sinks for running aggregates.

Streaming aggregates in update mode emit, per micro-batch, the new total of
every key that changed.  Writing totals (not increments) keyed by the
aggregate key makes a replayed micro-batch harmless: it writes the same
totals again.  The writes run inside the executors, one connection per
task, never through the driver.

``sql_upsert`` uses any DB-API 2 connection factory and an upsert statement
(``INSERT ... ON CONFLICT ... DO UPDATE`` for SQLite and PostgreSQL,
``INSERT ... ON DUPLICATE KEY UPDATE`` for MySQL).  ``hash_upsert`` uses a
client factory with a Redis-style ``hset(name, mapping=...)`` method.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from eventflow.session import ship_package


def upsert_statement(table: str, key_cols: Sequence[str], value_cols: Sequence[str], dialect: str = "sqlite") -> str:
    """The upsert statement for one row, with ``?``/``%s`` placeholders by dialect."""
    cols = [*key_cols, *value_cols]
    ph = "%s" if dialect in ("mysql", "postgres") else "?"
    values = ", ".join([ph] * len(cols))
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in value_cols)
        return f"INSERT INTO {table} ({', '.join(cols)}) VALUES ({values}) ON DUPLICATE KEY UPDATE {updates}"
    updates = ", ".join(f"{c} = excluded.{c}" for c in value_cols)
    return (
        f"INSERT INTO {table} ({', '.join(cols)}) VALUES ({values}) "
        f"ON CONFLICT ({', '.join(key_cols)}) DO UPDATE SET {updates}"
    )


def sql_upsert(
    df: DataFrame,
    connect: Callable[[], object],
    table: str,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    dialect: str = "sqlite",
    batch_size: int = 10_000,
) -> int:
    """Upsert every row of ``df`` into ``table``; returns rows written."""
    stmt = upsert_statement(table, key_cols, value_cols, dialect)
    cols = [*key_cols, *value_cols]

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conn = connect()
        n = 0
        try:
            cur = conn.cursor()
            for pdf in batches:
                rows = [tuple(None if pd.isna(x) else (x.item() if hasattr(x, "item") else x) for x in r)
                        for r in pdf[cols].itertuples(index=False, name=None)]
                for i in range(0, len(rows), batch_size):
                    cur.executemany(stmt, rows[i : i + batch_size])
                n += len(rows)
            conn.commit()
        finally:
            conn.close()
        yield pd.DataFrame({"written": [n]})

    out = df.select(*cols).mapInPandas(run, "written BIGINT").groupBy().sum("written").collect()[0][0]
    return int(out or 0)


def hash_upsert(
    df: DataFrame,
    client_factory: Callable[[], object],
    hash_name: str,
    field_col: str,
    value_col: str,
) -> int:
    """Set ``field -> value`` (as text) in one key-value hash for every row."""

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        n = 0
        try:
            for pdf in batches:
                mapping = {str(f): str(v) for f, v in zip(pdf[field_col].tolist(), pdf[value_col].tolist())}
                if mapping:
                    client.hset(hash_name, mapping=mapping)
                n += len(mapping)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()
        yield pd.DataFrame({"written": [n]})

    out = df.select(field_col, value_col).mapInPandas(run, "written BIGINT").groupBy().sum("written").collect()[0][0]
    return int(out or 0)
