"""Reference SQL for jobs whose result SQL can state exactly.

Each ``sql/NAME.sql`` file computes, over the raw tables registered as views
under their own names, the rows that job ``NAME`` must return.  The files
are written for DuckDB and are used by the test-suite to check the Spark
plans against an independent engine.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
