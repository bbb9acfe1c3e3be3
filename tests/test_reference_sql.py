"""Every job with reference SQL returns exactly the reference rows (as multisets)."""

from __future__ import annotations

import duckdb
import pytest

import compare
from eventflow.plans import reference_sql
from eventflow.plans.registry import JOBS

TABLES = [
    "app_events",
    "page_event_lines",
    "action_lines",
    "profile_lines",
    "profile_snapshot",
    "text_lines",
    "kafka_records",
    "user_info_lines",
]

JSON_COLUMNS = {"event_log_route": ("json",)}


@pytest.fixture(scope="module")
def duck(sf_mid):
    con = duckdb.connect()
    compare.register_tables(con, sf_mid, TABLES)
    return con


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference(spark, sf_mid, duck, name):
    job = JOBS[name]
    json_cols = JSON_COLUMNS.get(name, ())
    cols, got = compare.spark_rows(job(spark, sf_mid), json_cols)
    want = compare.duck_rows(duck, reference_sql.load(name), cols, json_cols)
    assert compare.diff(got, want) == ""
