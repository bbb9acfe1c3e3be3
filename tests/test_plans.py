"""Physical plans: no Python in native jobs, pruned scans, bounded broadcasts."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from eventflow.plans.registry import JOBS

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")

NATIVE = [
    "sliding_event_count", "page_line_validation", "page_hourly_totals", "window_reduce", "window_apply",
    "watermark_audit", "late_event_drop", "running_sum", "window_keyed_count_sliding", "window_all_count_tumbling",
    "window_counts_no_watermark", "user_session_summary", "window_keyed_event_session", "watermark_min_lanes",
    "event_log_route", "action_profile_window_join", "action_profile_cogroup", "action_profile_enrich_asof",
    "action_profile_lookup", "word_count", "kafka_sliding_event_count", "kafka_word_count",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NATIVE)
def test_native_jobs_run_no_python(spark, sf_small, name):
    assert not PYTHON_NODES.search(plan(JOBS[name](spark, sf_small)))


def test_flagship_reads_one_column_and_shuffles_once(spark, sf_small):
    text = plan(JOBS["sliding_event_count"](spark, sf_small))
    assert "ReadSchema: struct<value:string>" in text
    assert len(re.findall(r"Exchange \(", text)) == 1
    assert "partial_count" in text


def test_topic_jobs_push_the_topic_filter_into_the_scan(spark, sf_small):
    text = plan(JOBS["kafka_word_count"](spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(topic,text-lines\)", text)


def test_lookup_broadcasts_the_checked_dimension(spark, sf_small):
    assert "BroadcastHashJoin" in plan(JOBS["action_profile_lookup"](spark, sf_small))


def test_ordered_scans_never_move_all_rows_to_one_task(spark, sf_small):
    # the only single-partition exchange is over the per-slice table
    for name in ("watermark_audit", "window_all_count_tumbling", "window_all_event_session"):
        text = plan(JOBS[name](spark, sf_small))
        single = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]\nArguments: SinglePartition", text)
        assert single, "expected the per-slice table to be gathered"
        assert text.count("SinglePartition") == len(single)
        for inputs in single:
            gathered = {x.split("#")[0].strip() for x in inputs.split(",")}
            # One row per slice, or per gap of time for sessions; never the rows themselves.
            assert gathered & {"_slice", "_first"} and "file" not in gathered


def test_daily_activity_places_rows_by_user_and_hour(spark, sf_small):
    text = plan(JOBS["user_daily_activity"](spark, sf_small))
    placed = re.findall(r"Arguments: hashpartitioning\((.*)\), ", text)
    assert len(placed) == 2 and all(set(re.findall(r"(\w+)#", keys)) <= {"guid", "ts_ms", "_groupingexpression"} for keys in placed)


def test_transitions_move_each_view_once_before_they_are_counted(spark, sf_small):
    text = plan(JOBS["page_transitions"](spark, sf_small))
    inputs = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]\nArguments: (.*)", text)
    views = [arguments for columns, arguments in inputs if "ts_ms#" in columns]
    assert views and all("REPARTITION_BY_COL" in arguments for arguments in views)


def test_lookup_falls_back_to_a_shuffle_join_beyond_the_limit(spark, sf_small):
    from pyspark.sql import functions as F

    from eventflow.operators.joins import broadcast_if_small, lookup
    from eventflow.sources import tables

    facts = tables.action_lines(spark, sf_small).select(F.split("value", ",")[0].alias("id"))
    dim = tables.profile_snapshot(spark, sf_small).select("id", "age")
    small = lookup(facts, dim, "id")
    with_limit = lookup(facts, dim, "id", max_broadcast_rows=0)
    too_wide = facts.join(broadcast_if_small(dim, max_bytes=10), "id", "left")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(with_limit)
        assert "BroadcastHashJoin" not in text and "Join" in text
        assert "BroadcastHashJoin" not in plan(too_wide)
        assert "BroadcastHashJoin" in plan(small)
        assert sorted(map(tuple, with_limit.collect())) == sorted(map(tuple, small.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
