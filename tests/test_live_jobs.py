"""Stream jobs that emit at window close: restarts, repeated batches, late rows and merged results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

import compare
from eventflow.functions.lines import parse_actions, parse_profiles
from eventflow.operators.joins import window_join
from eventflow.plans import live
from eventflow.sinks.batch_table import BatchTable
from eventflow.sources import tables
from eventflow.streaming.activity_digest import ActivityDigest
from eventflow.streaming.joins import closing_window_join
from eventflow.streaming.late_windows import ClosingWindowCounts
from eventflow.streaming.profile_history import ProfileHistory
from eventflow.streaming.revised_totals import RevisedHourlyTotals
from landing import land_by_edges


def _rows(df):
    return sorted(compare.spark_rows(df)[1], key=repr)


def _landed(spark, rows, by, cuts, folder, name):
    """The table in one file per part, and a stream that takes a file per trigger."""
    land_by_edges(rows, by, cuts, folder)
    return spark.readStream.schema(tables.SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_batches_count_once_and_are_merged(spark, scratch):
    add = lambda parts: parts.groupBy("k").agg(F.sum("n").alias("n"))
    totals = BatchTable(spark, os.path.join(scratch, "t"), "k STRING, n BIGINT", merge=add, merge_every=3)
    newest = BatchTable(spark, os.path.join(scratch, "r"), "k STRING, n BIGINT", replaces=True, merge_every=3)
    assert totals.read().count() == 0 and totals.next_batch() == 0
    for batch in range(8):
        for _ in range(1 + batch % 2):  # every other batch runs twice
            rows = spark.createDataFrame([("all", batch), (f"b{batch}", 1)], "k STRING, n BIGINT")
            totals.write(rows, batch)
            newest.write(rows, batch)
            assert totals.next_batch() == batch + 1
        assert totals.read().where("k = 'all'").first()["n"] == sum(range(batch + 1))
        assert _rows(newest.read()) == [("all", batch), (f"b{batch}", 1)]
    assert totals.before(5).where("k = 'all'").count() <= 1
    assert totals.read().count() == 9
    assert len(totals._finished(f"from={totals._start(None)}/batch=*", "batch")) <= 3


def test_windows_close_once_and_late_rows_are_kept(spark, sf_small, scratch):
    events = tables.app_events(spark, sf_small)
    third = events.approxQuantile("recv_ms", [0.3, 0.6], 0.0)  # cuts within an hour
    landing = os.path.join(scratch, "landing")
    stream = _landed(spark, events, "recv_ms", third, landing, "app_events")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    ClosingWindowCounts(stream, out, ck).run_available()
    early = _rows(ClosingWindowCounts(stream, out, ck).results())
    job = ClosingWindowCounts(stream, out, ck)  # a new process goes on from the checkpoint
    job.run_available()
    last = spark.read.schema(tables.SCHEMAS["app_events"]).parquet(os.path.join(landing, "part-0002.parquet"))
    job.write_batch(last, 2)  # the last batch runs again
    job.end()
    job.end()
    final = _rows(job.results())
    assert early and set(early) < set(final)
    assert final == _rows(live.window_keyed_event_sliding_stream(spark, sf_small))
    late = job.late_rows()
    assert late.where("dropped < 1 OR dropped > 3").count() == 0
    counted, dropped = job.results().agg(F.sum("n")).first()[0], late.agg(F.sum("dropped")).first()[0]
    assert counted + dropped == 3 * events.where("guid IS NOT NULL").count()


def test_digests_are_final_and_profiles_survive_restarts(spark, sf_small, scratch):
    cuts = [dt.datetime(2026, 3, d, 7, 0, 10, tzinfo=dt.timezone.utc) for d in (4, 6)]
    streams = [
        _landed(spark, tables.read_table(spark, sf_small, n), "arrival_ts", cuts, os.path.join(scratch, n), n)
        for n in ("action_lines", "profile_lines")
    ]
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    job = ActivityDigest(*streams, out, ck)
    job.run_available()
    early = _rows(job.results())
    job = ActivityDigest(*streams, out, ck)
    job.end()
    final = _rows(job.results())
    assert early and set(early) < set(final) and job.late.read().count() == 0
    assert final == _rows(live.user_activity_digest(spark, sf_small))


def test_a_later_profile_does_not_revise_a_digest(spark, scratch):
    # made-up lines of user 7
    at = lambda s: dt.datetime(2026, 3, 2, 0, 0, s, tzinfo=dt.timezone.utc)
    schema = tables.SCHEMAS["action_lines"]
    folders = [os.path.join(scratch, n) for n in ("a", "p")]
    parts = [
        ([(1, at(1), "7,x"), (2, at(2), "7,x"), (3, at(31), "7,y")], [(1, at(1), "7,30,Ulm"), (2, at(1), "7,31,Ulm"), (3, at(30), "7,32,Bonn")]),
        ([(4, at(5), "7,late"), (5, at(59), "8,z")], [(4, at(59), "7,33,")]),
    ]
    read = lambda folder: spark.readStream.schema(schema).parquet(folder)
    for rows in parts:
        for lines, folder in zip(rows, folders):
            spark.createDataFrame(lines, schema).coalesce(1).write.mode("append").parquet(folder)
        job = ActivityDigest(*map(read, folders), os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
        job.run_available()
        assert [(r.id, r.kinds, r.profile_updates, r.age, r.city) for r in job.results().collect()] == [("7", {"x": 2}, 2, "31", "Ulm")]
    assert [r.event_id for r in job.late.read().collect()] == ["late"]
    job.end()
    rest = {(r.id, r.age, r.profile_updates) for r in job.results().where("second(window_start) = 30").collect()}
    assert rest == {("7", "32", 1), ("8", None, 0)}  # a profile of two fields is no profile


def test_pairs_appear_when_their_window_has_ended(spark, sf_small, scratch):
    cut = [dt.datetime(2026, 3, 5, 12, 0, 7, tzinfo=dt.timezone.utc)]
    landed = {
        n: _landed(spark, tables.read_table(spark, sf_small, n), "arrival_ts", cut, os.path.join(scratch, n), n)
        for n in ("action_lines", "profile_lines")
    }
    sides = lambda a, p: (
        parse_actions(a, keep=["seq", "arrival_ts"]),
        parse_profiles(p, keep=["seq", "arrival_ts"]).withColumnRenamed("seq", "profile_seq"),
    )
    job = closing_window_join(*sides(*landed.values()), "id", "arrival_ts", 20_000, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    job.run_available()
    reached = min(r["at_ms"] for r in job.reached.read().collect())
    assert job.results().count() > 0
    assert job.results().where(F.unix_millis("window_start") + 20_000 > reached).count() == 0
    job.end()
    left, right = sides(*(tables.read_table(spark, sf_small, n) for n in landed))
    want = window_join(left, right.withColumnRenamed("arrival_ts", "at"), "id", "arrival_ts", "at", 20_000)
    columns = ["id", "window_start", "seq", "event_id", "profile_seq", "age", "city"]
    assert _rows(job.results().select(columns)) == _rows(want.select(columns))


def test_hourly_totals_are_published_when_due_and_survive_restarts(spark, sf_small, scratch):
    events = tables.app_events(spark, sf_small)
    cuts = events.approxQuantile("recv_ms", [0.3, 0.6], 0.0)  # cuts within an hour
    landing = os.path.join(scratch, "landing")
    stream = _landed(spark, events, "recv_ms", cuts, landing, "app_events")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    RevisedHourlyTotals(stream, out, ck).run_available()
    job = RevisedHourlyTotals(stream, out, ck)  # a new process goes on from the checkpoint
    early = _rows(job.results())
    last = spark.read.schema(tables.SCHEMAS["app_events"]).parquet(os.path.join(landing, "part-0002.parquet"))
    job.write_batch(last, 2)  # the last batch runs again
    assert _rows(job.results()) == early
    job.end()
    final = _rows(job.results())
    assert early and set(early) < set(final)
    assert final == _rows(live.hourly_report_live(spark, sf_small))


def test_a_silent_lane_holds_no_hour_back(spark, scratch):
    hour = 3_600_000
    # made-up rows (lane, event time, arrival time) in hours
    parts = [[(0, 0.1, 0.2), (1, 0.2, 0.3)], [(0, 1.5, 1.6), (1, 0.9, 1.7)], [(0, 2.1, 2.2)], [(1, 0.5, 3.1), (0, 3.0, 3.2)], [(0, 4.5, 4.6)]]
    job = RevisedHourlyTotals(tables.read_table_stream(spark, scratch, "app_events"), os.path.join(scratch, "out"), "unused")
    seen = []
    for batch, rows in enumerate(parts):
        rows = [(lane, int(t * hour), int(at * hour)) for lane, t, at in rows]
        job.write_batch(spark.createDataFrame(rows, "lane int, ts_ms long, recv_ms long"), batch)
        seen.append(sorted((r.hour_start_ms // hour, r.revision, r.batch_ms // hour, r.n) for r in job.results().collect()))
    # Lane 1 holds hour 0 back in epoch 1 and is silent in epoch 2; its late row of epoch 3 revises hour 0.
    first = [(0, 1, 2, 3), (1, 1, 2, 1)]
    assert seen == [[], [], [], first, sorted([*first, (0, 2, 3, 4)])]
    job.end()
    assert {(r.hour_start_ms // hour, r.n) for r in job.results().collect()} == {(0, 3), (0, 4), (1, 1), (2, 1), (3, 1), (4, 1)}


def test_profile_versions_find_their_place_in_any_order(spark, scratch):
    at = lambda day: dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
    # made-up profiles
    snapshot = spark.createDataFrame([("7", None, "Ulm", at(2)), ("8", "20", "Bonn", at(1))], tables.SCHEMAS["profile_snapshot"])
    batches = [[(3, at(5), "7,31,Ulm"), (4, at(5), "7,32,Ulm"), (5, at(6), "7,32,Ulm,x,,")], [(1, at(2), "7,30,Ulm"), (2, at(3), "7,30"), (6, at(9), "9,,Kiel")]]
    job = ProfileHistory(snapshot, tables.read_table_stream(spark, scratch, "profile_lines"), os.path.join(scratch, "out"), "unused")
    for batch in (0, 0, 1):
        job.write_batch(spark.createDataFrame(batches[batch], tables.SCHEMAS["profile_lines"]), batch)
    day = lambda t: t and t.astimezone(dt.timezone.utc).day
    got = {(r.id, day(r.valid_from), day(r.valid_to), r.age, r.city) for r in job.results().collect()}
    assert got == {("7", 2, 5, "30", "Ulm"), ("7", 5, None, "32", "Ulm"), ("8", 1, None, "20", "Bonn"), ("9", 9, None, "", "Kiel")}
