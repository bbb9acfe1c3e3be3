"""Jobs whose results are checked by laws or brute force rather than SQL."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid as uuidlib

import duckdb
import pytest
from pyspark.sql import functions as F

import compare
from eventflow.plans import actions, app_events, io_jobs, reference_sql, text, topics
from eventflow.plans.registry import JOBS
from eventflow.sources import file_watch, generators, tables
from eventflow.sources.kafka import offsets_json, slice_offsets


def test_user_info_upper_uses_full_case_mapping(spark, sf_mid):
    got = sorted((r["file"], r["line"]) for r in text.user_info_upper(spark, sf_mid).collect())
    raw = tables.user_info_lines(spark, sf_mid).collect()
    assert got == sorted((r["file"], r["value"].upper()) for r in raw)
    assert "SS" in "straße".upper()


def test_key_by_partition_keeps_users_together(spark, sf_mid):
    out = app_events.key_by_partition(spark, sf_mid)
    assert out.count() == tables.app_events(spark, sf_mid).count()
    per_user = out.groupBy("guid").agg(F.countDistinct("partition").alias("p"), F.min("partition"), F.max("partition"))
    assert per_user.where("p > 1").count() == 0
    bounds = out.agg(F.min("partition"), F.max("partition")).first()
    assert bounds[0] >= 0 and bounds[1] < 16


def test_stamp_processing_time_within_run(spark, sf_mid):
    start = dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=1)
    rows = actions.stamp_processing_time(spark, sf_mid).collect()
    end = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=1)
    stamps = {r["proc_ts"] for r in rows}
    assert len(stamps) == 1
    stamp = next(iter(stamps)).astimezone(dt.timezone.utc) if next(iter(stamps)).tzinfo else next(iter(stamps)).replace(tzinfo=dt.timezone.utc)
    assert start <= stamp <= end


def test_partition_tagged_sink_writes_every_value_twice(spark, sf_small):
    out = io_jobs.sink_partition_tagged(spark, sf_small).collect()
    values = [r["value"] for r in tables.action_lines(spark, sf_small).collect()]
    bare = sorted(r["line"] for r in out if r["task"] is None)
    tagged = sorted(r["line"] for r in out if r["task"] is not None)
    assert bare == sorted(values) == tagged
    assert all(r["task"] >= 0 for r in out if r["task"] is not None)


def test_text_sink_round_trip(spark, sf_small):
    got = sorted(r["line"] for r in io_jobs.sink_text_labeled(spark, sf_small).collect())
    assert got == sorted("actions> " + r["value"] for r in tables.action_lines(spark, sf_small).collect())


def test_file_watch_emits_each_version_once(spark, scratch):
    folder = os.path.join(scratch, "watched")
    os.makedirs(folder)
    manifest = os.path.join(scratch, "manifest")
    out = os.path.join(scratch, "out")
    # made-up text files
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("one two\nthree\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("x")
    assert file_watch.poll_once(spark, folder, manifest, out) == 2
    assert file_watch.poll_once(spark, folder, manifest, out) == 0
    time.sleep(1.1)
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("one two\nthree\nfour\n")
    os.utime(os.path.join(folder, "a.txt"))
    assert file_watch.poll_once(spark, folder, manifest, out) == 1
    lines = file_watch.emitted_lines(spark, manifest, out)
    assert lines.count() == 2 + 1 + 3
    latest_a = lines.where(F.col("path").endswith("a.txt")).orderBy(F.desc("mtime"), "line_no").collect()[:3]
    assert [(r["line_no"], r["value"]) for r in latest_a] == [(1, "one two"), (2, "three"), (3, "four")]
    a_versions = lines.where(F.col("path").endswith("a.txt")).select("mtime").distinct().count()
    assert a_versions == 2


def test_offset_positions(spark, sf_small):
    records = tables.kafka_records(spark, sf_small)
    page = records.where("topic = 'page-events'")
    assert slice_offsets(records, "page-events", "earliest").count() == page.count()
    assert slice_offsets(records, "page-events", "latest").count() == 0
    assert offsets_json("t", {1: 5, 0: 3}) == '{"t": {"0": 3, "1": 5}}'
    assert topics.kafka_start_offsets(spark, sf_small, mode="earliest").count() == page.count()


def test_generators_follow_their_laws(spark):
    seq = generators.sequence(spark, 1, 20, 4)
    assert seq.agg(F.count("value"), F.sum("value")).first() == (20, 210)
    col = generators.from_collection(spark, [1, 2, 3, 4, 5, 6, 8])
    assert col.agg(F.count("value"), F.sum("value")).first() == (7, 29)
    ids = generators.uuid_source(spark, {0: 5, 1: 7, 2: 0, 3: 3})
    rows = ids.collect()
    assert len({r["value"] for r in rows}) == 15
    assert all(uuidlib.UUID(r["value"]).version == 4 and r["value"] == r["value"].lower() for r in rows)
    assert sorted((t, sum(1 for r in rows if r["task"] == t)) for t in (0, 1, 3)) == [(0, 5), (1, 7), (3, 3)]
    log = generators.event_log(spark, 500, seed=3)
    again = generators.event_log(spark, 500, seed=3)
    cols = ["guid", "session_id", "event_id", "event_info"]
    assert sorted(map(tuple, log.select(*cols).collect())) == sorted(map(tuple, again.select(*cols).collect()))
    bad = log.where(
        ~F.col("guid").between(1, 999)
        | ~F.col("session_id").rlike("^[A-Z]{12}$")
        | ~F.col("event_id").isin(generators.EVENT_KINDS)
        | (F.size("event_info") != 1)
        | ~F.array_join(F.map_keys("event_info"), "").rlike("^[A-Za-z]$")
        | ~F.array_join(F.map_values("event_info"), "").rlike("^[A-Za-z]{2}$")
    )
    assert bad.count() == 0


ODD_TABLES = [
    "app_events", "page_event_lines", "action_lines", "profile_lines", "profile_snapshot",
    "text_lines", "kafka_records", "user_info_lines",
]


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", reference_sql.names())
def test_odd_rows_match_reference(spark, odd_dir, name):
    con = duckdb.connect()
    compare.register_tables(con, odd_dir, ODD_TABLES)
    json_cols = ("json",) if name == "event_log_route" else ()
    cols, got = compare.spark_rows(JOBS[name](spark, odd_dir), json_cols)
    want = compare.duck_rows(con, reference_sql.load(name), cols, json_cols)
    assert compare.diff(got, want) == ""


def test_file_watch_survives_changes_and_stops(spark, scratch, monkeypatch):
    folder, manifest, out = (os.path.join(scratch, x) for x in ("watched", "manifest", "out"))
    os.makedirs(folder)
    changing = os.path.join(folder, "a.txt")

    def write(text, mtime):  # made-up text file
        with open(changing, "w") as fh:
            fh.write(text)
        os.utime(changing, (mtime, mtime))

    write("old\n", 1_700_000_000)
    listed = file_watch.list_versions

    def list_then_change(*args):
        versions = listed(*args)
        versions.count()
        write("new\nlines\n", 1_700_000_100)
        return versions

    monkeypatch.setattr(file_watch, "list_versions", list_then_change)
    assert file_watch.poll_once(spark, folder, manifest, out) == 1
    monkeypatch.setattr(file_watch, "list_versions", listed)
    assert file_watch.poll_once(spark, folder, manifest, out) == 0
    assert [r["value"] for r in file_watch.emitted_lines(spark, manifest, out).orderBy("line_no").collect()] == ["new", "lines"]

    # A poll that stops before it reaches the manifest leaves lines that don't count.
    write("third\n", 1_700_000_200)
    file_watch.poll_once(spark, folder, os.path.join(scratch, "lost"), out)
    assert file_watch.emitted_lines(spark, manifest, out).count() == 2
    assert file_watch.poll_once(spark, folder, manifest, out) == 1
    assert file_watch.emitted_lines(spark, manifest, out).count() == 3


def test_numbered_lines_of_a_file_read_in_splits(spark, scratch):
    from eventflow.sources.files import read_numbered_lines

    path = os.path.join(scratch, "long.txt")
    with open(path, "w") as fh:
        fh.writelines(f"line {i}\n" for i in range(1, 5001))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = read_numbered_lines(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 5000 and all(r["value"] == f"line {r['line_no']}" for r in rows)


def test_tagged_sink_replaces_a_failed_attempt(scratch):
    from eventflow.sinks.task_writer import TaggedLineWriter

    folder = f"file://{scratch}/tagged"
    for values, error in ((["a"], RuntimeError("lost")), (["a", None], None), (["a", None], None)):
        writer = TaggedLineWriter(folder)
        writer.open(3, 0)
        for v in values:
            writer.process(v)
        writer.close(error)
    assert os.listdir(f"{scratch}/tagged") == ["part-00000-00003.txt"]
    with open(f"{scratch}/tagged/part-00000-00003.txt") as fh:
        assert fh.read().splitlines() == ["a", "3> a", "null", "3> null"]


def test_routed_and_validated_writes(spark, sf_small, scratch):
    from eventflow.plans.app_events import event_log_sides
    from eventflow.sinks.routing import write_routed, write_validated_lines

    ev = tables.app_events(spark, sf_small)
    paths = {"launch": os.path.join(scratch, "launch"), "back": os.path.join(scratch, "back")}
    write_routed(ev, event_log_sides(), os.path.join(scratch, "main"), paths)
    assert spark.read.parquet(os.path.join(scratch, "main")).count() == ev.count()
    launches = spark.read.parquet(paths["launch"])
    assert launches.count() == ev.where(F.col("event_id") == "appLaunch").count()
    assert launches.columns == ev.columns
    assert spark.read.parquet(paths["back"]).count() == ev.where(F.col("event_id") == "putBack").count()
    with pytest.raises(KeyError):
        write_routed(ev, event_log_sides(), os.path.join(scratch, "m2"), {"nope": os.path.join(scratch, "x")})

    lines = tables.page_event_lines(spark, sf_small)
    write_validated_lines(lines, os.path.join(scratch, "parsed"), os.path.join(scratch, "quarantine"))
    parsed = spark.read.parquet(os.path.join(scratch, "parsed"))
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert parsed.count() + quarantine.count() == lines.count()
    assert quarantine.where(F.col("status") == "ok").count() == 0


def test_ingest_lag_quantiles_within_sketch_error(spark, sf_mid):
    import numpy as np

    out = {(r["lane"], r["hour_start_ms"]): r for r in app_events.ingest_lag_by_lane_hour(spark, sf_mid).collect()}
    pdf = tables.app_events(spark, sf_mid).select("lane", "recv_ms", "ts_ms").toPandas()
    pdf["lag"] = pdf["recv_ms"] - pdf["ts_ms"]
    pdf["hour"] = pdf["recv_ms"] - pdf["recv_ms"] % 3_600_000
    assert len(out) == pdf.groupby(["lane", "hour"]).ngroups
    for (lane, hour), g in pdf.groupby(["lane", "hour"]):
        row = out[(lane, hour)]
        lags = np.sort(g["lag"].to_numpy())
        assert row["n"] == len(lags) and row["max_lag_ms"] == lags[-1]
        assert row["over_2min"] == pytest.approx((lags > 120_000).mean())
        for q, col in ((0.5, "p50_lag_ms"), (0.95, "p95_lag_ms"), (0.99, "p99_lag_ms")):
            low = np.searchsorted(lags, row[col], side="left") / len(lags)
            high = np.searchsorted(lags, row[col], side="right") / len(lags)
            tol = 0.01 + 1 / len(lags)
            assert low - tol <= q <= high + tol


def test_relanded_copies_collapse_to_first_landing(spark, data_dir):
    from eventflow.plans import page_events

    sf = os.path.join(data_dir, "sf0.1")
    lines = tables.page_event_lines(spark, sf)
    copies = lines.where(F.col("file").rlike(r"-r[0-9]+\.csv$"))
    if copies.count() == 0:
        pytest.skip("no re-landed files at this scale")
    out = page_events.page_line_first_landing(spark, sf)
    assert out.count() == lines.count() - copies.count()
    twice = out.where("landings = 2")
    assert twice.count() == copies.count()
    assert twice.where(F.col("file").rlike(r"-r[0-9]+\.csv$")).count() == 0


def test_offset_positions_reject_unknown_modes(spark, sf_small):
    records = tables.kafka_records(spark, sf_small)
    with pytest.raises(ValueError):
        offsets_json("t", "newest")
    with pytest.raises(ValueError):
        slice_offsets(records, "page-events", "earliest", ending="earliest")
    stops = {0: 5, 1: 5}
    bounded = slice_offsets(records, "page-events", "earliest", ending=stops)
    assert bounded.where(F.col("partition") > 1).count() == 0
    assert bounded.where(F.col("offset") >= 5).count() == 0
