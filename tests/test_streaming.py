"""Streaming forms agree with the batch jobs, survive restarts and replays."""

from __future__ import annotations

import datetime as dt
import functools
import os
import sqlite3
import time

from pyspark.sql import functions as F

import compare
from eventflow.functions.lines import parse_page_events
from eventflow.plans import actions, page_events, text
from eventflow.sources import tables
from eventflow.streaming.enrichment import enrich_actions_stream
from eventflow.streaming.keyed_state import count_windows_stream, idle_sessions_stream, running_sum_stream
from eventflow.streaming.page_counts import SlidingCountJob
from eventflow.streaming.runner import run_available
from eventflow.streaming.word_counts import hash_sink, run_word_count_upserts, sql_sink
from landing import land_by_edges, land_in_chunks

ARRIVAL = ["recv_ts", "file", "line_no"]


def _same(got_df, want_df):
    cols = want_df.columns
    _, got = compare.spark_rows(got_df.select(*cols))
    _, want = compare.spark_rows(want_df)
    assert compare.diff(got, want) == ""


def _stream(spark, folder, name, per_trigger=1):
    return spark.readStream.schema(tables.SCHEMAS[name]).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def _run_to_parquet(df, base, name):
    w = (
        df.writeStream.format("parquet")
        .option("path", os.path.join(base, name))
        .option("checkpointLocation", os.path.join(base, f"ck_{name}"))
        .outputMode("append")
    )
    run_available(w)
    return df.sparkSession.read.parquet(os.path.join(base, name))


def test_flagship_stream_matches_batch_after_restart(spark, sf_small, scratch):
    lines = tables.page_event_lines(spark, sf_small)
    landing = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    files = land_in_chunks(lines, "recv_ts", staged, 3)
    os.makedirs(landing)
    job = SlidingCountJob(
        spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "quarantine"),
        os.path.join(scratch, "ck"), max_files_per_trigger=1,
    )
    # first two files, stop; then the third lands and the job resumes
    for f in files[:2]:
        os.replace(f, os.path.join(landing, os.path.basename(f)))
    job.run_available()
    job.run_available()  # nothing new: a no-op, not a recount
    os.replace(files[2], os.path.join(landing, os.path.basename(files[2])))
    job.run_available()
    _same(job.results(), page_events.sliding_event_count(spark, sf_small))
    rejected = page_events.page_line_validation(spark, sf_small).where(F.col("status") != "ok")
    _same(job.quarantined(), rejected.select("file", "line_no", "status"))


def test_flagship_stream_counts_late_and_far_ahead_lines(spark, scratch):
    # made-up lines: user 2's clock is ten years ahead, and user 1 sends one line 8 hours late
    schema = tables.SCHEMAS["page_event_lines"]
    t0, hour = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), 3_600_000
    landing = os.path.join(scratch, "landing")
    job = SlidingCountJob(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "q"),
                          os.path.join(scratch, "ck"), max_files_per_trigger=1)
    for i, (guid, ts) in enumerate([(1, 9 * hour), (2, 87_600 * hour), (1, hour), (3, 9 * hour)]):
        rows = [(f"f{i}", 1, f"{guid},e01,{ts},p01,10", t0)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        job.run_available()
    assert {(r["guid"], r["n"], r["c"]) for r in job.results().groupBy("guid", "n").agg(F.count("*").alias("c")).collect()} == {
        (1, 1, 6), (2, 1, 3), (3, 1, 3)
    }
    before = job.results().count()
    job._write_counts(spark.read.schema(schema).parquet(landing).where("file = 'f3'"), 3)  # the last batch runs again
    assert job.results().count() == before and job.results().where("n > 1").count() == 0


def test_running_sum_and_count_windows_stream(spark, sf_small, scratch):
    lines = tables.page_event_lines(spark, sf_small)
    landing = os.path.join(scratch, "landing")
    land_in_chunks(lines, "recv_ts", landing, 3)

    def events():
        return parse_page_events(_stream(spark, landing, "page_event_lines"), keep=["file", "line_no", "recv_ts"])

    rs = _run_to_parquet(
        running_sum_stream(events(), "guid", ARRIVAL, "duration", "running_duration", carry=["file", "line_no"]),
        scratch, "rs",
    )
    _same(rs, page_events.running_sum(spark, sf_small))
    tumbling = _run_to_parquet(count_windows_stream(events(), "guid", ARRIVAL, "duration", 10), scratch, "ct")
    _same(tumbling, page_events.window_keyed_count_tumbling(spark, sf_small))
    sliding = _run_to_parquet(count_windows_stream(events(), "guid", ARRIVAL, "duration", 10, 2), scratch, "cs")
    _same(sliding, page_events.window_keyed_count_sliding(spark, sf_small))


def test_asof_enrichment_stream_matches_batch(spark, sf_small, scratch):
    a = tables.action_lines(spark, sf_small)
    p = tables.profile_lines(spark, sf_small)
    edges = a.select(F.unix_micros("arrival_ts").cast("double").alias("k")).approxQuantile("k", [0.3, 0.6], 0.0)
    cuts = [dt.datetime.fromtimestamp(e / 1e6, dt.timezone.utc) for e in edges]
    land_by_edges(a, "arrival_ts", cuts, os.path.join(scratch, "a"))
    land_by_edges(p, "arrival_ts", cuts, os.path.join(scratch, "p"))
    enriched = enrich_actions_stream(
        _stream(spark, os.path.join(scratch, "a"), "action_lines"),
        _stream(spark, os.path.join(scratch, "p"), "profile_lines"),
    )
    out = _run_to_parquet(enriched, scratch, "asof")
    _same(out, actions.action_profile_enrich_asof(spark, sf_small))


def test_word_count_sql_upsert_is_cumulative_and_idempotent(spark, sf_small, scratch):
    # the SQL table lives in a local SQLite file; no server is involved
    db = os.path.join(scratch, "words.db")
    with sqlite3.connect(db) as con:
        con.execute("CREATE TABLE word_counts (word TEXT PRIMARY KEY, n INTEGER)")
    lines = tables.text_lines(spark, sf_small)
    staged = land_in_chunks(lines, "mtime", os.path.join(scratch, "staged"), 2)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    sink = sql_sink(functools.partial(sqlite3.connect, db, timeout=60), "word_counts")
    ck = os.path.join(scratch, "ck")
    os.replace(staged[0], os.path.join(landing, "a.parquet"))
    run_word_count_upserts(spark, landing, ck, sink, 1)
    os.replace(staged[1], os.path.join(landing, "b.parquet"))
    run_word_count_upserts(spark, landing, ck, sink, 1)  # resumes from the checkpoint
    run_word_count_upserts(spark, landing, ck, sink, 1)  # nothing new
    with sqlite3.connect(db) as con:
        got = sorted(con.execute("SELECT word, n FROM word_counts").fetchall())
    want = sorted((r["word"], r["n"]) for r in text.word_count_jdbc_upsert(spark, sf_small).collect())
    assert got == want
    # replaying a micro-batch rewrites the same totals
    totals = text.word_count_jdbc_upsert(spark, sf_small)
    sink(totals, 0)
    with sqlite3.connect(db) as con:
        assert sorted(con.execute("SELECT word, n FROM word_counts").fetchall()) == want


def test_word_count_hash_upsert(spark, sf_small, scratch):
    db = os.path.join(scratch, "hash.db")
    with sqlite3.connect(db) as con:
        con.execute("CREATE TABLE h (name TEXT, field TEXT, value TEXT, PRIMARY KEY (name, field))")

    class SqliteHash:
        """A stand-in for a key-value store client, backed by a local SQLite file."""

        def __init__(self, path):
            self.con = sqlite3.connect(path, timeout=60)

        def hset(self, name, mapping):
            self.con.executemany(
                "INSERT INTO h VALUES (?, ?, ?) ON CONFLICT (name, field) DO UPDATE SET value = excluded.value",
                [(name, f, v) for f, v in mapping.items()],
            )
            self.con.commit()

        def close(self):
            self.con.close()

    landing = os.path.join(scratch, "landing")
    land_in_chunks(tables.text_lines(spark, sf_small), "mtime", landing, 2)
    run_word_count_upserts(spark, landing, os.path.join(scratch, "ck"), hash_sink(lambda: SqliteHash(db), "words"), 1)
    with sqlite3.connect(db) as con:
        got = sorted(con.execute("SELECT field, value FROM h WHERE name = 'words'").fetchall())
    want = sorted((r["field"], r["value"]) for r in text.word_count_kv_upsert(spark, sf_small).collect())
    assert got == want


def test_idle_sessions_close_without_new_input(spark, scratch):
    # made-up arrivals of two users; then the input stays idle
    landing = os.path.join(scratch, "landing")
    rows = [(1, 1000), (1, 1500), (1, 9000), (2, 2000)]
    spark.createDataFrame(rows, "guid BIGINT, t_ms BIGINT").coalesce(1).write.parquet(landing)
    stream = spark.readStream.schema("guid BIGINT, t_ms BIGINT").parquet(landing)
    sessions = idle_sessions_stream(stream, "guid", "t_ms", gap_ms=2000, timeout="processing")
    q = (
        sessions.writeStream.format("memory").queryName("idle_sessions").outputMode("append")
        .option("checkpointLocation", os.path.join(scratch, "ck"))
        .trigger(processingTime="300 milliseconds").start()
    )
    try:
        deadline = time.time() + 60
        got = set()
        while time.time() < deadline and len(got) < 3:
            time.sleep(1)
            got = {tuple(r) for r in spark.sql("SELECT * FROM idle_sessions").collect()}
    finally:
        q.stop()
    assert got == {(1, 1000, 3500, 2), (1, 9000, 11000, 1), (2, 2000, 4000, 1)}


def test_idle_sessions_of_many_keys_share_groups(spark, scratch):
    # made-up arrivals of 5,000 users in two batches; half of the second batch continues an open session
    landing = os.path.join(scratch, "landing")
    schema = "guid BIGINT, t_ms BIGINT"

    def run():
        stream = spark.readStream.schema(schema + ", ts TIMESTAMP").parquet(landing).withWatermark("ts", "1 day")
        sessions = idle_sessions_stream(stream, "guid", "t_ms", gap_ms=1000, timeout="event")
        return run_available(
            sessions.writeStream.format("parquet").option("path", os.path.join(scratch, "out"))
            .option("checkpointLocation", os.path.join(scratch, "ck"))
        )

    users = spark.range(5000).select(F.col("id").alias("guid"))
    for t in (F.lit(100_000), F.lit(101_000) + F.col("guid") % 2):
        rows = users.withColumn("t_ms", t.cast("bigint")).withColumn("ts", F.timestamp_millis("t_ms"))
        rows.coalesce(1).write.mode("append").parquet(landing)
        query = run()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4096
    got = spark.read.parquet(os.path.join(scratch, "out")).collect()
    assert sorted(tuple(r) for r in got) == [(g, 100_000, 101_000, 1) for g in range(1, 5000, 2)]


def test_line_words_stream_with_bounded_files_per_trigger(spark, sf_small, scratch):
    from eventflow.operators.words import words

    landing = os.path.join(scratch, "landing")
    land_in_chunks(tables.text_lines(spark, sf_small), "mtime", landing, 3)
    stream = _stream(spark, landing, "text_lines", per_trigger=1)
    out = _run_to_parquet(words(stream, keep=["path", "mtime", "line_no"], position="word_no"), scratch, "words")
    _same(out, text.line_stream_words(spark, sf_small))


def test_counts_without_watermark_in_update_mode(spark, sf_small, scratch):
    from pyspark.sql import Window

    from eventflow.plans import app_events
    from eventflow.streaming.page_counts import counts_without_watermark_stream

    landing = os.path.join(scratch, "landing")
    land_in_chunks(tables.app_events(spark, sf_small), "seq", landing, 3)
    updates = os.path.join(scratch, "updates")

    def keep_updates(batch, epoch_id):
        batch.withColumn("epoch", F.lit(epoch_id)).write.mode("append").parquet(updates)

    counts = counts_without_watermark_stream(_stream(spark, landing, "app_events"))
    writer = (
        counts.writeStream.outputMode("update").foreachBatch(keep_updates)
        .option("checkpointLocation", os.path.join(scratch, "ck"))
    )
    run_available(writer)
    latest = Window.partitionBy("guid", "window_start_ms").orderBy(F.desc("epoch"))
    final = spark.read.parquet(updates).withColumn("_r", F.row_number().over(latest)).where("_r = 1")
    _same(final, app_events.window_counts_no_watermark(spark, sf_small))


def test_watermark_trace_moves_per_micro_batch(spark, scratch):
    from eventflow.streaming.keyed_state import watermark_trace_stream

    # made-up events in three landed files
    landing = os.path.join(scratch, "landing")
    schema = "guid BIGINT, ts_ms BIGINT"
    for rows in ([(1, 10_000), (2, 40_000)], [(1, 20_000)], [(2, 5_000)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.05)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    timed = stream.withColumn("ts", F.timestamp_millis("ts_ms")).withWatermark("ts", "1 second")
    out = _run_to_parquet(watermark_trace_stream(timed, "guid", ["guid", "ts_ms"]), scratch, "trace")
    got = sorted((r["ts_ms"], r["watermark_ms"]) for r in out.collect())
    assert got == [(5_000, 39_000), (10_000, None), (20_000, 39_000), (40_000, None)]


def test_topic_lines_stream_resumes_without_repeats(spark, sf_small, scratch):
    from eventflow.sources.kafka import decode_records

    records = tables.kafka_records(spark, sf_small)
    staged = land_in_chunks(records, "timestamp", os.path.join(scratch, "staged"), 2)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    os.replace(staged[0], os.path.join(landing, "a.parquet"))

    def run():
        stream = _stream(spark, landing, "kafka_records")
        return _run_to_parquet(decode_records(stream).select("topic", "partition", "offset", "line", "ok"), scratch, "lines")

    run()
    os.replace(staged[1], os.path.join(landing, "b.parquet"))
    out = run()  # resumes from the checkpointed position
    _same(out, decode_records(records).select("topic", "partition", "offset", "line", "ok"))


def test_topic_counts_and_quarantine_resume(spark, sf_small, scratch):
    from eventflow.plans.topics import kafka_sliding_event_count
    from eventflow.streaming.topic_counts import TopicCountJob, unusable_records

    records = tables.kafka_records(spark, sf_small)
    staged = land_in_chunks(records, "timestamp", os.path.join(scratch, "staged"), 2)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    folders = [os.path.join(scratch, x) for x in ("counts", "quarantine", "ck")]
    for i, path in enumerate(staged):
        os.replace(path, os.path.join(landing, f"{i}.parquet"))
        job = TopicCountJob(_stream(spark, landing, "kafka_records"), "page-events", *folders)
        job.run_available()
    job.write_batch(spark.read.parquet(os.path.join(landing, "1.parquet")), 1)  # the last batch runs again
    _same(job.results(), kafka_sliding_event_count(spark, sf_small))
    _same(job.quarantined(), unusable_records(records, "page-events"))
    # made-up records: null, not UTF-8, too short, valid
    odd = [(b"1,e01,5,p01,1",), (None,), (b"\xff",), (b"1,e01",)]
    odd = spark.createDataFrame(odd, "value BINARY").selectExpr("'t' topic", "0 partition", "1L offset", "value")
    assert sorted(r["status"] for r in unusable_records(odd, "t").collect()) == ["null", "short", "undecodable"]


def test_repeated_batches_leave_routed_and_tapped_tables_alone(spark, sf_small, scratch):
    from eventflow.plans.actions import parse_with_tap
    from eventflow.plans.app_events import event_log_sides
    from eventflow.sinks.attempts import read_last_attempts
    from eventflow.sinks.routing import routed_batch_writer, tapped_batch_writer

    main, launch, parsed, raw = (os.path.join(scratch, x) for x in ("main", "launch", "parsed", "raw"))
    events, actions = tables.app_events(spark, sf_small), tables.action_lines(spark, sf_small)
    for _ in range(2):
        routed_batch_writer(event_log_sides(), main, {"launch": launch})(events, 0)
        tapped_batch_writer(parse_with_tap, parsed, raw)(actions, 0)
    assert read_last_attempts(spark, main).count() == events.count()
    assert read_last_attempts(spark, launch).count() == events.where("event_id = 'appLaunch'").count()
    assert read_last_attempts(spark, raw).count() == actions.count()
    assert read_last_attempts(spark, parsed).count() == parse_with_tap(actions)[0].count()


def test_topic_word_totals_stream(spark, sf_small, scratch):
    from pyspark.sql import Window

    from eventflow.plans import topics
    from eventflow.sources.kafka import usable_lines

    landing = os.path.join(scratch, "landing")
    land_in_chunks(tables.kafka_records(spark, sf_small), "timestamp", landing, 2)
    updates = os.path.join(scratch, "updates")

    def keep(batch, epoch_id):
        batch.withColumn("epoch", F.lit(epoch_id)).write.mode("append").parquet(updates)

    lines = usable_lines(_stream(spark, landing, "kafka_records"), "text-lines").withColumnRenamed("line", "value")
    run_word_count_upserts(spark, landing, os.path.join(scratch, "ck"), keep, lines=lines)
    latest = Window.partitionBy("word").orderBy(F.desc("epoch"))
    final = spark.read.parquet(updates).withColumn("_r", F.row_number().over(latest)).where("_r = 1")
    _same(final, topics.kafka_word_count(spark, sf_small))


def test_window_joins_as_streams(spark, sf_small, scratch):
    from eventflow.functions.lines import parse_actions, parse_profiles
    from eventflow.functions.text import render_fields
    from eventflow.streaming.joins import window_join_stream

    # land both line streams in two matching cuts, then one far-future line each
    a = tables.action_lines(spark, sf_small)
    p = tables.profile_lines(spark, sf_small)
    edge = a.select(F.unix_micros("arrival_ts").cast("double").alias("k")).approxQuantile("k", [0.5], 0.0)
    cut = [dt.datetime.fromtimestamp(edge[0] / 1e6, dt.timezone.utc)]
    land_by_edges(a, "arrival_ts", cut, os.path.join(scratch, "a"))
    land_by_edges(p, "arrival_ts", cut, os.path.join(scratch, "p"))

    def streams():
        acts = parse_actions(_stream(spark, os.path.join(scratch, "a"), "action_lines"), keep=["seq", "arrival_ts"])
        profs = parse_profiles(_stream(spark, os.path.join(scratch, "p"), "profile_lines"), keep=["seq", "arrival_ts"])
        left = acts.select(F.col("seq").alias("action_seq"), F.col("arrival_ts").alias("a_ts"), "id", "event_id")
        right = profs.select(F.col("seq").alias("profile_seq"), F.col("arrival_ts").alias("p_ts"), "id", "age", "city")
        return left, right

    left, right = streams()
    inner = window_join_stream(left, right, "id", "a_ts", "p_ts", 20_000, delay="0 seconds")
    inner_out = inner.select(
        "action_seq", "profile_seq", "id", "event_id", "age", "city", "window_start",
        render_fields("id", "event_id", "id", "age", "city").alias("line"),
    )
    _same(_run_to_parquet(inner_out, scratch, "inner"), actions.action_profile_window_join(spark, sf_small))

    left, right = streams()
    outer = window_join_stream(left, right, "id", "a_ts", "p_ts", 30_000, delay="0 seconds", how="left")
    outer_out = outer.select("action_seq", "profile_seq", "id", "event_id", "age", "city")
    w = (
        outer_out.writeStream.format("parquet").option("path", os.path.join(scratch, "left"))
        .option("checkpointLocation", os.path.join(scratch, "ck_left")).outputMode("append")
    )
    run_available(w)
    far = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(2):  # the second run evicts windows closed by the first one's watermark
        spark.createDataFrame([(10**9 + i, far, "flush,flush")], tables.SCHEMAS["action_lines"]).write.mode(
            "append").parquet(os.path.join(scratch, "a"))
        spark.createDataFrame([(10**9 + i, far, "flush,0,x")], tables.SCHEMAS["profile_lines"]).write.mode(
            "append").parquet(os.path.join(scratch, "p"))
        run_available(w)
    got = spark.read.parquet(os.path.join(scratch, "left")).where(F.col("id") != "flush")
    want = actions.action_profile_window_left_join(spark, sf_small).drop("line")
    _same(got, want)


def test_asof_state_survives_a_restart(spark, sf_small, scratch):
    a = tables.action_lines(spark, sf_small)
    p = tables.profile_lines(spark, sf_small)
    edges = a.select(F.unix_micros("arrival_ts").cast("double").alias("k")).approxQuantile("k", [0.5], 0.0)
    cuts = [dt.datetime.fromtimestamp(e / 1e6, dt.timezone.utc) for e in edges]
    staged_a = land_by_edges(a, "arrival_ts", cuts, os.path.join(scratch, "sa"))
    staged_p = land_by_edges(p, "arrival_ts", cuts, os.path.join(scratch, "sp"))
    la, lp = os.path.join(scratch, "a"), os.path.join(scratch, "p")
    os.makedirs(la)
    os.makedirs(lp)

    def run():
        enriched = enrich_actions_stream(_stream(spark, la, "action_lines"), _stream(spark, lp, "profile_lines"))
        return _run_to_parquet(enriched, scratch, "asof")

    os.replace(staged_a[0], os.path.join(la, "0.parquet"))
    os.replace(staged_p[0], os.path.join(lp, "0.parquet"))
    run()  # stops here; the latest profile per id is in the checkpointed state
    os.replace(staged_a[1], os.path.join(la, "1.parquet"))
    os.replace(staged_p[1], os.path.join(lp, "1.parquet"))
    _same(run(), actions.action_profile_enrich_asof(spark, sf_small))


def test_text_line_stream_reads_landed_files(spark, scratch):
    from eventflow.sources.files import read_line_stream

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # made-up text files
    for i, body in enumerate(["a b\nc\n", "d e f\n"]):
        with open(os.path.join(landing, f"f{i}.txt"), "w") as fh:
            fh.write(body)
    out = _run_to_parquet(read_line_stream(spark, landing, max_files_per_trigger=1), scratch, "lines")
    assert sorted(r["value"] for r in out.collect()) == ["a b", "c", "d e f"]


def test_text_sink_and_routed_outputs_on_streams(spark, sf_small, scratch):
    from eventflow.plans.app_events import event_log_sides
    from eventflow.sinks.routing import routed_batch_writer
    from eventflow.sinks.text import write_text_stream

    landing = os.path.join(scratch, "actions")
    land_in_chunks(tables.action_lines(spark, sf_small), "seq", landing, 2)
    out = os.path.join(scratch, "text")
    run_available(write_text_stream(_stream(spark, landing, "action_lines"), "value", out,
                                    os.path.join(scratch, "ck_text"), label="actions"))
    got = sorted(r["value"] for r in spark.read.text(out).collect())
    assert got == sorted("actions> " + r["value"] for r in tables.action_lines(spark, sf_small).collect())

    events = os.path.join(scratch, "events")
    land_in_chunks(tables.app_events(spark, sf_small), "seq", events, 2)
    paths = {"launch": os.path.join(scratch, "launch"), "back": os.path.join(scratch, "back")}
    writer = (
        _stream(spark, events, "app_events").writeStream
        .foreachBatch(routed_batch_writer(event_log_sides(), os.path.join(scratch, "main"), paths))
        .option("checkpointLocation", os.path.join(scratch, "ck_route"))
    )
    run_available(writer)
    ev = tables.app_events(spark, sf_small)
    assert spark.read.parquet(os.path.join(scratch, "main")).count() == ev.count()
    assert spark.read.parquet(paths["launch"]).count() == ev.where(F.col("event_id") == "appLaunch").count()
    assert spark.read.parquet(paths["back"]).count() == ev.where(F.col("event_id") == "putBack").count()


def test_live_sessions_stamp_arrival_and_close_when_idle(spark, scratch):
    from eventflow.streaming.idle_sessions import live_sessions

    # made-up arrivals: three rows of user 1 and one of user 2 in one file
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame([(1,), (1,), (1,), (2,)], "guid BIGINT").coalesce(1).write.parquet(landing)
    stream = spark.readStream.schema("guid BIGINT").parquet(landing)
    q = (
        live_sessions(stream, gap_ms=1500).writeStream.format("memory").queryName("live_sessions")
        .outputMode("append").option("checkpointLocation", os.path.join(scratch, "ck"))
        .trigger(processingTime="300 milliseconds").start()
    )
    try:
        deadline = time.time() + 60
        rows = []
        while time.time() < deadline and len(rows) < 2:
            time.sleep(1)
            rows = spark.sql("SELECT guid, n, session_end_ms - session_start_ms AS span FROM live_sessions").collect()
    finally:
        q.stop()
    assert sorted((r["guid"], r["n"], r["span"]) for r in rows) == [(1, 3, 1500), (2, 1, 1500)]


def test_paced_counter_counts_from_one_without_gaps(spark, scratch):
    from eventflow.sources.generators import paced_counter_stream

    q = (
        paced_counter_stream(spark, rows_per_second=50, num_partitions=2).writeStream.format("memory")
        .queryName("paced_counter").option("checkpointLocation", os.path.join(scratch, "ck"))
        .trigger(processingTime="500 milliseconds").start()
    )
    try:
        deadline = time.time() + 60
        values = []
        while time.time() < deadline and len(values) < 50:
            time.sleep(1)
            values = [r["value"] for r in spark.sql("SELECT value FROM paced_counter").collect()]
    finally:
        q.stop()
    values.sort()
    assert values[0] == 1 and values == list(range(1, len(values) + 1)) and len(values) >= 50
