"""Jobs over the app event log (``app_events``).

``ts_ms`` is event time on the device; ``recv_ms`` is the recorded ingest
(processing) time, so processing-time windows replay exactly.  ``seq`` is
the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import json_record
from eventflow.operators.ordering import session_summary
from eventflow.operators.repair import repair_events, write_loaded
from eventflow.operators.time_windows import END, START, count_per_window
from eventflow.operators.transforms import SideOutputs, key_by
from eventflow.operators.watermarks import is_late, windows_after_late_drop, with_lane_watermark, with_watermark_trace
from eventflow.session import scratch_path
from eventflow.sources import tables

WINDOW_MS = 30_000
SLIDE_MS = 10_000
SESSION_GAP_MS = 30_000
LANES = (0, 1, 2, 3)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.app_events(spark, tables_dir)


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events(spark, tables_dir).where(F.col("guid").isNotNull())


def window_counts_no_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, counts in 30 s windows sliding by 10 s; nothing is ever late."""
    out = count_per_window(_keyed(spark, tables_dir), "ts_ms", WINDOW_MS, SLIDE_MS, keys=["guid"])
    return out.select("guid", START, END, "n")


def window_all_event_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per 30 s event-time window, all users."""
    return count_per_window(_events(spark, tables_dir), "ts_ms", WINDOW_MS).select(START, END, "n")


def window_all_event_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per 30 s event-time window sliding by 10 s, all users."""
    return count_per_window(_events(spark, tables_dir), "ts_ms", WINDOW_MS, SLIDE_MS).select(START, END, "n")


def window_all_proc_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events ingested per 30 s processing-time window."""
    return count_per_window(_events(spark, tables_dir), "recv_ms", WINDOW_MS).select(START, END, "n")


def window_all_proc_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events ingested per 30 s processing-time window sliding by 10 s."""
    return count_per_window(_events(spark, tables_dir), "recv_ms", WINDOW_MS, SLIDE_MS).select(START, END, "n")


def window_keyed_event_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, events per 30 s tumbling event-time window."""
    out = count_per_window(_keyed(spark, tables_dir), "ts_ms", WINDOW_MS, keys=["guid"])
    return out.select("guid", START, END, "n")


def window_keyed_proc_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, events ingested per 30 s processing-time window."""
    out = count_per_window(_keyed(spark, tables_dir), "recv_ms", WINDOW_MS, keys=["guid"])
    return out.select("guid", START, END, "n")


def window_keyed_proc_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, events ingested per 30 s processing-time window sliding by 10 s."""
    out = count_per_window(_keyed(spark, tables_dir), "recv_ms", WINDOW_MS, SLIDE_MS, keys=["guid"])
    return out.select("guid", START, END, "n")


def window_all_event_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global event-time sessions: a gap over 30 s starts a new one."""
    ev = _events(spark, tables_dir).select("ts_ms")
    return session_summary(ev, "ts_ms", SESSION_GAP_MS).select("session_start_ms", "session_end_ms", "n")


def window_all_proc_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global processing-time sessions: ingest pauses over 30 s split them."""
    ev = _events(spark, tables_dir).select("recv_ms")
    return session_summary(ev, "recv_ms", SESSION_GAP_MS).select("session_start_ms", "session_end_ms", "n")


def window_keyed_proc_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, processing-time sessions closed by pauses over 30 s."""
    ev = _keyed(spark, tables_dir).select("guid", "recv_ms")
    out = session_summary(ev, "recv_ms", SESSION_GAP_MS, keys=["guid"])
    return out.select("guid", "session_start_ms", "session_end_ms", "n")


def window_keyed_event_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, event-time sessions split by gaps over 30 s, with counts.

    Window bounds are the session bounds: first event time, and last event
    time plus the gap.
    """
    ev = _keyed(spark, tables_dir).select("guid", "ts_ms")
    out = session_summary(ev, "ts_ms", SESSION_GAP_MS, keys=["guid"], start=START, end=END)
    return out.select("guid", START, END, "n")


def user_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user session (gap 30 s): rows and the count of each event kind.

    Kinds are counted per (partial session, kind) first, a small table, and
    only then folded into one map per session.
    """
    ev = _keyed(spark, tables_dir).select("guid", "ts_ms", "event_id")
    out = session_summary(ev, "ts_ms", SESSION_GAP_MS, keys=["guid"], count_by="event_id", count_by_name="kinds")
    return out.select("guid", "session_start_ms", "session_end_ms", "n", "kinds")


def window_keyed_event_sliding(spark: SparkSession, tables_dir: str, delay_ms: int = 120_000) -> DataFrame:
    """Per user, watermarked sliding windows; rows over 2 min late are dropped
    from windows that had already closed when they arrived."""
    ev = _events(spark, tables_dir).select("seq", "guid", "ts_ms")
    traced = with_watermark_trace(ev, ["seq"], "ts_ms", delay_ms).where(F.col("guid").isNotNull())
    out = windows_after_late_drop(traced, "ts_ms", WINDOW_MS, SLIDE_MS, ["guid"])
    return out.select("guid", START, END, "n")


def lane_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = _events(spark, tables_dir).select("seq", "lane", "ts_ms", "recv_ms")
    traced = with_lane_watermark(ev, ["seq"], "ts_ms", "lane", LANES)
    return traced.withColumn("is_late", is_late("ts_ms", "watermark_ms"))


def watermark_min_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event, the combined watermark of four ingest lanes and lateness."""
    return lane_watermarks(spark, tables_dir).select("seq", "lane", "ts_ms", "watermark_ms", "is_late")


def lateness_by_lane_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lane and processing-time hour: arrivals, late arrivals, worst lag."""
    traced = lane_watermarks(spark, tables_dir)
    hour = F.col("recv_ms") - F.pmod(F.col("recv_ms"), F.lit(3_600_000))
    return traced.groupBy("lane", hour.alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("is_late").cast("bigint")).alias("n_late"),
        F.max(F.when(F.col("is_late"), F.col("watermark_ms") - F.col("ts_ms"))).alias("max_behind_ms"),
    )


def event_log_sides() -> SideOutputs:
    """Side outputs of the event log: launches as records, put-backs as JSON."""
    return (
        SideOutputs()
        .declare(
            "launch",
            F.col("event_id").eqNullSafe(F.lit("appLaunch")),
            [F.col(c) for c in ("seq", "guid", "session_id", "event_id", "ts_ms", "event_info", "recv_ms", "lane")],
        )
        .declare(
            "back",
            F.col("event_id").eqNullSafe(F.lit("putBack")),
            [
                F.col("seq"),
                json_record(
                    guid="guid", sessionId="session_id", eventId="event_id", timeStamp="ts_ms", eventInfo="event_info"
                ).alias("json"),
            ],
        )
    )


def event_log_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event on 'main'; launches also on 'launch', put-backs on 'back'.

    One pass evaluates the rules; each row yields its main copy plus at
    most one side copy, so the union form is a single explode.
    """
    ev = _events(spark, tables_dir)
    sides = event_log_sides()
    tag = sides.tag_column()
    back_json = json_record(
        guid="guid", sessionId="session_id", eventId="event_id", timeStamp="ts_ms", eventInfo="event_info"
    )
    tagged = ev.select("seq", tag.alias("_side"), F.when(tag == F.lit("back"), back_json).alias("_json"))
    routes = F.array_compact(F.array(F.lit("main"), F.col("_side")))
    out = tagged.select("seq", F.explode(routes).alias("route"), "_json")
    return out.select("seq", "route", F.when(F.col("route") == "back", F.col("_json")).alias("json"))


def key_by_partition(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Rows placed by user into ``n`` partitions, with each row's partition."""
    placed = key_by(_events(spark, tables_dir).select("seq", "guid"), ["guid"], n)
    return placed.select("seq", "guid", F.spark_partition_id().alias("partition"))


def proc_session_idle_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user processing-time sessions closed after 30 s without arrivals,
    replayed by the streaming state machine on the recorded ingest times."""
    from eventflow.streaming.idle_sessions import replay_folder

    out = replay_folder(spark, tables.table_path(tables_dir, "app_events"), gap_ms=SESSION_GAP_MS)
    return out.select("guid", "session_start_ms", "session_end_ms", "n")


def app_event_first_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At-least-once redeliveries collapsed: each distinct event at its first arrival.

    Copies agree in every column but seq, recv_ms and lane.  The attribute
    map is compared by its sorted entries, so entry order does not matter.
    ``copies`` counts the deliveries.  The first arrival is picked with a
    mergeable ``min_by``, so duplicates combine before the shuffle.
    """
    ev = _events(spark, tables_dir)
    content = ["guid", "session_id", "event_id", "ts_ms"]
    keyed = ev.withColumn("_info_key", F.array_sort(F.map_entries("event_info")))
    first = F.min_by(F.struct("seq", "event_info", "recv_ms", "lane"), F.col("seq"))
    out = keyed.groupBy(*content, "_info_key").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return out.select(
        "_first.seq", *content, "_first.event_info", "_first.recv_ms", "_first.lane", "copies"
    )


def ingest_lag_by_lane_hour(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per ingest lane and hour of ingest time: how late events arrive.

    lag_ms = recv_ms - ts_ms (negative when the device clock runs ahead).
    Quantiles come from ``percentile_approx``, a mergeable sketch with rank
    error about 1/``accuracy``, so partial sketches combine before the
    shuffle; ``over_2min`` is the exact share of rows more than two minutes
    late.
    """
    ev = _events(spark, tables_dir).select("lane", "recv_ms", (F.col("recv_ms") - F.col("ts_ms")).alias("lag"))
    hour = F.col("recv_ms") - F.pmod(F.col("recv_ms"), F.lit(3_600_000))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    out = ev.groupBy("lane", hour.alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("n"),
        q.alias("_q"),
        F.max("lag").alias("max_lag_ms"),
        F.avg((F.col("lag") > F.lit(120_000)).cast("double")).alias("over_2min"),
    )
    return out.select(
        "lane",
        "hour_start_ms",
        "n",
        F.col("_q")[0].alias("p50_lag_ms"),
        F.col("_q")[1].alias("p95_lag_ms"),
        F.col("_q")[2].alias("p99_lag_ms"),
        "max_lag_ms",
        "over_2min",
    )


def app_event_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log loaded into a clean table and a quarantine table, read back together.

    Kinds and missing users are repaired, and each event is kept once.
    ``reason`` is null for clean events.
    """
    return write_loaded(repair_events(_events(spark, tables_dir)), scratch_path(spark, "app-event-load"))
