"""Jobs over landed page-event lines (``page_event_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.lines import split_fields
from eventflow.functions.sketches import RelativeQuantiles
from eventflow.operators.count_windows import count_sliding, count_tumbling
from eventflow.operators.ordering import Prefix, fit_slice_width, with_prefix
from eventflow.operators.time_windows import END, START, count_per_window, tumbling_start
from eventflow.operators.transforms import named_transform
from eventflow.operators.user_code import two_phase_aggregate
from eventflow.operators.watermarks import is_late, windows_after_late_drop, with_watermark_trace
from eventflow.sources import tables
from eventflow.sources.page_events import ARRIVAL_ORDER, classify_lines, valid_events

# Flagship window: 30 s long, sliding every 10 s.
SLIDE_SIZE_MS = 30_000
SLIDE_STEP_MS = 10_000


def _events(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("file", "line_no", "recv_ts")) -> DataFrame:
    """Valid page events with only the ``keep`` line columns (the scan reads no more)."""
    return valid_events(tables.page_event_lines(spark, tables_dir), keep=keep)


def _slice_width(spark: SparkSession, tables_dir: str) -> int:
    """Width of the slices for scans in arrival order; it reads only the arrival times."""
    return fit_slice_width(tables.page_event_lines(spark, tables_dir), "recv_ts")


def sliding_counts(events: DataFrame, size_ms: int = SLIDE_SIZE_MS, slide_ms: int = SLIDE_STEP_MS) -> DataFrame:
    """Per guid, events in each sliding event-time window."""
    return count_per_window(events, "ts_ms", size_ms, slide_ms, keys=["guid"])


def sliding_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, page events in each 30 s window sliding by 10 s.

    Every valid line counts, however late; re-landed copies count again.
    """
    return sliding_counts(_events(spark, tables_dir, keep=())).select("guid", START, END, "n")


def page_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line classified as ok, empty, short or bad_number."""
    classified = classify_lines(tables.page_event_lines(spark, tables_dir))
    return classified.select("file", "line_no", "status", "guid", "event_id", "ts_ms", "page_id", "duration")


def line_split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line split on commas as the line parser sees it."""
    lines = tables.page_event_lines(spark, tables_dir)
    return lines.select("file", "line_no", split_fields("value", ",").alias("fields"))


def double_duration(events: DataFrame) -> DataFrame:
    """Doubles the duration, widened to BIGINT so it never wraps."""
    return events.select("file", "line_no", (F.col("duration").cast("bigint") * 2).alias("duration2"))


def transform_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named transform with a declared output type, doubling durations."""
    return named_transform(
        _events(spark, tables_dir, keep=("file", "line_no")),
        "double_duration",
        double_duration,
        "file STRING, line_no INT, duration2 BIGINT",
    )


def page_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page and hour of event time: views and total duration."""
    ev = _events(spark, tables_dir, keep=()).select("page_id", "ts_ms", "duration")
    hourly = ev.withColumn(START, tumbling_start("ts_ms", 3_600_000))
    return hourly.groupBy("page_id", START).agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(F.col("duration").cast("bigint")).alias("total_duration"),
    )


def window_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold each user's 30 s tumbling window into one record of the event shape.

    The latest event (greatest ts_ms, then latest arrival) gives event_id,
    page_id and ts_ms; durations are summed.  ``max_by`` is a mergeable
    aggregate, so partial aggregation runs before the shuffle.
    """
    ev = _events(spark, tables_dir)
    w = ev.withColumn(START, tumbling_start("ts_ms", 30_000))
    latest = F.max_by(
        F.struct("event_id", "ts_ms", "page_id"),
        F.struct("ts_ms", *ARRIVAL_ORDER),
    )
    out = w.groupBy("guid", START).agg(
        latest.alias("_last"),
        F.sum(F.col("duration").cast("bigint")).alias("duration"),
        F.count(F.lit(1)).alias("n"),
    )
    return out.select(
        "guid", START, "_last.event_id", "_last.ts_ms", "_last.page_id", "duration", "n"
    )


def window_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's whole 60 s window handed to a function: pages in time order."""
    ev = _events(spark, tables_dir)
    w = ev.withColumn(START, tumbling_start("ts_ms", 60_000))
    grouped = w.groupBy("guid", START).agg(
        F.array_sort(F.collect_list(F.struct("ts_ms", *ARRIVAL_ORDER, "page_id"))).alias("_rows")
    )
    return grouped.select("guid", START, F.transform("_rows", lambda r: r["page_id"]).alias("pages"))


def running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, running total of durations after every event in arrival order."""
    ev = _events(spark, tables_dir).select(*ARRIVAL_ORDER, "guid", F.col("duration").cast("bigint").alias("duration"))
    out = with_prefix(ev, ARRIVAL_ORDER, [Prefix("running_duration", "sum", "duration")], ["guid"], _slice_width(spark, tables_dir))
    return out.select("file", "line_no", "guid", "running_duration")


def window_all_count_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 10 consecutive events (all users) form a window; total duration."""
    out = count_tumbling(_events(spark, tables_dir), ARRIVAL_ORDER, 10, "duration", slice_width=_slice_width(spark, tables_dir))
    return out.select("window_no", "n", "total_duration")


def window_all_count_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every second event (all users), total duration of the last 10."""
    out = count_sliding(_events(spark, tables_dir), ARRIVAL_ORDER, 10, 2, "duration", slice_width=_slice_width(spark, tables_dir))
    return out.select("firing_no", "n", "total_duration")


def window_keyed_count_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, every 10 consecutive events form a window; total duration."""
    out = count_tumbling(_events(spark, tables_dir), ARRIVAL_ORDER, 10, "duration", keys=["guid"], slice_width=_slice_width(spark, tables_dir))
    return out.select("guid", "window_no", "total_duration")


def window_keyed_count_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, after every second event, total duration of the last 10."""
    out = count_sliding(_events(spark, tables_dir), ARRIVAL_ORDER, 10, 2, "duration", keys=["guid"], slice_width=_slice_width(spark, tables_dir))
    return out.select("guid", "firing_no", "n", "total_duration")


def watermark_audit(spark: SparkSession, tables_dir: str, delay_ms: int = 0) -> DataFrame:
    """Per valid event: the watermark when it arrived and how far behind it is."""
    ev = _events(spark, tables_dir).select(*ARRIVAL_ORDER, "guid", "ts_ms")
    traced = with_watermark_trace(ev, ARRIVAL_ORDER, "ts_ms", delay_ms, slice_width=_slice_width(spark, tables_dir))
    return traced.select(
        "file",
        "line_no",
        "guid",
        "ts_ms",
        "watermark_ms",
        (F.col("watermark_ms") - F.col("ts_ms")).alias("behind_ms"),
        is_late("ts_ms", "watermark_ms").alias("is_late"),
    )


def late_event_drop(spark: SparkSession, tables_dir: str, delay_ms: int = 0) -> DataFrame:
    """Flagship sliding counts with rows left out of windows already closed."""
    ev = _events(spark, tables_dir).select(*ARRIVAL_ORDER, "guid", "ts_ms")
    traced = with_watermark_trace(ev, ARRIVAL_ORDER, "ts_ms", delay_ms, slice_width=_slice_width(spark, tables_dir))
    out = windows_after_late_drop(traced, "ts_ms", SLIDE_SIZE_MS, SLIDE_STEP_MS, ["guid"])
    return out.select("guid", START, END, "n", "dropped")


# A re-landed copy of a file carries this suffix before its extension.
RELANDED_SUFFIX = r"-r[0-9]+(\.[^./]*)\z"


def page_line_first_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with re-landed file copies collapsed to their first landing.

    A copy named ``<name>-r1.csv`` repeats ``<name>.csv``; lines are
    identified by (original file name, line number) and the earliest landing
    is kept.  ``landings`` counts how often the line landed.
    """
    lines = tables.page_event_lines(spark, tables_dir)
    original = F.regexp_replace("file", RELANDED_SUFFIX, "$1")
    keyed = lines.withColumn("original_file", original)
    first = F.min_by(F.struct("file", "value", "recv_ts"), F.struct("recv_ts", "file"))
    out = keyed.groupBy("original_file", "line_no").agg(first.alias("_first"), F.count(F.lit(1)).alias("landings"))
    return out.select("original_file", "line_no", "_first.file", "_first.value", "_first.recv_ts", "landings")


def page_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the median, 90th and 99th percentile of viewing seconds, each within 1 % of its value."""
    views = _events(spark, tables_dir, keep=()).select("page_id", "duration")
    found = two_phase_aggregate(views, ["page_id"], RelativeQuantiles("duration", (0.5, 0.9, 0.99)), "array<double>", "q")
    return found.select("page_id", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"), F.get("q", 2).alias("p99"))
