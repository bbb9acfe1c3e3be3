"""Jobs that read the raw tables as streams and run until all their rows are processed.

The same job classes serve live inputs; here the input ends, so the windows
that are still open are closed too.  Outputs and checkpoints lie under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.time_windows import END, START
from eventflow.plans.topics import PAGE_TOPIC
from eventflow.session import scratch_path
from eventflow.sources.tables import profile_snapshot, stream_table
from eventflow.streaming.activity_digest import ActivityDigest
from eventflow.streaming.late_windows import ClosingWindowCounts
from eventflow.streaming.profile_history import ProfileHistory
from eventflow.streaming.revised_totals import RevisedHourlyTotals
from eventflow.streaming.topic_counts import TopicCountJob


def window_keyed_event_sliding_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, counts in 30 s windows sliding by 10 s, as a live stream emits them.

    The watermark moves once per hour of arrivals and allows two minutes.
    Rows that come too late for a window are recorded and not counted in it.
    """
    work = scratch_path(spark, "closing-windows")
    job = ClosingWindowCounts(stream_table(spark, tables_dir, "app_events"), work, f"{work}/checkpoint")
    job.run_available()
    job.end()
    return job.results().select("guid", START, END, "n")


def user_activity_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and 30 s: what they did, and the profile in force when the window closed."""
    work = scratch_path(spark, "activity-digest")
    lines = (stream_table(spark, tables_dir, name) for name in ("action_lines", "profile_lines"))
    job = ActivityDigest(*lines, work, f"{work}/checkpoint")
    job.run_available()
    job.end()
    return job.results()


def page_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the page topic that couldn't be counted, with the reason; all others are in the counts."""
    work = scratch_path(spark, "page-topic")
    job = TopicCountJob(
        stream_table(spark, tables_dir, "kafka_records"), PAGE_TOPIC, f"{work}/counts", f"{work}/quarantine", f"{work}/checkpoint"
    )
    job.run_available()
    return job.quarantined().select("partition", "offset", F.col("status").alias("reason"), "key", "value", "timestamp")


def hourly_report_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's app events, published once all active lanes have passed the hour, and again when late events change it."""
    work = scratch_path(spark, "hourly-report")
    job = RevisedHourlyTotals(stream_table(spark, tables_dir, "app_events"), work, f"{work}/checkpoint")
    job.run_available()
    job.end()
    return job.results()


def profile_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every profile and the time span in which it held, from the snapshot and the update stream."""
    work = scratch_path(spark, "profile-history")
    snapshot, lines = profile_snapshot(spark, tables_dir), stream_table(spark, tables_dir, "profile_lines")
    job = ProfileHistory(snapshot, lines, work, f"{work}/checkpoint")
    job.run_available()
    return job.results()
