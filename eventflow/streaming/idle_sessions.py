"""Per-user processing-time sessions that close on inactivity.

Live, the job keys app events by user and keeps each user's open session as
state with a processing-time timeout: a session closes 30 s after its last
arrival even while the input is idle.  For replay and audit the same
operator runs on the recorded ingest time (``recv_ms``) with an event-time
timeout under a zero-delay watermark, so results are reproducible.  At the
end of a replay a sentinel row far in the future is landed in the job's
own control folder; it moves the watermark past every open session, and the
empty batch that follows emits them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import scratch_path
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming.keyed_state import idle_sessions_stream
from eventflow.streaming.runner import run_available

SENTINEL_GUID = -(2**63)
SENTINEL_MS = 4_102_444_800_000  # 2100-01-01T00:00:00Z


def live_sessions(events: DataFrame, gap_ms: int = 30_000) -> DataFrame:
    """Live form: stamp arrival time and close sessions after ``gap_ms`` idle."""
    stamped = events.where(F.col("guid").isNotNull()).select(
        "guid", F.unix_millis(F.current_timestamp()).alias("proc_ms")
    )
    return idle_sessions_stream(stamped, "guid", "proc_ms", gap_ms, timeout="processing")


def replay_sessions(events: DataFrame, gap_ms: int = 30_000) -> DataFrame:
    """Replay form on recorded ingest time (needs no wall clock)."""
    timed = events.where(F.col("guid").isNotNull()).select(
        "guid", "recv_ms", F.timestamp_millis("recv_ms").alias("recv_ts")
    )
    watermarked = timed.withWatermark("recv_ts", "0 seconds")
    return idle_sessions_stream(watermarked, "guid", "recv_ms", gap_ms, timeout="event")


def replay_folder(
    spark: SparkSession, table_path: str, gap_ms: int = 30_000, work_dir: str | None = None
) -> DataFrame:
    """Replay an app-event table, stored as one file or several, and return all sessions.

    All files form one micro-batch, so their order doesn't matter.
    """
    work = work_dir or scratch_path(spark, "idle-sessions")
    control = os.path.join(work, "control")
    spark.createDataFrame([], "guid BIGINT, recv_ms BIGINT").write.mode("append").parquet(control)
    folder, name = table_path.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(SCHEMAS["app_events"])
    stored_as = spark.read.schema(SCHEMAS["app_events"]).parquet(table_path).inputFiles()
    if len(stored_as) == 1 and stored_as[0].endswith(f"/{name}"):  # streams read folders only
        reader, table_path = reader.option("pathGlobFilter", name), folder
    events = reader.parquet(table_path).select("guid", "recv_ms")
    marks = spark.readStream.schema("guid BIGINT, recv_ms BIGINT").parquet(control)
    sessions = replay_sessions(events.unionByName(marks), gap_ms)
    out = os.path.join(work, "sessions")
    writer = (
        sessions.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .outputMode("append")
    )
    # A fresh query fixes its number of state partitions at its first run;
    # size it to the cluster rather than to the session's shuffle width.
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(1, spark.sparkContext.defaultParallelism)))
    try:
        run_available(writer)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    # One sentinel after all data moves the watermark past every session; the
    # stateful operator then runs an empty batch that fires their timeouts.
    sentinel = spark.createDataFrame([(SENTINEL_GUID, SENTINEL_MS)], "guid BIGINT, recv_ms BIGINT")
    sentinel.coalesce(1).write.mode("append").parquet(control)
    run_available(writer)
    return spark.read.parquet(out).where(F.col("guid") != F.lit(SENTINEL_GUID))
