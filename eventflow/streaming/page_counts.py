"""Streaming flagship: sliding per-user counts of landed page-event lines.

Landed files are read as a stream with an explicit schema.  Two queries
share the landing folder, each with its own checkpoint:

* counts: each micro-batch writes its own counts per guid and window;
  ``results`` adds them up, and older batches are merged as they pile up;
* quarantine: every line that fails validation, with file, line_no and its
  status, appended to the quarantine table.

Nothing waits for a watermark, so a line counts however late it arrives and
a device clock far ahead closes no window.  Both queries resume from their
checkpoints after a stop, and a micro-batch that runs again counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.lines import PAGE_STATUS_OK, classify_page_lines, parse_page_events
from eventflow.operators.time_windows import END, START, count_per_window, event_time, stream_window, window_bounds_ms
from eventflow.sinks.batch_table import BatchTable
from eventflow.sources.tables import read_table_stream
from eventflow.streaming.runner import run_available

COUNTS = f"guid BIGINT, {START} BIGINT, {END} BIGINT, n BIGINT"


def add_counts(parts: DataFrame) -> DataFrame:
    """Totals per user and window from the counts of several micro-batches."""
    return parts.groupBy("guid", START, END).agg(F.sum("n").alias("n"))


def quarantine_stream(lines: DataFrame) -> DataFrame:
    """Lines that fail validation, with their file, line number and status."""
    classified = classify_page_lines(lines, keep=["file", "line_no", "recv_ts", "value"])
    return classified.where(F.col("status") != PAGE_STATUS_OK).select("file", "line_no", "recv_ts", "value", "status")


class SlidingCountJob:
    """The flagship stream over a landing folder of page-event line files."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        quarantine_dir: str,
        checkpoint_dir: str,
        max_files_per_trigger: int | None = None,
    ) -> None:
        self.spark = spark
        self.landing_dir = landing_dir
        self.counts = BatchTable(spark, output_dir, COUNTS, merge=add_counts)
        self.quarantine_dir = quarantine_dir
        self.checkpoint_dir = checkpoint_dir.rstrip("/")
        self.max_files_per_trigger = max_files_per_trigger

    def _lines(self) -> DataFrame:
        return read_table_stream(self.spark, self.landing_dir, "page_event_lines", self.max_files_per_trigger)

    def run_available(self) -> None:
        """Process everything landed so far, then stop (resumable)."""
        counts = (
            self._lines()
            .writeStream.foreachBatch(self._write_counts)
            .option("checkpointLocation", f"{self.checkpoint_dir}/counts")
        )
        bad = (
            quarantine_stream(self._lines())
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.quarantine_dir)
            .option("checkpointLocation", f"{self.checkpoint_dir}/quarantine")
        )
        run_available(counts)
        run_available(bad)

    def _write_counts(self, lines: DataFrame, batch: int) -> None:
        counts = count_per_window(parse_page_events(lines), "ts_ms", 30_000, 10_000, ["guid"])
        self.counts.write(counts, batch)

    def results(self) -> DataFrame:
        """Counts of every line processed so far; later lines may still add to any window."""
        return self.counts.read()

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_dir)


def counts_without_watermark_stream(
    events: DataFrame, time_ms: str = "ts_ms", size_ms: int = 30_000, slide_ms: int = 10_000, key: str = "guid"
) -> DataFrame:
    """Per key window counts with no watermark: run in update (or complete) mode.

    Nothing is ever late, so state grows with the number of windows; the
    latest emitted count of each window is its total so far.
    """
    timed = events.where(F.col(key).isNotNull()).select(key, event_time(time_ms).alias("event_time"))
    agg = timed.groupBy(key, stream_window("event_time", size_ms, slide_ms).alias("window")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return agg.select(key, *window_bounds_ms("window"), "n")
