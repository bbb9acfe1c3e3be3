"""Sliding per-user counts from a message topic, with a quarantine.

Takes any stream of topic records, live or landed.  Each micro-batch writes
its counts and, whole and with the reason, every record that could not be
counted: null and undecodable values and lines that fail validation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.lines import PAGE_STATUS_OK, classify_page_lines, parse_page_events
from eventflow.functions.text import utf8_ok
from eventflow.operators.time_windows import count_per_window
from eventflow.sinks.batch_table import BatchTable
from eventflow.sources.kafka import usable_lines
from eventflow.streaming.page_counts import COUNTS, add_counts
from eventflow.streaming.runner import run_available

REPLAYABLE = ("partition", "offset", "key", "value", "timestamp")


def unusable_records(records: DataFrame, topic: str, keep: Sequence[str] = ("partition", "offset", "value")) -> DataFrame:
    """Records of ``topic`` that hold no valid page event, with ``status`` saying why."""
    rows = records.where(F.col("topic") == topic).select(*keep)
    bad = rows.where(~utf8_ok("value")).withColumn(
        "status", F.when(F.col("value").isNull(), "null").otherwise("undecodable")
    )
    lines = rows.where(utf8_ok("value")).withColumn("line", F.col("value").cast("string"))
    invalid = classify_page_lines(lines, "line", keep).where(F.col("status") != PAGE_STATUS_OK)
    return bad.unionByName(invalid.select(bad.columns))


class TopicCountJob:
    """Counts page events of one topic; stops and resumes by its checkpoint."""

    def __init__(self, records: DataFrame, topic: str, output_dir: str, quarantine_dir: str, checkpoint_dir: str) -> None:
        self.records = records
        self.topic = topic
        spark = records.sparkSession
        rejected = [f"{c} {records.schema[c].dataType.simpleString()}" for c in REPLAYABLE]
        self.counts = BatchTable(spark, output_dir, COUNTS, merge=add_counts)
        self.rejected = BatchTable(spark, quarantine_dir, ", ".join([*rejected, "status STRING"]))
        self.checkpoint_dir = checkpoint_dir

    def run_available(self) -> None:
        """Process every record available now, then stop."""
        run_available(self.records.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", self.checkpoint_dir))

    def write_batch(self, records: DataFrame, batch: int) -> None:
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            events = parse_page_events(usable_lines(records, self.topic), "line")
            counts = count_per_window(events, "ts_ms", 30_000, 10_000, ["guid"])
            self.counts.write(counts, batch)
            self.rejected.write(unusable_records(records, self.topic, REPLAYABLE), batch)
        finally:
            records.unpersist()

    def results(self) -> DataFrame:
        """Counts of every record processed so far."""
        return self.counts.read()

    def quarantined(self) -> DataFrame:
        """Records that couldn't be counted, unchanged, with the reason as ``status``."""
        return self.rejected.read()
