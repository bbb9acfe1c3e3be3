"""Jobs over message-topic records (``kafka_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.lines import parse_page_events
from eventflow.operators.time_windows import END, START, count_per_window
from eventflow.operators.words import word_counts
from eventflow.sinks.topic import to_records
from eventflow.sources import tables
from eventflow.functions.text import decode_utf8
from eventflow.sources.kafka import decode_records, earliest_offsets, slice_offsets, usable_lines
from eventflow.sources.page_events import valid_events

PAGE_TOPIC = "page-events"
TEXT_TOPIC = "text-lines"


def kafka_lines_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded: line and ok (false for null or invalid UTF-8)."""
    records = tables.kafka_records(spark, tables_dir)
    return decode_records(records).select("topic", "partition", "offset", "line", "ok")


def kafka_sliding_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship sliding per-user counts from page-event lines on the topic."""
    lines = usable_lines(tables.kafka_records(spark, tables_dir), PAGE_TOPIC)
    events = parse_page_events(lines, value="line")
    return count_per_window(events, "ts_ms", 30_000, 10_000, keys=["guid"]).select("guid", START, END, "n")


def kafka_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals over the text-lines topic, skipping unusable records."""
    lines = usable_lines(tables.kafka_records(spark, tables_dir), TEXT_TOPIC)
    return word_counts(lines, value="line").select("word", "n")


def kafka_lines_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a topic writer receives: valid page-event lines, verbatim, keyless."""
    lines = tables.page_event_lines(spark, tables_dir)
    valid = valid_events(lines.withColumnRenamed("value", "line"), value="line", keep=("line",))
    return to_records(valid, F.col("line"))


def kafka_start_offsets(spark: SparkSession, tables_dir: str, mode: str = "specific", skip: int = 100) -> DataFrame:
    """Page-events records from chosen start positions per partition.

    'specific' starts every partition ``skip`` records past its earliest
    retained offset; 'earliest' reads everything and 'latest' none of the
    existing records.
    """
    records = tables.kafka_records(spark, tables_dir)
    starting = earliest_offsets(records, PAGE_TOPIC, skip) if mode == "specific" else mode
    rows = slice_offsets(records, PAGE_TOPIC, starting=starting)
    return rows.select("partition", "offset", decode_utf8("value").alias("line"))


def kafka_bounded_backfill(spark: SparkSession, tables_dir: str, span: int = 1000) -> DataFrame:
    """Batch backfill of page-events from the earliest offsets to fixed stop offsets.

    The stop offset of a partition is its earliest offset plus ``span``
    (exclusive); the read ends there even when more records exist.
    """
    records = tables.kafka_records(spark, tables_dir)
    ending = earliest_offsets(records, PAGE_TOPIC, span)
    rows = slice_offsets(records, PAGE_TOPIC, starting="earliest", ending=ending)
    return rows.select("partition", "offset", decode_utf8("value").alias("line"))
