"""Jobs that exercise user-defined sinks on the platform tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import scratch_path
from eventflow.sinks.task_writer import TaggedLineWriter, write_with
from eventflow.sinks.text import write_text
from eventflow.sources import tables


def sink_text_labeled(spark: SparkSession, tables_dir: str, label: str = "actions") -> DataFrame:
    """Action lines written as labelled text files, read back as lines."""
    out = scratch_path(spark, "text-sink")
    write_text(tables.action_lines(spark, tables_dir), "value", out, label=label)
    return spark.read.text(out).select(F.col("value").alias("line"))


def read_tagged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines written by ``TaggedLineWriter``: (line, task), task null on bare lines.

    A tagged line is ``<task index>> <value>``; the values written here are
    comma-separated records, which never start with digits followed by
    ``> ``, so the tag is unambiguous.
    """
    raw = spark.read.text(folder)
    k = F.regexp_extract("value", r"^([0-9]+)> ", 1)
    tagged = raw.select("value", k.alias("_k"))
    is_tagged = F.col("_k") != ""
    return tagged.select(
        F.when(is_tagged, F.expr("substring(value, length(_k) + 3)")).otherwise(F.col("value")).alias("line"),
        F.when(is_tagged, F.col("_k").cast("int")).alias("task"),
    )


def sink_partition_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action values written by a per-task sink: each value bare, then task-tagged."""
    out = scratch_path(spark, "tagged-sink")
    values = tables.action_lines(spark, tables_dir).select("value")
    write_with(values, lambda: TaggedLineWriter(out), "value")
    return read_tagged_lines(spark, out)
