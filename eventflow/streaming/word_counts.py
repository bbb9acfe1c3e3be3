"""Streaming running word counts with idempotent upserts.

Text lines land as files; each micro-batch updates per-word totals in
Spark's state store (update mode) and hands the changed totals to a sink
that overwrites them by word.  Since totals, not increments, are written,
replaying a micro-batch after a failure writes the same values again, and
a restart from the checkpoint continues the totals where they stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.words import word_counts
from eventflow.sinks.upsert import hash_upsert, sql_upsert
from eventflow.sources.tables import read_table_stream
from eventflow.streaming.runner import run_available


def word_totals_stream(lines: DataFrame, value: str = "value") -> DataFrame:
    """Running totals per word over a line stream (emit in update mode)."""
    return word_counts(lines, value)


def sql_sink(connect: Callable[[], object], table: str = "word_counts", dialect: str = "sqlite"):
    """foreachBatch function upserting (word, n) into a SQL table keyed by word."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        sql_upsert(batch.select("word", "n"), connect, table, ["word"], ["n"], dialect)

    return write


def hash_sink(client_factory: Callable[[], object], hash_name: str):
    """foreachBatch function setting word -> total in one key-value hash."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        fields = batch.select(F.col("word").alias("field"), F.col("n").cast("string").alias("value"))
        hash_upsert(fields, client_factory, hash_name, "field", "value")

    return write


def run_word_count_upserts(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    lines: DataFrame | None = None,
) -> None:
    """Process every landed text-line file so far, upserting changed totals."""
    source = lines if lines is not None else read_table_stream(spark, landing_dir, "text_lines", max_files_per_trigger)
    writer = (
        word_totals_stream(source)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
