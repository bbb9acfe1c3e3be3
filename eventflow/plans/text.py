"""Jobs over watched text files (``text_lines``) and user JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import upper_full
from eventflow.operators.words import latest_versions, word_counts, words
from eventflow.sources import tables
from eventflow.sources.file_watch import MANIFEST_SCHEMA, unseen


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive word counts over the current version of every file."""
    current = latest_versions(tables.text_lines(spark, tables_dir).select("path", "mtime", "value"))
    return word_counts(current).select("word", "n")


def running_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals over every landed line, each file version counted in full.

    This is the table a streaming upsert job holds after all input.
    """
    return word_counts(tables.text_lines(spark, tables_dir).select("value")).select("word", "n")


def word_count_jdbc_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final SQL table of the streaming word-count upsert job: (word, n)."""
    return running_word_totals(spark, tables_dir)


def word_count_kv_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final key-value hash of the streaming word-count job: field -> total as text."""
    totals = running_word_totals(spark, tables_dir)
    return totals.select(F.col("word").alias("field"), F.col("n").cast("string").alias("value"))


def line_stream_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence, numbered within its line."""
    lines = tables.text_lines(spark, tables_dir)
    return words(lines, keep=["path", "mtime", "line_no"], position="word_no").select(
        "path", "mtime", "line_no", "word_no", "word"
    )


def file_watch_reemit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file version emitted once, in full, against an empty manifest."""
    lines = tables.text_lines(spark, tables_dir)
    manifest = spark.createDataFrame([], MANIFEST_SCHEMA)
    return unseen(lines, manifest).select("path", "mtime", "line_no", "value")


def user_info_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User JSON lines read as plain text and upper-cased whole, keys included."""
    return tables.user_info_lines(spark, tables_dir).select("file", upper_full("value").alias("line"))
