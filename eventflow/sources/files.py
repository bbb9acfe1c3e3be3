"""Plain text inputs: files read once, and folders read as line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text file(s) at ``path`` as ``value``, read in parallel splits."""
    return spark.read.text(path)


def read_split_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Lines with path, mtime and the file split they were read from, in order of ``_at`` within it."""
    return spark.read.options(lineSep="\n", **options).text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("mtime"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"),
        "value",
    )


def lines_per_split(rows: DataFrame) -> DataFrame:
    return rows.groupBy("path", "mtime", "_split").agg(F.count(F.lit(1)).alias("_n"))


def number_lines(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """(path, mtime, line_no, value) of the lines whose split is in ``splits``.

    Lines are numbered within their split and moved on by the lines of
    earlier splits, so no task holds a whole large file.
    """
    earlier = Window.partitionBy("path", "mtime").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    firsts = splits.select("path", "mtime", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("path", "mtime", "_split").orderBy("_at"))
    numbered = rows.join(firsts, ["path", "mtime", "_split"])
    return numbered.select("path", "mtime", (F.col("_before") + within).cast("int").alias("line_no"), "value")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file and 1-based line number; large files are read in parallel splits."""
    rows = read_split_lines(spark, path)
    return number_lines(rows, lines_per_split(rows)).select(F.col("path").alias("file"), "line_no", "value")


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files landing in ``folder`` as a stream of lines, with the file they came from."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("value", F.col("_metadata.file_path").alias("file"))
