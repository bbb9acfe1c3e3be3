"""Watching a folder: emit every new version of a file, in full, once.

A version is a (path, modification time) pair.  Each poll lists the folder,
reads the versions that the manifest lacks, writes their lines to a folder
of its own and then records in the manifest what it read.  Readers take
only the polls that the manifest names, so a poll that stopped in between
leaves nothing behind that counts, and the next one emits its versions.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import broadcast_if_small
from eventflow.session import materialize
from eventflow.sources.files import lines_per_split, number_lines, read_split_lines

MANIFEST_SCHEMA = "path STRING, mtime TIMESTAMP, poll BIGINT"


def list_versions(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """(path, mtime) of every file under ``folder``; file contents are not read."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return listing.select(F.col("_metadata.file_path").alias("path"), F.col("modificationTime").alias("mtime"))


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Emitted versions so far (empty when the manifest does not exist yet)."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def unseen(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows with a (path, mtime) that is not in the manifest."""
    return rows.join(broadcast_if_small(manifest.select("path", "mtime")), ["path", "mtime"], "left_anti")


def emitted_lines(spark: SparkSession, manifest_path: str, output_path: str) -> DataFrame:
    """(path, mtime, line_no, value) of every version emitted so far."""
    polls = read_manifest(spark, manifest_path).select("poll").distinct()
    return spark.read.parquet(output_path).join(broadcast_if_small(polls), "poll", "left_semi").drop("poll")


def poll_once(spark: SparkSession, folder: str, manifest_path: str, output_path: str, glob: str = "*") -> int:
    """One poll: emit new versions to ``output_path``, then record them.

    Returns the number of versions emitted.  The manifest gets the versions
    as they were read, so a file that changes after the listing is emitted
    once, and one that changes while it is read is emitted again.
    """
    manifest = read_manifest(spark, manifest_path)
    fresh = unseen(list_versions(spark, folder, glob), manifest)
    before_first = F.date_format(F.min("mtime") - F.expr("INTERVAL 1 SECOND"), "yyyy-MM-dd'T'HH:mm:ss")
    since = fresh.agg(before_first).first()[0]
    if since is None:
        return 0
    rows = read_split_lines(spark, folder, pathGlobFilter=glob, recursiveFileLookup="true", modifiedAfter=since)
    splits = materialize(unseen(lines_per_split(rows), manifest), "file-splits")
    poll = time.time_ns()
    number_lines(rows, splits).write.parquet(f"{output_path.rstrip('/')}/poll={poll}")

    without_lines = fresh.join(splits.select("path").distinct(), "path", "left_anti")
    read = splits.select("path", "mtime").distinct().unionByName(without_lines.select("path", "mtime"))
    read.withColumn("poll", F.lit(poll)).coalesce(1).write.mode("append").parquet(manifest_path)
    return read_manifest(spark, manifest_path).where(F.col("poll") == poll).count()
