"""Readers for the platform's raw tables, each with an explicit schema.

Every reader takes the folder that holds the tables; nothing is inferred
from the data.  Selecting columns after these readers prunes the Parquet
scan, and filters on plain columns are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the raw tables, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "app_events": (
        "seq BIGINT, guid BIGINT, session_id STRING, event_id STRING, ts_ms BIGINT, "
        "event_info MAP<STRING,STRING>, recv_ms BIGINT, lane INT"
    ),
    "page_event_lines": "file STRING, line_no INT, value STRING, recv_ts TIMESTAMP",
    "action_lines": "seq BIGINT, arrival_ts TIMESTAMP, value STRING",
    "profile_lines": "seq BIGINT, arrival_ts TIMESTAMP, value STRING",
    "profile_snapshot": "id STRING, age STRING, city STRING, updated_ts TIMESTAMP",
    "text_lines": "path STRING, mtime TIMESTAMP, line_no INT, value STRING",
    "kafka_records": (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT"
    ),
    "user_info_lines": "file STRING, value STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession, landing_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of Parquet files landed in ``landing_dir`` with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_events")


def page_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_event_lines")


def action_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "action_lines")


def profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_lines")


def profile_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_snapshot")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def kafka_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kafka_records")


def user_info_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_info_lines")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw table as a stream, whether it is stored as one file or as a folder of files."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    folder, file = path.rsplit("/", 1)
    if len(files) == 1 and files[0].endswith(f"/{file}"):  # streams read folders only
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)
