"""Message-topic input: connector options, offset positions and decoding.

Records have the Kafka source schema (key, value, topic, partition,
offset, timestamp, timestampType).  ``read_topic`` / ``read_topic_batch``
use Spark's Kafka connector; the connector jar must be on the classpath.
The decoding and offset-slicing functions work on any DataFrame of that
shape, such as a table of archived records.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import broadcast_if_small
from eventflow.functions.text import decode_utf8, utf8_ok

Positions = str | Mapping[int, int]


def offsets_json(topic: str, positions: Positions) -> str:
    """Connector option text for 'earliest', 'latest' or per-partition offsets."""
    if isinstance(positions, str):
        if positions not in ("earliest", "latest"):
            raise ValueError("positions must be 'earliest', 'latest' or {partition: offset}")
        return positions
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(positions.items())}})


def read_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting: Positions = "earliest",
    max_offsets_per_trigger: int | None = None,
    skip_lost_offsets: bool = False,
) -> DataFrame:
    """Streaming subscription to ``topic``; progress is kept in the query checkpoint.

    Offsets that expired before they were read stop the query, unless
    ``skip_lost_offsets`` is set.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", offsets_json(topic, starting))
        .option("failOnDataLoss", str(not skip_lost_offsets).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_topic_batch(
    spark: SparkSession, brokers: str, topic: str, starting: Positions = "earliest", ending: Positions = "latest"
) -> DataFrame:
    """Bounded read between start and stop offsets (stop exclusive), for backfills."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", offsets_json(topic, starting))
        .option("endingOffsets", offsets_json(topic, ending))
        .load()
    )


def decode_records(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Record values as text lines; ``ok`` is false for null or invalid UTF-8."""
    return records.select(*keep, decode_utf8("value").alias("line"), utf8_ok("value").alias("ok"))


def usable_lines(records: DataFrame, topic: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decoded lines of one topic, skipping null and undecodable values."""
    rows = records.where(F.col("topic") == F.lit(topic))
    return rows.where(utf8_ok("value")).select(*keep, F.col("value").cast("string").alias("line"))


def quarantined(records: DataFrame) -> DataFrame:
    """Records whose value is null or not valid UTF-8."""
    return records.where(~utf8_ok("value"))


def _positions_frame(spark: SparkSession, positions: Mapping[int, int], name: str) -> DataFrame:
    return spark.createDataFrame([(int(p), int(o)) for p, o in positions.items()], f"partition INT, {name} BIGINT")


def slice_offsets(
    records: DataFrame,
    topic: str,
    starting: Positions | DataFrame = "earliest",
    ending: Positions | DataFrame = "latest",
) -> DataFrame:
    """Records of ``topic`` from the start positions up to the stop positions.

    Positions are 'earliest', 'latest', a {partition: offset} mapping or a
    DataFrame of (partition, offset).  Start is inclusive, stop exclusive,
    as for the connector.  'latest' as a start selects no existing record.
    The positions table has one row per topic partition.
    """
    spark = records.sparkSession
    rows = records.where(F.col("topic") == F.lit(topic))
    if isinstance(starting, str):
        if starting == "latest":
            rows = rows.where(F.lit(False))
    else:
        start_df = starting if isinstance(starting, DataFrame) else _positions_frame(spark, starting, "offset")
        start_df = start_df.select("partition", F.col("offset").alias("_start"))
        rows = rows.join(broadcast_if_small(start_df), "partition").where(F.col("offset") >= F.col("_start")).drop("_start")
    if not isinstance(ending, str):
        end_df = ending if isinstance(ending, DataFrame) else _positions_frame(spark, ending, "offset")
        end_df = end_df.select("partition", F.col("offset").alias("_end"))
        rows = rows.join(broadcast_if_small(end_df), "partition").where(F.col("offset") < F.col("_end")).drop("_end")
    elif ending != "latest":
        raise ValueError("a stop position must be 'latest' or explicit offsets")
    return rows


def earliest_offsets(records: DataFrame, topic: str, skip: int = 0) -> DataFrame:
    """(partition, offset): each partition's earliest offset plus ``skip``."""
    rows = records.where(F.col("topic") == F.lit(topic))
    return rows.groupBy("partition").agg((F.min("offset") + F.lit(skip)).alias("offset"))
