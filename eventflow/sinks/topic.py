"""Writing text lines to a message topic (at-least-once delivery)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_records(df: DataFrame, value: Column | str, key: Column | str | None = None) -> DataFrame:
    """Project rows to the (key, value) shape the topic writer expects."""
    v = F.col(value) if isinstance(value, str) else value
    k = F.lit(None).cast("binary") if key is None else (F.col(key) if isinstance(key, str) else key).cast("binary")
    return df.select(k.alias("key"), v.cast("string").alias("value"))


def write_topic(records: DataFrame, brokers: str, topic: str) -> None:
    """Batch write of (key, value) records to ``topic``."""
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


def write_topic_stream(records: DataFrame, brokers: str, topic: str, checkpoint: str):
    """Streaming writer of (key, value) records; replays may duplicate (at least once)."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
