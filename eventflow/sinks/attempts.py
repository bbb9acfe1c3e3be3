"""Micro-batches written so that one that runs again counts once.

Every run of a batch writes a folder of its own, and readers take the last
one, so nothing is overwritten and nothing is doubled.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import broadcast_if_small


def attempt_path(folder: str, batch: int) -> str:
    """A new folder under ``folder`` for one run of ``batch``."""
    return f"{folder.rstrip('/')}/batch={batch}/attempt={time.time_ns()}"


def read_last_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of every batch's last run."""
    parts = spark.read.parquet(folder)
    last = parts.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return parts.join(broadcast_if_small(last), ["batch", "attempt"]).drop("batch", "attempt")
