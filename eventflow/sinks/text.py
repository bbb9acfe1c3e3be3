"""Distributed text output: one line per record, with an optional label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labeled(value: Column | str, label: str | None) -> Column:
    """``label> value`` (or the bare value without a label), as console printers show it."""
    v = F.col(value) if isinstance(value, str) else value
    text = F.coalesce(v.cast("string"), F.lit("null"))
    return text if label is None else F.concat(F.lit(f"{label}> "), text)


def write_text(df: DataFrame, value: Column | str, path: str, label: str | None = None, mode: str = "errorifexists") -> None:
    """Write each record as one text line to ``path`` (one file per task)."""
    df.select(labeled(value, label).alias("value")).write.mode(mode).text(path)


def write_text_stream(df: DataFrame, value: Column | str, path: str, checkpoint: str, label: str | None = None):
    """Streaming variant: appends text files under ``path`` every micro-batch."""
    return (
        df.select(labeled(value, label).alias("value"))
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
