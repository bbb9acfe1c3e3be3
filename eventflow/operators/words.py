"""Word splitting and word counts over text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.lines import split_words
from eventflow.operators.joins import broadcast_if_small


def words(lines: DataFrame, value: str = "value", keep: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """One row per word; ``position`` (when given) numbers the words from 1."""
    arr = split_words(value)
    if position:
        out = lines.select(*keep, F.posexplode(arr).alias("_pos", "word"))
        return out.select(*keep, (F.col("_pos") + 1).cast("int").alias(position), "word")
    return lines.select(*keep, F.explode(arr).alias("word"))


def word_counts(lines: DataFrame, value: str = "value", count_name: str = "n") -> DataFrame:
    """Case-sensitive count per word (partial counts are combined before the shuffle)."""
    return words(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias(count_name))


def latest_versions(lines: DataFrame, path: str = "path", version: str = "mtime") -> DataFrame:
    """Only the rows of each file's latest version."""
    latest = lines.groupBy(path).agg(F.max(version).alias(version))
    return lines.join(broadcast_if_small(latest), on=[path, version], how="left_semi")
