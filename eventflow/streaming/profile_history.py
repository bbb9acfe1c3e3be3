"""A profile dimension that a stream of updates changes, with all its earlier versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.lines import parse_profiles
from eventflow.operators.versions import version_spans
from eventflow.sinks.batch_table import BatchTable
from eventflow.streaming.runner import run_available

VERSIONS = "id STRING, valid_from TIMESTAMP, seq BIGINT, age STRING, city STRING"


def _latest(versions: DataFrame) -> DataFrame:
    """Of versions with one start only the last written counts; those without ``seq`` come from the snapshot."""
    chosen = F.max_by(F.struct("seq", "age", "city"), F.coalesce("seq", F.lit(-(1 << 63))))
    return versions.groupBy("id", "valid_from").agg(chosen.alias("_v")).select("id", "valid_from", "_v.*")


class ProfileHistory:
    """Versions from ``snapshot`` (id, age, city, updated_ts) and from a stream of ``id,age,city`` lines.

    The stream only adds versions, so updates that arrive out of order, or
    twice, end up in their place.  Spans are worked out when results are read.
    """

    def __init__(self, snapshot: DataFrame, lines: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
        self.snapshot, self.lines, self.checkpoint_dir = snapshot, lines, checkpoint_dir
        self.versions = BatchTable(lines.sparkSession, f"{output_dir}/versions", VERSIONS, merge=_latest)

    def run_available(self) -> None:
        """Process every line available now, then stop; a later call goes on from there."""
        run_available(self.lines.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", self.checkpoint_dir))

    def write_batch(self, lines: DataFrame, batch: int) -> None:
        updates = parse_profiles(lines, keep=["seq", "arrival_ts"]).withColumnRenamed("arrival_ts", "valid_from")
        self.versions.write(_latest(updates), batch)

    def results(self) -> DataFrame:
        """One row per version that changed a profile: ``id``, ``valid_from``, ``valid_to``, ``age`` and ``city``."""
        first = self.snapshot.select("id", F.col("updated_ts").alias("valid_from"), F.lit(None).cast("bigint").alias("seq"), "age", "city")
        return version_spans(_latest(first.unionByName(self.versions.read())), "id", "valid_from", ["age", "city"])
