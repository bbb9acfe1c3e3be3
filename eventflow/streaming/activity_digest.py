"""One digest per user and window from the live action and profile lines.

A digest says what the user did in the window and which profile was in force
when it closed.  The latest profile of every user is kept in a table to which
each micro-batch adds only the profiles that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.lines import parse_actions, parse_profiles
from eventflow.sinks.batch_table import BatchTable
from eventflow.streaming.window_close import WINDOW, WindowCloser

SIDES = ("action", "profile")
_DIGEST = f"id STRING, {WINDOW} TIMESTAMP, kinds MAP<STRING,BIGINT>, profile_updates BIGINT, age STRING, city STRING"
_PROFILE = "STRUCT<age: STRING, city: STRING>"


def merged_lines(action_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Parsed lines of both streams: side, id, arrival_ts, seq, event_id and profile."""
    keep = ["seq", "arrival_ts"]
    common = ["id", "arrival_ts", "seq"]
    actions = parse_actions(action_lines, keep=keep).select(
        F.lit("action").alias("side"), *common, "event_id", F.lit(None).cast(_PROFILE).alias("profile")
    )
    profiles = parse_profiles(profile_lines, keep=keep).select(
        F.lit("profile").alias("side"), *common, F.lit(None).cast("string").alias("event_id"), F.struct("age", "city").alias("profile")
    )
    return actions.unionByName(profiles)


def _latest(rows: DataFrame) -> DataFrame:
    """Per id the profile that arrived last, ties to the greater seq."""
    newest = F.max_by(F.struct("profile", "arrival_ts", "seq"), F.struct("arrival_ts", "seq"))
    return rows.groupBy("id").agg(newest.alias("_p")).select("id", "_p.*")


def digest(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Digests of the windows of ``rows``; ``known`` has the profiles in force before them.

    Rows are first counted per user, window and kind.  Only these counts are
    put in order per user, so a very active one costs a row per window.
    """
    kinds = rows.groupBy("id", WINDOW, "side", "event_id").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("profile", F.when(F.col("side") == "profile", F.struct("arrival_ts", "seq"))).alias("profile")
    )
    acted = F.col("side") == "action"
    cells = kinds.groupBy("id", WINDOW).agg(
        F.map_from_entries(F.collect_list(F.when(acted, F.struct("event_id", "n")))).alias("kinds"),
        F.coalesce(F.sum(F.when(~acted, F.col("n"))), F.lit(0)).alias("profile_updates"),
        F.first("profile", ignorenulls=True).alias("profile"),
    )
    so_far = Window.partitionBy("id").orderBy(WINDOW).rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("profile", F.last("profile", ignorenulls=True).over(so_far))
    in_force = F.coalesce("profile", "before")
    return cells.join(known.select("id", F.col("profile").alias("before")), "id", "left").select(
        "id", WINDOW, "kinds", "profile_updates", in_force["age"].alias("age"), in_force["city"].alias("city")
    )


class ActivityDigest(WindowCloser):
    """The digest as a resumable stream; each window is emitted once, after it has closed."""

    def __init__(
        self, action_lines: DataFrame, profile_lines: DataFrame, output_dir: str, checkpoint_dir: str, size_ms: int = 30_000
    ) -> None:
        rows = merged_lines(action_lines, profile_lines)
        super().__init__(rows, SIDES, "arrival_ts", size_ms, self._digest, _DIGEST, output_dir, checkpoint_dir)
        schema = f"id STRING, profile {_PROFILE}, arrival_ts TIMESTAMP, seq BIGINT"
        self.profiles = BatchTable(rows.sparkSession, f"{output_dir}/profiles", schema, merge=_latest)

    def _digest(self, rows: DataFrame, batch: int) -> DataFrame:
        self.profiles.write(_latest(rows.where("side = 'profile'")), batch)
        return digest(rows, self.profiles.before(batch))
