"""Turning the raw app event log into a clean table."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.sources.generators import EVENT_KINDS


def repair_events(events: DataFrame) -> DataFrame:
    """Each event once, with its kind spelled right, its user restored, and the ``reason`` why it can't be used.

    * A kind that differs from a known one only in ASCII case or in spaces and tabs around it gets the known spelling.
    * A missing user is taken from the session, if all its other rows name the same one.
    * Copies then agree in all but ``seq``; the first one stays.  The order of ``event_info`` doesn't matter.

    ``reason`` is 'kind' for an unknown kind, else 'user' for a missing user, else null.
    """
    lower = lambda text: F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    spelling = F.create_map(*[F.lit(x) for kind in EVENT_KINDS for x in (kind.lower(), kind)])
    known_kind = F.try_element_at(spelling, lower(F.trim("event_id", F.lit(" \t"))))
    rows = events.select("seq", "guid", "session_id", F.coalesce(known_kind, "event_id").alias("event_id"), "ts_ms", "event_info")

    # Only rows without a user are joined; all others stay where they are.
    users = events.where("guid IS NOT NULL AND session_id IS NOT NULL").groupBy("session_id")
    owners = users.agg(F.min("guid").alias("guid"), F.max("guid").alias("_other")).where("guid = _other").drop("_other")
    restored = rows.where("guid IS NULL").drop("guid").join(owners, "session_id", "left")
    whole = rows.where("guid IS NOT NULL").unionByName(restored)

    content = ["guid", "session_id", "event_id", "ts_ms"]
    copies = whole.groupBy(*content, F.array_sort(F.map_entries("event_info")).alias("_info"))
    once = copies.agg(F.min_by(F.struct("seq", "event_info"), "seq").alias("_first"))
    reason = F.when(~F.coalesce(F.col("event_id").isin(EVENT_KINDS), F.lit(False)), "kind").when(F.col("guid").isNull(), "user")
    return once.select("_first.seq", *content, "_first.event_info", reason.alias("reason"))


def write_loaded(events: DataFrame, folder: str) -> DataFrame:
    """Write repaired events in one pass to ``table=clean`` and ``table=quarantine`` under ``folder``, and read both."""
    table = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    events.withColumn("table", table).write.partitionBy("table").parquet(folder)
    return events.sparkSession.read.schema(events.schema).parquet(folder).select(events.columns)
