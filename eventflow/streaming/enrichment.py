"""Streaming enrichment of actions with the latest profile update (keyed state).

Both line streams are parsed, tagged and merged; the merged stream is keyed
by id and each id's latest profile is the state.  Within a micro-batch rows
are ordered by (arrival_ts, profiles first, seq); across micro-batches by
batch.  An action is emitted once with the profile it saw and is never
revised, as the broadcast-state pattern requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.lines import parse_actions, parse_profiles
from eventflow.functions.text import render_fields
from eventflow.streaming.keyed_state import asof_enrich_stream

PROFILE_SIDE = 0
ACTION_SIDE = 1


def merged_actions_profiles(action_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Parsed actions and profiles in one stream with a side tag."""
    a = parse_actions(action_lines, keep=["seq", "arrival_ts"])
    p = parse_profiles(profile_lines, keep=["seq", "arrival_ts"])
    acts = a.select(
        "id",
        "arrival_ts",
        F.lit(ACTION_SIDE).alias("side"),
        "seq",
        F.col("seq").alias("action_seq"),
        "event_id",
        F.lit(None).cast("string").alias("age"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("bigint").alias("profile_seq"),
    )
    profs = p.select(
        "id",
        "arrival_ts",
        F.lit(PROFILE_SIDE).alias("side"),
        "seq",
        F.lit(None).cast("bigint").alias("action_seq"),
        F.lit(None).cast("string").alias("event_id"),
        "age",
        "city",
        F.col("seq").alias("profile_seq"),
    )
    return acts.unionByName(profs)


def enrich_actions_stream(action_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Each action with the latest earlier profile of its id: action_seq, id,
    event_id, age, city, profile_seq and the rendered line."""
    merged = merged_actions_profiles(action_lines, profile_lines)
    enriched = asof_enrich_stream(
        merged,
        "id",
        ["arrival_ts", "side", "seq"],
        "side",
        ["action_seq", "id", "event_id"],
        ["age", "city", "profile_seq"],
        update_side=PROFILE_SIDE,
    )
    return enriched.select(
        "action_seq", "id", "event_id", "age", "city", "profile_seq",
        render_fields("id", "event_id", "age", "city").alias("line"),
    )
