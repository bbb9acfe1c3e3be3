"""Jobs over the two line streams: user actions and profile updates.

Actions are ``id,event_id`` lines, profiles ``id,age,city`` lines; ids are
matched as exact text.  ``arrival_ts`` is the processing time of a line and
``seq`` its arrival order within its own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.lines import parse_actions, parse_integer, parse_profiles
from eventflow.functions.text import prefixed, render_fields, upper_full
from eventflow.operators.joins import asof_enrich, cogroup_window, lookup, window_join
from eventflow.operators.transforms import co_map, key_by, union_checked
from eventflow.sources import tables

PREFIX = "p_"


def actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed actions: seq, arrival_ts, id, event_id."""
    return parse_actions(tables.action_lines(spark, tables_dir), keep=["seq", "arrival_ts"])


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed profile updates: seq, arrival_ts, id, age, city."""
    return parse_profiles(tables.profile_lines(spark, tables_dir), keep=["seq", "arrival_ts"])


def action_profile_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (action, profile) pair of one id in the same 20 s processing-time window."""
    a = actions(spark, tables_dir).select(
        F.col("seq").alias("action_seq"), F.col("arrival_ts").alias("a_ts"), "id", "event_id"
    )
    p = profiles(spark, tables_dir).select(
        F.col("seq").alias("profile_seq"), F.col("arrival_ts").alias("p_ts"), "id", "age", "city"
    )
    joined = window_join(a, p, "id", "a_ts", "p_ts", 20_000)
    return joined.select(
        "action_seq",
        "profile_seq",
        "id",
        "event_id",
        "age",
        "city",
        "window_start",
        render_fields("id", "event_id", "id", "age", "city").alias("line"),
    )


def action_profile_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id and 30 s processing-time window, the seqs of both streams' rows."""
    a = actions(spark, tables_dir)
    p = profiles(spark, tables_dir)
    out = cogroup_window(
        a, p, "id", "arrival_ts", "arrival_ts", 30_000,
        left_aggs=[("action_seqs", F.col("seq"))],
        right_aggs=[("profile_seqs", F.col("seq"))],
    )
    return out.select("id", "window_start", "action_seqs", "profile_seqs")


def action_profile_window_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions left-joined to profiles of the same id and 30 s window."""
    a = actions(spark, tables_dir).select(
        F.col("seq").alias("action_seq"), F.col("arrival_ts").alias("a_ts"), "id", "event_id"
    )
    p = profiles(spark, tables_dir).select(
        F.col("seq").alias("profile_seq"), F.col("arrival_ts").alias("p_ts"), "id", "age", "city"
    )
    joined = window_join(a, p, "id", "a_ts", "p_ts", 30_000, how="left")
    profile_text = F.when(
        F.col("profile_seq").isNotNull(), render_fields("id", "age", "city")
    ).otherwise(F.lit("null"))
    line = F.concat(render_fields("id", "event_id"), F.lit(":"), profile_text)
    return joined.select("action_seq", "profile_seq", "id", "event_id", "age", "city", line.alias("line"))


def action_profile_enrich_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each action with the latest profile of its id that arrived before it."""
    a = actions(spark, tables_dir)
    p = profiles(spark, tables_dir)
    enriched = asof_enrich(
        a, p.withColumn("profile_seq", F.col("seq")), "id",
        fact_order=["arrival_ts", "seq"], update_order=["arrival_ts", "seq"],
        payload=["age", "city", "profile_seq"],
    )
    return enriched.select(
        F.col("seq").alias("action_seq"),
        "id",
        "event_id",
        F.col("_latest.age").alias("age"),
        F.col("_latest.city").alias("city"),
        F.col("_latest.profile_seq").alias("profile_seq"),
        render_fields("id", "event_id", F.col("_latest.age"), F.col("_latest.city")).alias("line"),
    )


def action_profile_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each action with age and city from the static profile dimension."""
    a = actions(spark, tables_dir)
    dim = tables.profile_snapshot(spark, tables_dir).select("id", "age", "city")
    joined = lookup(a, dim, "id")
    return joined.select(
        F.col("seq").alias("action_seq"),
        "id",
        "event_id",
        "age",
        "city",
        render_fields("id", "event_id", "age", "city").alias("line"),
    )


def latest_profiles(profile_rows: DataFrame) -> DataFrame:
    """The latest profile per id (greatest arrival_ts, then greatest seq)."""
    latest = F.max_by(F.struct("age", "city", "seq", "arrival_ts"), F.struct("arrival_ts", "seq"))
    return profile_rows.groupBy("id").agg(latest.alias("_p")).select("id", "_p.*")


def profile_state_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile state after all updates: the latest parsed profile per id."""
    return latest_profiles(profiles(spark, tables_dir)).select("id", "age", "city", "seq", "arrival_ts")


def parse_with_tap(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Main output (parsed actions) and a side output of every raw line."""
    every = parse_actions(lines.withColumnRenamed("value", "raw"), value="raw", keep=["seq", "raw"], only_parsed=False)
    main = every.where(F.col("parsed")).select("seq", "id", "event_id")
    side = lines.select("seq", F.col("value").alias("raw"))
    return main, side


def action_parse_tap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every action line with its raw text and, when it parses, id and event."""
    lines = tables.action_lines(spark, tables_dir).withColumnRenamed("value", "raw")
    out = parse_actions(lines, value="raw", keep=["seq", "raw"], only_parsed=False)
    return out.select("seq", "raw", "parsed", "id", "event_id")


def action_keyed_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per action, keyed by user id: integer id and upper-cased event name."""
    a = parse_actions(tables.action_lines(spark, tables_dir), keep=["seq"])
    keyed = key_by(a, ["id"])
    out = keyed.select("seq", parse_integer(F.col("id"), "bigint").alias("id_num"), upper_full("event_id").alias("event_upper"))
    return out.where(F.col("id_num").isNotNull())


def connect_co_map(spark: SparkSession, tables_dir: str, prefix: str = PREFIX) -> DataFrame:
    """Two streams, two functions, one shared prefix: ids times ten, events upper case."""
    a = parse_actions(tables.action_lines(spark, tables_dir), keep=["seq"])

    def ids_times_ten(df: DataFrame) -> DataFrame:
        n = parse_integer(F.col("id"), "bigint")
        scaled = (n.cast("decimal(20,0)") * F.lit(10)).cast("decimal(21,0)").cast("string")
        return df.where(n.isNotNull()).select("seq", F.lit("left").alias("side"), prefixed(prefix, scaled).alias("value"))

    def events_upper(df: DataFrame) -> DataFrame:
        return df.select("seq", F.lit("right").alias("side"), prefixed(prefix, upper_full("event_id")).alias("value"))

    return co_map(a, a, ids_times_ten, events_upper)


def union_prefix(spark: SparkSession, tables_dir: str, prefix: str = PREFIX) -> DataFrame:
    """Both line streams merged (duplicates kept), every line prefixed."""
    a = tables.action_lines(spark, tables_dir).select("seq", "value")
    p = tables.profile_lines(spark, tables_dir).select("seq", "value")
    merged = union_checked(
        a.select(F.lit("action").alias("source"), "seq", "value"),
        p.select(F.lit("profile").alias("source"), "seq", "value"),
    )
    return merged.select("source", "seq", prefixed(prefix, "value").alias("value"))


def stamp_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every action line stamped with the wall-clock time of its processing."""
    return tables.action_lines(spark, tables_dir).select("seq", F.current_timestamp().alias("proc_ts"))
