"""Reports about users, their sessions and the pages they see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.lines import parse_integer, parse_page_events
from eventflow.operators.funnel import three_step_funnel
from eventflow.operators.graph import friendships, suggest_friends
from eventflow.operators.joins import lookup
from eventflow.operators.ordering import SLICE, Prefix, distinct_in_slices, session_summary, with_next, with_prefix
from eventflow.operators.return_forecast import return_probability
from eventflow.operators.time_windows import tumbling_start
from eventflow.sources import tables

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
VISIT_GAP_MS = 30_000
FORECAST_CUTOFF_MS = 1_772_928_000_000  # 2026-03-08 00:00 UTC; the day after it is known, so forecasts can be judged


def _views(spark: SparkSession, tables_dir: str, slice_ms: int = HOUR_MS) -> DataFrame:
    """Valid page views, placed and sorted by slice, user, time and page; lines that landed more than once count once."""
    views = parse_page_events(tables.page_event_lines(spark, tables_dir))
    views = views.withColumn("guid", F.coalesce("guid", F.lit(0)))  # never null in valid views, which Spark can't tell
    return distinct_in_slices(views, "ts_ms", ["guid"], slice_ms, sort_by=[SLICE, "guid", "ts_ms", "page_id"])


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: app events, launches, page views and viewing seconds, with the user's profile.

    Both inputs take one common form, in which repeated deliveries are equal
    rows.  These are removed first and an aggregation adds up, so users
    found in only one input need no outer join.
    """
    events = tables.app_events(spark, tables_dir).where(F.col("guid").isNotNull())
    no_info = F.lit(None).cast(events.select(F.array_sort(F.map_entries("event_info"))).schema[0].dataType)
    common = lambda app, text, number, info: [
        F.lit(app).alias("app"), "guid", "ts_ms", "event_id", text.alias("text"), number.cast("int").alias("number"), info.alias("info")
    ]
    app = events.select(*common(True, F.col("session_id"), F.lit(None), F.array_sort(F.map_entries("event_info"))))
    page = parse_page_events(tables.page_event_lines(spark, tables_dir))
    page = page.select(*common(False, F.col("page_id"), F.col("duration"), no_info))
    once = distinct_in_slices(app.unionByName(page), "ts_ms", ["guid"], HOUR_MS)
    count = lambda condition: F.count(F.when(condition, True))
    days = once.groupBy("guid", tumbling_start("ts_ms", DAY_MS).alias("day_start_ms")).agg(
        count(F.col("app")).alias("app_events"),
        count(F.col("app") & (F.col("event_id") == "appLaunch")).alias("launches"),
        count(~F.col("app")).alias("page_views"),
        F.coalesce(F.sum("number"), F.lit(0)).alias("page_seconds"),
    )
    profiles = tables.profile_snapshot(spark, tables_dir).select("id", "age", "city")
    return lookup(days.withColumn("id", F.col("guid").cast("string")), profiles, "id").drop("id")


def ad_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many sessions showed an ad, led to a click on one, and then to a collected item."""
    events = tables.app_events(spark, tables_dir).where(F.col("session_id").isNotNull())
    reached = three_step_funnel(events, "session_id", "event_id", "ts_ms", ("adShow", "adClick", "itemCollect"))
    count = lambda step: F.count(F.when(F.col(step), True))
    return reached.groupBy(tumbling_start("start", DAY_MS).alias("day_start_ms")).agg(
        F.count(F.lit(1)).alias("sessions"),
        count("first").alias("shown"),
        count("second").alias("clicked"),
        count("third").alias("collected"),
    )


def page_transitions(spark: SparkSession, tables_dir: str, slice_ms: int = HOUR_MS) -> DataFrame:
    """How often users go straight from one page to the next within 30 seconds, for every pair of pages."""
    views = _views(spark, tables_dir, slice_ms).select("guid", "ts_ms", "page_id", SLICE)
    followed = with_next(views, ["ts_ms", "page_id"], ["ts_ms", "page_id"], keys=["guid"], slice_width=slice_ms)
    steps = followed.where(F.col("next.ts_ms") - F.col("ts_ms") <= VISIT_GAP_MS)
    # Counted per user first, so that distinct users need no set.
    by_user = steps.groupBy(F.col("page_id").alias("from_page"), F.col("next.page_id").alias("to_page"), "guid").agg(
        F.count(F.lit(1)).alias("n")
    )
    return by_user.groupBy("from_page", "to_page").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("users"))


def _json_id(value: Column, path: str) -> Column:
    """A whole number, written as one or as decimal text."""
    return parse_integer(F.try_variant_get(value, path, "string"))


def friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten people each user isn't friends with yet, by number of common friends."""
    lines = tables.user_info_lines(spark, tables_dir).select(F.try_parse_json("value").alias("user"))
    listed = lines.select(
        _json_id(F.col("user"), "$.uid").alias("uid"), F.explode(F.try_variant_get("user", "$.friends", "array<variant>")).alias("friend")
    )
    named = listed.select("uid", _json_id(F.col("friend"), "$.fid").alias("fid"))
    return suggest_friends(friendships(named, "uid", "fid"))


def user_top_pages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten pages on which each user spent most time."""
    pages = _views(spark, tables_dir).groupBy("guid", "page_id").agg(F.sum("duration").alias("seconds"), F.count(F.lit(1)).alias("views"))
    best = Window.partitionBy("guid").orderBy(F.desc("seconds"), "page_id")
    ranked = pages.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select("guid", "rank", "page_id", "seconds", "views")


def user_retention_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen on each day, how many came back one, two and more days later."""
    events = tables.app_events(spark, tables_dir).where(F.col("guid").isNotNull())
    days = events.groupBy("guid").agg(F.collect_set(tumbling_start("ts_ms", DAY_MS)).alias("days"))
    first = F.array_min("days")
    active = days.select(first.alias("first_day_ms"), F.explode("days").alias("day"))
    later = ((F.col("day") - F.col("first_day_ms")) / DAY_MS).cast("int")
    counted = active.groupBy("first_day_ms", later.alias("days_later")).agg(F.count(F.lit(1)).alias("users"))
    everyone = F.max("users").over(Window.partitionBy("first_day_ms"))  # all of them are active on the first day
    return counted.select("first_day_ms", "days_later", "users", (F.col("users") / everyone).alias("share"))


def peak_concurrent_users(spark: SparkSession, tables_dir: str, active_ms: int = 30_000) -> DataFrame:
    """Per hour, the greatest number of users active at once, and the first moment at which they were.

    A user is active for ``active_ms`` after each event.  Overlapping spans of
    a user are merged, each span adds one user at its start and takes one away
    at its end, and a running sum over these changes gives the number at any moment.
    """
    events = tables.app_events(spark, tables_dir).where(F.col("guid").isNotNull())
    spans = session_summary(events, "ts_ms", active_ms, ["guid"], start="start", end="end")
    change = lambda at, by: F.struct(at.cast("long").alias("at"), F.lit(by).alias("by"))
    hours = F.sequence(tumbling_start("start", HOUR_MS), F.col("end") - 1, F.lit(HOUR_MS).cast("long"))
    # The first moment of each later hour adds nobody, but may already be its peak.
    marks = F.transform(F.slice(hours, 2, F.size(hours)), lambda h: change(h, 0))
    changes = spans.select(F.inline(F.concat(F.array(change(F.col("start"), 1), change(F.col("end"), -1)), marks)))
    moments = changes.groupBy("at").agg(F.sum("by").alias("by"))
    running = with_prefix(moments, ["at"], [Prefix("users", "sum", "by")], slice_width=HOUR_MS).where(F.col("users") > 0)
    first_peak = F.max(F.struct("users", (-F.col("at")).alias("before")))
    peaks = running.groupBy(tumbling_start("at", HOUR_MS).alias("hour_start_ms")).agg(first_peak.alias("peak"))
    return peaks.select("hour_start_ms", F.col("peak.users").alias("peak_users"), (-F.col("peak.before")).alias("peak_ms"))


def user_return_forecast(spark: SparkSession, tables_dir: str, cutoff_ms: int = FORECAST_CUTOFF_MS) -> DataFrame:
    """For every user known by the cutoff, the forecast that they use the app on the next day, and whether they did."""
    events = tables.app_events(spark, tables_dir).select("guid", "session_id", "ts_ms", "recv_ms")
    next_day = (F.col("ts_ms") >= cutoff_ms) & (F.col("ts_ms") < cutoff_ms + DAY_MS)
    came = events.where(next_day).groupBy("guid").agg(F.lit(True).alias("returned"))
    return return_probability(events, cutoff_ms).join(came, "guid", "left").fillna(False, ["returned"])
