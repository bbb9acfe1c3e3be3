"""Funnels, common friends and look-ahead against plain Python models, on random made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventflow.operators.funnel import three_step_funnel
from eventflow.operators.graph import friendships, suggest_friends
from eventflow.operators.ordering import HOUR_US, SLICE, Prefix, distinct_in_slices, fit_slice_width, order_slice, with_next, with_prefix
from eventflow.operators.repair import repair_events
from eventflow.operators.return_forecast import DAY_MS, return_probability
from eventflow.plans import users
from eventflow.sources import tables


def test_funnel_equals_a_search_for_ordered_events(spark):
    draw = random.Random(1)
    rows = [(s, draw.choice(["a", "b", "c", "other", None]), draw.randint(0, 9)) for s in range(400) for _ in range(draw.randint(1, 9))]
    rows += [(1000, "b", 1), (1000, "a", 2), (1000, "c", 5), (1000, "b", 9)]  # clicks only before and after
    rows += [(1001, "b", 1), (1001, "a", 2), (1001, "c", 5), (1001, "b", 9), (1001, "b", 5)]  # and one at equal times
    events = spark.createDataFrame(rows, "s long, kind string, t long")
    at = defaultdict(lambda: defaultdict(list))
    for s, kind, t in rows:
        at[s][kind].append(t)
    want = {}
    for s, k in at.items():
        clicks = [b for b in k["b"] if any(a <= b for a in k["a"])]
        want[s] = (min(t for v in k.values() for t in v), bool(k["a"]), bool(clicks), any(b <= c for b in clicks for c in k["c"]))
    got = {r.s: (r.start, r.first, r.second, r.third) for r in three_step_funnel(events, "s", "kind", "t", "abc").collect()}
    assert got == want and not want[1000][3] and want[1001][3]


@pytest.mark.parametrize("block", [3, 1000])
def test_suggestions_equal_brute_force(spark, block):
    draw = random.Random(2)
    pairs = [(draw.randint(1, 40), draw.randint(1, 40)) for _ in range(120)] + [(99, i) for i in range(1, 30)]  # 99 is popular
    edges = friendships(spark.createDataFrame([*pairs, (None, 5), (5, None), pairs[0]], "a long, b long"), "a", "b")
    friends = defaultdict(set)
    for a, b in pairs:
        if a != b:
            friends[a].add(b)
            friends[b].add(a)
    want = set()
    for u in friends:
        common = Counter(v for f in friends[u] for v in friends[f] if v != u and v not in friends[u])
        best = sorted(common, key=lambda v: (-common[v], v))[:4]
        want |= {(u, i + 1, v, common[v]) for i, v in enumerate(best)}
    assert set(map(tuple, suggest_friends(edges, k=4, block=block).collect())) == want


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_next_row_is_found_across_slices(spark, width):
    draw = random.Random(3)
    rows = [(draw.choice([1, 2, None]), t, draw.choice("xyz")) for t in draw.sample(range(-50, 500), 120)]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    want = {}
    for k in (1, 2, None):
        own = sorted((t, v) for key, t, v in rows if key == k)
        want.update(zip(((k, t) for t, _ in own), [*own[1:], None]))
    got = {(r.k, r.t): r.next and tuple(r.next) for r in with_next(df, ["t"], ["t", "v"], keys=["k"], slice_width=width).collect()}
    assert got == want


def test_slices_fit_rows_that_all_arrive_in_one_hour(spark):
    busy = spark.range(40_000).select("id", F.timestamp_micros(F.col("id") * 50_000).alias("at"))  # 33 minutes
    width = fit_slice_width(busy, "at")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = busy.count() / tasks
    sliced = busy.withColumn(SLICE, order_slice(busy, "at", width)).repartition(tasks, SLICE)
    assert sliced.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 2 * share
    total = [Prefix("total", "sum", "id")]
    fitted, hourly = (with_prefix(busy, ["at"], total, slice_width=w).select("id", "total") for w in (width, HOUR_US))
    assert fitted.exceptAll(hourly).count() == 0 and fitted.count() == 40_000
    calm = spark.range(5_000).select(F.timestamp_seconds(F.col("id") * 3_600).alias("at"))
    assert fit_slice_width(calm, "at") == fit_slice_width(calm.limit(0), "at") == HOUR_US


def test_equal_rows_count_once_in_their_slice(spark):
    draw = random.Random(4)
    rows = [tuple(draw.choice([None, *range(3)]) for _ in range(3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k long, t long, v long").repartition(5)
    once = distinct_in_slices(df, "t", ["k"], slice_width=2)
    assert sorted(map(str, once.select("k", "t", "v").collect())) == sorted(map(str, df.distinct().collect()))
    tasks = once.withColumn("task", F.spark_partition_id()).groupBy(SLICE, "k").agg(F.count_distinct("task").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] == 1
    assert distinct_in_slices(df.limit(0), "t", ["k"]).count() == 0


def test_daily_activity_of_odd_rows(spark, scratch):
    day = users.DAY_MS
    # made-up events: seq, guid, session, kind, time, info
    events = [
        (1, 7, "A", "appLaunch", 5, {"x": "1", "y": None}),
        (2, 7, "A", "appLaunch", 5, {"y": None, "x": "1"}),  # the first one again
        (3, 7, "A", "appLaunch", 5, {"x": "1"}),
        (4, 7, "A", "appLaunch", 5, {}),
        (5, 7, "A", "appLaunch", 5, None),
        (6, 7, "A", "appLaunch", 5, None),  # the one before again
        (7, 7, None, "A", 5, None),
        (8, 7, "A", None, 5, None),
        (9, 7, None, None, day, None),
        (10, None, "A", "appLaunch", 5, None),
    ]
    # made-up page views, one of them landed twice
    lines = ["7,e1,5,p1,30", "7,e1,5,p1,30,,", " 7 ,e1,5,p1,31", "7,,5,,2", "8,e1,-1,p1,4", "x,e1,5,p1,30", "7,e1,5", ""]
    made = {
        "app_events": [(*e, e[4], 0) for e in events],
        "page_event_lines": [("f", i, value, None) for i, value in enumerate(lines)],
        "profile_snapshot": [("7", "40", "Ubrich", None)],
    }
    for name, rows in made.items():
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(tables.table_path(scratch, name))
    assert sorted(map(tuple, users.user_daily_activity(spark, scratch).collect())) == [
        (7, 0, 6, 4, 3, 63, "40", "Ubrich"), (7, day, 1, 0, 0, 0, "40", "Ubrich"), (8, -day, 0, 0, 1, 4, None, None),
    ]


@pytest.mark.parametrize("width", [7, 50_000, users.HOUR_MS])
def test_transitions_of_odd_rows(spark, scratch, width):
    draw = random.Random(5)
    # made-up page views, many of them landed twice, some at equal times
    views = {(draw.choice([1, 2, 0]), draw.choice(["e1", ""]), 9_000 * draw.randint(-30, 90), draw.choice(["a", "b", ""]), 1) for _ in range(300)}
    lines = [",".join(map(str, v)) for v in [*views, *list(views)[:99]]] + [",e1,5,a,1", "1,e1,x,a,1", "", None]
    rows = [("f", i, line, None) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, tables.SCHEMAS["page_event_lines"]).write.parquet(tables.table_path(scratch, "page_event_lines"))
    found = defaultdict(list)
    for guid in range(3):
        own = sorted((t, page) for g, _, t, page, _ in views if g == guid)
        for (t, page), (later, following) in zip(own, own[1:]):
            if later - t <= 30_000:
                found[page, following].append(guid)
    got = {(r.from_page, r.to_page): (r.n, r.users) for r in users.page_transitions(spark, scratch, width).collect()}
    assert got == {pages: (len(who), len(set(who))) for pages, who in found.items()}


def test_repaired_events_keep_one_row_per_event(spark):
    # made-up events: seq, guid, session, kind, time, info
    rows = [
        (1, None, "A", "\tADCLICK ", 5, {"x": "1", "y": "2"}),
        (2, 7, "A", "adClick", 5, {"y": "2", "x": "1"}),
        (3, 7, "B", "adShow", 6, None),
        (4, 8, "B", "adShow", 6, None),
        (5, None, "B", "adShow", 6, {}),
        (6, None, None, " nothing ", 6, None),
        (7, 9, "C", None, 6, None),
    ]
    events = spark.createDataFrame(rows, "seq long, guid long, session_id string, event_id string, ts_ms long, event_info map<string,string>")
    got = {(r.seq, r.guid, r.event_id, r.reason) for r in repair_events(events).collect()}
    assert got == {
        (1, 7, "adClick", None), (3, 7, "adShow", None), (4, 8, "adShow", None),
        (5, None, "adShow", "user"), (6, None, " nothing ", "kind"), (7, 9, None, "kind"),
    }
    assert repair_events(events.limit(0)).count() == 0


def test_forecast_uses_known_rows_only_and_beats_chance(spark, sf_mid):
    cutoff = users.FORECAST_CUTOFF_MS
    events = tables.app_events(spark, sf_mid).select("guid", "session_id", "ts_ms", "recv_ms")
    known = events.where((F.col("ts_ms") < cutoff) & (F.col("recv_ms") < cutoff))
    chance = {r.guid: r.probability for r in return_probability(known, cutoff).collect()}
    judged = users.user_return_forecast(spark, sf_mid).collect()
    assert {r.guid: r.probability for r in judged} == chance and all(0 <= p <= 1 for p in chance.values())
    came, away = ([r.probability for r in judged if r.returned == y] for y in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in came for b in away) > 0.6 * len(came) * len(away)
    assert return_probability(events.limit(0), cutoff).count() == 0
    only = spark.createDataFrame([(1, None, cutoff - 40 * DAY_MS, cutoff - 1)], events.schema)
    assert [0 <= r.probability <= 1 for r in return_probability(only, cutoff).collect()] == [True]
