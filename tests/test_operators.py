"""Small worked cases of the operators, including slice boundaries and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventflow.functions.lines import classify_page_lines, parse_page_events, split_fields
from eventflow.operators.count_windows import count_sliding, count_tumbling
from eventflow.operators.joins import asof_enrich, window_join
from eventflow.operators.ordering import Prefix, session_summary, with_prefix
from eventflow.operators.time_windows import count_per_window
from eventflow.operators.transforms import SideOutputs, named_transform, union_checked
from eventflow.operators.watermarks import windows_after_late_drop, with_lane_watermark, with_watermark_trace

SLICE_WIDTHS = [1, 3, 8, None]

# Timed page events of the flagship example; the fifth line has a trailing comma.
FLAGSHIP_LINES = [
    "1,e01,10000,p01,10",
    "1,e02,11000,p02,20",
    "1,e02,12000,p03,40",
    "1,e03,20000,p02,10",
    "1,e01,21000,p03,50,",
    "1,e04,22000,p04,10",
    "1,e06,28000,p05,60",
    "1,e07,30000,p02,10",
]


def _lines(spark, values):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("f.csv", i + 1, v, t0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file STRING, line_no INT, value STRING, recv_ts TIMESTAMP")


@pytest.mark.parametrize(
    "text,sep,want",
    [
        ("a  b  ", " ", ["a", "", "b"]),
        (" a", " ", ["", "a"]),
        ("", " ", [""]),
        (" ", " ", []),
        ("a,b,,", ",", ["a", "b"]),
        (",,,", ",", []),
        ("x, ,", ",", ["x", " "]),
    ],
)
def test_split_drops_trailing_empty_fields(spark, text, sep, want):
    got = spark.createDataFrame([(text,)], "v STRING").select(split_fields("v", sep).alias("f")).first()["f"]
    assert got == want


def test_flagship_sliding_counts(spark):
    ev = parse_page_events(_lines(spark, FLAGSHIP_LINES))
    got = {(r["window_start_ms"], r["n"]) for r in count_per_window(ev, "ts_ms", 30000, 10000, ["guid"]).collect()}
    assert got == {(-10000, 3), (0, 7), (10000, 8), (20000, 5), (30000, 1)}


def test_line_classification(spark):
    # made-up dirty lines
    lines = [
        "1,e01,10000,p01,10",
        "1,e01,10000",
        "",
        " , ,",
        "guid,event_id,ts_ms,page_id,duration",
        " 12, e01 , 5 ,p9, 7 ,extra",
        "1,e01,10000,p01,99999999999",
        "1,e01,x,p01,1",
        "-5,e01,1,p01,1",
        "1,e01,10000,p01,\t3",
        "1,e01,10000,p01,,,",
    ]
    out = classify_page_lines(_lines(spark, lines), keep=["line_no"]).orderBy("line_no").collect()
    assert [r["status"] for r in out] == [
        "ok", "short", "empty", "empty", "bad_number", "ok", "bad_number", "bad_number", "ok", "bad_number", "short",
    ]
    six = out[5]
    assert (six["guid"], six["event_id"], six["ts_ms"], six["page_id"], six["duration"]) == (12, " e01 ", 5, "p9", 7)
    valid = parse_page_events(_lines(spark, lines), keep=["line_no"]).orderBy("line_no").collect()
    assert [r["line_no"] for r in valid] == [1, 6, 9]


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_count_windows_and_running_sum(spark, width):
    rows = [(7, i, i) for i in range(1, 14)]
    df = spark.createDataFrame(rows, "k BIGINT, seq BIGINT, v INT")
    tumbling = count_tumbling(df, ["seq"], 10, "v", keys=["k"], slice_width=width).collect()
    assert [(r["window_no"], r["total_duration"]) for r in tumbling] == [(1, 55)]
    sliding = count_sliding(df, ["seq"], 10, 2, "v", keys=["k"], slice_width=width).orderBy("firing_no").collect()
    assert [(r["n"], r["total_duration"]) for r in sliding] == [(2, 3), (4, 10), (6, 21), (8, 36), (10, 55), (10, 75)]
    running = with_prefix(df, ["seq"], [Prefix("s", "sum", "v")], keys=["k"], slice_width=width)
    assert [r["s"] for r in running.orderBy("seq").collect()] == [i * (i + 1) // 2 for i in range(1, 14)]
    unkeyed = count_tumbling(df, ["seq"], 10, "v", slice_width=width).collect()
    assert [(r["window_no"], r["n"], r["total_duration"]) for r in unkeyed] == [(1, 10, 55)]


def test_session_boundary(spark):
    df = spark.createDataFrame([(1, 10000), (1, 40000), (1, 70001)], "k BIGINT, t BIGINT")
    got = session_summary(df, "t", 30000, keys=["k"]).collect()
    assert sorted((r["session_start_ms"], r["session_end_ms"], r["n"]) for r in got) == [
        (10000, 70000, 2),
        (70001, 100001, 1),
    ]


def test_enrichment_takes_latest_earlier_profile(spark):
    facts = spark.createDataFrame(
        [(1, "1", "e1"), (3, "1", "e2"), (5, "1", "e3"), (6, "2", "e4")], "seq BIGINT, id STRING, event_id STRING"
    )
    updates = spark.createDataFrame([(2, "1", "20", "Oslo"), (4, "1", "21", None)], "seq BIGINT, id STRING, age STRING, city STRING")
    out = asof_enrich(facts, updates, "id", ["seq"], ["seq"], ["age", "city"]).orderBy("seq").collect()
    got = [(r["event_id"], r["_latest"]["age"] if r["_latest"] else None, r["_latest"]["city"] if r["_latest"] else None) for r in out]
    assert got == [("e1", None, None), ("e2", "20", "Oslo"), ("e3", "21", None), ("e4", None, None)]


def test_window_join_edges(spark):
    def t(ms):
        return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)

    left = spark.createDataFrame([(1, t(1000)), (1, t(2000)), (2, t(3000)), (3, t(19999))], "id INT, lt TIMESTAMP")
    right = spark.createDataFrame([(1, t(5000)), (3, t(20000))], "id INT, rt TIMESTAMP")
    inner = window_join(left, right, "id", "lt", "rt", 20000).collect()
    assert sorted(r["id"] for r in inner) == [1, 1]
    outer = window_join(left, right, "id", "lt", "rt", 20000, how="left").collect()
    assert sorted((r["id"], r["rt"] is None) for r in outer) == [(1, False), (1, False), (2, True), (3, True)]


def test_late_rows_skip_closed_windows(spark):
    lines = FLAGSHIP_LINES + ["1,e01,15000,p01,1", "1,e01,100000,p01,1"]
    df = _lines(spark, lines)
    ev = parse_page_events(df, keep=["file", "line_no", "recv_ts"])
    traced = with_watermark_trace(ev, ["recv_ts", "file", "line_no"], "ts_ms", 0)
    out = windows_after_late_drop(traced, "ts_ms", 30000, 10000, ["guid"]).collect()
    got = {r["window_start_ms"]: (r["n"], r["dropped"]) for r in out}
    assert [got[s][0] for s in (-10000, 0, 10000, 20000, 30000)] == [3, 7, 9, 5, 1]
    assert got[-10000][1] == 1


def test_lane_watermark_waits_for_every_lane(spark):
    rows = [(1, 0, 100), (2, 1, 50), (3, 0, 200), (4, 1, 40), (5, 1, 300), (6, 0, 10)]
    df = spark.createDataFrame(rows, "seq BIGINT, lane INT, ts BIGINT")
    out = with_lane_watermark(df, ["seq"], "ts", "lane", [0, 1], slice_width=3).orderBy("seq").collect()
    assert [r["watermark_ms"] for r in out] == [None, None, 50, 50, 50, 200]


def test_union_rejects_mismatched_types(spark):
    a = spark.createDataFrame([(1,)], "v STRING")
    b = spark.createDataFrame([(1,)], "v BIGINT")
    with pytest.raises(TypeError):
        union_checked(a, b)
    assert union_checked(a, a).count() == 2


def test_side_outputs_are_declared_once(spark):
    sides = SideOutputs().declare("x", F.col("v") == "a", [F.col("v")])
    with pytest.raises(ValueError):
        sides.declare("x", F.col("v") == "b", [F.col("v")])
    df = spark.createDataFrame([("a",), ("b",)], "v STRING")
    main, out = sides.route(df)
    assert main.count() == 2 and out["x"].count() == 1
    with pytest.raises(KeyError):
        out["y"]


def test_named_transform_checks_declared_type(spark):
    df = spark.createDataFrame([(1,)], "v INT")
    ok = named_transform(df, "double", lambda d: d.select((F.col("v").cast("bigint") * 2).alias("v2")), "v2 BIGINT")
    assert ok.first()["v2"] == 2
    with pytest.raises(TypeError):
        named_transform(df, "double", lambda d: d.select((F.col("v") * 2).alias("v2")), "v2 BIGINT")


def test_sessions_hold_a_hot_repeated_time(spark):
    rows = [(1, 1000)] * 3000 + [(1, 50000), (2, 7)]
    df = spark.createDataFrame(rows, "k BIGINT, t BIGINT")
    got = sorted(tuple(r) for r in session_summary(df, "t", 30000, ["k"]).collect())
    assert got == [(1, 1000, 31000, 3000), (1, 50000, 80000, 1), (2, 7, 30007, 1)]


def test_ordered_scan_spreads_a_hot_key_and_keeps_null_orders(spark):
    from eventflow.operators.ordering import order_slice

    hot = spark.range(3000).selectExpr("1L AS k", "id AS seq", "timestamp_millis(id * 60000) AS at")
    assert hot.select(order_slice(hot, "seq", 500)).distinct().count() == 6
    assert hot.select(order_slice(hot, "at")).distinct().count() == 50
    odd = spark.createDataFrame([(None, None, 1), (None, 5, 2), (1, -7, 4), (1, 5, 8)], "k BIGINT, seq BIGINT, v INT")
    got = with_prefix(odd, ["seq"], [Prefix("s", "sum", "v")], keys=["k"], slice_width=2).collect()
    assert sorted((r["v"], r["s"]) for r in got) == [(1, 1), (2, 3), (4, 4), (8, 12)]
    with pytest.raises(TypeError):
        order_slice(odd.selectExpr("'a' AS name"), "name")


def test_row_transforms_and_placement(spark):
    from eventflow.operators.transforms import filter_rows, flat_map, key_by, map_rows, set_parallelism

    df = spark.createDataFrame([(i,) for i in range(1, 7)], "v INT")
    assert [r["w"] for r in map_rows(df, w=F.col("v") * 2).orderBy("w").collect()] == [2, 4, 6, 8, 10, 12]
    assert [r["v"] for r in filter_rows(df, F.col("v") % 2 == 0).orderBy("v").collect()] == [2, 4, 6]
    same = flat_map(df, F.array("v"), "x")
    assert sorted(r["x"] for r in same.collect()) == [1, 2, 3, 4, 5, 6]
    lines = spark.createDataFrame([("12 13 14",), ("181",)], "value STRING")
    words = flat_map(lines, F.split("value", " "), "word", position="pos")
    assert sorted((r["pos"], r["word"]) for r in words.collect()) == [(0, "12"), (0, "181"), (1, "13"), (2, "14")]
    assert set_parallelism(df, 3).rdd.getNumPartitions() == 3
    assert set_parallelism(df.repartition(6), 2).rdd.getNumPartitions() == 2
    placed = key_by(spark.createDataFrame([(i % 3, i) for i in range(30)], "k INT, v INT"), ["k"], 5)
    parts = placed.select("k", F.spark_partition_id().alias("p")).distinct().groupBy("k").count()
    assert parts.where("count > 1").count() == 0


def test_sessions_split_only_beyond_the_gap_at_cell_borders(spark):
    times = [0, 30_000, 60_001, 60_002, 90_002, 120_002]
    got = session_summary(spark.createDataFrame([(t,) for t in times], "t BIGINT"), "t", 30_000).collect()
    assert sorted(tuple(r) for r in got) == [(0, 60_000, 2), (60_001, 150_002, 4)]


def test_idle_replay_reads_tables_of_several_files(spark, sf_small, scratch):
    from eventflow.sources import tables
    from eventflow.streaming.idle_sessions import replay_folder

    one = tables.table_path(sf_small, "app_events")
    spark.read.parquet(one).repartition(3).write.parquet(f"{scratch}/parts")
    want = sorted(map(tuple, replay_folder(spark, one).collect()))
    assert want and sorted(map(tuple, replay_folder(spark, f"{scratch}/parts").collect())) == want
