"""User-code hooks, line readers and strict parsing."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventflow.functions.lines import parse_page_events
from eventflow.functions.sketches import RelativeQuantiles
from eventflow.operators.user_code import flat_map_udtf, process_keyed, process_partitions, scalar_udf, two_phase_aggregate
from eventflow.plans.page_events import page_duration_quantiles
from eventflow.sources import tables
from eventflow.sources.files import read_numbered_lines, read_text_lines


def test_two_phase_aggregate_with_a_hot_key(spark):
    class MeanAccumulator:
        """Mergeable mean: (sum, count) pairs."""

        def create(self):
            return (0, 0)

        def add(self, acc, rows):
            return (acc[0] + int(rows["v"].sum()), acc[1] + len(rows))

        def merge(self, a, b):
            return (a[0] + b[0], a[1] + b[1])

        def result(self, acc):
            return acc[0] / acc[1]

    rows = [(1 if i % 3 else 2, i) for i in range(300)]
    df = spark.createDataFrame(rows, "k BIGINT, v BIGINT").repartition(7)
    got = {r["k"]: r["result"] for r in two_phase_aggregate(df, ["k"], MeanAccumulator(), "double").collect()}
    want = pd.DataFrame(rows, columns=["k", "v"]).groupby("k")["v"].mean().to_dict()
    assert got == pytest.approx(want)


def test_aggregate_with_more_keys_than_a_task_holds(spark):
    big = 1 << 60  # would change if keys went through floating point
    rows = [(None if i % 50 == 0 else big + i % 997, None if i % 7 == 0 else i % 400 - 5) for i in range(20_000)]
    df = spark.createDataFrame(rows, "k BIGINT, v INT").repartition(3)
    sketch = RelativeQuantiles("v", (0.5, 0.99))
    got = two_phase_aggregate(df, ["k"], sketch, "array<double>", max_states=10).collect()
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).extend([] if v is None else [max(v, 0)])
    assert len(got) == len(groups) == 998
    for r in got:
        values = sorted(groups[r["k"]])
        exact = [values[math.ceil(q * len(values)) - 1] for q in (0.5, 0.99)] if values else None
        assert r["result"] == (exact and pytest.approx(exact, rel=0.0101))
    assert two_phase_aggregate(df.limit(0), ["k"], sketch, "array<double>").count() == 0


def test_page_quantiles_are_near_the_exact_ones(spark, sf_small):
    views = parse_page_events(tables.page_event_lines(spark, sf_small)).toPandas()
    exact = views.groupby("page_id")["duration"].apply(lambda v: sorted(max(x, 0) for x in v)[math.ceil(0.9 * len(v)) - 1]).to_dict()
    assert {r.page_id: r.p90 for r in page_duration_quantiles(spark, sf_small).collect()} == pytest.approx(exact, rel=0.0101)


def test_partition_and_keyed_processing(spark):
    class Doubler:
        def open(self, partition_id):
            self.pid = partition_id

        def process(self, batch):
            return pd.DataFrame({"v2": batch["v"] * 2})

        def close(self):
            pass

    df = spark.createDataFrame([(i % 4, i) for i in range(40)], "k BIGINT, v BIGINT")
    doubled = process_partitions(df.select("v"), Doubler, "v2 BIGINT")
    assert sorted(r["v2"] for r in doubled.collect()) == [2 * i for i in range(40)]

    def top(pdf):
        return pdf.nlargest(1, "v")

    tops = process_keyed(df, ["k"], top, "k BIGINT, v BIGINT").collect()
    assert sorted((r["k"], r["v"]) for r in tops) == [(0, 36), (1, 37), (2, 38), (3, 39)]


def test_scalar_udf_and_udtf(spark):
    df = spark.createDataFrame([(1,), (2,)], "v BIGINT")
    plus_one = scalar_udf(lambda s: s + 1, "bigint")
    assert sorted(r[0] for r in df.select(plus_one("v")).collect()) == [2, 3]

    class Repeat:
        def eval(self, n: int):
            for i in range(n):
                yield (i,)

    repeat = flat_map_udtf(Repeat, "i: int")
    assert sorted(r["i"] for r in repeat(F.lit(3)).collect()) == [0, 1, 2]


def test_text_readers(spark, scratch):
    path = os.path.join(scratch, "input.txt")
    # the four number lines of a small sample text file
    with open(path, "w") as fh:
        fh.write("12 13 14\n15 16 17\n181\n191")
    assert [r["value"] for r in read_text_lines(spark, path).collect()] == ["12 13 14", "15 16 17", "181", "191"]
    numbered = read_numbered_lines(spark, path).orderBy("line_no").collect()
    assert [(r["line_no"], r["value"]) for r in numbered] == [(1, "12 13 14"), (2, "15 16 17"), (3, "181"), (4, "191")]


def test_strict_parsing_fails_on_a_bad_line(spark):
    good = spark.createDataFrame([("1,e01,10000,p01,10",)], "value STRING")
    assert parse_page_events(good, strict=True).count() == 1
    bad = spark.createDataFrame([("1,e01,10000,p01,10",), ("1,e01,10000,p01",)], "value STRING")
    with pytest.raises(Exception, match="bad page-event line"):
        parse_page_events(bad, strict=True).collect()


def test_cogroup_apply_sees_both_sides(spark):
    from eventflow.operators.user_code import cogroup_apply

    left = spark.createDataFrame([("1", 10), ("1", 11), ("2", 12)], "id STRING, a BIGINT")
    right = spark.createDataFrame([("1", 20), ("3", 21)], "id STRING, b BIGINT")

    def count_both(lhs, rhs):
        key = lhs["id"].iloc[0] if len(lhs) else rhs["id"].iloc[0]
        return pd.DataFrame({"id": [key], "n_left": [len(lhs)], "n_right": [len(rhs)]})

    out = cogroup_apply(left, right, ["id"], count_both, "id STRING, n_left BIGINT, n_right BIGINT").collect()
    assert sorted(tuple(r) for r in out) == [("1", 2, 1), ("2", 1, 0), ("3", 0, 1)]
