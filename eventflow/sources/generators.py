"""Generated inputs: literal collections, integer ranges, counters, UUIDs, event logs.

All generators are distributed: rows are produced inside the executors
from ``spark.range`` or the rate sources, never built on the driver
(except ``from_collection`` of literal values the caller already holds).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Event kinds of the app event log, in the order the app defines them.
EVENT_KINDS = ["appLaunch", "pageLoad", "adShow", "adClick", "itemShare", "itemCollect", "putBack", "wakeUp", "appClose"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def from_collection(
    spark: SparkSession, values: Iterable | DataFrame, sql_type: str = "bigint", name: str = "value"
) -> DataFrame:
    """Bounded table of the given values (duplicates kept, order open).

    ``values`` is a Python iterable of literals, or a one-column DataFrame
    whose column already holds the values (for collections produced by an
    upstream job, which then never pass through the driver).
    """
    if isinstance(values, DataFrame):
        return values.select(values.columns[0]).select(F.col(values.columns[0]).cast(sql_type).alias(name))
    return spark.createDataFrame([(v,) for v in values], f"{name} {sql_type}")


def sequence(spark: SparkSession, lo: int, hi: int, num_partitions: int | None = None) -> DataFrame:
    """Integers lo..hi, both ends inclusive, split across ``num_partitions`` tasks."""
    return spark.range(lo, hi + 1, 1, num_partitions).select(F.col("id").alias("value"))


def counter_stream(spark: SparkSession, rows_per_batch: int, num_partitions: int | None = None) -> DataFrame:
    """Unbounded counter 1, 2, 3, ... emitting ``rows_per_batch`` values per micro-batch."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
    if num_partitions:
        reader = reader.option("numPartitions", str(num_partitions))
    return reader.load().select((F.col("value") + 1).alias("value"))


def paced_counter_stream(spark: SparkSession, rows_per_second: int, num_partitions: int | None = None) -> DataFrame:
    """Unbounded counter paced by wall-clock time (``rows_per_second``)."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second))
    if num_partitions:
        reader = reader.option("numPartitions", str(num_partitions))
    return reader.load().select((F.col("value") + 1).alias("value"))


def even_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Keep the even values."""
    return df.where(F.col(value) % 2 == 0)


def uuid_source(spark: SparkSession, counts: Mapping[int, int], num_partitions: int | None = None) -> DataFrame:
    """Random version-4 UUID strings; task ``t`` emits ``counts[t]`` of them.

    Rows are generated by ``spark.range`` over the total count, spread over
    ``num_partitions`` tasks; each row is labelled with the logical task
    whose share of ids it falls in.  ``counts`` has one entry per logical
    task (a handful of sources), so only those numbers reach the driver.
    """
    tasks = sorted(counts)
    total = sum(int(counts[t]) for t in tasks)
    ids = spark.range(0, total, 1, num_partitions)
    label: Column | None = None
    upper = 0
    for t in tasks:
        upper += int(counts[t])
        cond = F.col("id") < F.lit(upper)
        label = F.when(cond, F.lit(t)) if label is None else label.when(cond, F.lit(t))
    label = F.lit(None).cast("int") if label is None else label
    return ids.select(F.expr("uuid()").alias("value"), label.cast("int").alias("task"))


def _pick(alphabet: str, h: Column) -> Column:
    return F.substring(F.lit(alphabet), (F.pmod(h, F.lit(len(alphabet))) + 1).cast("int"), 1)


def event_log(spark: SparkSession, n: int, seed: int, num_partitions: int | None = None) -> DataFrame:
    """Synthetic app event-log rows, deterministic in (seed, row number) but ts_ms.

    guid 1..999, a 12-letter upper-case session id, one of the nine event
    kinds, the generation time as ts_ms, and a one-entry attribute map of a
    one-letter key and a two-letter value.
    """
    ids = spark.range(0, n, 1, num_partitions)

    def h(tag: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("id"), F.lit(tag))

    session = F.concat(*[_pick(_UPPER, h(f"s{i}")) for i in range(12)])
    kinds = F.array(*[F.lit(k) for k in EVENT_KINDS])
    kind = F.element_at(kinds, (F.pmod(h("k"), F.lit(len(EVENT_KINDS))) + 1).cast("int"))
    info = F.create_map(_pick(_LETTERS, h("mk")), F.concat(_pick(_LETTERS, h("m1")), _pick(_LETTERS, h("m2"))))
    return ids.select(
        (F.pmod(h("g"), F.lit(999)) + 1).alias("guid"),
        session.alias("session_id"),
        kind.alias("event_id"),
        F.unix_millis(F.current_timestamp()).alias("ts_ms"),
        info.alias("event_info"),
    )
