"""Hooks for user code, for the cases no column expression covers.

Everything here runs Python over Arrow batches (never row-at-a-time
serialisation) and keeps Spark in charge of partitioning:

* ``scalar_udf``: a vectorised pandas function as a column expression.
* ``flat_map_udtf``: a Python table function emitting several rows per input.
* ``two_phase_aggregate``: a mergeable accumulator (create / add / merge /
  result).  Each task folds its rows into one accumulator per key, and only
  those partial accumulators are shuffled and merged, so a hot key costs
  one partial per task, not all its rows in one place.
* ``process_partitions``: per-task setup, processing and teardown.
* ``process_keyed``: a function over all rows of one key (batch), for
  keyed logic whose groups are bounded.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventflow.session import ship_package


def scalar_udf(fn: Callable[..., pd.Series], return_type: str | T.DataType) -> Callable[..., Column]:
    """Wrap a pandas Series -> Series function as a vectorised column function."""
    return F.pandas_udf(fn, return_type)


def flat_map_udtf(handler: type, return_type: str):
    """Register a Python table function class (with ``eval``) for lateral use."""
    return F.udtf(handler, returnType=return_type)


class Accumulator(Protocol):
    def create(self) -> Any: ...

    def add(self, acc: Any, rows: pd.DataFrame) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> Any: ...


def two_phase_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    acc: Accumulator,
    result_type: str,
    result_name: str = "result",
    max_states: int = 100_000,
) -> DataFrame:
    """Aggregate with a user accumulator: partials per task, then merged per key.

    A task holds at most ``max_states`` accumulators; when its table is full,
    it passes them on and starts anew, so there may be any number of keys.  The
    partials of a key are merged one by one as they come in key order, so only
    one accumulator is held there.  Null keys form a group.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    key_fields = df.select(*keys).schema.fields
    partial_schema = T.StructType([*key_fields, T.StructField("_acc", T.BinaryType())])
    out_schema = T.StructType([*key_fields, *T.StructType.fromDDL(f"{result_name} {result_type}").fields])
    partial_arrow, out_arrow = to_arrow_schema(partial_schema), to_arrow_schema(out_schema)

    def rows_of(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*found) if found else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def keys_of(batch: pa.RecordBatch) -> list[tuple]:
        return list(zip(*(batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys)))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}
        for batch in batches:
            places: dict[tuple, list[int]] = {}
            for i, key in enumerate(keys_of(batch)):
                places.setdefault(key, []).append(i)
            rows = batch.to_pandas()
            for key, at in places.items():
                if key not in states and len(states) >= max_states:
                    yield rows_of([(*k, pickle.dumps(v)) for k, v in states.items()], partial_arrow)
                    states.clear()
                states[key] = acc.add(states[key] if key in states else acc.create(), rows.iloc[at])
        yield rows_of([(*k, pickle.dumps(v)) for k, v in states.items()], partial_arrow)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, merged = None, None
        for batch in batches:
            done = []
            for key, state in zip(keys_of(batch), batch.column("_acc").to_pylist()):
                if key != now:
                    if now is not None:
                        done.append((*now, acc.result(merged)))
                    now, merged = key, acc.create()
                merged = acc.merge(merged, pickle.loads(state))
            yield rows_of(done, out_arrow)
        if now is not None:
            yield rows_of([(*now, acc.result(merged))], out_arrow)

    partials = df.mapInArrow(partial, partial_schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(final, out_schema)


class PartitionProcessor(Protocol):
    def open(self, partition_id: int) -> None: ...

    def process(self, batch: pd.DataFrame) -> pd.DataFrame: ...

    def close(self) -> None: ...


def process_partitions(df: DataFrame, factory: Callable[[], PartitionProcessor], schema: str) -> DataFrame:
    """Run a processor per task: open once, process every batch, close at the end."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        proc = factory()
        proc.open(ctx.partitionId() if ctx else 0)
        try:
            for pdf in batches:
                yield proc.process(pdf)
        finally:
            proc.close()

    return df.mapInPandas(run, schema)


def process_keyed(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` over all rows of each key (the key's rows meet in one task)."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(fn, schema)


def cogroup_apply(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Hand each key's rows from both inputs to ``fn`` (either side may be empty).

    Use it where the per-key logic is arbitrary code; for collecting or
    aggregating both sides, ``operators.joins.cogroup_window`` stays native.
    """
    ship_package(left.sparkSession)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(fn, schema)
