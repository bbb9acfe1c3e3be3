"""Row-level transforms: projection, filtering, flat maps, routing, unions.

All are thin, typed compositions of native DataFrame operations, so they
work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(ddl: str | T.StructType) -> T.StructType:
    return ddl if isinstance(ddl, T.StructType) else T.StructType.fromDDL(ddl)


def _same_shape(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def named_transform(
    df: DataFrame,
    name: str,
    fn: Callable[[DataFrame], DataFrame],
    output_schema: str | T.StructType,
) -> DataFrame:
    """Apply ``fn`` as a named step whose output type is declared up front.

    The declared schema is checked when the plan is built, before any data
    moves, so a transform that drifts from its declared type fails fast.
    """
    out = df.transform(fn)
    want = _schema(output_schema)
    if not _same_shape(out.schema, want):
        raise TypeError(f"transform {name!r} returned {out.schema.simpleString()}, declared {want.simpleString()}")
    return out.alias(name)


def map_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """One output row per input row with the given columns."""
    return df.select(*[c.alias(n) for n, c in columns.items()])


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows satisfying ``condition`` (pushed to the scan when possible)."""
    return df.where(condition)


def flat_map(df: DataFrame, array_col: Column, name: str, keep: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """Zero or more output rows per input row, one per array element."""
    if position:
        return df.select(*keep, F.posexplode(array_col).alias(position, name))
    return df.select(*keep, F.explode(array_col).alias(name))


def key_by(df: DataFrame, keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Place rows so equal keys share a partition (null keys form one group)."""
    if num_partitions:
        return df.repartition(num_partitions, *keys)
    return df.repartition(*keys)


def set_parallelism(df: DataFrame, n: int) -> DataFrame:
    """Run downstream steps on ``n`` partitions (coalescing when shrinking)."""
    current = df.rdd.getNumPartitions() if not df.isStreaming else None
    if current is not None and n < current:
        return df.coalesce(n)
    return df.repartition(n)


def union_checked(*frames: DataFrame) -> DataFrame:
    """Union keeping duplicates; every input must have the same schema.

    Spark would silently widen mismatching types; streams of different
    record types must not be merged, so this raises instead.
    """
    first = frames[0]
    for other in frames[1:]:
        if not _same_shape(first.schema, other.schema):
            raise TypeError(
                f"union of different record types: {first.schema.simpleString()} vs {other.schema.simpleString()}"
            )
    out = first
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


class SideOutputs:
    """Declared side outputs: each tag is declared once with its projection.

    ``route`` evaluates every rule once per row (first match wins) and
    returns the main stream, which keeps every row, plus one DataFrame per
    tag.  Asking for a tag that was never declared is an error.
    """

    def __init__(self) -> None:
        self._rules: dict[str, tuple[Column, list[Column]]] = {}

    def declare(self, tag: str, condition: Column, projection: Sequence[Column]) -> SideOutputs:
        if tag in self._rules or tag == "main":
            raise ValueError(f"side output {tag!r} declared twice")
        self._rules[tag] = (condition, list(projection))
        return self

    def tags(self) -> list[str]:
        return list(self._rules)

    def tag_column(self) -> Column:
        expr = None
        for tag, (cond, _) in self._rules.items():
            expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
        return expr if expr is not None else F.lit(None).cast("string")

    def route(self, df: DataFrame, tag_name: str = "_side") -> tuple[DataFrame, Mapping[str, DataFrame]]:
        tagged = df.withColumn(tag_name, self.tag_column())
        sides = {
            tag: tagged.where(F.col(tag_name) == F.lit(tag)).select(*proj)
            for tag, (_, proj) in self._rules.items()
        }
        return df, _StrictDict(sides)


class _StrictDict(dict):
    def __missing__(self, key):
        raise KeyError(f"unknown side output tag {key!r}; declared: {sorted(self)}")


def co_map(
    left: DataFrame,
    right: DataFrame,
    left_fn: Callable[[DataFrame], DataFrame],
    right_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a different function to each of two streams and merge the results."""
    return union_checked(left.transform(left_fn), right.transform(right_fn))
