"""Dimension history: versions of a record with the time span in which each held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.ordering import Prefix, with_next, with_prefix


def version_spans(
    versions: DataFrame, key: str, start: str, values: Sequence[str], end: str = "valid_to", slice_width: int | None = None
) -> DataFrame:
    """Versions that changed any of ``values``, each with the ``start`` of its successor as ``end``.

    ``versions`` has at most one row per ``key`` and ``start``.  Nulls equal
    each other and differ from empty texts.  The current version has no end.
    Both passes are sliced by time, so a key that changes very often is
    spread over many tasks.
    """
    state = F.struct(*values)
    seen = with_prefix(versions, [start], [Prefix("_before", "last", state, inclusive=False)], [key], slice_width)
    changed = seen.where(~F.col("_before").eqNullSafe(state)).drop("_before")
    followed = with_next(changed, [start], [start], "_next", [key], slice_width)
    return followed.select(key, start, F.col(f"_next.{start}").alias(end), *values)
