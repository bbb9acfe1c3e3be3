"""Running streaming queries to a known end.

``run_available`` drains what is available now (``availableNow`` trigger)
and returns when the query stops.  ``run_until_offset`` resumes a query
from its checkpoint until its source has passed a given offset, for
sources such as counters that never run dry.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_available(writer, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` (a DataStreamWriter) with availableNow and wait for it."""
    q = writer.trigger(availableNow=True).start()
    finished = q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if finished is False:
        q.stop()
        raise TimeoutError("streaming query did not finish in time")
    exc = q.exception()
    if exc is not None:
        raise exc
    return q


def _end_offset(q: StreamingQuery) -> int:
    """Offset reached by the query's first source (counters report {'offset': n})."""
    prog = q.lastProgress
    if prog is None:
        return 0
    sources = prog["sources"]
    if not sources:
        return 0
    end = sources[0]["endOffset"]
    if isinstance(end, dict):
        return int(end.get("offset", 0))
    found = re.search(r"offset\W+(\d+)", str(end))
    if found:
        return int(found.group(1))
    try:
        return int(end)
    except (TypeError, ValueError):
        return 0


def run_until_offset(df: DataFrame, out_path: str, checkpoint: str, offset: int, max_runs: int = 100_000) -> int:
    """Append ``df`` to Parquet at ``out_path`` until the source reaches ``offset``.

    Each run resumes from ``checkpoint`` and processes what the source
    offers at that moment; returns the number of runs.
    """
    runs = 0
    while runs < max_runs:
        runs += 1
        writer = df.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
        q = run_available(writer)
        if _end_offset(q) >= offset:
            return runs
    raise RuntimeError("source did not reach the requested offset")

