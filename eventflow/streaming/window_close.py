"""Work on whole windows of several streams, done once each window has closed.

Rows of all inputs wait in a table until every input has moved past the end
of their window.  They are then handed to a function together, and what it
returns is final.  A silent input holds the others back until ``end``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.joins import tumbling_start_ts
from eventflow.sinks.batch_table import BatchTable
from eventflow.streaming.runner import run_available

WINDOW = "window_start"


class WindowCloser:
    """Tumbling windows over the arrival times of merged inputs.

    ``rows`` is a stream with a ``side`` column naming each row's input and
    the timestamp ``time``.  ``on_close`` gets the rows of all windows that
    close in a micro-batch, with their ``window_start``, and the batch number.
    Rows for a window that has closed go to the ``late`` table instead.
    """

    def __init__(
        self,
        rows: DataFrame,
        sides: Sequence[str],
        time: str,
        size_ms: int,
        on_close: Callable[[DataFrame, int], DataFrame],
        result_schema: str,
        output_dir: str,
        checkpoint_dir: str,
    ) -> None:
        self.rows, self.sides, self.time, self.size_ms = rows, list(sides), time, size_ms
        self.on_close = on_close
        self.checkpoint_dir = checkpoint_dir
        spark = rows.sparkSession
        held = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", {WINDOW} TIMESTAMP"
        self.waiting = BatchTable(spark, f"{output_dir}/waiting", held, replaces=True)
        self.late = BatchTable(spark, f"{output_dir}/late", held)
        self.reached = BatchTable(spark, f"{output_dir}/reached", "side STRING, at_ms BIGINT", replaces=True)
        self.closed = BatchTable(spark, f"{output_dir}/closed", result_schema)

    def run_available(self) -> None:
        """Process every row available now, then stop; a later call goes on from there."""
        run_available(self.rows.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", self.checkpoint_dir))

    def _border(self, batch: int) -> int | None:
        """Time that every input had reached before ``batch``; null while one has sent nothing."""
        at = {r["side"]: r["at_ms"] for r in self.reached.before(batch).collect()}  # one row per input
        return min(at[s] for s in self.sides) if all(at.get(s) is not None for s in self.sides) else None

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        new = rows.withColumn(WINDOW, tumbling_start_ts(self.time, self.size_ms))
        reached = rows.groupBy("side").agg(F.max(F.unix_millis(self.time)).alias("at_ms"))
        reached = reached.unionByName(self.reached.before(batch)).groupBy("side").agg(F.max("at_ms").alias("at_ms"))
        self.reached.write(reached, batch)
        late = self._ended(self._border(batch))
        self.late.write(new.where(late), batch)
        self._close(self.waiting.before(batch).unionByName(new.where(~late)), self._ended(self._border(batch + 1)), batch)

    def _ended(self, border: int | None):
        end = F.unix_millis(WINDOW) + self.size_ms
        return F.coalesce(end <= F.lit(border).cast("bigint"), F.lit(False))

    def _close(self, rows: DataFrame, ended, batch: int) -> None:
        self.waiting.write(rows.where(~ended), batch)
        self.closed.write(self.on_close(rows.where(ended), batch), batch)

    def end(self) -> None:
        """End of input: close all windows.

        Should more input come after all, its first batch takes the place of this one.
        """
        batch = self.waiting.next_batch()
        self.closed.write(self.on_close(self.waiting.before(batch), batch), batch)

    def results(self) -> DataFrame:
        """What ``on_close`` returned for every closed window so far."""
        return self.closed.read()
