"""Sliding counts that a stream emits once, when their window closes.

The watermark moves between epochs of arrival time (an hour by default), not
between triggers: it is the greatest event time of all earlier epochs less
the allowed delay.  A window closes once the watermark reaches its end; it is
then emitted and never changes.  A row counts in its windows that are still
open when its epoch begins, and the others are recorded as late.

So results don't depend on how a backlog is cut into triggers.  One trigger
may bring a few rows of the present hour or a year of history, and either is
one pass: the epochs' greatest times are aggregated first, and their running
maximum tells each row the watermark it meets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.joins import broadcast_if_small
from eventflow.operators.time_windows import END, START, assign_windows, sliding_starts
from eventflow.sinks.batch_table import BatchTable
from eventflow.streaming.runner import run_available


class ClosingWindowCounts:
    """Counts per key and window of an event stream with ``time`` and ``arrival`` in epoch ms.

    Rows without a key move the watermark and are not counted.  A row whose
    epoch lies before one already seen is taken into the newest epoch.
    """

    def __init__(
        self,
        events: DataFrame,
        output_dir: str,
        checkpoint_dir: str,
        key: str = "guid",
        time: str = "ts_ms",
        arrival: str = "recv_ms",
        size_ms: int = 30_000,
        slide_ms: int = 10_000,
        delay_ms: int = 120_000,
        epoch_ms: int = 3_600_000,
    ) -> None:
        self.events = events
        self.checkpoint_dir = checkpoint_dir
        self.key, self.time, self.arrival = key, time, arrival
        self.size_ms, self.slide_ms, self.delay_ms, self.epoch_ms = size_ms, slide_ms, delay_ms, epoch_ms
        key_type = events.schema[key].dataType.simpleString()
        counts = f"{key} {key_type}, {START} BIGINT, {END} BIGINT, n BIGINT"
        spark = events.sparkSession
        self.emitted = BatchTable(spark, f"{output_dir}/emitted", counts)
        self.running = BatchTable(spark, f"{output_dir}/running", f"{counts}, closed BOOLEAN", replaces=True)
        self.epochs = BatchTable(spark, f"{output_dir}/epochs", "epoch BIGINT, high BIGINT, watermark BIGINT", replaces=True)
        self.late = BatchTable(
            spark, f"{output_dir}/late", f"{key} {key_type}, {time} BIGINT, {arrival} BIGINT, watermark BIGINT, dropped INT"
        )

    def run_available(self) -> None:
        """Process every event available now, then stop; a later call goes on from there."""
        run_available(self.events.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", self.checkpoint_dir))

    def write_batch(self, events: DataFrame, batch: int) -> None:
        newest = self.epochs.before(batch).orderBy(F.desc("epoch")).first()
        epoch = F.col(self.arrival) - F.pmod(self.arrival, F.lit(self.epoch_ms))
        if newest:
            epoch = F.greatest(epoch, F.lit(newest["epoch"]))
        rows = events.select(self.key, self.time, self.arrival, epoch.alias("epoch"))
        self.epochs.write(self._watermarks(rows, newest), batch)
        epochs = self.epochs.before(batch + 1)

        met = rows.where(F.col(self.key).isNotNull()).join(broadcast_if_small(epochs.select("epoch", "watermark")), "epoch")
        closed_for = lambda end: F.coalesce(end <= F.col("watermark"), F.lit(False))
        starts = sliding_starts(self.time, self.size_ms, self.slide_ms)
        dropped = F.size(F.filter(starts, lambda s: closed_for(s + self.size_ms)))
        self.late.write(
            met.select(self.key, self.time, self.arrival, "watermark", dropped.alias("dropped")).where("dropped > 0"), batch
        )

        # The newest epoch may still be filling, so windows close by the watermark it began with.
        last = epochs.orderBy(F.desc("epoch")).first()
        reached = F.lit(last["watermark"] if last else None).cast("bigint")
        windows = assign_windows(met, self.time, self.size_ms, self.slide_ms).where(~closed_for(F.col(END)))
        new = windows.groupBy(self.key, START, END).agg(F.count(F.lit(1)).alias("n"))
        open_before = self.running.before(batch).where("NOT closed").drop("closed")
        total = open_before.unionByName(new).groupBy(self.key, START, END).agg(F.sum("n").alias("n"))
        self.running.write(total.withColumn("closed", F.coalesce(F.col(END) <= reached, F.lit(False))), batch)
        self.emitted.write(self.running.before(batch + 1).where("closed").drop("closed"), batch)

    def _watermarks(self, rows: DataFrame, newest) -> DataFrame:
        """Each epoch's greatest event time and the watermark it begins with; one row per epoch."""
        highs = rows.groupBy("epoch").agg(F.max(self.time).alias("high"))
        if newest:
            reached = None if newest["watermark"] is None else newest["watermark"] + self.delay_ms
            known = [(newest["epoch"], newest["high"]), (newest["epoch"] - 1, reached)]
            known = rows.sparkSession.createDataFrame(known, "epoch BIGINT, high BIGINT")
            highs = highs.unionByName(known).groupBy("epoch").agg(F.max("high").alias("high"))
        earlier = Window.orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
        marked = highs.select("epoch", "high", (F.max("high").over(earlier) - self.delay_ms).alias("watermark"))
        return marked.where(F.col("epoch") >= newest["epoch"]) if newest else marked

    def end(self) -> None:
        """End of input: emit every window that is still open.

        Should more input come after all, its first batch takes the place of this one.
        """
        batch = self.running.next_batch()
        rest = self.running.before(batch).where("NOT closed").drop("closed")
        self.emitted.write(rest, batch)

    def results(self) -> DataFrame:
        """The windows emitted so far, each once."""
        return self.emitted.read()

    def late_rows(self) -> DataFrame:
        """Rows that came too late for ``dropped`` of their windows, with the watermark they met."""
        return self.late.read()
