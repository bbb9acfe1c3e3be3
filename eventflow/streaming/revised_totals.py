"""Hourly totals of a live log that arrives over several lanes, published when due and revised when late rows come.

Each lane's mark is the greatest event time it has delivered.  After each
epoch of arrival time (an hour) the watermark rises to the smallest mark of
the lanes that delivered rows in it, so a silent lane holds nobody back.  An
hour's total is published once the watermark has passed its end, and again
after each later epoch that brings it rows.

Rows are counted at once into cells of (epoch, lane, hour).  Everything else is
worked out from these few cells, so neither results nor restarts depend on
how the input is cut into triggers.  An epoch is complete, and its totals are
published, as soon as a row of a later one arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.time_windows import tumbling_start
from eventflow.sinks.batch_table import BatchTable
from eventflow.streaming.runner import run_available

CELLS = "batch_ms BIGINT, lane INT, hour_start_ms BIGINT, n BIGINT, high BIGINT"
TOTALS = "hour_start_ms BIGINT, revision INT, batch_ms BIGINT, n BIGINT"


def _merged(cells: DataFrame) -> DataFrame:
    return cells.groupBy("batch_ms", "lane", "hour_start_ms").agg(F.sum("n").alias("n"), F.max("high").alias("high"))


def _first_due(cells: DataFrame, hour_ms: int) -> DataFrame:
    """Epoch after which each hour holds rows and the watermark has passed its end; null if that is still to come."""
    lanes = cells.groupBy("batch_ms", "lane").agg(F.max("high").alias("high"))
    marks = lanes.select("batch_ms", F.max("high").over(Window.partitionBy("lane").orderBy("batch_ms")).alias("mark"))
    slowest = marks.groupBy("batch_ms").agg(F.min("mark").alias("mark"))
    none = F.lit(None).cast("bigint")
    # Epochs lie at the watermark they reached and hours at their end, so an hour looks ahead for its epoch.
    epochs = slowest.select(
        F.max("mark").over(Window.orderBy("batch_ms")).alias("at"), "batch_ms", none.alias("hour_start_ms"), none.alias("since")
    )
    hours = cells.where("hour_start_ms IS NOT NULL").groupBy("hour_start_ms").agg(F.min("batch_ms").alias("since"))
    hours = hours.select((F.col("hour_start_ms") + hour_ms).alias("at"), none.alias("batch_ms"), "hour_start_ms", "since")
    ahead = Window.orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    passed = epochs.unionByName(hours).withColumn("passed", F.min("batch_ms").over(ahead)).where("hour_start_ms IS NOT NULL")
    return passed.select("hour_start_ms", F.when(F.col("passed").isNotNull(), F.greatest("passed", "since")).alias("due"))


def publications(cells: DataFrame, hour_ms: int, last_epoch: int | None = None) -> DataFrame:
    """Every publication that complete epochs lead to; hours still open are published under ``last_epoch`` if given."""
    due = _first_due(cells, hour_ms).withColumn("due", F.coalesce("due", F.lit(last_epoch).cast("bigint"))).where("due IS NOT NULL")
    brought = cells.select("hour_start_ms", "batch_ms", "n")
    brought = brought.unionByName(due.select("hour_start_ms", F.col("due").alias("batch_ms"), F.lit(0).cast("bigint").alias("n")))
    by_epoch = Window.partitionBy("hour_start_ms").orderBy("batch_ms")
    totals = brought.groupBy("hour_start_ms", "batch_ms").agg(F.sum("n").alias("n")).withColumn("n", F.sum("n").over(by_epoch))
    published = totals.join(due, "hour_start_ms").where("batch_ms >= due")
    return published.select("hour_start_ms", F.row_number().over(by_epoch).alias("revision"), "batch_ms", "n")


class RevisedHourlyTotals:
    """Publishes totals of ``events`` (``ts_ms``, ``recv_ms`` and ``lane``) to a table that only grows.

    A row whose epoch is complete already is taken into the newest one.  Rows
    without an event time belong to no hour.
    """

    def __init__(self, events: DataFrame, output_dir: str, checkpoint_dir: str, hour_ms: int = 3_600_000) -> None:
        self.events, self.checkpoint_dir, self.hour_ms = events, checkpoint_dir, hour_ms
        self.cells = BatchTable(events.sparkSession, f"{output_dir}/cells", CELLS, merge=_merged)
        self.published = BatchTable(events.sparkSession, f"{output_dir}/published", TOTALS)

    def run_available(self) -> None:
        """Process every event available now, then stop; a later call goes on from there."""
        run_available(self.events.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", self.checkpoint_dir))

    def _newest(self, batch: int) -> int | None:
        """The epoch that was still filling before ``batch``."""
        return self.cells.before(batch).agg(F.max("batch_ms")).first()[0]

    def write_batch(self, events: DataFrame, batch: int) -> None:
        filling = self._newest(batch)
        epoch = F.greatest(tumbling_start("recv_ms", self.hour_ms), F.lit(filling).cast("bigint"))
        hour = tumbling_start("ts_ms", self.hour_ms)
        cells = events.groupBy(epoch.alias("batch_ms"), "lane", hour.alias("hour_start_ms"))
        self.cells.write(cells.agg(F.count(F.lit(1)).alias("n"), F.max("ts_ms").alias("high")), batch)
        complete = self.cells.before(batch + 1).where(F.col("batch_ms") < F.lit(self._newest(batch + 1)))
        new = F.lit(True) if filling is None else F.col("batch_ms") >= filling
        self.published.write(publications(complete, self.hour_ms).where(new), batch)

    def end(self) -> None:
        """End of input: complete the newest epoch and publish every hour that is still open.

        Should more input come after all, its first batch takes the place of this one.
        """
        batch = self.cells.next_batch()
        last = self._newest(batch)
        totals = publications(self.cells.before(batch), self.hour_ms, last)
        self.published.write(totals.where(F.col("batch_ms") == F.lit(last)), batch)

    def results(self) -> DataFrame:
        """All publications so far."""
        return self.published.read()
