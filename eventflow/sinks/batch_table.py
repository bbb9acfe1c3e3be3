"""A table that a stream writes one micro-batch at a time.

Every run of a batch writes a folder of its own, and only the last finished
run counts, so a batch that runs again after a failure counts once.

Small folders pile up, so every so many batches the finished ones are merged
into a base: ``from=B/base`` holds all batches before B, and later ones lie
next to it.  A base counts only once Spark has marked it as complete, so
readers see either the old parts or the new base.  Folders behind the newest
base are no longer read and may be expired.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class BatchTable:
    """``merge`` combines the rows of several batches (by default they are just put together).

    With ``replaces`` each batch states the whole table anew and only the last one counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        replaces: bool = False,
        merge_every: int = 100,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.merge = merge or (lambda rows: rows)
        self.replaces = replaces
        self.merge_every = merge_every

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write one micro-batch.  All batches before it must have ended."""
        start = self._start(batch)
        if batch - start >= self.merge_every:
            self.before(batch).write.parquet(f"{self.folder}/from={batch}/base/run={time.time_ns()}")
            start = batch
        rows.write.parquet(f"{self.folder}/from={start}/batch={batch}/run={time.time_ns()}")

    def read(self) -> DataFrame:
        """The rows of all batches so far."""
        return self.before(None)

    def before(self, batch: int | None) -> DataFrame:
        """The rows of all batches before ``batch``."""
        start = self._start(batch)
        parts = self._finished(f"from={start}/batch=*", "batch")
        paths = [p for n, p in sorted(parts.items()) if batch is None or n < batch]
        paths = [*self._finished(f"from={start}/base", "from").values(), *paths]
        if self.replaces:
            paths = paths[-1:]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))

    def next_batch(self) -> int:
        """The number after the last finished batch."""
        start = self._start(None)
        return max([start - 1, *self._finished(f"from={start}/batch=*", "batch")]) + 1

    def _start(self, batch: int | None) -> int:
        """First batch after the newest base that holds nothing of ``batch`` or later ones."""
        bases = self._finished("from=*/base", "from")
        return max([0, *(b for b in bases if batch is None or b <= batch)])

    def _finished(self, pattern: str, name: str) -> dict[int, str]:
        """Last finished run of each matching folder, by the number behind ``name``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{pattern}/run=*/_SUCCESS")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        runs = sorted((str(f.getPath().getParent().toString()) for f in found or []), key=lambda p: int(p.rsplit("=", 1)[1]))
        return {int(re.search(rf"/{name}=(\d+)/", p)[1]): p for p in runs}
