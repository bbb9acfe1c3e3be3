"""User-defined sinks with per-task setup and teardown.

A writer follows the Structured Streaming ``foreach`` protocol:
``open(partition_id, epoch_id) -> bool``, ``process(row)`` and
``close(error)``.  On streams it is passed to ``writeStream.foreach``; on
batch DataFrames ``write_with`` runs it inside ``mapInPandas``, so each task
opens the writer once before its first row and closes it after its last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventflow.session import ship_package


class TaggedLineWriter:
    """Writes every value twice, bare and prefixed with the task index.

    ``folder`` is a path or URI of any file system that Arrow can open.  Each
    task writes one file under a temporary name and renames it on close, so
    a retried task replaces its earlier attempt instead of adding to it.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._files, folder = FileSystem.from_uri(self.folder)
        self._files.create_dir(folder, recursive=True)
        name = f"part-{epoch_id:05d}-{partition_id:05d}"
        self._task = partition_id
        self._final = f"{folder}/{name}.txt"
        self._partial = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
        self._out = self._files.open_output_stream(self._partial, compression=None, buffer_size=1 << 20)
        return True

    def process(self, value) -> None:
        if hasattr(value, "__fields__"):  # a Row from writeStream.foreach
            value = value[0]
        text = "null" if value is None else str(value)
        self._out.write(f"{text}\n{self._task}> {text}\n".encode())

    def close(self, error) -> None:
        self._out.close()
        if error is None:
            self._files.move(self._partial, self._final)
        else:
            self._files.delete_file(self._partial)


def write_with(
    df: DataFrame,
    writer_factory: Callable[[], object],
    value: str,
    epoch_id: int = 0,
) -> int:
    """Run a foreach-style writer over every task of a batch DataFrame.

    Returns the number of values written.  Rows reach the writer in Arrow
    batches; only the writer's own ``process`` is called per value.
    """

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        writer = writer_factory()
        writer.open(pid, epoch_id)
        n = 0
        error = None
        try:
            for pdf in batches:
                for v in pdf[value].tolist():
                    writer.process(v)
                n += len(pdf)
        except BaseException as exc:
            error = exc
            raise
        finally:
            writer.close(error)
        yield pd.DataFrame({"written": [n]})

    written = df.select(value).mapInPandas(run, "written BIGINT").groupBy().sum("written").collect()[0][0]
    return int(written or 0)
