"""Writing one input to several tables: routed side outputs and validation splits.

Each output is a filter and projection of one tagged input.  The tagged
input is persisted (memory, spilling to disk) for the duration of the
writes, so the input is read and parsed once however many tables are
written; on streams the same function runs per micro-batch through
``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.lines import PAGE_STATUS_OK, classify_page_lines
from eventflow.operators.transforms import SideOutputs
from eventflow.sinks.attempts import attempt_path


def write_routed(
    df: DataFrame,
    sides: SideOutputs,
    main_path: str,
    side_paths: Mapping[str, str],
    mode: str = "append",
) -> None:
    """Write the main stream (every row) and each declared side output."""
    unknown = set(side_paths) - set(sides.tags())
    if unknown:
        raise KeyError(f"unknown side output tags {sorted(unknown)}; declared: {sides.tags()}")
    tagged = df.withColumn("_side", sides.tag_column()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged.drop("_side").write.mode(mode).parquet(main_path)
        _, outputs = sides.route(tagged.drop("_side"))
        for tag, path in side_paths.items():
            outputs[tag].write.mode(mode).parquet(path)
    finally:
        tagged.unpersist()


def routed_batch_writer(sides: SideOutputs, main_path: str, side_paths: Mapping[str, str]):
    """``foreachBatch`` function writing routed outputs of every micro-batch.

    ``attempts.read_last_attempts`` reads each table; a batch that runs again counts once.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        places = {tag: attempt_path(path, epoch_id) for tag, path in side_paths.items()}
        write_routed(batch, sides, attempt_path(main_path, epoch_id), places)

    return write


def tapped_batch_writer(split: Callable[[DataFrame], tuple[DataFrame, DataFrame]], main_path: str, tap_path: str):
    """``foreachBatch`` function for a main output and a tap on the same input.

    ``split`` gives both, for example ``plans.actions.parse_with_tap``.  The
    tables are read with ``attempts.read_last_attempts``.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for rows, path in zip(split(batch), (main_path, tap_path)):
                rows.write.parquet(attempt_path(path, epoch_id))
        finally:
            batch.unpersist()

    return write


def write_validated_lines(lines: DataFrame, parsed_path: str, quarantine_path: str, mode: str = "append") -> None:
    """Split landed page-event lines into parsed rows and quarantined rejects."""
    classified = classify_page_lines(lines, keep=["file", "line_no", "recv_ts", "value"]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        ok = F.col("status") == PAGE_STATUS_OK
        classified.where(ok).drop("status", "value").write.mode(mode).parquet(parsed_path)
        classified.where(~ok).select("file", "line_no", "recv_ts", "value", "status").write.mode(mode).parquet(
            quarantine_path
        )
    finally:
        classified.unpersist()
