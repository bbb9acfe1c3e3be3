"""Token ids as Parquet files in document order.

Each file holds whole documents in ascending id order: the ids as a
dictionary-encoded list column, and document id, position and length in
delta-encoded columns of their own.  Row groups and pages are small enough
for a reader to fetch a few documents, or the metadata alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventflow.llm.chunk_codec import codec, model_bytes
from eventflow.session import ship_package

_SLICE = 64


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    end_id: int,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path``.

    A null text counts as empty and holds the end id alone.  Documents with
    a null id come first, and documents that share an id follow each other
    in the order of their texts.
    """
    ship_package(docs.sparkSession)
    model = model_bytes(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = codec("tokenizers", model)
        end = np.int32(end_id).tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(at, _SLICE)
                ids = [x + end for x in words.encode(batch.column(1).to_pylist())]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(start + ends[:-1]),
                        pa.array(np.diff(ends)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))),
                    ],
                    names=[id_col, "part", "part_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    id_type = docs.schema[id_col].dataType.simpleString()
    (
        docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange(id_col)
        .sortWithinPartitions(id_col, "text")
        .mapInArrow(encode, f"{id_col} {id_type}, part int, part_start long, n_tokens long, ids array<int>")
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#ids.list.element", "true")
        .option("parquet.dictionary.page.size", str(2 << 20))
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.size", str(page_bytes))
        .option("compression", "zstd")
        .parquet(path)
    )


def read_metadata(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Document id, ``start`` (ids of all documents before it) and ``n_tokens``; no token page is read."""
    return _with_start(spark, path, [id_col, "n_tokens"])


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """As ``read_metadata``, with the ``ids``.  A filter on the document id reaches the page index."""
    return _with_start(spark, path, [id_col, "n_tokens", "ids"])


def _with_start(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row for each task that wrote
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    start = (F.col("first") + F.col("part_start")).alias("start")
    return rows.join(F.broadcast(firsts), "part").select(columns[0], start, *columns[1:])


def with_checksum(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    ship_package(tokens.sparkSession)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            flat, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], names=[id_col, "start", "n_tokens", "ids_crc32"]
            )

    id_type = tokens.schema[id_col].dataType.simpleString()
    return tokens.select(id_col, "start", "n_tokens", "ids").mapInArrow(
        check, f"{id_col} {id_type}, start long, n_tokens long, ids_crc32 long"
    )
