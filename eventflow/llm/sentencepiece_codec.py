"""SentencePiece encoding and decoding of whole documents.

Pieces of the supported models never cross a word marker, so each distinct
marked word is segmented once per worker and its ids are joined back by
position (see ``chunk_codec``).  Decoding goes through the library.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventflow.llm.chunk_codec import codec, model_bytes
from eventflow.session import ship_package

_SLICE = 64

OUTPUTS = {
    "n_tokens": ("long", pa.int64()),
    "ids": ("array<int>", pa.list_(pa.int32())),
    "decoded": ("string", pa.string()),
    "ids_sha256": ("string", pa.string()),
    "decoded_sha256": ("string", pa.string()),
}


def encode_and_decode(
    docs: DataFrame,
    model_path: str,
    outputs: tuple[str, ...] = ("n_tokens", "ids", "decoded"),
    id_col: str = "doc_id",
    text_col: str = "text",
    begin_id: int = 1,
    end_id: int = 2,
) -> DataFrame:
    """One row per document: its id and the chosen ``outputs``.

    Every whole text is encoded between ``begin_id`` and ``end_id`` and then
    decoded again.  ``ids_sha256`` hashes the ids as little-endian unsigned
    32-bit integers and ``decoded_sha256`` the decoded text in UTF-8.  A null
    text counts as empty: two ids that decode to an empty text.  Repeated
    rows and null ids are kept as they come, and other columns are left out.
    """
    ship_package(docs.sparkSession)
    model = model_bytes(model_path)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, " + ", ".join(f"{o} {OUTPUTS[o][0]}" for o in outputs)
    decoding = {"decoded", "decoded_sha256"} & set(outputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec("sentencepiece", model)
        begin, end = (array("I", [i]).tobytes() for i in (begin_id, end_id))
        for whole in batches:
            for at in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(at, _SLICE)
                ids = [begin + x + end for x in pieces.encode(batch.column(1).to_pylist())]
                texts = pieces.decode(ids) if decoding else []
                made = {
                    "n_tokens": lambda: [len(x) // 4 for x in ids],
                    "ids": lambda: [np.frombuffer(x, np.int32) for x in ids],
                    "decoded": lambda: texts,
                    "ids_sha256": lambda: [hashlib.sha256(x).hexdigest() for x in ids],
                    "decoded_sha256": lambda: [hashlib.sha256(t.encode()).hexdigest() for t in texts],
                }
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(made[o](), OUTPUTS[o][1]) for o in outputs)],
                    names=[id_col, *outputs],
                )

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)
