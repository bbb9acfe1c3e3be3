"""Token counts through a cache of content digests.

A count depends on the text and the tokenizer alone.  Counts are stored
under the tokenizer's digest, keyed by the digest of the text as the
tokenizer sees it.  A run joins its documents to the stored counts, encodes
one text of each digest that is missing, and appends those counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.llm.chunk_codec import codec, model_bytes
from eventflow.operators.joins import broadcast_if_small
from eventflow.session import materialize, ship_package

_STORED = "digest binary, n_tokens long"
_SLICE = 64


def stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts, one row per digest; empty where nothing has been stored yet."""
    try:
        rows = spark.read.schema(_STORED).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORED)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame,
    model_path: str,
    cache_dir: str,
    token_limit: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts exclude begin and end ids.  A null text counts as empty: 0 bytes,
    0 tokens.  Repeated rows are kept, and all copies of a text share one
    stored count.  ``cache_dir`` may be shared by many runs and tokenizers;
    two runs that append the same digest at once do no harm.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = model_bytes(model_path)
    stored_at = f"{cache_dir.rstrip('/')}/tokenizer={hashlib.sha256(model).hexdigest()[:32]}"

    # The tokenizer reads its word marker in a text as a space.
    content = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "▁", " ")
    digest = F.unhex(F.sha2(content, 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec("sentencepiece", model)
        for whole in batches:
            for at in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(at, _SLICE)
                counts = [len(x) // 4 for x in pieces.encode(batch.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"]
                )

    texts = docs.select(digest.alias("digest"), content.alias("content"))
    stored = stored_counts(spark, stored_at)
    if not stored.isEmpty():  # look digests up first, so that only texts without a count are moved
        misses = texts.select("digest").distinct().join(stored, "digest", "left_anti")
        texts = texts.join(broadcast_if_small(materialize(misses, "uncounted-digests")), "digest", "left_semi")
    distinct = texts.groupBy("digest").agg(F.first("content").alias("content"))
    distinct.mapInArrow(encode, _STORED).write.mode("append").parquet(stored_at)

    keyed = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        digest.alias("digest"),
    )
    return keyed.join(stored_counts(spark, stored_at), "digest").select(
        id_col, "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit")
    )
