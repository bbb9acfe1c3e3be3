"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir) and returns documents for the
next one, which reads them back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.llm import decontaminate, jaccard_join, pii_surrogates, sentencepiece_codec, toxicity
from eventflow.llm.queries import table, tokenizer_file
from eventflow.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score under 0.7."""
    model = toxicity.train(docs, table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model, threshold=0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return jaccard_join.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontaminate.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and their new lengths."""
    replaced = pii_surrogates.replace_personal_data(docs, key="surrogates-2026")
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document between begin and end ids."""
    return sentencepiece_codec.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"), outputs=("n_tokens", "ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
