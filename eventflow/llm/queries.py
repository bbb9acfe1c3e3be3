"""The corpus operators with production parameters: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.llm import (
    chat_format,
    decontaminate,
    exact_topk,
    jaccard_join,
    pii_surrogates,
    secret_scan,
    sentencepiece_codec,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
)
from eventflow.session import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with begin and end ids and decoded again, as digests."""
    return sentencepiece_codec.encode_and_decode(
        table(spark, tables_dir, "documents"),
        tokenizer_file("piece_bpe_32k.model"),
        outputs=("n_tokens", "ids_sha256", "decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document; this run starts its own cache."""
    return token_counts.count_tokens(
        table(spark, tables_dir, "documents"),
        tokenizer_file("piece_bpe_32k.model"),
        scratch_path(spark, "token-counts"),
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids written to token files, then located and checked from them."""
    path = scratch_path(spark, "token-files")
    docs = table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path, end_id=2)
    return token_files.with_checksum(token_files.read_tokens(spark, path))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that no longer one repeats, rendered for training."""
    return chat_format.format_conversations(table(spark, tables_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question and its place."""
    return decontaminate.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products for every vector whose id is divisible by 50."""
    vectors = exact_topk.integer_vectors(table(spark, tables_dir, "embeddings"))
    return exact_topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values that were."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pii_surrogates.replace_personal_data(docs, key="surrogates-2026", count_col="n_replaced")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, chosen by checksum, is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    scores = toxicity.score_documents(docs, model, threshold=0.7)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and the number of its links."""
    return jaccard_join.near_copies(table(spark, tables_dir, "documents"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    return token_alignment.align_tokenizers(
        table(spark, tables_dir, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
        outputs=("groups_sha256",),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document.  A document stands for a repository and its source for the owner."""
    found = secret_scan.scan_secrets(table(spark, tables_dir, "documents"), repository="doc_id", owner="source")
    named = [kind for kind, *_ in secret_scan.NAMED]
    base = F.filter("spans", lambda s: s.kind.isin(named))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in named),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s.example)).cast("long").alias("n_examples"),
    )
