"""The whole corpus pipeline on real tables with one bad document planted for each stage."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def model():
    sentencepiece = pytest.importorskip("sentencepiece")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return sentencepiece.SentencePieceProcessor(model_file=corpus_pipeline.tokenizer_file("piece_bpe_32k.model"))


def test_each_stage_removes_or_mends_its_planted_document(spark, sf_mid, scratch, model):
    docs, labels, benchmark = (corpus_pipeline.table(spark, sf_mid, t) for t in ("documents", "labels", "benchmark"))
    toxic = [r.text for r in docs.join(labels.where("toxic = 1"), "doc_id").where("lang = 'en'").orderBy("doc_id").limit(3).collect()]
    clean = [r.text for r in docs.join(labels.where("toxic = 0"), "doc_id").where("lang = 'en'").orderBy("doc_id").limit(40).collect()]
    draw = random.Random(5)

    def mixed(texts):
        """A new text of the words of others."""
        words = " ".join(texts).split()
        draw.shuffle(words)
        return " ".join(words[:200])

    good, question = mixed(clean), benchmark.orderBy("item_id").first().text
    person = "ann.weber@mail.example"  # made up for the test, like the password below
    planted = {
        900_001: mixed(toxic),
        900_002: good,
        900_003: good + " and so on",
        900_004: f"{mixed(clean)} {question} {mixed(clean)}",
        900_005: f"{mixed(clean)} write to {person} password: ******** {mixed(clean)}",
        900_006: None,
    }
    added = spark.createDataFrame([(i, t, "en", "planted", len(t or "")) for i, t in planted.items()], docs.schema)
    docs.unionByName(added).write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")

    made = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).where(F.col("doc_id") > 900_000).collect()}
    assert set(made) == {900_002, 900_005, 900_006}
    assert model.decode(list(made[900_002].ids)) == good
    text = model.decode(list(made[900_005].ids))
    assert person not in text and "@" in text and "password: ********" in text
    assert list(made[900_006].ids) == [1, 2]
