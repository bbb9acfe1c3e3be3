"""Token alignment, hard negatives and secrets against brute force, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import hard_negatives, secret_scan, token_alignment


@pytest.fixture(scope="module")
def tokenizers_dir():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def _token_spans(ids, spell):
    """(start, end, id) of each token in bytes."""
    at, spans = 0, []
    for i in ids:
        spans.append((at, at + len(spell(i)), i))
        at = spans[-1][1]
    return spans


def _aligned_by_hand(texts, tokenizers_dir):
    """Every figure of every text, straight from the two libraries."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tok = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    tok.encode_special_tokens = True
    sp = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    byte = {}
    for c in map(chr, range(0x800)):
        byte.update(zip(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0], c.encode()))
    for b in range(0xE0, 0xF5):
        c = bytes([b, 0x90 if b in (0xF0, 0xE0) or b < 0xF0 else 0x80, 0x80, *([0x80] if b >= 0xF0 else [])])
        c = bytes([0xE0, 0xA0, 0x80]) if b == 0xE0 else c
        byte.update(zip(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c.decode())[0][0], c))
    spell_a = lambda i: bytes(byte[c] for c in tok.id_to_token(i))

    def spell_b(i):
        piece = sp.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if sp.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = _token_spans(tok.encode(" " + text, add_special_tokens=False).ids if text else [], spell_a)
        b = _token_spans(sp.encode(text) if text else [], spell_b)
        if b"".join(spell_a(i) for *_, i in a) != whole or b"".join(spell_b(i) for *_, i in b) != whole:
            a = b = []
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        part = lambda spans, p, q: ",".join(str(i) for s, _, i in spans if p <= s < q)
        groups = ";".join(f"{part(a, p, q)}|{part(b, p, q)}" for p, q in zip([0, *ends], ends))
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        found.append((len(a), len(b), len(ends), links, groups))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    return [
        (n_a, n_b, n, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), groups)
        for n_a, n_b, n, links, groups in found
    ]


def test_alignment_equals_the_libraries(spark, tokenizers_dir):
    draw = random.Random(2)
    signs = [*"aeiou bcdt  \n\t'sST.,!?012<|>_-éüñß中文字かא🙂▁", "<|endoftext|>", "'ll", " the", " and", "ing", "<s>", "<0x0A>"]
    texts = [None, "", "▁marked", " ", "  a", "same text", "same text", "word " * 3000, "x" * 4000]
    texts += ["".join(draw.choice(signs) for _ in range(draw.randint(0, 40))) for _ in range(150)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair int, links string").repartition(3)
    paths = [os.path.join(tokenizers_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokenizers(docs, *paths).collect()}
    want = _aligned_by_hand(texts, tokenizers_dir)
    assert len(got) == len(want)
    for i, row in enumerate(want):
        assert got[i] == row, texts[i]
    assert token_alignment.align_tokenizers(docs.limit(0), *paths).count() == 0


def test_forgotten_windows_are_aligned_again(tokenizers_dir):
    models = [open(os.path.join(tokenizers_dir, f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    small, large = token_alignment.Aligner(*models, limit=1), token_alignment.Aligner(*models)
    for text in ("some words here", "other words there", "some words here"):
        a, b = small.align([text, None]), large.align([text, None])
        assert all(np.array_equal(a[k], b[k]) for k in a)


def _mined_by_hand(rows, anchors):
    want = set()
    for a, label, v in anchors:
        score = {i: int(np.dot(v, w)) for i, _, w in rows}
        order = sorted((i for i, *_ in rows if i != a), key=lambda i: (-score[i], i))
        labels = {i: other for i, other, _ in rows}
        for p in [i for i in order if labels[i] == label][:5]:
            fit = [i for i in order if labels[i] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            want |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fit[:3])}
    return want


@pytest.mark.parametrize("block_rows", [40, 32_768])
def test_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, 6)) / 2
    x[60:100] = x[7]  # many equal vectors, so ids decide
    x[100:103] = 0.0  # an anchor whose scores are all zero
    labels = [int(n) for n in draw.integers(0, 4, 300)]
    odd = [(1000, None, 1), (1050, [float("nan")] * 6, 1), (1001, [None] * 6, 1), (None, [0.5] * 6, 1), (1100, [0.5] * 6, None)]
    rows = [*((i, v.tolist(), labels[i]) for i, v in enumerate(x)), *odd]
    vectors = hard_negatives.labelled_vectors(
        spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, block int")
    )
    plain = [(i, labels[i], np.floor(v * 256).astype(int)) for i, v in enumerate(x)]
    got = hard_negatives.mine(vectors, vectors.where("vec_id % 50 = 0")).collect()
    want = _mined_by_hand(plain, plain[::50])
    assert len(got) == len(want) and set(map(tuple, got)) == want and any(r.positive_score == 0 for r in got)
    assert hard_negatives.mine(vectors.limit(0), vectors).count() == 0
    assert hard_negatives.mine(vectors, vectors.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 3, 64, 65, 1000])
def test_highest_scores_equal_a_full_sort(n):
    draw = np.random.default_rng(4)
    score = draw.integers(-9, 9, (20, n))  # many ties
    allowed = draw.random((20, n)) < np.linspace(0, 1, 20)[:, None]
    for k in (1, 3, 70):
        row, col = hard_negatives._highest(hard_negatives._places(score, allowed), k, n)
        want = [(i, j) for i in range(20) for j in sorted(np.flatnonzero(allowed[i]), key=lambda j: (-score[i, j], j))[:k]]
        assert sorted(zip(row.tolist(), col.tolist())) == sorted(want)


def test_negatives_of_negative_and_missing_positives(spark):
    # made-up vectors: two labels that point away from each other, and one row alone in its label
    x = [(i, i % 2, [(-1) ** i * (i % 5), i % 3, -1]) for i in range(40)] + [(50, 2, [3, 1, 2]), (100, 0, [-4, -3, 1])]
    vectors = spark.createDataFrame(x, "vec_id long, label int, v array<long>")
    got = hard_negatives.mine(vectors, vectors.where("vec_id % 10 = 0")).collect()
    want = _mined_by_hand(x, [r for r in x if r[0] % 10 == 0])
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert not any(r.anchor_id == 50 for r in got)
    best = min(sorted((int(np.dot(x[-1][2], v)) for i, label, v in x if label == 0 and i != 100), reverse=True)[:5])
    assert best < 0


# Made-up credentials and ordinary text in every test below.
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def test_named_spans_equal_plain_regular_expressions():
    draw = random.Random(4)
    parts = [
        "password", "PassWord", "secret", "Token", "api_key", "apikey", "=", ":", " ", "  ", '"', "'", "short", "abcdefghijkl",
        "AKIA", "QWERTY1234", "0123456789abcdef", "deadbeef", "é", "\n", "ſecret", "toKen", ".", "-", "🙂", "x1Y2",
    ]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        want = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 12]
        want += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        named = [(s[1], s[0], s[2]) for s in secret_scan.find_spans(text) if s[0] in ("assign", "access", "hex")]
        assert named == [(s, k, e) for s, _, k, e in sorted(want)], text


def test_values_of_few_owners_are_told_from_examples(spark):
    example, live = "Zm9vYmFyMTIzQmF6NDU2UXV4", "q8W2e5R7t1Y4u6I9o3P0a8S2"
    rows = [(i, f"see {example} and password = changeme-please", f"owner{i % 4}") for i in range(40)]
    rows += [(100, f"é {live} x", "owner0"), (101, f"{live}", "owner0"), (102, None, None), (103, "", "owner1"), (None, "token: 0123456789abcdef", None)]
    rows += [(104, "w " * 200_000 + f"passwd:{live}", "owner9"), (104, "plain", "owner9")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, owner string, spans string").repartition(3)
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in secret_scan.scan_secrets(docs, "doc_id", "owner").collect()]
    assert len(got) == len(rows)
    spans = dict(got[::-1]) | {i: s for i, s in got if s}
    assert all(spans[i] == [("assign", 33, 59, True)] for i in range(40))
    assert spans[100] == [("mixed", 2, 26, False)] and spans[101] == [("mixed", 0, 24, False)]
    assert spans[102] == spans[103] == []
    assert spans[None] == [("assign", 0, 23, False), ("hex", 7, 23, False)]
    assert spans[104] == [("assign", 400_000, 400_031, False)]
    assert secret_scan.scan_secrets(docs.limit(0), "doc_id", "owner").count() == 0


def test_owners_and_repositories_are_counted_once(spark):
    rows = [("a", "r1", "o1"), ("a", "r1", "o1"), ("a", "r2", "o1"), ("a", "r1", "o2"), ("b", None, None), ("b", None, None)]
    found = spark.createDataFrame(rows, "value string, repository string, owner string").withColumn("value", F.col("value").cast("binary"))
    got = {bytes(r.value).decode(): (r.repositories, r.owners) for r in secret_scan.ownership(found).collect()}
    assert got == {"a": (3, 2), "b": (1, 1)}
