"""Tokenizing by distinct chunks.

Where no token can reach across a space, a text's ids are the ids of its
space-separated chunks in order.  A codec keeps a table of the distinct
chunks it has met, asks the tokenizer library only for new ones, and joins
the ids back by position.  The table is emptied when it reaches its size
limit, so memory stays bounded and results never depend on it.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

from eventflow.llm.word_end_codec import latin_encoder
from eventflow.llm.worker_tables import kept_by

_MARKED = re.compile(" +[^ ]*")


class ChunkCodec:
    """Ids of whole texts, as little-endian unsigned 32-bit integers, from a bounded table of distinct chunks.

    The table has two generations.  When the younger one reaches ``limit``
    bytes it becomes the older one, and what the texts still use moves on.
    """

    def __init__(
        self,
        split: Callable[[str], list[str]],
        encode_chunks: Callable[[list[str]], Iterable[bytes]],
        decode: Callable[[list[list[int]]], list[str]] | None = None,
        limit: int = 110_000_000,
    ):
        self._split = split
        self._encode_chunks = encode_chunks
        self._decode = decode
        self._limit = limit
        self._size = 0
        self._table: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text counts as empty."""
        chunks = [self._split(t) if t else [] for t in texts]
        if self._size > self._limit:
            self._older, self._table, self._size = self._table, {}, 0
        missing = set(chain.from_iterable(chunks)).difference(self._table)
        found = {c: self._older[c] for c in missing if c in self._older}
        new = list(missing.difference(found))
        if new:
            found.update(zip(new, self._encode_chunks(new)))
        self._table.update(found)
        self._size += sum(200 + len(c) + len(ids) for c, ids in found.items())
        find = self._table.__getitem__
        return [b"".join(map(find, c)) for c in chunks]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self._decode([array("I", x).tolist() for x in ids])


class LatinFirstCodec:
    """Encodes texts in common Latin letters whole, and leaves the others to a codec of chunks."""

    def __init__(self, latin: Callable[[str], bytes | None], others: ChunkCodec):
        self._latin, self._others = latin, others

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text counts as empty."""
        ids = [self._latin(t or "") for t in texts]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(rest, self._others.encode([texts[i] for i in rest])):
            ids[i] = x
        return ids


def model_bytes(path: str) -> bytes:
    """A tokenizer file's content, read once where the job is built and sent along with it."""
    with open(path, "rb") as f:
        return f.read()


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _marked_words(text: str) -> list[str]:
    """Words without their first marker; the library puts that one back.

    Every chunk is a run of markers and the characters up to the next run.
    """
    text = text.replace("▁", " ")
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return [c[1:] for c in _MARKED.findall(" " + text)]


def _sentencepiece(model: bytes) -> ChunkCodec:
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(re.search("[^▁]▁", sp.id_to_piece(i)) for i in range(sp.get_piece_size())):
        raise ValueError("this model has pieces that cross word markers; its words can't be encoded on their own")
    if sp.encode("a  b ", out_type=str) != sp.encode("a", out_type=str) + sp.encode(" b", out_type=str) + ["▁"]:
        raise ValueError("this model changes white space before it encodes; its words can't be encoded on their own")
    marker = _packed([sp.piece_to_id("▁")])

    def encode_chunks(chunks: list[str]) -> Iterable[bytes]:
        found = sp.encode(chunks, num_threads=1)
        return (_packed(ids) if chunk else marker for chunk, ids in zip(chunks, found))

    # Rare words are quickly encoded again, so a smaller table costs little time.
    return ChunkCodec(_marked_words, encode_chunks, lambda ids: sp.decode(ids, num_threads=1), limit=50_000_000)


def _tokenizers(model: bytes) -> ChunkCodec | LatinFirstCodec:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tok = Tokenizer.from_str(model.decode())
    if tok.encode("a b", add_special_tokens=False).ids != [
        i for w in ("a", "b") for i in tok.encode(w, add_special_tokens=False).ids
    ]:
        raise ValueError("this tokenizer keeps white space; its words can't be encoded on their own")
    batch = getattr(tok, "encode_batch_fast", tok.encode_batch)

    # A Latin word and the marks behind it can go straight to the model, which saves most of the time.
    # This holds for tokenizers that lower-case, split off runs of marks and spell bytes as characters.
    plain = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]*)").fullmatch
    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    letters = {ord(c): spell(c)[0][0] for c in map(chr, range(0xC0, 0x100))}

    @lru_cache(maxsize=200_000)
    def part(lowered: str) -> bytes:
        spelled = lowered if lowered.isascii() else lowered.translate(letters)
        return _packed([t.id for t in tok.model.tokenize(spelled)])

    def straight(word: str, marks: str) -> bytes:
        return part(word.lower()) + part(marks) if marks else part(word.lower())

    probes = ("a", "the", "qzxj", "The,", "Élan.", "Straße", "ÑU.", "so!!", "No.***", "x,;:?#$%&")
    direct = all(straight(*plain(w).groups()) == _packed(tok.encode(w, add_special_tokens=False).ids) for w in probes)

    def encode_chunks(chunks: list[str]) -> Iterable[bytes]:
        found = [plain(c) if direct else None for c in chunks]
        rest = iter(batch([c for c, m in zip(chunks, found) if not m], add_special_tokens=False))
        return (straight(*m.groups()) if m else _packed(next(rest).ids) for m in found)

    lines_too = tok.encode("a\nb", add_special_tokens=False).ids == tok.encode("a b", add_special_tokens=False).ids
    chunks = ChunkCodec(lambda text: (text.replace("\n", " ") if lines_too else text).split(" "), encode_chunks)
    latin = latin_encoder(model)
    return LatinFirstCodec(latin, chunks) if latin else chunks


def codec(kind: str, model: bytes) -> ChunkCodec | LatinFirstCodec:
    """The worker's codec for a model; it outlives a task, so later tasks find its table filled."""
    codecs = kept_by("codecs")
    key = (kind, hashlib.sha256(model).hexdigest())
    if key not in codecs:
        codecs[key] = {"sentencepiece": _sentencepiece, "tokenizers": _tokenizers}[kind](model)
    return codecs[key]
