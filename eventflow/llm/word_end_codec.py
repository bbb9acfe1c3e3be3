"""Whole texts through a word tokenizer whose words end in a symbol of their own.

Such a tokenizer lower-cases a text, cuts it into words, drops white space and
merges bytes, the last of which carries the word's end.  Written with a zero
byte behind every word, the merges need nothing but ranks, which a faster
library applies to the whole text at once.  This holds for texts in common
Latin letters; others are left to the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable

# Small letters and numbers of the Latin blocks; digits stand alone.
_LETTERS = "a-zªµºß-öø-ÿā-ſ"
_NUMBERS = "0-9²³¹¼-¾"
_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\s{_LETTERS}{_NUMBERS}]+")
_BETWEEN = re.compile(rf"[^\x00{_LETTERS}]+")
# Latin letters but for the dotted capital I, with common punctuation.
_LATIN = re.compile(r"[\t\n\r -~¡-įı-ſ‐-‧‰-⁞€]*")
# The normalizer and the word pattern of the tokenizers this is written for.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies spell printable bytes as themselves and the others as U+0100 and on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _marked(text: str) -> str:
    """The words of a small-letter text, each with a zero behind it; more zeros do no harm."""
    if "'" in text:
        return "\0".join([*_WORDS.findall(text), ""])
    # Most words are letters between spaces, so only what else lies between them is cut up.
    between = lambda m: "\0" + "\0".join(_WORDS.findall(m[0])) + "\0"
    return _BETWEEN.sub(between, text.replace(" ", "\0")) + "\0"


def latin_encoder(model: bytes) -> Callable[[str], bytes | None] | None:
    """Ids of a text as little-endian 32-bit integers, or none where the text needs the tokenizer itself.

    There is no encoder for tokenizers that work in another way.
    """
    spec = json.loads(model)
    vocabulary, end = spec["model"].get("vocab", {}), spec["model"].get("end_of_word_suffix")
    steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    cut = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
    if not end or steps != _NORMALIZERS or cut != _PATTERN:
        return None
    byte = byte_of_char()
    special = {t["content"] for t in spec["added_tokens"]}

    def spelled(token: str) -> bytes:
        ended = token.endswith(end)
        return bytes(byte[c] for c in token.removesuffix(end)) + b"\0" * ended

    ranks = {spelled(t): i for t, i in vocabulary.items() if t not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merged = [vocabulary[a + b] for a, b in pairs]
    # A word's last byte must take its end before anything else is merged.
    first = max(vocabulary[c + end] for c in byte) < merged[0]
    if not first or merged != sorted(merged) or len(ranks) != len(vocabulary.keys() - special):
        return None
    import tiktoken

    words = tiktoken.Encoding("words", pat_str=r"\w+\x00|[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes | None:
        if "<|" in text or not _LATIN.fullmatch(text):
            return None
        return array("I", words.encode_ordinary(_marked(text.lower()))).tobytes()

    return encode
