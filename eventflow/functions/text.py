"""Text rendering, case mapping, JSON records and byte decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render_fields(*cols: Column | str, sep: str = ",", null_text: str = "null") -> Column:
    """Join fields with ``sep``, writing a missing value as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(null_text)) for c in cols])


def prefixed(prefix: str, c: Column | str) -> Column:
    """``prefix`` followed by the text of ``c``."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def upper_full(c: Column | str) -> Column:
    """Upper case with full Unicode case mapping ('ß' becomes 'SS')."""
    return F.upper(_col(c))


def json_record(**fields: Column | str) -> Column:
    """A JSON object of the named fields; null fields are left out."""
    return F.to_json(F.struct(*[_col(c).alias(name) for name, c in fields.items()]))


def utf8_ok(binary: Column | str) -> Column:
    """True when the bytes are present and valid UTF-8."""
    b = _col(binary)
    return b.isNotNull() & F.is_valid_utf8(b.cast("string"))


def decode_utf8(binary: Column | str) -> Column:
    """Decoded text of valid UTF-8 bytes; null for null or invalid bytes."""
    b = _col(binary)
    return F.when(utf8_ok(b), b.cast("string"))
