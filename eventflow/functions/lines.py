"""Splitting and parsing of delimited text lines, as native column expressions.

The line formats have no quoting, so lines are split with ``split`` rather
than a CSV reader.  Splitting follows the classic "split, then drop trailing
empty fields" rule of line parsers: ``'a  b  '`` split on a space gives
``['a', '', 'b']``, a line of delimiters only gives ``[]`` and an empty line
gives ``['']``.  Everything here stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A base-10 integer as line parsers accept it: optional sign, digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

PAGE_STATUS_OK = "ok"
PAGE_STATUS_EMPTY = "empty"
PAGE_STATUS_SHORT = "short"
PAGE_STATUS_BAD_NUMBER = "bad_number"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(line: Column | str, sep: str = ",") -> Column:
    """Remove every trailing ``sep`` from the end of the text."""
    return F.regexp_replace(_col(line), f"(?:{re.escape(sep)})+\\z", "")


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split on ``sep`` and drop trailing empty fields; fields keep their spaces."""
    line = _col(line)
    stripped = strip_trailing(line, sep)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, i)


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Base-10 integer after trimming spaces, null unless it fits ``sql_type``."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast(sql_type))


def keep_where(df: DataFrame, condition: Column, columns: Sequence[Column | str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    A plain ``where`` on a derived column is pushed below the projection
    that derives it, and the optimizer then copies the derivation (a split,
    a regex) into the filter once per reference.  Emitting the kept row
    through a generator (``inline`` of a zero- or one-element array) keeps
    each derived column computed exactly once per row; the generator is
    code-generated, so this stays a single fused stage.
    """
    row = F.struct(*columns)
    none = F.array().cast(T.ArrayType(df.select(row).schema[0].dataType))
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(none)))


def page_line_fields(lines: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Typed candidate fields of ``guid,event_id,ts_ms,page_id,duration`` lines.

    Splitting with a limit of six fields yields the first five fields
    exactly as the full split would whenever the line has at least five
    fields after trailing commas are removed, and otherwise leaves the fifth
    field empty or missing, which fails the number check anyway.  So the
    cheap split decides validity exactly.
    """
    split = lines.select(*keep, F.split(F.col(value), ",", 6).alias("_f"))
    return split.select(
        *keep,
        F.size("_f").alias("_n"),
        parse_integer(field(F.col("_f"), 0), "bigint").alias("guid"),
        field(F.col("_f"), 1).alias("event_id"),
        parse_integer(field(F.col("_f"), 2), "bigint").alias("ts_ms"),
        field(F.col("_f"), 3).alias("page_id"),
        parse_integer(field(F.col("_f"), 4), "int").alias("duration"),
    )


PAGE_EVENT_FIELDS = ["guid", "event_id", "ts_ms", "page_id", "duration"]


def _page_ok(prefix: str = "") -> Column:
    return (
        (F.col(f"{prefix}_n") >= 5)
        & F.col(f"{prefix}guid").isNotNull()
        & F.col(f"{prefix}ts_ms").isNotNull()
        & F.col(f"{prefix}duration").isNotNull()
    )


def parse_page_events(
    lines: DataFrame, value: str = "value", keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Valid page-event lines as typed events plus the ``keep`` columns.

    Valid: at least five fields after trailing commas are removed, guid and
    ts_ms base-10 BIGINTs and duration a base-10 INT (each trimmed of
    spaces); event_id and page_id verbatim; extra fields ignored.  Invalid
    lines are skipped, or with ``strict`` fail the job with the bad line.
    """
    keep = list(keep)
    fields = page_line_fields(lines, value, keep + ([value] if strict and value not in keep else []))
    if strict:
        failure = F.raise_error(F.concat(F.lit("bad page-event line: "), F.col(value))).cast("boolean")
        checked = fields.where(F.when(_page_ok(), F.lit(True)).otherwise(failure))
        return checked.select(*keep, *PAGE_EVENT_FIELDS)
    return keep_where(fields, _page_ok(), [*keep, *PAGE_EVENT_FIELDS])


def classify_page_lines(lines: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Every line with ``status`` ('ok', 'empty', 'short', 'bad_number').

    The five typed fields are set for 'ok' rows and null otherwise.
    """
    keep = list(keep)
    staged = lines.select(*keep, F.col(value).alias("_line"), split_fields(value, ",").alias("_full"))
    staged = staged.select(*keep, "_line", F.size("_full").alias("_n_full"), F.slice("_full", 1, 5).alias("_f"))
    typed = staged.select(
        *keep,
        "_line",
        "_n_full",
        F.size("_f").alias("_n"),
        parse_integer(field(F.col("_f"), 0), "bigint").alias("guid"),
        field(F.col("_f"), 1).alias("event_id"),
        parse_integer(field(F.col("_f"), 2), "bigint").alias("ts_ms"),
        field(F.col("_f"), 3).alias("page_id"),
        parse_integer(field(F.col("_f"), 4), "int").alias("duration"),
    )
    status = (
        F.when(F.col("_line").rlike(r"^[ ,]*\z"), F.lit(PAGE_STATUS_EMPTY))
        .when(F.col("_n_full") < 5, F.lit(PAGE_STATUS_SHORT))
        .when(~_page_ok(), F.lit(PAGE_STATUS_BAD_NUMBER))
        .otherwise(F.lit(PAGE_STATUS_OK))
    )
    with_status = typed.select("*", status.alias("status"))
    ok = F.col("status") == PAGE_STATUS_OK
    return with_status.select(
        *keep, "status", *[F.when(ok, F.col(c)).alias(c) for c in PAGE_EVENT_FIELDS]
    )


def parse_min_fields(
    lines: DataFrame,
    names: Sequence[str],
    value: str = "value",
    keep: Sequence[str] = (),
    only_parsed: bool = True,
) -> DataFrame:
    """Parse lines needing at least ``len(names)`` comma fields, kept verbatim.

    With ``only_parsed`` the result holds parsed rows only; otherwise every
    row, with ``parsed`` and null fields for rejected lines.
    """
    keep = list(keep)
    staged = lines.select(*keep, split_fields(value, ",").alias("_f"))
    ok = F.size("_f") >= len(names)
    typed = staged.select(*keep, ok.alias("parsed"), *[field(F.col("_f"), i).alias(n) for i, n in enumerate(names)])
    if only_parsed:
        return keep_where(typed, F.col("parsed"), [*keep, *names])
    return typed.select(*keep, "parsed", *[F.when(F.col("parsed"), F.col(n)).alias(n) for n in names])


def parse_actions(lines: DataFrame, value: str = "value", keep: Sequence[str] = (), only_parsed: bool = True) -> DataFrame:
    """``id,event_id`` action lines."""
    return parse_min_fields(lines, ["id", "event_id"], value, keep, only_parsed)


def parse_profiles(lines: DataFrame, value: str = "value", keep: Sequence[str] = (), only_parsed: bool = True) -> DataFrame:
    """``id,age,city`` profile lines."""
    return parse_min_fields(lines, ["id", "age", "city"], value, keep, only_parsed)


def split_words(line: Column | str) -> Column:
    """Words of a line split on the single space (tabs stay inside words)."""
    return split_fields(line, " ")
