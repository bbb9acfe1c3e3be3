"""Benchmark questions found in documents, also with other numbers and names.

Both sides are turned into templates: numbers, names and units become typed
placeholders.  Windows of six template tokens are joined by hash.  For
each pair that meets, the question is then laid over the document at that
place, which gives the share of equal tokens and the values that its slots
take.  A value of the question must become one and the same value
throughout, unless the place is a copy with single words changed.

Questions that are too short for such a window, or mostly made of numbers and
names, have no template to go by.  They are looked up by their own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventflow.operators.joins import broadcast_if_small
from eventflow.session import materialize

WINDOW = 6
PUNCTUATION = r"[.,;:!?\"'()\[\]{}%$€£#&*-]"
UNITS = "mm|cm|m|km|mg|g|kg|ml|l|s|ms|min|h|hours?|minutes?|seconds?|days?|miles?|feet|inches|lbs?|percent|dollars?|euros?"


def _spaced(text: str) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"\s+", " "))


def _template(spaced: Column) -> Column:
    """One template token for each space-separated token of ``spaced``."""
    t = F.regexp_replace(spaced, r"\p{Lu}(?<=[\p{L}\p{N},;] .)\p{L}+", "\u0001")
    t = F.regexp_replace(t, r"\d+(?:[.,:/]\d+)*", "\u0002")
    t = F.regexp_replace(t, rf"\u0002( ?)(?:{UNITS})(?![\p{{L}}\p{{N}}])", "\u0002$1\u0003")
    return F.split(F.regexp_replace(F.lower(t), PUNCTUATION, ""), " ")


def _is_slot(token: Column) -> Column:
    return token.rlike("[\u0001\u0002\u0003]")


def _bare(word: Column) -> Column:
    """A word without the punctuation around it."""
    return F.regexp_replace(word, rf"^{PUNCTUATION}+|{PUNCTUATION}+$", "")


def _one_value_each(slots: Column) -> Column:
    """Whether each value of the question stands for one value of the document."""
    return F.size(F.array_distinct(F.transform(slots, lambda s: F.struct(s["item"], s["doc"])))) == F.size(
        F.array_distinct(F.transform(slots, lambda s: s["item"]))
    )


def _windows(tokens: Column, size: Column | int) -> Column:
    """Hashes of all runs of ``size`` tokens, in order."""
    last = F.size(tokens) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i + 1, size)))


def _words(spaced: Column) -> Column:
    """The words themselves, in small letters and without punctuation."""
    return F.split(F.regexp_replace(F.lower(spaced), PUNCTUATION, ""), " ")


def _literal_places(spaced: DataFrame, items: DataFrame, templated: DataFrame) -> DataFrame:
    """``doc``, ``item_id`` and ``shift`` where a question without a template window begins word for word."""
    size = F.least(F.size("item_words"), F.lit(WINDOW))
    rest = (
        items.where("item_spaced != ''")
        .join(templated.select("item_id").distinct(), "item_id", "left_anti")
        .select("item_id", _words(F.col("item_spaced")).alias("item_words"))
        .select("item_id", size.alias("size"), F.xxhash64(F.slice("item_words", 1, size)).alias("hash"))
    )
    rest = materialize(rest, "literal-questions")
    sizes = [r["size"] for r in rest.select("size").distinct().collect()]  # at most WINDOW numbers
    if not sizes:
        none = F.lit(None).cast(items.schema["item_id"].dataType)
        return spaced.limit(0).select("doc", none.alias("item_id"), F.lit(0).alias("shift"))
    words = spaced.select("doc", _words(F.col("spaced")).alias("words"))
    runs = words.select("doc", "words", F.explode(F.array(*map(F.lit, sorted(sizes)))).alias("size")).select(
        "doc", "size", F.posexplode(_windows(F.col("words"), F.col("size"))).alias("shift", "hash")
    )
    return runs.join(broadcast_if_small(rest), ["size", "hash"]).select("doc", "item_id", "shift")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document and question found in it.

    Columns: the document id, ``item_id``, ``coverage`` (share of the
    question's tokens found in place), ``at`` (first token of the question
    in the document, from 0) and ``changed`` (slots with another value).

    A run of six template tokens always meets.  Runs that are mostly
    placeholders don't count.  Questions that have no other runs are found
    where their first six words, or all of fewer, stand unchanged.  Null and
    empty texts and documents without an id are left out.  Equal questions are
    reported under each id; a document id that occurs twice is reported once.  A question value may become several
    values only where the other tokens reach ``min_coverage`` unchanged, and
    then only by single edits: numbers that all changed must still agree.
    """
    spaced = docs.select(F.col(id_col).alias("doc"), _spaced(text_col).alias("spaced"))
    items = benchmark.select("item_id", _spaced("text").alias("item_spaced")).withColumn(
        "item_tokens", _template(F.col("item_spaced"))
    )

    literal = F.size(F.filter(F.slice("item_tokens", F.col("item_at") + 1, WINDOW), lambda t: ~_is_slot(t)))
    of_items = (
        items.select("item_id", "item_tokens", F.posexplode(_windows(F.col("item_tokens"), WINDOW)).alias("item_at", "hash"))
        .where(literal * 2 >= WINDOW)
        .select("item_id", "item_at", "hash")
    )
    of_items = materialize(of_items, "template-questions")
    of_docs = (
        spaced.select("doc", _template(F.col("spaced")).alias("tokens"))
        .select("doc", F.posexplode(_windows(F.col("tokens"), WINDOW)).alias("doc_at", "hash"))
    )
    met = materialize(
        of_docs.join(broadcast_if_small(of_items), "hash")
        .select("doc", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .unionByName(_literal_places(spaced, items, of_items))
        .distinct(),
        "template-matches",
    )

    # Only the part of a document that a question covers is written out, and the checks below go by that.
    cut = lambda tokens: F.slice(tokens, F.greatest("shift", F.lit(0)) + 1, F.size("item_tokens"))
    laid = materialize(
        spaced.join(broadcast_if_small(met), "doc")
        .join(broadcast_if_small(items), "item_id")
        .select(
            "doc",
            "item_id",
            "shift",
            "item_tokens",
            F.split("item_spaced", " ").alias("item_words"),
            cut(_template(F.col("spaced"))).alias("tokens"),
            cut(F.split("spaced", " ")).alias("words"),
        ),
        "template-places",
    )
    here = lambda i: i + F.least("shift", F.lit(0))
    # A word may get another template in a document, so equal words count too.
    same = lambda i: F.get("item_tokens", i).eqNullSafe(F.get("tokens", F.greatest(here(i), F.lit(0)))) | (
        F.lower(_bare(F.get("item_words", i))) == F.lower(_bare(F.get("words", F.greatest(here(i), F.lit(0)))))
    )
    inside = F.filter(
        F.sequence(F.lit(0), F.size("item_tokens") - 1), lambda i: (here(i) >= 0) & (here(i) < F.size("tokens")) & same(i)
    )
    slots = F.transform(
        F.filter("equal", lambda i: _is_slot(F.get("item_tokens", i))),
        lambda i: F.struct(_bare(F.get("item_words", i)).alias("item"), _bare(F.get("words", here(i))).alias("doc")),
    )
    changed = F.filter("slots", lambda s: s["item"] != s["doc"])
    edited = _one_value_each(F.filter(changed, lambda s: s["item"].rlike(r"\d"))) & (
        F.size("equal") - F.size(changed) >= min_coverage * F.size("item_tokens")
    )
    return (
        laid.withColumn("equal", inside)
        .withColumn("slots", slots)
        .withColumn("coverage", F.size("equal") / F.size("item_tokens"))
        .where((_one_value_each(F.col("slots")) | edited) & (F.col("coverage") >= min_coverage))
        .groupBy("doc", "item_id")
        .agg(
            F.max(
                F.struct(
                    "coverage",
                    (-F.col("shift")).alias("back"),
                    F.size(changed).alias("changed"),
                )
            ).alias("best")
        )
        .select(
            F.col("doc").alias(id_col),
            "item_id",
            "best.coverage",
            (-F.col("best.back")).alias("at"),
            "best.changed",
        )
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows in whose own text no question is found, with all their columns."""
    # Equal texts hold equal questions, so the digest of a text decides for each of its rows.
    keyed = docs.withColumn("__digest", F.unhex(F.md5("text")))
    leaked = materialize(find_leaks(keyed, benchmark, id_col="__digest").select("__digest").distinct(), "leaked-texts")
    return keyed.join(broadcast_if_small(leaked), "__digest", "left_anti").select(docs.columns)
