"""Training text from logged conversations.

A chat log often stores the whole conversation again after each exchange,
so one conversation appears as a chain of ever longer snapshots.  Rolling
hashes over the turns identify every prefix; a conversation that is a prefix
of a longer one, or equals another, is left out before any text is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventflow.operators.joins import broadcast_if_small
from eventflow.session import materialize

START, END = "<|im_start|>", "<|im_end|>"


def _long(digest: Column, at: int) -> Column:
    return F.conv(F.substring(digest, at, 15), 16, 10).cast("long")


def _turns(turns: DataFrame) -> DataFrame:
    role = F.lower(F.trim(F.coalesce(F.col("role"), F.lit("user"))))
    text = F.coalesce(F.col("text"), F.lit(""))
    # A turn without a conversation id stands alone, so its number says nothing; ``lone`` tells such turns apart.
    turn = F.when(F.col("conv_id").isNotNull(), F.col("turn"))
    return (
        turns.select("conv_id", turn.alias("turn"), role.alias("role"), text.alias("text"))
        .withColumn("digest", F.md5(F.concat_ws("\n", "role", "text")))
        .withColumn("lone", F.when(F.col("conv_id").isNull(), F.col("digest")))
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``lone``, ``n_turns`` and ``n_copies`` of each conversation that no longer one begins with.

    Of equal conversations the one with the smallest id stays and
    ``n_copies`` counts them.  ``lone`` is the digest of a turn without a
    conversation id, and null for others.  Only turn digests are shuffled.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row = F.struct("turn", "role", "digest")
    placed_digest = F.md5(F.concat_ws(":", "n_turns", "digest"))
    placed = (
        _turns(turns.where("conv_id is not null"))
        .select("conv_id", "turn", "role", "digest")
        .withColumn("repeated", row.eqNullSafe(F.lag(row).over(order)))
        .where(~F.coalesce("repeated", F.lit(False)))
        .withColumn("n_turns", F.row_number().over(order))
        .withColumn("placed", placed_digest)
        .select(
            "conv_id",
            F.lit(None).cast("string").alias("lone"),
            "n_turns",
            F.bit_xor(_long(F.col("placed"), 1)).over(so_far).alias("high"),
            F.bit_xor(_long(F.col("placed"), 17)).over(so_far).alias("low"),
            F.lead(F.lit(1)).over(order).isNull().alias("last"),
        )
    )
    alone = (
        _turns(turns.where("conv_id is null"))
        .withColumn("n_turns", F.lit(1))
        .withColumn("placed", placed_digest)
        .select("conv_id", "lone", "n_turns", _long(F.col("placed"), 1).alias("high"), _long(F.col("placed"), 17).alias("low"))
    )
    prefix = ["n_turns", "high", "low"]
    whole = (
        placed.where("last")
        .drop("last")
        .unionByName(alone)
        .groupBy(prefix)
        .agg(F.min("conv_id").alias("conv_id"), F.min("lone").alias("lone"), F.count("*").alias("n_copies"))
        .withColumn("lone", F.when(F.col("conv_id").isNull(), F.col("lone")))
    )
    begun = placed.where("not last").select(prefix).distinct()
    return whole.join(begun, prefix, "left_anti").select("conv_id", "lone", "n_turns", "n_copies")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``, ``n_copies`` and the rendered ``text``.

    ``turns`` has the columns conv_id, turn, role and text; others are left
    out.  Turns are ordered by number, null first, and ties by role and
    content.  An exactly repeated row counts once.  A null role is ``user``,
    a null text is empty, and each row without a conversation id is a
    conversation of one turn.  Markers inside a text are broken by a space, so no text
    can open or close a turn.
    """
    maximal = maximal_conversations(turns).withColumnsRenamed({"conv_id": "kept_id", "lone": "kept_lone"})
    # Read back for its size: as a rule it is small enough to drop the other turns where they are read.
    kept = broadcast_if_small(materialize(maximal, "maximal-conversations"))
    safe = F.replace(F.replace("text", F.lit(START), F.lit("<| im_start|>")), F.lit(END), F.lit("<| im_end|>"))
    rendered = F.concat(F.lit(START), "role", F.lit("\n"), safe, F.lit(END + "\n"))
    return (
        _turns(turns)
        .join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")) & F.col("lone").eqNullSafe(F.col("kept_lone")))
        .withColumn("said", F.struct("turn", "role", "digest", rendered.alias("text")))
        .groupBy("conv_id", "lone", "n_turns", "n_copies")
        .agg(F.array_join(F.sort_array(F.collect_set("said"))["text"], "").alias("text"))
        .drop("lone")
    )
