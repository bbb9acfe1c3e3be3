"""Common neighbours in a friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.joins import broadcast_if_small

BLOCK = 1000  # neighbours of one user that meet in a task


def friendships(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct friendships as ``low`` < ``high``, whichever side named the other."""
    named = pairs.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    return named.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("low") < F.col("high"))).distinct()


def suggest_friends(edges: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """``uid``, ``rank``, ``suggested_uid``, ``common``: each user's ``k`` best non-friends.

    ``edges`` are distinct friendships (``low``, ``high``).  Candidates share
    at least one friend and are ranked by how many, ties to the smaller id.

    Two friends of the same user are one path between them.  A popular user's
    friends are cut into blocks that meet block by block, so no task holds
    more than ``block`` times ``block`` of these paths at once.  Paths are
    counted per pair before they are shuffled, and each task keeps its own ``k`` best.
    """
    both = edges.select(F.col("low").alias("via"), F.col("high").alias("friend")).unionByName(
        edges.select(F.col("high").alias("via"), F.col("low").alias("friend"))
    )
    # There are at most 1 / block as many popular users as friendships.
    popular = both.groupBy("via").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block)
    blocks = popular.select("via", F.ceil(F.col("_n") / block).cast("int").alias("blocks"))
    placed = both.join(broadcast_if_small(blocks), "via", "left").select(
        "via", "friend", F.coalesce("blocks", F.lit(1)).alias("blocks")
    )
    placed = placed.withColumn("own", F.pmod(F.xxhash64("friend"), "blocks").cast("int"))
    left = placed.select("via", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"), F.col("friend").alias("a"))
    right = placed.select("via", F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"), F.col("friend").alias("b"))
    met = left.join(right, ["via", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("a") < F.col("b")))

    paths = met.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"), F.lit(1).alias("n"))
    counted = (
        paths.unionByName(edges.select("low", "high", F.lit(None).cast("int").alias("n")))
        .groupBy("low", "high")
        .agg(F.count("n").alias("common"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("common") == F.col("rows"))  # a friendship adds a row that isn't a path
    )
    ways = F.array(*(F.struct(F.col(x).alias("uid"), F.col(y).alias("suggested_uid")) for x, y in (("low", "high"), ("high", "low"))))
    best = Window.partitionBy("uid").orderBy(F.desc("common"), "suggested_uid")
    return (
        counted.select("common", F.inline(ways))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("uid", F.col("rank").cast("int").alias("rank"), "suggested_uid", "common")
    )
