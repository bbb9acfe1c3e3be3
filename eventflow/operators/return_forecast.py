"""How likely each user is to come back on the next day, learned from the event log itself.

The day before the cutoff serves as the lesson: what users had done until it
began is set against who came on that day.  A logistic regression over these
habits is then applied to what they had done until the cutoff.  Users with the
same habits are counted together first, so the regression's input grows with
the number of different habits, not with the number of users.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HABITS = ["visits", "active_days", "days_away"]


def habits(events: DataFrame, cutoff_ms: int, days: int) -> DataFrame:
    """Per user with an event before ``cutoff_ms``: visits and active days in the last ``days``, and days since the last event.

    A visit is a session on one day.  Users away for longer than ``days`` count as away for ``days``.
    """
    back = F.floor((F.lit(cutoff_ms - 1) - F.col("ts_ms")) / DAY_MS)
    visits = events.where(F.col("ts_ms") < cutoff_ms).groupBy("guid", "session_id", F.least(back, F.lit(days)).alias("back")).count()
    recent = lambda value: F.when(F.col("back") < days, value)
    return visits.groupBy("guid").agg(
        F.count(recent(True)).alias("visits"),
        F.size(F.collect_set(recent(F.col("back")))).alias("active_days"),
        F.min("back").alias("days_away"),
    )


def _features(users: DataFrame) -> DataFrame:
    known = users.withColumn("_visits", F.log1p("visits"))
    return VectorAssembler(inputCols=["_visits", "active_days", "days_away"], outputCol="features").transform(known)


def return_probability(events: DataFrame, cutoff_ms: int, days: int = 5) -> DataFrame:
    """``guid`` and ``probability`` of an event on the day from ``cutoff_ms`` on, for every user known by then.

    ``events`` has guid, session_id, ts_ms and recv_ms.  Only rows that
    happened and arrived before the cutoff are used.
    """
    known = events.where(F.col("guid").isNotNull() & (F.col("ts_ms") < cutoff_ms) & (F.col("recv_ms") < cutoff_ms))
    lesson = cutoff_ms - DAY_MS
    came = known.where(F.col("ts_ms") >= lesson).groupBy("guid").agg(F.lit(1.0).alias("label"))
    before = habits(known.where(F.col("recv_ms") < lesson), lesson, days)
    lessons = before.join(came, "guid", "left").fillna(0.0, ["label"]).groupBy(*HABITS, "label").agg(F.count(F.lit(1)).cast("double").alias("users"))
    # Half a user of either kind keeps the curve finite where all or none came back, or where nothing is known.
    prior = events.sparkSession.createDataFrame([(0, 0, days, y, 0.5) for y in (0.0, 1.0)], lessons.schema)
    curve = LogisticRegression(weightCol="users", regParam=1e-4).fit(_features(lessons.unionByName(prior)))
    scored = curve.transform(_features(habits(known, cutoff_ms, days)))
    return scored.select("guid", F.round(vector_to_array("probability")[1], 6).alias("probability"))
