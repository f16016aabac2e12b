"""Which customers will buy on a given day: a logistic model of purchase habits.

Features of a customer as of a day ``t`` come only from purchase days
before ``t``: days since the last purchase, the streak ending the day before
(from the customer's runs of consecutive days), active days in the last 7,
28 and 91 days, active days on the same weekday in the last 13 weeks, and
the customer's overall active share.  Training
examples are (customer, anchor day) pairs for the ``anchors`` days before the
cutoff, labelled by whether the customer bought on the anchor day; scoring
uses the cutoff itself as the anchor.  Every step is a join with a small
broadcast list of anchor days and a grouped aggregation, so work grows
linearly with purchase days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.session import shared_folder

FEATURES = [
    "recency",
    "streak",
    "active_7",
    "active_28",
    "active_91",
    "same_weekday_13w",
    "active_share",
    "first_seen",
]


def _anchor_days(spark: SparkSession, cutoff: dt.date, anchors: int) -> DataFrame:
    days = [(cutoff - dt.timedelta(days=i),) for i in range(0, anchors + 1)]
    return spark.createDataFrame(days, "t date")


def habit_features(days: DataFrame, anchors: DataFrame) -> DataFrame:
    """Features per (customer_id, t) from purchase days strictly before each anchor day ``t``.

    ``label`` says whether the customer bought on ``t`` itself.  ``days`` holds distinct
    non-NULL ``(customer_id, day)`` pairs.  They are shuffled by customer once; the anchor
    list is a few dozen dates, so it is broadcast, and the many pairs of a purchase day
    and a later anchor are summed up where they arise.
    """
    by_day = Window.partitionBy("customer_id").orderBy("day")
    starts = F.when(F.coalesce(F.datediff("day", F.lag("day").over(by_day)) != 1, F.lit(True)), F.col("day"))
    runs = days.select("customer_id", "day", starts.alias("_start")).withColumn(
        "_run", F.datediff("day", F.max("_start").over(by_day)) + 1
    )
    met = runs.join(F.broadcast(anchors), runs["day"] <= anchors["t"])
    gap = F.datediff("t", "day")
    before = gap > 0

    def within(n: int):
        return F.count(F.when(before & (gap <= n), F.lit(1)))

    agg = met.groupBy("customer_id", "t").agg(
        F.min(F.when(before, gap)).alias("recency"),
        F.coalesce(F.max(F.when(gap == 1, F.col("_run"))), F.lit(0)).alias("streak"),
        within(7).alias("active_7"),
        within(28).alias("active_28"),
        within(91).alias("active_91"),
        F.count(F.when(before & (gap % 7 == 0) & (gap <= 91), F.lit(1))).alias("same_weekday_13w"),
        F.count(F.when(before, F.lit(1))).alias("active_days"),
        F.max(gap).alias("first_seen"),
        F.max(F.when(before, 0.0).otherwise(1.0)).alias("label"),
    )
    return agg.where("active_days > 0").withColumn("active_share", F.col("active_days") / (F.col("first_seen") + F.lit(1)))


def train_and_score(
    spark: SparkSession, days: DataFrame, cutoff: dt.date | str, anchors: int = 28
) -> DataFrame:
    """Train on anchor days before ``cutoff`` and score every customer seen before it.

    Returns ``(customer_id, probability)``: the modelled chance of a purchase
    on ``cutoff``.  Only purchase days before ``cutoff`` are read, for
    training labels as much as for features.
    """
    if isinstance(cutoff, str):
        cutoff = dt.date.fromisoformat(cutoff)
    shared_folder(spark)
    history = days.where(F.col("day") < F.lit(cutoff)).select("customer_id", "day")
    # Features are used several times (training passes, scoring), so they are checkpointed once.
    features = habit_features(history, _anchor_days(spark, cutoff, anchors)).checkpoint(eager=True)
    train = features.where(F.col("t") < F.lit(cutoff))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(maxIter=25, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(features.where(F.col("t") == F.lit(cutoff)))
    return scored.select(
        "customer_id", vector_to_array("probability")[1].cast("double").alias("probability")
    )
