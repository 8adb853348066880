"""Predict which accounts come back, from how often and how lately they were active."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the model sees of an account; all are shares or logarithms, so that they mean the same after any length of history.
FEATURES = ["active_share", "log_active_share", "recent_share", "last_week_share", "log_idle_days", "log_known_days"]


def account_features(active: DataFrame, start: dt.date, cutoffs: Sequence[dt.date], days: int = 14) -> DataFrame:
    """Features of every account known by each of ``cutoffs``, and whether it came back in the ``days`` after.

    ``active`` holds one row (active_user, event_date) per active day. Features
    use no day after the cutoff; ``returned`` uses only the days after it.
    """
    rows = active.where(F.col("event_date") >= F.lit(start)).select(
        "active_user", "event_date", F.explode(F.array(*[F.lit(c) for c in cutoffs])).alias("cutoff")
    )
    idle = F.datediff("cutoff", "event_date")
    known = F.when(idle >= 0, idle)
    counts = rows.groupBy("active_user", "cutoff").agg(
        F.count(known).alias("active"), F.min(known).alias("idle"), F.max(known).alias("known"),
        F.count_if(known < days).alias("recent"), F.count_if(known < 7).alias("last_week"),
        F.coalesce(F.max((idle < 0) & (idle >= -days)), F.lit(False)).alias("returned"),
    ).where("active > 0")
    history = F.datediff("cutoff", F.lit(start)) + 1
    return counts.select(
        "active_user", "cutoff", "returned",
        (F.col("active") / history).alias("active_share"), F.log(F.col("active") / history).alias("log_active_share"),
        (F.col("recent") / days).alias("recent_share"), (F.col("last_week") / 7).alias("last_week_share"),
        F.log1p("idle").alias("log_idle_days"), F.log1p("known").alias("log_known_days"),
    )


def train_return_model(examples: DataFrame) -> PipelineModel:
    """A logistic regression of ``returned`` on the features."""
    labelled = examples.withColumn("label", F.col("returned").cast("double"))
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.001)]
    return Pipeline(stages=steps).fit(labelled)


def score_accounts(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """(active_user, probability, returned) of every account."""
    scored = model.transform(accounts)
    return scored.select("active_user", vector_to_array("probability")[1].alias("probability"), "returned")
