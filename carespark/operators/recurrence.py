"""Symptoms that patients will report again, learned from the health history."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions.text import tokens

#: Days that a warning looks ahead; a symptom counts as current for as long.
PERIOD = 28
#: Lines are counted by age in days, up to each of these.
AGES = (7, 14, 28, 56, 182)
#: Periods before the day of prediction that the model learns from.
LEARNED_PERIODS = 12
ROUNDS = 25


def current_symptoms(history: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per day, each patient's symptoms of the ``PERIOD`` before it: ``features``, and whether ``reported`` again.

    Features use only lines before the day, ``reported`` only lines from it on.
    Lines without a date or symptom are left out; equal lines all count.
    Once lines are counted, a patient's counts move to one place, so that the
    many rows made of them for ``days`` are never shuffled.
    """
    age = F.datediff("day", "date_recorded")
    lines = (history.where(F.col("date_recorded").isNotNull())
             .select("user_id", "date_recorded", F.explode(F.array_distinct(tokens("symptom_name"))).alias("symptom"))
             .groupBy("user_id", "symptom", "date_recorded").agg(F.count(F.lit(1)).alias("n")).repartition("user_id")
             .select("*", F.explode(F.array(*map(F.lit, days))).alias("day")).withColumn("age", age)
             .where(F.col("age").between(1 - PERIOD, AGES[-1])))
    counts = [f"lines_{a}" for a in AGES]
    symptoms = lines.groupBy("day", "user_id", "symptom").agg(
        F.max(F.col("age") < 1).alias("reported"), F.min(F.when(F.col("age") > 0, F.col("age"))).alias("latest"),
        F.count(F.when(F.col("age") > 0, 1)).alias("dates"),
        *[F.sum(F.when(F.col("age").between(1, a), F.col("n")).otherwise(0)).alias(c) for a, c in zip(AGES, counts)])
    patient = Window.partitionBy("day", "user_id")
    totals = {"all_recent": F.sum(f"lines_{PERIOD}").over(patient), "all_lines": F.sum(counts[-1]).over(patient)}
    measures = (*counts, "dates", "latest", "all_recent", "all_lines")
    logs = [F.log1p(F.coalesce(c, F.lit(0)).cast("double")) for c in measures]
    again = (F.col("dates") > 1).cast("double")
    return (symptoms.withColumns(totals).where(F.col("latest") <= PERIOD)
            .select("day", "user_id", "symptom", "reported", F.array(*logs, again).alias("features")))


def fit(history: DataFrame, day: dt.date) -> LogisticRegressionModel:
    """Learns from the periods that ended before ``day``; later lines play no part.

    One example of each outcome without any lines is added, so that a short
    history, or one in which nothing recurs, gives a model as well.
    """
    past = history.where(F.col("date_recorded") < F.lit(day))
    known = current_symptoms(past, [day - dt.timedelta(PERIOD * k) for k in range(1, LEARNED_PERIODS + 1)])
    blank = F.array_repeat(F.lit(0.0), len(AGES) + 5)
    added = history.sparkSession.range(2).select(blank.alias("features"), (F.col("id") == 1).alias("reported"))
    rows = known.select("features", "reported").unionByName(added)
    return (LogisticRegression(featuresCol="vector", regParam=1e-4, maxIter=ROUNDS)
            .fit(rows.select(array_to_vector("features").alias("vector"), F.col("reported").cast("double").alias("label"))))


def predict(model: LogisticRegressionModel, history: DataFrame, day: dt.date) -> DataFrame:
    """Each current symptom on ``day`` with the probability of another report within the next ``PERIOD``."""
    rows = current_symptoms(history, [day]).withColumn("vector", array_to_vector("features"))
    return (model.transform(rows.drop("features"))
            .select("user_id", "symptom", F.round(vector_to_array("probability")[1], 6).alias("probability"), "reported"))
