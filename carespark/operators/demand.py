"""Demand analytics over triaged symptom checks.

These start from ``triage.match_symptoms`` where the symptoms a request names
are enough, from ``triage.triage_core`` where remedies or doctors count too
(either has one row per distinct request), or from the log, and use partial
aggregation, so a hot account or a popular symptom only ever reaches the
shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions.formats import floor_hour, month_start, week_start
from carespark.functions.text import tokens
from carespark.operators.triage import REMEDY_CONTENT, kept_symptoms, remedy_contents
from carespark.plans.sizing import broadcast_catalog


def unmatched_tokens(requests: DataFrame, symptoms: DataFrame) -> DataFrame:
    """Typed words that equal no lower-cased catalog name.

    ``requests`` must hold one row per request (copies removed).  Each token
    is counted per request and in total, repeats within a request included.
    """
    names = broadcast_catalog(symptoms.select(F.lower("symptom_name").alias("token")).distinct())
    per_request = (requests.select("request_id", F.explode(tokens("symptoms_input")).alias("token"))
                   .join(names, "token", "left_anti")
                   .groupBy("token", "request_id").agg(F.count(F.lit(1)).alias("n")))
    return per_request.groupBy("token").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("n").alias("occurrences"))


def symptom_demand_daily(core: DataFrame, symptoms: DataFrame) -> DataFrame:
    """Requests that kept each symptom, per calendar day."""
    return (kept_symptoms(core).groupBy(F.to_date("ts").alias("day"), "symptom_id")
            .agg(F.count(F.lit(1)).alias("requests"))
            .join(broadcast_catalog(symptoms.select("symptom_id", "symptom_name")), "symptom_id")
            .select("day", "symptom_id", "symptom_name", "requests"))


def specialty_demand(core: DataFrame, per_specialty: DataFrame) -> DataFrame:
    """Requests needing each specialty against its doctor count.

    ``per_specialty`` is ``triage.doctors_per_specialty`` (every specialty).
    """
    needed = (core.where(F.col("outcome") == "ok")
              .select("request_id", F.explode(F.array_distinct(F.flatten(
                  F.transform("kept", lambda s: F.transform(
                      s["specialties"], lambda p: p["specialty_id"]))))).alias("specialty_id"))
              .groupBy("specialty_id").agg(F.count(F.lit(1)).alias("requests")))
    return (per_specialty.join(needed, "specialty_id", "left")
            .select("specialty_id", "specialty_name",
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                    F.col("n_doctors").alias("doctors"))
            .withColumn("requests_per_doctor",
                        F.when(F.col("doctors") > 0, F.col("requests") / F.col("doctors"))))


def unserved_symptoms(core: DataFrame) -> DataFrame:
    """Per kept symptom: requests that kept it and those that found no doctor."""
    return (kept_symptoms(core, "doctor_count").groupBy("symptom_id").agg(
        F.count(F.lit(1)).alias("kept_requests"),
        F.count(F.when(F.col("doctor_count") == 0, 1)).alias("unserved_requests"))
        .withColumn("unserved_share", F.col("unserved_requests") / F.col("kept_requests")))


def symptom_cooccurrence(core: DataFrame) -> DataFrame:
    """Requests whose matched set holds both symptoms of a pair.

    Requests are first collapsed to their distinct matched-id sets with a
    count, so pairs are emitted once per distinct set rather than once per
    request; the set count then weights each pair.
    """
    sets = (core.where(F.size("matched") >= 2)
            .select(F.transform("matched", lambda s: s["symptom_id"]).alias("ids"))
            .groupBy("ids").agg(F.count(F.lit(1)).alias("n")))
    n = F.size("ids")
    pairs = sets.select("n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.sequence(i + 1, n),
                              lambda j: F.struct(F.element_at("ids", i).alias("symptom_a"),
                                                 F.element_at("ids", j).alias("symptom_b"))))))
                        .alias("p"))
    return (pairs.groupBy(F.col("p.symptom_a").alias("symptom_a"),
                          F.col("p.symptom_b").alias("symptom_b"))
            .agg(F.sum("n").alias("requests")))


def remedy_exposure(core: DataFrame, remedies: DataFrame) -> DataFrame:
    """Successful requests that recommended each distinct remedy content."""
    counts = (core.where(F.col("outcome") == "ok")
              .select(F.explode(F.array_distinct(F.flatten(
                  F.transform("kept", lambda s: s["remedy_ids"])))).alias("content_id"))
              .groupBy("content_id").agg(F.count(F.lit(1)).alias("requests")))
    content = broadcast_catalog(remedy_contents(remedies).select("content_id", *REMEDY_CONTENT)
                                .dropDuplicates(["content_id"]))
    return counts.join(content, "content_id").select(*REMEDY_CONTENT, "requests")


def recurring_symptoms(core: DataFrame, min_days: int = 3) -> DataFrame:
    """Patients who kept the same symptom on at least ``min_days`` days."""
    daily = (kept_symptoms(core).where(F.col("user_id").isNotNull())
             .groupBy("user_id", "symptom_id", F.to_date("ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (daily.groupBy("user_id", "symptom_id").agg(
        F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.sum("n").alias("requests"))
        .where(F.col("days") >= min_days))


def symptom_trend_weekly(core: DataFrame) -> DataFrame:
    """Weekly requests per kept symptom against the previous calendar week."""
    weekly = (kept_symptoms(core)
              .groupBy(week_start("ts").alias("week"), "symptom_id")
              .agg(F.count(F.lit(1)).alias("requests")))
    prev = weekly.select(F.date_add("week", 7).alias("week"), "symptom_id",
                         F.col("requests").alias("prev_requests"))
    return (weekly.join(prev, ["week", "symptom_id"], "left")
            .withColumn("prev_requests", F.coalesce("prev_requests", F.lit(0)).cast("bigint"))
            .withColumn("growth", F.when(F.col("prev_requests") > 0,
                                         (F.col("requests") - F.col("prev_requests"))
                                         / F.col("prev_requests"))))


def heavy_users(requests: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` accounts by distinct requests, with share and active days.

    ``requests`` holds one row per request.  Counting goes through
    (user, day) first so the busiest account is pre-aggregated per task.
    """
    total = requests.select(F.count(F.lit(1))).scalar()
    daily = (requests.where(F.col("user_id").isNotNull())
             .groupBy("user_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    users = daily.groupBy("user_id").agg(F.sum("n").alias("requests"),
                                         F.count(F.lit(1)).alias("days_active"))
    best = users.orderBy(F.desc("requests"), "user_id").limit(top)
    w = Window.orderBy(F.desc("requests"), "user_id")
    return best.select(F.row_number().over(w).alias("rank"), "user_id", "requests",
                       (F.col("requests") / total).alias("share"), "days_active")


def token_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily approximate 50th, 90th and 99th percentiles of tokens per request.

    ``requests`` holds one row per request.  ``percentile_approx`` keeps a
    bounded sketch per day; ``accuracy`` 10000 keeps the rank error near
    0.01% of the day's requests.
    """
    n = F.size(tokens("symptoms_input"))
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return (requests.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select("day", "requests", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def triage_volume_hourly(core: DataFrame, requests: DataFrame) -> DataFrame:
    """Hourly requests by outcome and the share sent by the busiest account.

    The busiest account (most distinct requests, ties to the smaller id) is
    found from the request log's (user, request) pairs, a cheaper pass than
    a second one over the triage result.
    """
    pairs = (requests.where(F.col("user_id").isNotNull()).select("user_id", "request_id")
             .distinct())
    hot = (pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "user_id").limit(1).select("user_id").scalar())
    o = F.col("outcome")
    return (core.groupBy(floor_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count(F.when(o == k, 1)).alias(k) for k in ("ok", "empty_input", "no_tokens",
                                                        "no_match")],
        F.count(F.when(F.col("user_id") == hot, 1)).alias("hot"))
        .withColumn("hot_share", F.col("hot") / F.col("requests")).drop("hot"))


def approx_distinct_patients(core: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per kept symptom."""
    return (kept_symptoms(core).groupBy("symptom_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("patients_estimate")))


def top_symptoms_monthly(core: DataFrame, top: int = 10) -> DataFrame:
    """Each month's most-kept symptoms.

    The catalog is fixed in size, so the per-(month, symptom) counts are a
    bounded table built by partial aggregation; the counts are exact, which
    is within any error bound an estimate would be held to.
    """
    counts = (kept_symptoms(core).groupBy(month_start("ts").alias("month"),
                                          "symptom_id")
              .agg(F.count(F.lit(1)).cast("double").alias("count_estimate")))
    w = Window.partitionBy("month").orderBy(F.desc("count_estimate"), "symptom_id")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("month", "rank", "symptom_id", "count_estimate"))


def log_history_rows(core: DataFrame) -> DataFrame:
    """One health-history line per successful request."""
    return (core.where(F.col("outcome") == "ok").select(
        "user_id", F.col("symptom_summary").alias("symptom_name"),
        F.format_string("Remedies: %d | Doctors: %d", "remedy_count", "doctor_count")
        .alias("remedy_suggested"),
        F.to_date("ts").alias("date_recorded")))


def latest_analysis(core: DataFrame) -> DataFrame:
    """Each user's successful request with the largest ``request_id``."""
    best = F.max_by(F.struct("request_id", "symptom_summary", "remedy_count", "doctor_count"),
                    "request_id")
    return (core.where((F.col("outcome") == "ok") & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(best.alias("b"))
            .select("user_id", "b.request_id", "b.symptom_summary", "b.remedy_count",
                    "b.doctor_count"))
