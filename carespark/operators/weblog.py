"""The web request log: loading, per-route tables, visits and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.functions.formats import floor_hour
from carespark.plans.ordering import pin

# Routes that need a signed-in patient or doctor; a post without one is
# quarantined instead of loaded.
PATIENT_ROUTES = ("book_appointment", "upload_record", "view_record", "download_record",
                  "delete_record")
DOCTOR_ROUTES = ("update_status", "update_profile")

# Form fields each route fills.
ROUTE_FIELDS = {
    "book_appointment": ("doctor_id", "appointment_date", "appointment_time", "reason"),
    "update_status": ("appointment_id", "status"),
    "update_profile": ("name", "specialty", "biography"),
    "patient_auth": ("email", "credential", "name"),
    "doctor_auth": ("email", "credential", "name", "specialty_id"),
    "upload_record": ("filename", "description"),
    "view_record": ("record_id",),
    "download_record": ("record_id",),
    "delete_record": ("record_id",),
    "chat": ("message",),
    "predict": ("symptoms",),
}


def quarantined(route: F.Column | None = None) -> F.Column:
    route = route if route is not None else F.col("route")
    return ((route.isin(*PATIENT_ROUTES) & F.col("user_id").isNull())
            | (route.isin(*DOCTOR_ROUTES) & F.col("doctor_id").isNull()))


def route_summary(raw: DataFrame) -> DataFrame:
    """Per route: distinct requests, repeated rows, quarantined and loaded.

    ``raw`` is the log with its copies; copies share route and actors, so
    one aggregate per (route, request) gives both counts.
    """
    per_request = raw.groupBy("route", "request_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(quarantined().cast("int")).alias("q"))
    return per_request.groupBy("route").agg(
        F.count(F.lit(1)).alias("requests"), (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("q").cast("bigint").alias("quarantined")).withColumn(
        "loaded", F.col("requests") - F.col("quarantined"))


def route_table(web: DataFrame, route: str) -> DataFrame:
    """One route's loaded requests with its form fields as typed columns.

    A form field named like a signed-in actor column (the typed
    ``doctor_id`` of a booking) is kept as ``form_<name>``.
    """
    fields = ROUTE_FIELDS.get(route, ())
    extra = ["file_content"] if route == "upload_record" else []
    extra += ["reply_status", "reply_body"] if route == "chat" else []
    return (web.where((F.col("route") == route) & ~quarantined())
            .select("request_id", "ts", "user_id", "doctor_id",
                    *[F.col("form")[f].alias(f"form_{f}" if f in ("user_id", "doctor_id") else f)
                      for f in fields], *extra)
            .withColumn("request_date", F.to_date("ts")))


def write_route_tables(web: DataFrame, out: str) -> None:
    """Writes ``out/<route>/`` per known route, ``out/_quarantine/`` and
    ``out/_other/`` for posts of any other route, each partitioned by request
    date; overwriting makes a rerun a no-op.

    ``web`` is the log with its copies.  They collapse per route, after the
    route filter has reached the scan, so each route shuffles only its own rows.
    """
    def write(df: DataFrame, folder: str) -> None:
        (df.dropDuplicates(["request_id"]).write.mode("overwrite").partitionBy("request_date")
         .parquet(f"{out}/{folder}"))

    dated = web.withColumn("request_date", F.to_date("ts"))
    for route in sorted(ROUTE_FIELDS):
        write(route_table(web, route), route)
    write(dated.where(quarantined()), "_quarantine")
    write(dated.where(~F.coalesce(F.col("route").isin(*ROUTE_FIELDS), F.lit(False))), "_other")


def actors(web: DataFrame) -> DataFrame:
    """Requests with ``actor_kind`` and ``actor_id``: the patient if signed
    in, else the doctor; requests with neither are dropped."""
    kind = F.when(F.col("user_id").isNotNull(), "patient").when(
        F.col("doctor_id").isNotNull(), "doctor")
    return (web.withColumn("actor_kind", kind)
            .withColumn("actor_id", F.coalesce("user_id", "doctor_id"))
            .where(F.col("actor_kind").isNotNull()))


def request_sessions(web: DataFrame, gap_minutes: int = 30, ranges: int | None = None
                     ) -> DataFrame:
    """Visits: an actor's requests with no gap above ``gap_minutes``.

    One account may send a large share of all requests, so an actor's
    requests are not sent to one task: rows are range-partitioned on (actor,
    ts, request_id), gaps are found inside each range, and a table with one
    row per (range, actor) supplies the previous range's last stamp for
    each range's first row and the session numbers used in earlier ranges.
    """
    spark = web.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    actor = ["actor_kind", "actor_id"]
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    rows = actors(web).select(*actor, "ts", "request_id", "route")
    ranged = pin(rows.repartitionByRange(n, *actor, "ts", "request_id")
                 .withColumn("_range", F.spark_partition_id()))
    w = Window.partitionBy("_range", *actor).orderBy("ts", "request_id")
    prev = F.lag("ts").over(w)
    local = (ranged.withColumn("_inner", F.when(prev.isNotNull() & (prev < F.col("ts") - gap), 1)
                               .otherwise(0))
             .withColumn("_cum", F.sum("_inner").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    edges = local.groupBy("_range", *actor).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.sum("_inner").alias("_inners"))
    wa = Window.partitionBy(*actor).orderBy("_range")
    before = F.lag("_last").over(wa)
    edges = (edges.withColumn("_head", F.when(before.isNull() | (before < F.col("_first") - gap), 1)
                              .otherwise(0))
             .withColumn("_off", F.coalesce(F.sum(F.col("_head") + F.col("_inners")).over(
                 wa.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    numbered = (local.join(edges.select("_range", *actor, "_head", "_off"), ["_range", *actor])
                .withColumn("_session", F.col("_off") + F.col("_head") + F.col("_cum")))
    return (numbered.groupBy(*actor, "_session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"), F.count_distinct("route").alias("routes"))
        .drop("_session"))


def route_volume_hourly(web: DataFrame) -> DataFrame:
    """Hourly requests per route and distinct signed-in people."""
    hour = floor_hour("ts").alias("hour")
    reqs = web.groupBy(hour, "route").agg(F.count(F.lit(1)).alias("requests"))
    people = F.filter(F.array(
        F.when(F.col("user_id").isNotNull(), F.struct(F.lit("p").alias("k"), F.col("user_id").alias("i"))),
        F.when(F.col("doctor_id").isNotNull(), F.struct(F.lit("d").alias("k"), F.col("doctor_id").alias("i")))),
        lambda x: x.isNotNull())
    who = (web.select(hour, "route", F.explode(people).alias("a")).distinct()
           .groupBy("hour", "route").agg(F.count(F.lit(1)).alias("actors")))
    return (reqs.join(who, ["hour", "route"], "left")
            .withColumn("actors", F.coalesce("actors", F.lit(0)).cast("bigint")))


def patient_activity(patients: DataFrame, symptom_requests: DataFrame, web: DataFrame
                     ) -> DataFrame:
    """Per patient: symptom checks, bookings, uploads, chats, first and last seen."""
    sr = symptom_requests.select("user_id", "ts", F.lit("symptom_checks").alias("k"))
    wr = (web.where(F.col("route").isin("book_appointment", "upload_record", "chat"))
          .select("user_id", "ts", F.when(F.col("route") == "book_appointment", "bookings")
                  .when(F.col("route") == "upload_record", "uploads").otherwise("chats").alias("k")))
    events = sr.unionByName(wr).where(F.col("user_id").isNotNull())
    kinds = ["symptom_checks", "bookings", "uploads", "chats"]
    per_user = events.groupBy("user_id").agg(
        *[F.count(F.when(F.col("k") == k, 1)).alias(k) for k in kinds],
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    return (patients.select("user_id").join(per_user, "user_id", "left")
            .select("user_id", *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in kinds],
                    "first_seen", "last_seen"))


def clean_symptom_requests(requests: DataFrame) -> DataFrame:
    """One row per request, values as they arrived, with ``request_date``."""
    return requests.withColumn("request_date", F.to_date("ts"))


def write_symptom_requests(clean: DataFrame, out: str) -> None:
    """Writes the clean table partitioned by day; a rerun overwrites it
    with the same rows."""
    clean.write.mode("overwrite").partitionBy("request_date").parquet(out)
