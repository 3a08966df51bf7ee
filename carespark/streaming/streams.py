"""The continuous jobs: triage, bookings, decisions, chat, windowed counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carespark.functions.formats import floor_hour
from carespark.operators import appointments as appts
from carespark.operators import chat as chat_ops
from carespark.operators import triage as tri
from carespark.operators.arrivals import max_before
from carespark.plans.ordering import pin
from carespark.streaming.common import first_seen, kept_number, read_sink, run, unseen, write_epoch

TRIAGE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("symptom_summary", T.StringType()),
    T.StructField("remedy_count", T.LongType()), T.StructField("doctor_count", T.LongType()),
    T.StructField("can_book", T.BooleanType())])
KEY_ONLY = T.StructType([T.StructField("request_id", T.LongType())])


def triage_stream(requests: DataFrame, catalog: tri.Catalog, out: str, checkpoint: str,
                  until_done: bool = True):
    """Triage rows of each request, written once to ``out``."""
    profile = tri.symptom_profile(catalog)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = unseen(batch, read_sink(spark, out, KEY_ONLY, epoch), "request_id")  # triage collapses copies
        write_epoch(tri.triage_core(new, profile).select(*tri.TRIAGE_COLUMNS), out, epoch)

    return run(requests, handle, checkpoint, until_done)


BOOKING_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("appointment_id", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("doctor_id", T.LongType()),
    T.StructField("appointment_date", T.StringType()),
    T.StructField("appointment_time", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType())])


def booking_stream(web: DataFrame, appointments: DataFrame, out: str, checkpoint: str,
                   until_done: bool = True):
    """Booked rows appended to ``out`` as booking posts arrive.

    A booking's id is the largest id of the table before the first batch plus
    its ``request_id``: unique, above every id of that table, and the same
    after any restart.  That largest id is kept beside the checkpoint, since
    the table may have taken up bookings by the time of a restart.
    """
    top = kept_number(appointments.select(F.coalesce(F.max("appointment_id"), F.lit(0))), f"{checkpoint}-start")
    posts = web.where(F.col("route") == "book_appointment")

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = first_seen(batch, read_sink(spark, out, KEY_ONLY, epoch), "request_id")
        booked = appts.booking_requests(new).where(F.col("outcome") == "booked")
        write_epoch(booked.select("request_id", (F.lit(top) + F.col("request_id"))
                                  .alias("appointment_id"), "user_id", "doctor_id",
                                  "appointment_date", "appointment_time",
                                  F.lit("Pending").alias("status"), "reason"), out, epoch)

    return run(posts, handle, checkpoint, until_done)


DECISION_SCHEMA = T.StructType([
    T.StructField("appointment_id", T.LongType()), T.StructField("last_update", T.LongType()),
    T.StructField("status", T.StringType())])


def appointment_state_stream(web: DataFrame, changes: str, checkpoint: str,
                             until_done: bool = True):
    """Latest valid decision per appointment, batch by batch.

    Each batch writes the last decision it holds for each appointment to
    ``changes``; readers take the one with the largest ``request_id`` over
    all batches, so order of arrival, copies and restarts do not matter and
    the stream keeps no state.
    """
    valid = appts.status_updates(web).where("valid")

    def handle(batch: DataFrame, epoch: int) -> None:
        last = F.max_by(F.struct("request_id", "status"), "request_id").alias("w")
        write_epoch(batch.groupBy("appointment_id").agg(last).select(
            "appointment_id", F.col("w.request_id").alias("last_update"), F.col("w.status").alias("status")),
            changes, epoch)

    return run(valid, handle, checkpoint, until_done)


def current_appointments(spark: SparkSession, appointments: DataFrame, changes: str) -> DataFrame:
    """The appointments table with every committed upsert applied."""
    ch = read_sink(spark, changes, DECISION_SCHEMA)
    last = ch.groupBy("appointment_id").agg(
        F.max_by(F.struct("last_update", "status"), "last_update").alias("c"))
    return (appointments.join(last, "appointment_id", "left")
            .select("appointment_id", "user_id", "doctor_id",
                    F.coalesce(F.col("c.status"), F.col("status")).alias("status"),
                    F.col("c.last_update").alias("last_update")))


def compact_appointments(spark: SparkSession, appointments: DataFrame, changes: str, out: str
                         ) -> None:
    """Folds every committed upsert into a new appointments snapshot at
    ``out``, which can then serve as the starting table of a new stream."""
    current = current_appointments(spark, appointments, changes).drop("last_update")
    base = appointments.drop("status").join(current.select("appointment_id", "status"),
                                            "appointment_id")
    base.select(*appointments.columns).write.mode("overwrite").parquet(out)


CHAT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())])


def chat_stream(web: DataFrame, out: str, checkpoint: str, until_done: bool = True):
    """Replies to chat messages, written once per request to ``out``."""
    posts = web.where(F.col("route") == "chat")

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = first_seen(batch, read_sink(spark, out, KEY_ONLY, epoch), "request_id")
        write_epoch(chat_ops.chat_replies(new).drop("ts"), out, epoch)

    return run(posts, handle, checkpoint, until_done)


def _wall_clock(value) -> F.Column:
    # A stamp without time zone as a literal of that type; a Python datetime
    # literal would be read in the session time zone.
    return F.to_timestamp_ntz(F.lit(value.isoformat(sep=" ")))


WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("symptom_id", T.LongType()),
    T.StructField("requests", T.LongType())])
CLOCK_SCHEMA = T.StructType([T.StructField("max_ts", T.TimestampNTZType())])


def windowed_symptom_counts(requests: DataFrame, symptoms: DataFrame, work: str, checkpoint: str,
                            lateness: timedelta = timedelta(hours=6), until_done: bool = True):
    """Hourly kept-symptom counts with a per-request lateness rule.

    A request is late when it is stamped more than ``lateness`` before the
    largest stamp of any request that arrived before it (by ``request_id``);
    late requests are dropped.  That largest stamp is carried from batch to
    batch, so the rule does not depend on batch sizes.  Windows that no later
    request can reach (their end is at or before the carried stamp minus
    ``lateness``) are emitted to ``work/out``; the rest stay in ``work/open``.
    """
    out, open_, clock, seen = (f"{work}/{p}" for p in ("out", "open", "clock", "seen"))
    delay = F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")

    def latest(spark, path, schema, epoch=None):
        if epoch is not None:  # every batch writes its folder, so the one before is known
            return (spark.read.schema(schema).parquet(f"{path}/epoch={epoch - 1}") if epoch
                    else spark.createDataFrame([], schema))
        with_epoch = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
        df = read_sink(spark, path, with_epoch)
        top = df.select(F.max("epoch")).first()[0]
        return df.where(F.col("epoch") == top).drop("epoch") if top is not None else df.drop("epoch")

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = first_seen(batch, read_sink(spark, seen, KEY_ONLY, epoch), "request_id")
        prev = latest(spark, clock, CLOCK_SCHEMA, epoch).select(F.max("max_ts")).first()[0]
        prior = max_before(new.select("request_id", "user_id", "ts", "symptoms_input"),
                           "request_id", "ts", "_prior")
        if prev is not None:
            prior = prior.withColumn("_prior", F.greatest("_prior", _wall_clock(prev)))
        on_time = prior.where(F.col("_prior").isNull() | (F.col("ts") >= F.col("_prior") - delay))
        core = tri.match_symptoms(on_time.drop("_prior"), symptoms)
        counts = (tri.kept_symptoms(core)
                  .groupBy(floor_hour("ts").alias("window_start"), "symptom_id")
                  .agg(F.count(F.lit(1)).alias("requests")))
        windows = (latest(spark, open_, WINDOW_SCHEMA, epoch).unionByName(counts)
                   .groupBy("window_start", "symptom_id").agg(F.sum("requests").alias("requests")))
        top = new.select(F.max("ts")).first()[0]
        now = max([t for t in (prev, top) if t is not None], default=None)
        if now is None:
            closed = F.lit(False)
        else:
            closed = F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= _wall_clock(now) - delay
        windows = pin(windows.withColumn("_closed", closed))
        write_epoch(windows.where("_closed").drop("_closed"), out, epoch)
        write_epoch(windows.where(~F.col("_closed")).drop("_closed"), open_, epoch)
        write_epoch(spark.createDataFrame([(now,)], CLOCK_SCHEMA), clock, epoch)
        write_epoch(new.select("request_id"), seen, epoch)

    q = run(requests, handle, checkpoint, until_done)

    def result(spark: SparkSession) -> DataFrame:
        done = read_sink(spark, out, WINDOW_SCHEMA)
        return done.unionByName(latest(spark, open_, WINDOW_SCHEMA))

    return q, result
