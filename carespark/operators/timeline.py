"""Each patient's health journey: checks, bookings, decisions and records in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.operators import appointments as appts


def patient_timeline(checks: DataFrame, posts: DataFrame, records: DataFrame, deletions: DataFrame,
                     appointments: DataFrame, doctors: DataFrame, user_ids: list[int] | None = None) -> DataFrame:
    """One row per event: user_id, ts, kind, request_id and a detail.

    ``checks`` are triaged symptom checks and ``posts`` web requests, one row
    each; ``records`` and ``deletions`` come from the record replay.  A
    decision belongs to the patient of its appointment, and deleted records
    have no event.  Events without a patient are left out.  With ``user_ids``
    only theirs are computed: all but the records' numbering starts from
    these patients' rows.
    """
    def of(df: DataFrame) -> DataFrame:
        return df.where(F.col("user_id").isNotNull() if user_ids is None else F.col("user_id").isin(user_ids))

    def events(df: DataFrame, kind: str, detail: str) -> DataFrame:
        return df.select("user_id", "ts", F.lit(kind).alias("kind"), "request_id", F.col(detail).alias("detail"))

    booked = of(appts.booking_requests(posts).where("outcome = 'booked'"))
    decided = appts.status_updates(posts).where("valid").select("request_id", "ts", "appointment_id", "status")
    gone = deletions.where("outcome = 'deleted'").select("record_id")
    return reduce(DataFrame.unionByName, [
        events(of(checks).where("outcome = 'ok'"), "check", "symptom_summary"),
        events(booked.join(doctors.select("doctor_id", "name"), "doctor_id", "left"), "booking", "name"),
        events(decided.join(of(appointments).select("appointment_id", "user_id"), "appointment_id"), "decision", "status"),
        events(of(records).join(gone, "record_id", "left_anti"), "record", "description")])
