"""Doctors' directory and schedules, bookings and status decisions.

Form posts come from the web request log; every mutation returns the new
table as a DataFrame plus per-request outcomes, equal to applying the posts
one by one in ``request_id`` order, and never writes in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions.formats import availability_mode
from carespark.functions.text import or_default, strip
from carespark.plans.ordering import positions
from carespark.plans.sizing import broadcast_catalog

DECISIONS = ("Approved", "Rejected")
LIVE = ("Pending", "Approved")
DEFAULT_SPECIALTY = "General Physician (GP)"


def _text_desc(c: str) -> Column:
    # Newest first on typed text: descending by code point, NULL after all text.
    return F.col(c).desc_nulls_last()


def schedule_order() -> list[Column]:
    return [_text_desc("appointment_date"), _text_desc("appointment_time"),
            F.col("appointment_id").asc()]


def doctor_directory(doctors: DataFrame) -> DataFrame:
    """Bookable doctors with their specialty text, in name order."""
    listed = (doctors.where(F.col("name").isNotNull() & (F.col("name") != ""))
              .select("doctor_id", "name", or_default("specialty", "General").alias("specialty")))
    return positions(listed, [F.col("name").asc(), F.col("doctor_id").asc()])


def status_class(status: Column) -> Column:
    return (F.when(status.eqNullSafe(F.lit("Pending")), "pending")
            .when(status.eqNullSafe(F.lit("Rejected")), "rejected").otherwise("approved"))


def doctor_schedule(appointments: DataFrame, patients: DataFrame, doctors: DataFrame) -> DataFrame:
    """Each doctor's appointments, newest first, with patient name and flags."""
    appts = appointments.where(F.col("doctor_id").isNotNull())
    with_patient = appts.join(patients.select("user_id", F.col("name").alias("patient_name")),
                              "user_id")
    named = with_patient.join(doctors.select("doctor_id", F.col("name").alias("doctor_name")),
                              "doctor_id", "left")
    rows = named.select(
        "doctor_id", F.coalesce("doctor_name", F.lit("Unknown")).alias("doctor_name"),
        "appointment_id", "user_id", "patient_name", "appointment_date", "appointment_time",
        "status", F.col("status").eqNullSafe(F.lit("Pending")).alias("is_actionable"),
        status_class(F.col("status")).alias("status_class"))
    return positions(rows, schedule_order(), ["doctor_id"])


def patient_appointments(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Each patient's appointments with the doctor's name, newest first."""
    rows = (appointments.where(F.col("user_id").isNotNull())
            .join(doctors.select("doctor_id", F.col("name").alias("doctor_name")), "doctor_id")
            .select("user_id", "appointment_id", "doctor_name", "appointment_date",
                    "appointment_time", "status", F.coalesce("reason", F.lit("")).alias("reason")))
    return positions(rows, schedule_order(), ["user_id"])


def doctor_workload(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Appointments per doctor by status, with distinct patients.

    Counting goes through (doctor, patient) first, so a busy doctor reaches
    the final aggregate as one partial row per task and patient.
    """
    s = F.col("status")
    per_patient = appointments.groupBy("doctor_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(s == v, 1)).alias(v.lower()) for v in ("Pending", "Approved", "Rejected")])
    per_doctor = per_patient.groupBy("doctor_id").agg(
        F.sum("n").alias("appointments"), F.sum("pending").alias("pending"),
        F.sum("approved").alias("approved"), F.sum("rejected").alias("rejected"),
        F.count("user_id").alias("patients"))
    counts = ["appointments", "pending", "approved", "rejected", "patients"]
    out = doctors.select("doctor_id").join(per_doctor, "doctor_id", "left").select(
        "doctor_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("other", F.col("appointments") - F.col("pending") - F.col("approved")
                          - F.col("rejected")).select(
        "doctor_id", "appointments", "pending", "approved", "rejected", "other", "patients")


def appointment_clashes(appointments: DataFrame) -> DataFrame:
    """Slots where one doctor holds several live appointments."""
    live = appointments.where(
        F.col("status").isin(*LIVE) & F.col("doctor_id").isNotNull()
        & F.coalesce(F.col("appointment_date") != "", F.lit(False))
        & F.coalesce(F.col("appointment_time") != "", F.lit(False)))
    return (live.groupBy("doctor_id", "appointment_date", "appointment_time")
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.array_sort(F.collect_list("appointment_id")).alias("appointment_ids"))
            .where(F.col("appointments") >= 2))


def stale_pending(appointments: DataFrame, as_of: str = "2026-07-01") -> DataFrame:
    """Pending appointments dated (``YYYY-MM-DD``) before ``as_of``."""
    text = F.col("appointment_date")
    day = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    cutoff = F.to_date(F.lit(as_of))
    return (appointments.where(F.col("status") == "Pending")
            .select("appointment_id", "doctor_id", "user_id", day.alias("appointment_day"))
            .where(F.col("appointment_day") < cutoff)
            .withColumn("days_overdue", F.datediff(cutoff, "appointment_day").cast("int")))


def enrich_doctors(doctors: DataFrame, specialties: DataFrame) -> DataFrame:
    """Doctors with specialty text from the id and a generated biography."""
    spec = broadcast_catalog(specialties.select("specialty_id", "specialty_name"))
    d = doctors.join(spec, "specialty_id", "left")
    text = F.coalesce("specialty_name", F.lit(DEFAULT_SPECIALTY))
    bio = F.when(F.col("experience").isNotNull() & F.col("availability").isNotNull(), F.concat(
        F.col("name"), F.lit(" is a board-certified "), text, F.lit(" with "),
        F.col("experience").cast("string"), F.lit(" years of experience. Available "),
        availability_mode("availability"), F.lit(".")))
    return d.withColumns({"specialty": text, "biography": bio}).select(*doctors.columns)


def specialty_mismatch(doctors: DataFrame, specialties: DataFrame) -> DataFrame:
    """Doctors whose stored specialty text differs from their specialty's name."""
    spec = broadcast_catalog(specialties.select("specialty_id", "specialty_name"))
    d = doctors.select("doctor_id", "specialty_id", F.col("specialty").alias("specialty_text")
                       ).join(spec, "specialty_id", "left")
    cleaned = strip("specialty_text")
    reason = (F.when(F.col("specialty_name").isNull(), "unknown_specialty")
              .when(F.coalesce(cleaned, F.lit("")) == "", "missing_text")
              .when(cleaned != F.col("specialty_name"), "different_text"))
    return (d.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("doctor_id", "specialty_id", "specialty_text", "specialty_name", "reason"))


def doctor_availability(doctors: DataFrame) -> DataFrame:
    """Consultation mode and daily hours parsed from the availability text."""
    a = F.col("availability")
    rest = F.when(F.instr(a, "/") > 0, F.expr("substr(availability, instr(availability, '/') + 1)"))
    hhmm = "([01][0-9]|2[0-3]):([0-5][0-9])"
    ok = F.coalesce(rest.rlike(rf"\A{hhmm}-{hhmm}\z"), F.lit(False))
    start = F.when(ok, F.substring(rest, 1, 5))
    end = F.when(ok, F.substring(rest, 7, 5))

    def minutes(t: Column) -> Column:
        return F.substring(t, 1, 2).cast("int") * 60 + F.substring(t, 4, 2).cast("int")

    return doctors.select("doctor_id", availability_mode(a).alias("mode"),
                          start.alias("start_time"), end.alias("end_time"),
                          ((minutes(end) - minutes(start)) / F.lit(60.0)).alias("hours"))


def booking_requests(web: DataFrame) -> DataFrame:
    """Validated booking posts: outcome and the appointment fields."""
    f = F.col("form")
    missing = F.lit(False)
    for c in ("doctor_id", "appointment_date", "appointment_time"):
        missing = missing | F.coalesce(f[c] == "", F.lit(True))
    raw_doctor = strip(f["doctor_id"])
    doctor = F.when(raw_doctor.rlike(r"^[+-]?[0-9]+$"), F.expr("try_cast(_d AS BIGINT)"))
    b = web.where(F.col("route") == "book_appointment").withColumn("_d", raw_doctor)
    return b.select(
        "request_id", "ts", "user_id",
        F.when(missing, "missing_field").otherwise("booked").alias("outcome"),
        doctor.alias("doctor_id"),
        f["appointment_date"].alias("appointment_date"),
        f["appointment_time"].alias("appointment_time"),
        F.coalesce(strip(f["reason"]), F.lit("")).alias("reason"))


def book_appointments(web: DataFrame, appointments: DataFrame, above: int = 0) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, new_appointments)``: booked posts get the next ids in
    ``request_id`` order above the largest existing id and ``above``, as ``Pending``."""
    req = booking_requests(web)
    top = appointments.select(F.greatest(F.max("appointment_id"), F.lit(above))).scalar()
    booked = positions(req.where(F.col("outcome") == "booked"), [F.col("request_id").asc()])
    booked = booked.withColumns({"appointment_id": top + F.col("pos"),
                                 "status": F.lit("Pending")})
    cols = ["appointment_id", "user_id", "doctor_id", "appointment_date", "appointment_time",
            "status", "reason"]
    refused = req.where(F.col("outcome") != "booked").select(
        "request_id", "outcome", *[F.lit(None).cast(appointments.schema[c].dataType).alias(c)
                                   for c in cols])
    outcomes = booked.select("request_id", "outcome", *cols).unionByName(refused)
    new_table = appointments.select(*cols).unionByName(booked.select(*cols))
    return outcomes, new_table


def status_updates(web: DataFrame) -> DataFrame:
    """Decision posts with ``valid`` set when they can change an appointment."""
    f = F.col("form")
    u = web.where(F.col("route") == "update_status").select(
        "request_id", "ts", "doctor_id", f["appointment_id"].alias("appointment_id"),
        f["status"].alias("status"))
    valid = (F.col("doctor_id").isNotNull() & F.col("appointment_id").isNotNull()
             & F.coalesce(F.col("status").isin(*DECISIONS), F.lit(False)))
    return u.withColumn("valid", valid)


def apply_status_updates(web: DataFrame, appointments: DataFrame
                         ) -> tuple[DataFrame, DataFrame]:
    """``(appointments with status and last_update, per-update outcomes)``.

    The valid decision with the largest ``request_id`` per appointment wins,
    whatever order the posts arrived in; any doctor may decide any
    appointment in any state.
    """
    u = status_updates(web)
    last = (u.where("valid").groupBy("appointment_id")
            .agg(F.max_by(F.struct("request_id", "status"), "request_id").alias("w")))
    table = (appointments.join(last, "appointment_id", "left")
             .withColumn("status", F.coalesce(F.col("w.status"), F.col("status")))
             .withColumn("last_update", F.col("w.request_id")).drop("w"))
    known = appointments.select("appointment_id").withColumn("_known", F.lit(True))
    decided = F.col("doctor_id").isNotNull() & F.coalesce(F.col("status").isin(*DECISIONS),
                                                          F.lit(False))
    outcomes = (u.join(known, "appointment_id", "left")
                .select("request_id", "appointment_id",
                        F.when(~decided, "invalid_status")
                        .when(F.col("_known").isNull(), "unknown_appointment")
                        .otherwise("applied").alias("outcome")))
    return table, outcomes


def doctor_decisions(web: DataFrame, appointments: DataFrame) -> DataFrame:
    """Per signed-in doctor: decisions posted, valid ones, and own share."""
    u = status_updates(web).where(F.col("doctor_id").isNotNull())
    owner = appointments.select("appointment_id", F.col("doctor_id").alias("owner"),
                                F.lit(True).alias("_exists"))
    j = u.join(owner, "appointment_id", "left")
    named = F.col("valid") & F.col("_exists").isNotNull()
    agg = j.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("posted"),
        F.count(F.when(F.col("status") == "Approved", 1)).alias("approved"),
        F.count(F.when(F.col("status") == "Rejected", 1)).alias("rejected"),
        F.count(F.when(named, 1)).alias("_named"),
        F.count(F.when(named & (F.col("owner") == F.col("doctor_id")), 1)).alias("_own"))
    return agg.select("doctor_id", "posted", "approved", "rejected",
                      (F.col("posted") - F.col("approved") - F.col("rejected")).alias("invalid"),
                      F.when(F.col("_named") > 0, F.col("_own") / F.col("_named")).alias("own_share"))


def profile_edits(web: DataFrame) -> DataFrame:
    """Signed-in doctors' edits: name, specialty text and biography, stripped."""
    f = F.col("form")
    return (web.where((F.col("route") == "update_profile") & F.col("doctor_id").isNotNull())
            .select("doctor_id", "request_id", *[F.coalesce(strip(f[c]), F.lit("")).alias(c)
                                                 for c in ("name", "specialty", "biography")]))


def update_doctor_profiles(web: DataFrame, doctors: DataFrame) -> DataFrame:
    """Doctors after their last profile edit: name, specialty text, biography."""
    last = profile_edits(web).groupBy("doctor_id").agg(
        F.max_by(F.struct("request_id", "name", "specialty", "biography"), "request_id").alias("e"))
    j = doctors.join(last, "doctor_id", "left")
    edited = F.col("e").isNotNull()
    return j.select(*[F.when(edited, F.col(f"e.{c}")).otherwise(F.col(c)).alias(c)
                      if c in ("name", "specialty", "biography") else F.col(c)
                      for c in doctors.columns], F.col("e.request_id").alias("last_edit"))


def booking_outcomes_daily(bookings: DataFrame, doctors: DataFrame) -> DataFrame:
    """Daily booking posts, booked ones and those naming no usable doctor."""
    known = doctors.select("doctor_id").withColumn("_known", F.lit(True))
    j = bookings.join(known, "doctor_id", "left")
    booked = F.col("outcome") == "booked"
    return j.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(booked, 1)).alias("booked"),
        F.count(F.when(~booked, 1)).alias("missing_field"),
        F.count(F.when(booked & F.col("doctor_id").isNull(), 1)).alias("unreadable_doctor"),
        F.count(F.when(booked & F.col("doctor_id").isNotNull() & F.col("_known").isNull(), 1))
        .alias("unknown_doctor"))
