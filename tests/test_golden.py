"""Hand-worked cases on a small symptom catalog and tiny request logs.

The catalog, people and posts are made up for these tests: placeholder texts,
emails and credentials.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from carespark import schemas
from carespark.functions.formats import size_label
from carespark.operators import accounts, appointments, demand, disease, records
from carespark.operators import triage as tri

TS = dt.datetime(2025, 1, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def seed(spark):
    # Hiccups have no priority and no specialty, the back clinic has no
    # doctor, and one remedy repeats under a second id.
    symptoms = spark.createDataFrame(
        [(11, "itchy eyes", "", "rest", 2), (12, "hiccups", "", "wait", None), (13, "Back Ache", "", "move", 4),
         (14, "night sweats", "", "air", 5), (15, "sore gums", "", "rinse", 4)], schemas.SYMPTOMS)
    names = {21: ("Cool Compress", "Home Remedy"), 22: ("Oat Porridge", "Dietary"), 23: ("Warm Bath", "Home Remedy"),
             24: ("Salt Rinse", "Home Remedy"), 25: ("Brahmi Oil", "Ayurvedic"), 26: ("Cetirizine", "Tablet"),
             27: ("Warm Bath", "Home Remedy")}
    remedies = spark.createDataFrame(
        [(i, n, t, f"apply {n}", None if t == "Dietary" else "ask first") for i, (n, t) in names.items()],
        schemas.REMEDIES)
    symptom_remedies = spark.createDataFrame(
        [(1, 11, 21), (2, 11, 26), (3, 12, 22), (4, 13, 23), (5, 13, 25), (6, 14, 22), (7, 14, 27), (8, 15, 24)],
        schemas.SYMPTOM_REMEDIES)
    specialties = spark.createDataFrame(
        [(31, "Eye Care", ""), (32, "Sleep Medicine", ""), (33, "Dentistry", ""), (34, "Back Clinic", "")],
        schemas.SPECIALTIES)
    symptom_specialties = spark.createDataFrame(
        [(1, 11, 31), (2, 13, 34), (3, 14, 32), (4, 14, 31), (5, 15, 33)], schemas.SYMPTOM_SPECIALTIES)
    doctors = spark.createDataFrame(
        [(i, f"Dr. {i}", s, r, e, None, None, "Available", f"d{i}@example.test", f"c{i}", None, None)
         for i, s, r, e in ((41, 31, 3.9, 20), (42, 32, 4.4, None), (43, 31, 4.4, 7), (44, 33, None, 30),
                            (45, 32, 4.4, 7))], schemas.DOCTORS)
    return tri.Catalog(symptoms, symptom_remedies, remedies, symptom_specialties, specialties, doctors)


# Name, text, outcome, kept symptoms, remedies, specialties, doctors, summary.
CASES = [
    ("one symptom", " Night Sweats ", "ok", [14], [22, 23], [31, 32], [43, 45, 42, 41], "Night Sweats"),
    ("no doctor", "hiccups, BACK ACHE,hiccups", "ok", [12, 13], [25, 22, 23], [34], [], "Hiccups, Back Ache"),
    ("most urgent three", "sore gums,itchy eyes,back ache,night sweats,hiccups", "ok", [14, 13, 15],
     [25, 22, 24, 23], [31, 32, 33, 34], [43, 45, 42, 41, 44], "Night Sweats, Back Ache, Sore Gums"),
    ("three by id", "sore gums ,\thiccups,itchy eyes,cold feet", "ok", [11, 12, 15], [22, 21, 24, 26], [31, 33],
     [43, 41, 44], "Itchy Eyes, Hiccups, Sore Gums"),
    ("blank", "\n ", "empty_input", None, None, None, None, None),
    ("only commas", " , ,", "no_tokens", None, None, None, None, None),
    ("unknown", "hic cups, back-ache", "no_match", None, None, None, None, None),
]
REMEDY_IDS = {"Cool Compress": 21, "Oat Porridge": 22, "Warm Bath": 23, "Salt Rinse": 24, "Brahmi Oil": 25,
              "Cetirizine": 26}


@pytest.fixture(scope="module")
def requests(spark):
    # Two copies of the second request stand for a repeated delivery.
    rows = [(k, 7, text, TS) for k, (_, text, *_r) in enumerate(CASES, 1)]
    rows.append((2, 7, CASES[1][1], TS))
    return spark.createDataFrame(rows, schemas.SYMPTOM_REQUESTS)


def test_triage_golden(seed, requests):
    got = {r.request_id: r for r in tri.triage(requests, seed).collect()}
    assert len(got) == len(CASES)
    for k, (name, _, outcome, kept, rems, _s, docs, summary) in enumerate(CASES, 1):
        r = got[k]
        assert (r.outcome, r.symptom_summary) == (outcome, summary), name
        assert r.remedy_count == len(rems or []) and r.doctor_count == len(docs or []), name
        assert r.can_book == bool(docs), name


def test_history_line(seed, requests):
    core = tri.triage_core(requests, tri.symptom_profile(seed))
    lines = {r.symptom_name: r.remedy_suggested for r in demand.log_history_rows(core).collect()}
    assert lines["Night Sweats"] == "Remedies: 2 | Doctors: 4"
    assert len(lines) == 4


def _web(spark, rows):
    full = []
    for r in rows:
        form = dict.fromkeys(schemas.WEB_FORM.fieldNames())
        form.update(r.get("form", {}))
        full.append(Row(request_id=r["id"], ts=r.get("ts", TS), route=r["route"],
                        user_id=r.get("user"), doctor_id=r.get("doctor"), form=Row(**form),
                        file_content=r.get("bytes"), reply_status=r.get("status"),
                        reply_body=r.get("body")))
    return spark.createDataFrame(full, schemas.WEB_REQUESTS)


def test_upload_types_and_names(spark):
    names = ["a.PDF", ".pdf", "a.tar.jpg", "pdf", "a.", "a.pdf.exe", "my scan.pdf"]
    web = _web(spark, [{"id": i, "route": "upload_record", "user": 7, "bytes": b"x",
                        "form": {"filename": n, "description": " "}}
                       for i, n in enumerate(names, 1)])
    got = {r.request_id: r for r in records.ingest_records(records.upload_facts(web)).collect()}
    assert [got[i].outcome for i in range(1, 8)] == ["accepted"] * 3 + ["bad_type"] * 3 + ["accepted"]
    assert got[7].file_name == "user7_20250102_030405_my_scan.pdf"
    assert got[7].description == "my_scan.pdf"
    assert [got[i].record_id for i in (1, 2, 3, 7)] == [1, 2, 3, 4]


def test_size_labels(spark):
    df = spark.createDataFrame([(0,), (131072,), (393216,), (1048576,)], "n long")
    assert [r[0] for r in df.select(size_label("n")).collect()] == [
        "0.0 MB", "0.12 MB", "0.38 MB", "1.0 MB"]


def test_sign_up_sequence(spark):
    patients = spark.createDataFrame([(1, "Ines", "a@example.test", "k1")], schemas.PATIENTS)
    email = "new@example.test"
    web = _web(spark, [
        {"id": 1, "route": "patient_auth", "form": {"email": email, "credential": "s"}},
        {"id": 2, "route": "patient_auth", "form": {"email": email, "credential": "s",
                                                     "name": "mary o'neil"}},
        {"id": 3, "route": "patient_auth", "form": {"email": email, "credential": "s"}},
        {"id": 4, "route": "patient_auth", "form": {"email": email, "credential": "t",
                                                     "name": "Other"}},
    ])
    outcomes, table = accounts.register_patients(web, patients)
    got = {r.request_id: (r.outcome, r.user_id, r.name) for r in outcomes.collect()}
    assert got == {1: ("rejected", None, None), 2: ("created", 2, "Mary O'Neil"),
                   3: ("matched", 2, "Mary O'Neil"), 4: ("duplicate_email", None, None)}
    assert table.count() == 2


def test_doctor_sign_up_needs_specialty(spark, seed):
    web = _web(spark, [{"id": 1, "route": "doctor_auth",
                        "form": {"email": "n@example.test", "credential": "c", "name": "Dr. N"}}])
    outcomes, _ = accounts.register_doctors(web, seed.doctors)
    assert outcomes.first().outcome == "constraint_violation"


def test_decisions_last_valid_wins(spark):
    appts = spark.createDataFrame([(5, 3, 9, "2026-02-03", "14:30", "Pending", None)],
                                  schemas.APPOINTMENTS)
    web = _web(spark, [{"id": i, "route": "update_status", "doctor": 1,
                        "form": {"appointment_id": 5, "status": s}}
                       for i, s in enumerate(["Approved", "Rejected", "approved"], 1)])
    table, outcomes = appointments.apply_status_updates(web, appts)
    assert table.first().status == "Rejected" and table.first().last_update == 2
    assert {r.request_id: r.outcome for r in outcomes.collect()}[3] == "invalid_status"


def test_bookings_repeat_and_schedule_sorts_text(spark):
    appts = spark.createDataFrame([(5, 3, 9, "2026-02-03", "14:30", "Pending", None)],
                                  schemas.APPOINTMENTS)
    web = _web(spark, [{"id": i, "route": "book_appointment", "user": 3,
                        "form": {"doctor_id": " 9 ", "appointment_date": "2026-02-03",
                                 "appointment_time": "9:00"}} for i in (1, 2)])
    outcomes, table = appointments.book_appointments(web, appts)
    assert [r.outcome for r in outcomes.collect()] == ["booked", "booked"]
    patients = spark.createDataFrame([(3, "Ines", None, "k")], schemas.PATIENTS)
    doctors = spark.createDataFrame([(9, "Dr. 9", 1) + (None,) * 9], schemas.DOCTORS)
    sched = appointments.doctor_schedule(table, patients, doctors).orderBy("pos").collect()
    assert [r.appointment_time for r in sched] == ["9:00", "9:00", "14:30"]
    assert all(r.is_actionable for r in sched)


def test_deletes_only_by_owner_once(spark):
    web = _web(spark, [
        {"id": 1, "route": "upload_record", "user": 7, "bytes": b"x", "form": {"filename": "a.pdf"}},
        {"id": 2, "route": "delete_record", "user": 8, "form": {"record_id": 1}},
        {"id": 3, "route": "delete_record", "user": 7, "form": {"record_id": 1}},
        {"id": 4, "route": "delete_record", "user": 7, "form": {"record_id": 1}},
        {"id": 5, "route": "delete_record", "user": 7, "form": {"record_id": 0}},
    ])
    accepted = records.ingest_records(records.upload_facts(web)).where(
        "outcome = 'accepted'")
    deletes = web.where("route = 'delete_record'").select("request_id", "user_id",
                                                           F.col("form.record_id").alias("record_id"))
    got = {r.request_id: r.outcome for r in records.record_deletions(accepted, deletes).collect()}
    assert got == {2: "not_found", 3: "deleted", 4: "not_found", 5: "missing_id"}


def test_multi_hot_is_exact_and_case_sensitive(spark):
    vocab = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schemas.SYMPTOM_VOCABULARY)
    cases = spark.createDataFrame([(1, ["a", "a", "z", "C"], "x"), (2, [], "y")],
                                  schemas.DISEASE_CASES)
    got = {r.case_id: (r.features, r.known_items)
           for r in disease.disease_features(cases, vocab).collect()}
    assert got == {1: ([1, 0, 0], 1), 2: ([0, 0, 0], 0)}


def test_stamps_ignore_the_session_time_zone(spark):
    from carespark.functions.formats import compact_stamp, floor_hour, floor_second, stamp
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; a stamp without time
        # zone must keep its wall-clock fields anyway.
        df = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:15.5' AS ts")
        r = df.select(stamp("ts"), compact_stamp("ts"), floor_second("ts"), floor_hour("ts")).first()
        assert r[0] == "2025-03-09 02:30:15" and r[1] == "20250309_023015"
        assert r[2] == dt.datetime(2025, 3, 9, 2, 30, 15) and r[3] == dt.datetime(2025, 3, 9, 2, 0)
        assert dict(df.select(floor_hour("ts").alias("h")).dtypes)["h"] == "timestamp_ntz"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_copies_that_differ_by_a_microsecond_conflict(spark):
    from carespark.operators.arrivals import delivery_duplicates
    rows = [(1, 7, "x", dt.datetime(2025, 1, 1, 0, 0, 0, 1)), (1, 7, "x", dt.datetime(2025, 1, 1, 0, 0, 0, 2)),
            (2, 7, "x", TS), (2, 7, "x", TS)]
    log = spark.createDataFrame(rows, schemas.SYMPTOM_REQUESTS)
    got = delivery_duplicates({"symptom_requests": (log, "request_id")}).first()
    assert (got.total_rows, got.repeated_rows, got.conflicting_ids) == (4, 2, 1)


def test_lateness_ignores_clock_changes(spark):
    from carespark.operators.arrivals import late_arrivals
    rows = [(1, 7, "x", dt.datetime(2025, 3, 9, 5, 30)), (2, 7, "x", dt.datetime(2025, 3, 9, 2, 30))]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        late = late_arrivals(spark.createDataFrame(rows, schemas.SYMPTOM_REQUESTS))
        assert [r.lateness_seconds for r in late.collect()] == [10_800]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hours_must_end_the_availability(spark):
    doctors = spark.createDataFrame([(i, "n", 1, None, None, None, None, a) + (None,) * 4 for i, a in enumerate(
        ["Online/09:00-10:30", "Online/09:00-10:30\n"])], schemas.DOCTORS)
    got = {r.doctor_id: r.hours for r in appointments.doctor_availability(doctors).collect()}
    assert got == {0: 1.5, 1: None}


def test_deleting_nothing_keeps_negative_ids(spark, seed):
    from carespark.operators.quality import cascade_delete
    tables = {n: getattr(seed, n) for n in ("remedies", "symptom_remedies", "specialties", "symptom_specialties",
                                            "doctors")}
    tables["symptoms"] = seed.symptoms.union(spark.createDataFrame([(-1, "odd", "", "", 1)], schemas.SYMPTOMS))
    assert cascade_delete(tables, (), (), ())[0].count() == 0
