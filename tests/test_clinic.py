"""Whole-clinic jobs and reports against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
from collections import Counter, defaultdict

import pytest

from carespark.operators import reference_sql
from carespark.plans import jobs
from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tests.test_replays import _label, _log, _s, _table, replay_accounts, replay_records


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _distance(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _ok(lat, lon):
    return lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180


def test_doctor_location_search(spark, root):
    doctors = [d for d in _table(root, "doctors") if _ok(d["location_lat"], d["location_lon"])]
    want = Counter()
    for s in _table(root, "location_searches"):
        if _ok(s["latitude"], s["longitude"]) and (s["radius_km"] or -1) >= 0:
            for d in doctors:
                if _distance(s["latitude"], s["longitude"], d["location_lat"], d["location_lon"]) <= s["radius_km"]:
                    want[s["search_id"], d["doctor_id"]] += 1
    got = jobs.doctor_location_search(spark, root).collect()
    assert Counter((r.search_id, r.doctor_id) for r in got) == want


def test_searches_near_poles_and_the_date_line(spark):
    from carespark.operators.nearby import doctor_location_search
    from carespark.schemas import DOCTORS, LOCATION_SEARCHES
    points = [(lat, lon) for lat in (-90.0, -89.5, -60.0, 0.0, 33.3, 89.9, 90.0) for lon in (-180.0, -179.9, -1.0, 0.0, 90.0, 179.95, 180.0)]
    doctors = spark.createDataFrame([(i, "n", 1, None, None, *p) + (None,) * 5 for i, p in enumerate(points)], DOCTORS)
    radii = [0.0, 5.0, 60.0, 700.0, 12_000.0, 1e9, -1.0, float("nan")]
    searches = [(len(radii) * i + k, 1, *p, r, None) for i, p in enumerate(points) for k, r in enumerate(radii)]
    got = doctor_location_search(spark.createDataFrame(searches, LOCATION_SEARCHES), doctors)
    found = Counter((r.search_id, r.doctor_id) for r in got.collect())
    for s in searches:
        for i, p in enumerate(points):
            gap = _distance(s[2], s[3], *p) - s[4]
            assert math.isnan(gap) and not found[s[0], i] or abs(gap) < 1e-6 or found[s[0], i] == (gap < 0)


def test_nearest_specialists(spark, root):
    doctors = [d for d in _table(root, "doctors") if _ok(d["location_lat"], d["location_lon"])]
    existing = {s["specialty_id"] for s in _table(root, "specialties")}
    calls_for = defaultdict(set)
    for link in _table(root, "symptom_specialties"):
        calls_for[link["symptom_id"]] |= {link["specialty_id"]} & existing
    checks = defaultdict(list)
    for r in jobs.matched_requests(spark, root).where("outcome = 'ok'").collect():
        checks[r.user_id].append((r.ts, r.request_id, [k.symptom_id for k in r.kept]))
    want = {}
    for s in _table(root, "location_searches"):
        if s["user_id"] is None or s["ts"] is None or not _ok(s["latitude"], s["longitude"]):
            continue
        last = max((c for c in checks[s["user_id"]] if c[0] <= s["ts"]), default=(None, None, []))
        for specialty in set().union(*[calls_for[i] for i in last[2]]):
            near = [(_distance(s["latitude"], s["longitude"], d["location_lat"], d["location_lon"]), d["doctor_id"])
                    for d in doctors if d["specialty_id"] == specialty]
            if near:
                want[s["search_id"], specialty] = (last[1], *min(near))
    got = jobs.nearest_specialists(spark, root).collect()
    assert len(got) == len(want) > 0
    for r in got:
        request, distance, doctor = want[r.search_id, r.specialty_id]
        assert (r.request_id, r.doctor_id) == (request, doctor) and r.distance_km == pytest.approx(distance, abs=1e-6)


def test_nearest_doctors_anywhere_on_the_globe(spark):
    from carespark.operators.nearby import nearest_doctors
    from carespark.schemas import DOCTORS
    places = [(lat, lon) for lat in (-90.0, -89.5, -60.0, 0.0, 33.3, 33.3001, 89.9, 90.0) for lon in (-180.0, -179.9, -1.0, 0.0, 90.0, 179.95, 180.0)]
    doctors = [(i, "n", 1 + i % 3, None, None, *p) + (None,) * 5 for i, p in enumerate(places * 2)]
    doctors.append((999, "n", 4, None, None, None, 10.0) + (None,) * 5)
    asked = [(i, 7, k, *p) for i, p in enumerate(places + [(12.3, 45.6), (-33.0, 151.0)]) for k in (1, 2, 3, 4)]
    got = nearest_doctors(spark.createDataFrame(asked, "search_id long, request_id long, specialty_id long, latitude double, longitude double"),
                          spark.createDataFrame(doctors, DOCTORS)).collect()
    found = {(r.search_id, r.specialty_id): r for r in got}
    assert len(got) == len(found) == len(asked) * 3 // 4
    for i, _, k, lat, lon in asked:
        if k < 4:
            far = {d[0]: _distance(lat, lon, d[5], d[6]) for d in doctors if d[2] == k}
            r = found[i, k]
            assert far[r.doctor_id] < min(far.values()) + 1e-6 and r.distance_km == pytest.approx(far[r.doctor_id], abs=1e-4)


def test_chronic_symptom_trends(spark, root):
    counts = Counter()
    for r in _table(root, "health_history"):
        if r["symptom_name"] is not None and r["date_recorded"] is not None:
            week = r["date_recorded"] - dt.timedelta(days=r["date_recorded"].weekday())
            counts.update((r["user_id"], x, week) for x in {_s(p).lower() for p in r["symptom_name"].split(",")} - {""})
    want, week = [], dt.timedelta(days=7)
    for (user, symptom, first), n in counts.items():
        if 0 < counts.get((user, symptom, first - week), 0) < n:
            continue
        last = first
        while counts.get((user, symptom, last + week), 0) > counts[user, symptom, last]:
            last += week
        weeks = (last - first) // week + 1
        if weeks >= 3:
            want.append((user, symptom, first, last, weeks, n, counts[user, symptom, last]))
    assert_same_rows(spark_rows(jobs.chronic_symptom_trends(spark, root)), want)


def test_doctor_profiles(spark, root):
    known = {d["doctor_id"]: (d["name"], d["specialty"], d["biography"], True) for d in _table(root, "doctors")}
    want = [(i, *known.get(i, ("Unknown", None, None, False)))
            for i in {r["doctor_id"] for r in _log(root)} - {None}]
    assert_same_rows(spark_rows(jobs.doctor_profiles(spark, root)), want)


def _decisions(root):
    for r in _log(root):
        form = r["form"] or {}
        if (r["route"] == "update_status" and r["doctor_id"] is not None
                and form.get("status") in ("Approved", "Rejected")):
            yield r["request_id"], form["appointment_id"], r["doctor_id"], form["status"]


def test_unoffered_decisions(spark, root):
    table = {a["appointment_id"]: (a["doctor_id"], a["status"]) for a in _table(root, "appointments")}
    want = []
    for request, appointment, doctor, status in _decisions(root):
        if appointment in table:
            owner, before = table[appointment]
            if owner != doctor or before != "Pending":
                want.append((request, appointment, doctor, owner, before, status, owner != doctor, before != "Pending"))
            table[appointment] = (owner, status)
    assert_same_rows(spark_rows(jobs.unoffered_decisions(spark, root)), want)


def test_clinic_state(spark, root):
    state = {}
    for name, route, key, doctors in (("patients", "patient_auth", "user_id", False),
                                      ("doctors", "doctor_auth", "doctor_id", True)):
        state[name] = {a[key]: [a["name"], None, None, None] for a in _table(root, name)}
        state[name] |= {i: [n, None, r, None] for r, outcome, i, n in replay_accounts(root, route, name, key, doctors)
                        if outcome == "created"}
    booked = {a["appointment_id"]: [None, a["status"], None, None] for a in _table(root, "appointments")}
    top, decisions = max(booked), {r: (a, s) for r, a, _, s in _decisions(root)}
    for r in _log(root):
        form, request = r["form"] or {}, r["request_id"]
        if r["route"] == "book_appointment" and all(form.get(c) for c in ("doctor_id", "appointment_date", "appointment_time")):
            top += 1
            booked[top] = [None, "Pending", request, None]
        elif r["route"] == "update_profile":
            row = state["doctors"].get(r["doctor_id"])
            if row and (row[2] is None or row[2] < request):
                row[0], row[3] = _s(form.get("name")), request
        elif request in decisions and decisions[request][0] in booked:
            row = booked[decisions[request][0]]
            row[1], row[3] = decisions[request][1], request
    state["appointments"] = booked
    want = [(t, i, *row) for t, rows in state.items() for i, row in rows.items()]
    assert_same_rows(spark_rows(jobs.clinic_state(spark, root)), want)


def test_triage_booking_conversion(spark, root):
    specialty = {d["doctor_id"]: d["specialty_id"] for d in _table(root, "doctors")}
    bookings = defaultdict(list)
    for request, outcome, _, user, doctor, *_ in jobs.book_appointments(spark, root).collect():
        if outcome == "booked" and user is not None:
            bookings[user].append((request, specialty.get(doctor)))
    stamps = {r["request_id"]: r["ts"] for r in _log(root)}
    exist = {s["specialty_id"] for s in _table(root, "specialties")}
    linked = defaultdict(set)
    for m in _table(root, "symptom_specialties"):
        linked[m["symptom_id"]] |= {m["specialty_id"]} & exist
    kept = defaultdict(set)
    for request, symptom in duck_rows(root, "WITH " + reference_sql("triage_kept") + " SELECT request_id, symptom_id FROM kept_rows"):
        kept[request] |= linked[symptom]
    sent = {r["request_id"]: r["ts"] for r in _table(root, "symptom_requests")}
    days = defaultdict(lambda: [0, 0, 0])
    for request, user, *_, can_book in duck_rows(root, reference_sql("triage")):
        if can_book and user is not None:
            after = [s for b, s in bookings[user] if dt.timedelta() <= stamps[b] - sent[request] <= dt.timedelta(days=7)]
            row = days[sent[request].date()]
            row[0] += 1
            row[1] += bool(after)
            row[2] += any(s in kept[request] for s in after)
    want = [(d, *row, row[1] / row[0]) for d, row in days.items()]
    assert_same_rows(spark_rows(jobs.triage_booking_conversion(spark, root)), want)


def test_record_reports(spark, root):
    uploads, _, _, _, state = replay_records(root)
    by_user, sizes = defaultdict(list), defaultdict(dict)
    for record, user, name, text, day, _, size in state:
        by_user[user].append((day, record, name, text or "Medical Document", size))
        sizes[user][name] = size
    got = {r.user_id: r for r in jobs.list_records(spark, root).collect()}
    assert set(got) == {p["user_id"] for p in _table(root, "patients")}
    for user, r in got.items():
        want = [(i, record, name, text, f"{day:%Y-%m-%d %H:%M:%S}", "/uploads/" + name, None if size is None else _label(size))
                for i, (day, record, name, text, size) in enumerate(sorted(by_user[user], key=lambda x: x[:2], reverse=True), 1)]
        assert r.total == len(want) and [tuple(x) for x in r.records] == want
    counts = Counter(user for _, user, _, _, _, there, _ in state if there)
    assert_same_rows(spark_rows(jobs.storage_by_user(spark, root)), [
        (u, len(rows), counts[u], sum(s or 0 for s in sizes[u].values())) for u, rows in by_user.items() if rows])
    content = {r["request_id"]: r for r in _log(root) if r["route"] == "upload_record"}
    same, daily = defaultdict(list), defaultdict(Counter)
    for u in uploads:
        row = content[u[0]]
        daily[row["ts"].date()].update({u[1]: 1, "bytes": len(row["file_content"]) if u[1] == "accepted" else 0})
        if u[1] == "accepted":
            same[u[3], hashlib.sha256(row["file_content"]).hexdigest()].append(u[2])
    assert_same_rows(spark_rows(jobs.duplicate_files(spark, root)),
                     [(*k, len(v), sorted(v)) for k, v in same.items() if len(v) > 1])
    kinds = ("accepted", "no_file", "no_filename", "bad_type")
    assert_same_rows(spark_rows(jobs.upload_outcomes_daily(spark, root)),
                     [(d, sum(c[k] for k in kinds), *[c[k] for k in kinds], c["bytes"]) for d, c in daily.items()])


def test_disease_reports(spark, root):
    vocabulary = {v["symptom"] for v in _table(root, "symptom_vocabulary")}
    items = Counter(("predict", x) for r in _log(root) if r["route"] == "predict" for x in (r["form"] or {}).get("symptoms") or [])
    items.update(("cases", x) for c in {c["case_id"]: c for c in _table(root, "disease_cases")}.values() for x in c["symptoms"])
    lowered = {v.lower() for v in vocabulary}
    assert_same_rows(spark_rows(jobs.vocabulary_gaps(spark, root)), [
        (s, x, n, x.lower() in lowered) for (s, x), n in items.items() if x is not None and x not in vocabulary])
    rows = [(r.label, r.predicted) for r in jobs.fit_disease_model(spark, root).collect()]
    labels, guesses, hits = Counter(a for a, _ in rows), Counter(b for _, b in rows), Counter(a for a, b in rows if a == b)
    assert_same_rows(spark_rows(jobs.evaluate_disease_model(spark, root)), [
        (x, n, guesses[x], hits[x] / guesses[x] if guesses[x] else None, hits[x] / n) for x, n in labels.items()])
