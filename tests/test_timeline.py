"""The patients' timeline against the single reports, and lookups in it."""

from __future__ import annotations

import os

import pytest

from carespark.plans import jobs
from tests.conftest import assert_same_rows, data_dir, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_events_are_those_of_the_single_reports(spark, folder, tmp_path):
    root = data_dir(folder)
    read = lambda name: [x.asDict() for x in spark.read.parquet(f"{root}/{name}.parquet").collect()]
    posts = {x["request_id"]: x for x in read("web_requests")}
    stamps = {x["request_id"]: x["ts"] for x in read("symptom_requests")}
    names = {x["doctor_id"]: x["name"] for x in read("doctors")}
    owners = {x["appointment_id"]: x["user_id"] for x in read("appointments")}
    want = [(x.user_id, stamps[x.request_id], "check", x.request_id, x.symptom_summary)
            for x in jobs.triage(spark, root).collect() if x.outcome == "ok"]
    want += [(x.user_id, posts[x.request_id]["ts"], "booking", x.request_id, names.get(x.doctor_id))
             for x in jobs.book_appointments(spark, root).collect() if x.outcome == "booked"]
    for key, x in posts.items():
        form = x["form"].asDict() if x["form"] else {}
        if (x["route"] == "update_status" and x["doctor_id"] is not None and form.get("appointment_id") in owners
                and form["status"] in ("Approved", "Rejected")):
            want.append((owners[form["appointment_id"]], x["ts"], "decision", key, form["status"]))
    left = {x.record_id for x in jobs.record_store_state(spark, root).collect()}
    want += [(x.user_id, posts[x.request_id]["ts"], "record", x.request_id, x.description)
             for x in jobs.ingest_records(spark, root).collect() if x.record_id in left]
    want = [x for x in want if x[0] is not None]
    assert_same_rows(spark_rows(jobs.patient_timeline(spark, root)), want)

    asked = [42, want[0][0], -5]
    few = [x for x in want if x[0] in asked]
    assert_same_rows(spark_rows(jobs.patient_timeline(spark, root, asked)), few)
    stored = os.path.join(str(tmp_path), "timeline")
    jobs.write_patient_timeline(spark, root, stored)
    assert_same_rows(spark_rows(jobs.stored_timeline(spark, stored, asked)), few)
    doctors = {3, 5, 8}
    assert_same_rows(spark_rows(jobs.doctor_schedule(spark, root, [3, 5, 8])),
                     [x for x in spark_rows(jobs.doctor_schedule(spark, root)) if x[0] in doctors])
    jobs.write_lookup_tables(spark, root, str(tmp_path))
    assert_same_rows(spark_rows(jobs.patient_appointments(spark, f"{tmp_path}/by_patient", asked)),
                     spark_rows(jobs.patient_appointments(spark, root, asked)))
    assert {x[0] for x in spark_rows(jobs.list_records(spark, root, asked))} <= set(asked)
