"""Writers: snapshots read back equal to the results, reruns change nothing."""

from __future__ import annotations

import tempfile

import pytest

from carespark.operators import appointments, disease, records
from carespark.plans import jobs, snapshots
from carespark.sources import sinks
from carespark.sources.tables import SchemaMismatch, load_table
from tests.conftest import assert_same_rows, spark_rows


def test_snapshots_and_record_store(spark, odd):
    out = jobs.write_snapshots(spark, odd, tempfile.mkdtemp(prefix="snap-", dir="/tmp"))
    state = jobs.clinic_state(spark, odd)
    for name, key, shown in (("patients", "user_id", "name"), ("doctors", "doctor_id", "name"),
                             ("appointments", "appointment_id", "status")):
        assert_same_rows(spark_rows(load_table(spark, out, name).select(key, shown)),
                         spark_rows(state.where(f"table_name = '{name}'").select("row_id", shown)))
    outcomes = spark.read.parquet(f"{out}/status_outcomes.parquet")
    assert {r[0] for r in outcomes.select("outcome").distinct().collect()} <= {
        "applied", "invalid_status", "unknown_appointment"}
    files, rows = load_table(spark, out, "files"), load_table(spark, out, "user_records")
    store = jobs.record_store_state(spark, odd)
    assert rows.count() == store.count()
    present = {r.file_name: r.length for r in store.where("file_exists").collect()}
    assert {r.file_name: len(r.content) for r in files.collect()} == present


def test_snapshots_appear_whole_and_keep_ids_apart(spark, odd, monkeypatch):
    out = tempfile.mkdtemp(prefix="snap-", dir="/tmp")
    first = jobs.write_snapshots(spark, odd, out)
    assert snapshots.latest(spark, out)[1] == first
    monkeypatch.setattr(records, "write_record_store", lambda *_: 1 / 0)  # a run that stops between two tables
    with pytest.raises(ZeroDivisionError):
        jobs.write_snapshots(spark, odd, out)
    monkeypatch.undo()
    number, folder, highest = snapshots.latest(spark, out)
    assert (number, folder) == (1, first)
    # The newest appointments are deleted; bookings replayed on the rest get ids of their own.
    table = load_table(spark, first, "appointments")
    assert highest["appointments"] == table.agg({"appointment_id": "max"}).first()[0]
    posts = jobs.web_posts(spark, odd, "book_appointment")
    before = table.where(f"appointment_id <= {highest['appointments'] - 5}")
    again, _ = appointments.book_appointments(posts, before, highest["appointments"])
    assert again.agg({"appointment_id": "min"}).first()[0] == highest["appointments"] + 1
    fresh, _ = appointments.book_appointments(posts, before)
    assert fresh.agg({"appointment_id": "min"}).first()[0] == highest["appointments"] - 4


def test_loads_and_deletions_write_their_tables(spark, odd):
    out = tempfile.mkdtemp(prefix="load-", dir="/tmp")
    ids = jobs.bulk_load(spark, odd, out=f"{out}/all")
    removed = jobs.cascade_delete(spark, odd, out=f"{out}/less")
    for name in ("symptoms", "doctors", "symptom_remedies"):
        before = load_table(spark, odd, name).count()
        assert load_table(spark, f"{out}/all", name).count() == ids.where(f"table_name = '{name}'").count() == before
        assert load_table(spark, f"{out}/less", name).count() == before - removed.where(
            f"table_name = '{name}'").count()


def test_snapshot_refuses_its_source(spark, odd):
    df = load_table(spark, odd, "patients")
    with pytest.raises(sinks.SameFolder):
        sinks.write_snapshot(df, f"{odd}/patients.parquet", f"{odd}/patients.parquet")


def test_ingested_logs_rerun_is_a_no_op(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    jobs.write_ingested_logs(spark, odd, out)
    first = spark_rows(spark.read.parquet(f"{out}/symptom_requests"))
    jobs.write_ingested_logs(spark, odd, out)
    again = spark.read.parquet(f"{out}/symptom_requests")
    assert_same_rows(spark_rows(again), first)
    assert again.select("request_id").distinct().count() == again.count()
    summary = {r.route: r for r in jobs.ingest_web_requests(spark, odd).collect()}
    for route, r in summary.items():
        if route in ("chat", "book_appointment", "update_status"):
            assert spark.read.parquet(f"{out}/web/{route}").count() == r.loaded


def test_declared_schema_is_enforced(spark, odd):
    bad = tempfile.mkdtemp(prefix="bad-", dir="/tmp")
    spark.range(3).withColumnRenamed("id", "request_id").write.parquet(
        f"{bad}/symptom_requests.parquet")
    with pytest.raises(SchemaMismatch):
        load_table(spark, bad, "symptom_requests")


def test_saved_model_scores_like_the_fitted_one(spark, medium):
    out = tempfile.mkdtemp(prefix="model-", dir="/tmp") + "/model"
    jobs.save_disease_model(spark, medium, out)
    feats = jobs.disease_features(spark, medium)
    fitted = disease.fit_disease_model(feats)
    loaded = disease.load_model(out)
    a = spark_rows(disease.predict(fitted, feats).select("case_id", "predicted"))
    b = spark_rows(disease.predict(loaded, feats).select("case_id", "predicted"))
    assert_same_rows(a, b)
    posts = jobs.predict_disease(spark, medium, model_path=out)
    assert_same_rows(spark_rows(posts), spark_rows(jobs.predict_disease(spark, medium)))
