"""Plan shapes: what the optimizer produced for the large jobs."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from carespark.plans import jobs

LARGE = ["triage", "triage_bundle", "match_doctors_limited", "symptom_demand_daily",
         "doctor_schedule", "patient_appointments", "doctor_directory", "request_sessions",
         "late_arrivals", "book_appointments", "register_patients", "record_access",
         "unmatched_tokens", "symptom_cooccurrence", "delivery_duplicates"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_task_inputs(plan: str) -> list[str]:
    """Subtrees gathered into one task, except the small ones allowed there:
    tables with one row per range and global (keyless) aggregates."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1:i + 3])
            if "_range" not in below and "keys=[]" not in below:
                bad.append(below)
    return bad


@pytest.mark.parametrize("name", LARGE)
def test_no_pairs_no_python_rows_no_single_task(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert not _single_task_inputs(plan)


def test_triage_stays_in_the_jvm(spark, small):
    assert "ArrowEvalPython" not in _plan(jobs.triage(spark, small))


def test_triage_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.triage(spark, small))
    scans = [line for line in plan.splitlines() if "symptom_requests.parquet" in line]
    assert scans and all("ReadSchema: struct<request_id:bigint,user_id:bigint,symptoms_input:string,ts"
                         in s or "ReadSchema: struct<request_id:bigint,user_id:bigint,symptoms_input:string>"
                         in s for s in scans)


def test_route_filter_reaches_the_scan(spark, small):
    plan = _plan(jobs.book_appointments(spark, small))
    assert "PushedFilters: [In(route, [book_appointment])]" in plan or \
        "PushedFilters: [IsNotNull(route), EqualTo(route,book_appointment)]" in plan or \
        "route" in plan.split("PushedFilters:")[1].split("]")[0]


def test_triage_has_one_shuffle_of_requests(spark, small):
    plan = _plan(jobs.triage(spark, small))
    assert plan.count("hashpartitioning(request_id") == 1


@pytest.mark.parametrize("name", [
    "match_doctors_limited",
    "specialty_demand",
    "unserved_symptoms",
    "remedy_exposure",
    "triage_booking_conversion",
    "triage",
    "latest_analysis",
    "log_triage_history",
])
def test_requests_are_not_split_and_gathered_again(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "ObjectHashAggregate(keys=[request_id" not in plan and "explode_outer" not in plan
    assert "Window [row_number() windowspecdefinition(request_id" not in plan


def test_increments_do_not_split_requests(spark, small, monkeypatch):
    plans = []
    monkeypatch.setattr(jobs.incremental, "run_increment",
                        lambda _, source, state, compute: plans.append(_plan(compute(source))))
    monkeypatch.setattr(jobs.incremental, "results", lambda *_: None)
    jobs.triage_incremental(spark, small, "unused")
    assert plans and "ObjectHashAggregate(keys=[request_id" not in plans[0]


def test_triage_stream_shuffles_no_texts(spark, small, monkeypatch, tmp_path):
    plans = []
    monkeypatch.setattr(jobs.streams, "write_epoch", lambda df, *_: plans.append(_plan(df)))
    jobs.triage_stream(spark, small, str(tmp_path))
    assert plans and "first(symptoms_input" not in plans[0]


def test_doctor_lists_are_written_as_built(spark, small):
    """Nothing sorts, gathers or shuffles the long lists after they are built."""
    above = re.split(r"Exchange|Sort |SortMergeJoin|Aggregate", _plan(jobs.triage_bundle(spark, small)))[0]
    assert "biography" in above and "ShuffledHashJoin" in above


def test_symptoms_per_period_are_not_shuffled(spark, small):
    history = jobs.load_table(spark, small, "health_history")
    plan = _plan(jobs.recurrence.current_symptoms(history, [dt.date(2026, 4, 3), dt.date(2026, 5, 1)]))
    assert "hashpartitioning(user_id" in plan and "hashpartitioning(day" not in plan


@pytest.mark.parametrize("name, tables", [
    ("symptom_demand_daily", {"symptom_requests", "symptoms"}), ("symptom_cooccurrence", {"symptom_requests", "symptoms"}),
    ("symptom_trend_weekly", {"symptom_requests", "symptoms"}), ("recurring_symptoms", {"symptom_requests", "symptoms"})])
def test_demand_reads_only_requests_and_symptoms(spark, small, name, tables):
    found = getattr(jobs, name)(spark, small).inputFiles()
    assert {f.rsplit("/", 1)[1].removesuffix(".parquet") for f in found} == tables


def test_file_bytes_stay_at_the_scan(spark, small):
    uploads = jobs._uploads(spark, small)
    assert "file_content" not in uploads.columns
    plan = _plan(uploads)
    assert "file_content" not in plan[:plan.index("Exchange")]
    assert "file_content" not in _plan(uploads.select("request_id", "form")).split("ReadSchema")[1]
