"""Catalog cleaning, account merging and chat triage against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from carespark.plans import jobs
from carespark.sources.tables import load_table
from tests.conftest import assert_same_rows, data_dir, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def rows(spark, root, name):
    return [x.asDict() for x in load_table(spark, root, name).collect()]


def test_clean_catalog(spark, root, tmp_path):
    out = str(tmp_path)
    kept = {"specialties": {x["specialty_id"]: x["specialty_id"] for x in rows(spark, root, "specialties")}}
    for table, key, same in (("symptoms", "symptom_id", lambda x: " ".join(x["symptom_name"].split()).lower()),
                             ("remedies", "rec_id", lambda x: tuple(x.values())[1:])):
        groups = {}
        for x in rows(spark, root, table):
            groups.setdefault(same(x), []).append(x[key])
        kept[table] = {i: min(ids) for ids in groups.values() for i in ids}
    for table, key, column, other in (("symptom_remedies", "mapping_id", "rec_id", "remedies"),
                                      ("symptom_specialties", "map_id", "specialty_id", "specialties")):
        pairs, links = {}, rows(spark, root, table)
        pair = lambda x: (kept["symptoms"].get(x["symptom_id"]), kept[other].get(x[column]))
        for x in links:
            pairs[pair(x)] = min(x[key], pairs.get(pair(x), x[key]))
        kept[table] = {x[key]: None if None in pair(x) else pairs[pair(x)] for x in links}
    del kept["specialties"]
    want = [(table, i, j) for table, found in kept.items() for i, j in found.items()]
    assert_same_rows(spark_rows(jobs.clean_catalog(spark, root, out)), want)
    os.symlink(f"{root}/specialties.parquet", f"{out}/specialties.parquet")
    again = jobs.clean_catalog(spark, out, f"{out}/again").collect()
    assert all(x.row_id == x.kept_id for x in again)
    assert len(again) == sum(i == j for _, i, j in want)


def test_merge_patient_accounts(spark, root, tmp_path):
    out = str(tmp_path)
    people, groups = rows(spark, root, "patients"), {}
    for x in people:
        if x["email"] is not None and x["email"].strip():
            groups.setdefault(x["email"].strip().lower(), []).append(x["user_id"])
    into = {i: min(ids) for ids in groups.values() for i in ids if i != min(ids)}
    owned = {"appointments": spark_rows(load_table(spark, root, "appointments")),
             "health_history": spark_rows(load_table(spark, root, "health_history")),
             "user_records": spark_rows(jobs.record_store_state(spark, root).select(
                 "record_id", "user_id", "file_name", "description", "upload_date"))}
    place = {"appointments": 1, "health_history": 0, "user_records": 1}
    counts = {name: Counter(x[place[name]] for x in found) for name, found in owned.items()}
    report = spark_rows(jobs.merge_patient_accounts(spark, root, out))
    assert_same_rows(report, [(i, j, *(counts[name][i] for name in owned)) for i, j in into.items()])
    assert_same_rows(spark_rows(load_table(spark, out, "patients")), [tuple(x.values()) for x in people if x["user_id"] not in into])
    for name, found in owned.items():
        at = place[name]
        assert_same_rows(spark_rows(load_table(spark, out, name)),
                         [(*x[:at], into.get(x[at], x[at]), *x[at + 1:]) for x in found])


def test_chat_messages_are_triaged_like_checks(spark, root, tmp_path):
    names = {x["symptom_id"]: x["symptom_name"].strip().lower() for x in rows(spark, root, "symptoms")}
    first, checks = {}, []
    for x in spark.read.parquet(f"{root}/web_requests.parquet").where("route = 'chat'").collect():
        first[x.request_id] = x
    for key, x in first.items():
        text = (x.form and x.form.message or "").lower()
        found = {i for i, name in names.items() if name and re.search(rf"(?<![^\W_]){re.escape(name)}(?![^\W_])", text)}
        if found:
            checks.append((key, x.user_id, found))
    got = {x.request_id: x for x in jobs.triage_chat_messages(spark, root).collect()}
    assert set(got) == {key for key, _, _ in checks} and checks
    # The same symptoms, typed as a check, lead to the same triage; checks do not match names with blanks around them.
    exact = {x["symptom_id"]: x["symptom_name"] for x in rows(spark, root, "symptoms")
             if x["symptom_name"] == x["symptom_name"].strip()}
    typed = [(key, user, ",".join(exact[i] for i in found)) for key, user, found in checks if found <= exact.keys()]
    for name in ("symptoms", "symptom_remedies", "remedies", "symptom_specialties", "specialties", "doctors"):
        os.symlink(f"{root}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    spark.createDataFrame(typed, "request_id bigint, user_id bigint, symptoms_input string").selectExpr(
        "*", "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS ts").write.parquet(f"{tmp_path}/symptom_requests.parquet")
    same = jobs.triage(spark, str(tmp_path)).collect()
    assert len(same) == len(typed) > 0
    assert all((got[x.request_id].symptom_summary, got[x.request_id].remedy_count, got[x.request_id].doctor_count,
                got[x.request_id].can_book) == (x.symptom_summary, x.remedy_count, x.doctor_count, x.can_book) for x in same)
