"""Table profiles and the renumbering bulk load."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from carespark.operators import quality
from carespark.plans import jobs


def test_profile_tables(spark, medium):
    rows = {r.table_name: r for r in jobs.profile_tables(spark, medium).collect()}
    assert set(rows) == set(quality.PROFILED)
    for name, r in rows.items():
        path = os.path.join(medium, f"{name}.parquet")
        if not os.path.exists(path):
            assert not r.present and r.columns is None and r.row_count is None
            continue
        meta = pq.ParquetFile(path)
        assert r.present and r.row_count == meta.metadata.num_rows
        assert [c.name for c in r.columns] == meta.schema_arrow.names
    types = {c.name: c.type for c in rows["web_requests"].columns}
    assert types["ts"] == "timestamp_ntz" and types["file_content"] == "binary"
    assert {c.name: c.type for c in rows["disease_cases"].columns}["symptoms"] == "array<string>"


def test_bulk_load_renumbers_and_follows_references(spark, odd):
    tables = {n: jobs.load_table(spark, odd, n) for n in jobs._CLINIC}
    new, ids = quality.bulk_load(tables)
    for name, key in quality.BULK_KEYS.items():
        own = sorted(r[0] for r in new[name].select(key).collect())
        assert own == list(range(1, len(own) + 1))
        assert new[name].count() == tables[name].count()
    old_pairs = {(r.sym, r.rec) for r in
                 tables["symptom_remedies"].join(tables["symptoms"], "symptom_id")
                 .join(tables["remedies"], "rec_id")
                 .selectExpr("symptom_name sym", "rec_name rec").collect()}
    new_pairs = {(r.sym, r.rec) for r in
                 new["symptom_remedies"].join(new["symptoms"], "symptom_id")
                 .join(new["remedies"], "rec_id")
                 .selectExpr("symptom_name sym", "rec_name rec").collect()}
    assert old_pairs == new_pairs
    assert ids.count() == sum(t.count() for t in tables.values())
    for child, col, parent, key in quality.REFERENCES:
        missing = lambda t: t[child].where(f"{col} IS NOT NULL").join(
            t[parent].withColumnRenamed(key, col), col, "left_anti").count()
        assert missing(new) == missing(tables)
        assert new[child].where(f"{col} IS NULL").count() == tables[child].where(f"{col} IS NULL").count()
    again, same = quality.bulk_load(new)
    assert same.where("old_id != new_id").count() == 0
    for name in tables:
        assert again[name].exceptAll(new[name]).count() == 0


def test_orphans_in_histories_and_records(spark):
    tables = {"patients": spark.createDataFrame([(1,), (2,)], "user_id bigint"),
              "health_history": spark.createDataFrame([(1, "cough"), (7, "cough"), (None, "fever")],
                                                      "user_id bigint, symptom_name string"),
              "user_records": spark.createDataFrame([(10, 2), (11, 8), (12, None)], "record_id bigint, user_id bigint")}
    got = {tuple(r) for r in quality.find_orphans(tables, quality.PATIENT_REFERENCES).collect()}
    assert got == {("health_history", "user_id", 7, 7), ("user_records", "user_id", 11, 8)}
