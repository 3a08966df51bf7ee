"""CSV exports, folders of files, and tables stored for lookups."""

from __future__ import annotations

import hashlib

import pytest

from carespark.plans import jobs
from carespark.schemas import APPOINTMENTS, PATIENTS, SYMPTOMS, TABLES
from carespark.sources import exports, folders, sinks
from carespark.sources.tables import load_table, table_path
from tests.conftest import assert_same_rows, spark_rows

#: Texts that a careless reader or writer of CSV changes; made up for the test.
ODD_TEXTS = ["", None, " ", " a ", "\ta\t", "a,b", 'say "a"', '"', '""', '"a"', "\\", "\\N", 'a\\"b', "a\nb", "\n", "a\r\nb",
             "\r", "NULL", "null", "#a", "é\xa0", "'a'", "a\x00b", ",", ",,", "x" * 100_000, " ", "-1", "1e5"]


def test_texts_survive_an_export(spark, tmp_path):
    rows = [(i, a, b, None) for i, (a, b) in enumerate((a, b) for a in ODD_TEXTS for b in ODD_TEXTS[:24])]
    table = spark.createDataFrame(rows, PATIENTS).repartition(3)
    exports.write_export(table, str(tmp_path / "patients"))
    assert_same_rows(spark_rows(exports.load_export(spark, str(tmp_path / "patients"), "patients")), rows)


def test_defaults_fill_omitted_columns_only(spark, tmp_path):
    rows = [(1, "cough", None, "", None), (2, " Cough ", "d", None, 4)]
    table = spark.createDataFrame(rows, SYMPTOMS)
    for name, df, wanted in (("all", table, rows), ("without", table.drop("priority", "description"),
                                                    [(1, "cough", None, "", 1), (2, " Cough ", None, None, 1)])):
        exports.write_export(df, str(tmp_path / name))
        loaded = exports.load_export(spark, str(tmp_path / name), "symptoms")
        assert loaded.dtypes == [(f.name, f.dataType.simpleString()) for f in TABLES["symptoms"]]
        assert_same_rows(spark_rows(loaded), wanted)
    visits = spark.createDataFrame([(1, None)], "appointment_id bigint, status string")
    assert exports.apply_defaults(visits, "appointments").first().status is None
    assert exports.apply_defaults(visits.drop("status"), "appointments").first().status == "Pending"
    with pytest.raises(exports.UnknownColumn):
        exports.apply_defaults(visits.withColumnRenamed("status", "state"), "appointments")


def test_vocabulary_keeps_the_order_of_its_file(spark, tmp_path):
    items = [f"item {i * 7919 % 1000}" for i in range(1000)]
    (tmp_path / "items.csv").write_text("Symptom\n" + "\n".join(items) + "\n")
    assert [tuple(x) for x in exports.load_vocabulary(spark, str(tmp_path / "items.csv")).orderBy("pos").collect()] \
        == list(enumerate(items, 1))


def test_every_file_of_a_folder_counts(spark, tmp_path):
    files = {"user1_a.pdf": b"one", "user1_b.PDF": b"", "user2_c.Png": b"one", "two words é.jpg": b"three"}
    for name, content in (files | {"_SUCCESS": b"", ".hidden": b"two"}).items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "folder").mkdir()
    found = folders.scan_files(spark, str(tmp_path))
    assert {x.file_name: (x.length, bytes(x.content)) for x in found.collect()} == {
        name: (len(content), content) for name, content in files.items()}
    assert "content:binary" not in found.select("file_name", "length")._jdf.queryExecution().executedPlan().toString()
    records = spark.createDataFrame([(9, "user1_a.pdf"), (3, "user1_a.pdf"), (4, "gone.pdf")], "record_id bigint, file_name string")
    left = {x.file_name: x for x in folders.leftover_files(found, records).collect()}
    assert len(left) == len(files) and left["user1_a.pdf"].record_ids == [3, 9] and not left["user1_a.pdf"].left_behind
    assert left["user1_b.PDF"].left_behind and left["user1_b.PDF"].content_sha256 == hashlib.sha256(b"").hexdigest()


def scanned_rows(df) -> int:
    """Rows that the one scan of ``df`` gave."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    leaf = plan.collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


def test_lookups_read_a_small_part_of_sorted_tables(spark, tmp_path):
    rows = spark.range(200_000).selectExpr(
        "id AS appointment_id", "pmod(id * 7919, 9973) AS user_id", "IF(id % 3 = 0, 3, pmod(xxhash64(id), 2000)) AS doctor_id",
        "'2026-01-01' AS appointment_date", "'10:00' AS appointment_time", "'Pending' AS status", "'r' AS reason")
    path = table_path(str(tmp_path), "appointments")
    sinks.write_sorted(rows, path, "doctor_id", "appointment_id")
    table = load_table(spark, str(tmp_path), "appointments")
    assert table.schema == APPOINTMENTS
    doctors = list(range(100, 110))
    asked = jobs._only(table, "doctor_id", doctors)
    assert asked.count() == rows.where(rows.doctor_id.isin(doctors)).count()
    assert scanned_rows(table) == 200_000 and scanned_rows(asked) < 60_000
