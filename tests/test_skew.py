"""The range-split scans give the same answers when hot keys straddle ranges."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from carespark.operators import reference_sql, weblog
from carespark.operators.appointments import schedule_order
from carespark.operators.arrivals import max_before
from carespark.plans import jobs
from carespark.plans.ordering import positions
from tests.conftest import assert_same_rows, duck_rows, spark_rows


def test_sessions_with_many_ranges(spark, medium):
    got = weblog.request_sessions(jobs.web_posts(spark, medium), ranges=64)
    assert_same_rows(spark_rows(got), duck_rows(medium, reference_sql("request_sessions")))


def test_positions_with_many_ranges(spark, medium):
    appts = jobs.load_table(spark, medium, "appointments")
    got = positions(appts, schedule_order(), ["doctor_id"], ranges=64).select(
        "appointment_id", "pos")
    w = Window.partitionBy("doctor_id").orderBy(*schedule_order())
    want = appts.select("appointment_id", F.row_number().over(w).alias("pos"))
    assert_same_rows(spark_rows(got), spark_rows(want))
    hot = appts.groupBy("doctor_id").count().orderBy(F.desc("count")).first()
    assert hot["count"] > appts.count() / 64


def test_running_max_with_many_ranges(spark, medium):
    req = jobs.load_log(spark, medium, "symptom_requests").select("request_id", "ts")
    got = max_before(req, "request_id", "ts", "m", buckets=64).select("request_id", "m")
    w = Window.orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    want = req.select("request_id", F.max("ts").over(w).alias("m"))
    assert_same_rows(spark_rows(got), spark_rows(want))
