
from carespark.operators import reference_sql
from carespark.plans import jobs
from tests.conftest import assert_same_rows, duck_rows, spark_rows


def test_triage_matches_sql(spark, medium):
    got = spark_rows(jobs.triage(spark, medium))
    want = duck_rows(medium, reference_sql("triage"))
    assert len(got) == len({r[0] for r in got})
    assert_same_rows(got, want)


def test_triage_on_odd_rows(spark, odd):
    assert_same_rows(spark_rows(jobs.triage(spark, odd)), duck_rows(odd, reference_sql("triage")))
