"""Predicted repeats of symptoms: rows against plain Python, quality, and no look ahead."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from carespark.operators import recurrence
from carespark.plans import jobs
from carespark.schemas import HEALTH_HISTORY
from carespark.session import fresh_work_dir
from tests.test_replays import _s, _table

DAY = dt.date(2026, 5, 1)


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_rows_and_quality(spark, size):
    root = os.path.join(os.environ["TEST_DATA_DIR"], size)
    current, later = set(), set()
    for r in _table(root, "health_history"):
        if r["symptom_name"] is not None and r["date_recorded"] is not None:
            keys = {(r["user_id"], _s(p).lower()) for p in r["symptom_name"].split(",") if _s(p)}
            ahead = (r["date_recorded"] - DAY).days
            current |= keys if -28 <= ahead < 0 else set()
            later |= keys if 0 <= ahead < 28 else set()
    got = jobs.predict_recurring_symptoms(spark, root).collect()
    assert len(got) == len(current)
    assert {(r.user_id, r.symptom): r.reported for r in got} == {k: k in later for k in current}
    assert all(0 <= r.probability <= 1 for r in got)
    share = len(current & later) / len(current)
    error = sum((r.probability - r.reported) ** 2 for r in got) / len(got)
    assert error < 0.85 * share * (1 - share)


def test_later_lines_and_short_histories(spark):
    # Made up for the test: user 1 reports a cough every week, the others once.
    lines = [(1, "Cough", None, DAY - dt.timedelta(7 * k)) for k in range(1, 40)]
    lines += [(k, "rash, Rash", None, DAY - dt.timedelta(9 * k)) for k in range(2, 30)] + [(5, None, None, DAY), (5, "rash", None, None)]
    past = spark.createDataFrame(lines, HEALTH_HISTORY)
    more = past.union(spark.createDataFrame([(k, "rash", None, DAY + dt.timedelta(k)) for k in range(1, 9)], HEALTH_HISTORY))
    score = lambda h: {(r.user_id, r.symptom): (r.probability, r.reported)
                       for r in recurrence.predict(recurrence.fit(h, DAY), h, DAY).collect()}
    before, after = score(past), score(more)
    assert {k: v[0] for k, v in before.items()} == pytest.approx({k: v[0] for k, v in after.items()}, abs=1e-5)
    assert before[1, "cough"][0] > 0.8 > 0.3 > before[2, "rash"][0]
    assert not before[2, "rash"][1] and after[2, "rash"][1]
    assert score(past.limit(0)) == {}


def test_saved_model_serves_later_days(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    saved = fresh_work_dir(spark, "recurrence_test")
    jobs.save_recurrence_model(spark, root, DAY, saved)
    for day in (DAY, DAY + dt.timedelta(7)):
        assert jobs.predict_recurring_symptoms(spark, root, day, saved).count() > 0
