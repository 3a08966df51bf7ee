"""Chat routing and replies against plain Python; disease features and model quality."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from carespark.operators import reference_sql
from carespark.plans import jobs
from tests.conftest import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_disease_features(spark, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    assert_same_rows(spark_rows(jobs.disease_features(spark, root)),
                     duck_rows(root, reference_sql("disease_features")))


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_model_quality(spark, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    rows = jobs.fit_disease_model(spark, root).collect()
    hits = sum(r.predicted == r.label for r in rows)
    bar = 0.75 if len(rows) >= 1000 else 0.40
    assert hits / len(rows) >= bar


def test_equal_features_equal_predictions(spark, medium):
    preds = jobs.predict_disease(spark, medium).where("predicted IS NOT NULL")
    feats = jobs.web_posts(spark, medium, "predict").selectExpr("request_id",
                                                                "array_sort(array_distinct(form.symptoms)) s")
    pairs = preds.join(feats, "request_id").groupBy("s").agg(F.countDistinct("predicted"))
    assert all(r[1] == 1 for r in pairs.collect())
