"""Disease prediction from selected symptoms.

Features are 0/1 vectors in vocabulary order, built by joining list items
to the (fixed-size, size-checked, broadcast) vocabulary and regrouping by
case.  The classifier is Spark ML's Bernoulli naive Bayes: fitting is one
distributed aggregation of per-label feature counts, and scoring runs
inside each row with the fitted weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.plans.sizing import broadcast_catalog


def multi_hot(items: DataFrame, vocabulary: DataFrame, key: str, list_col: str) -> DataFrame:
    """Per ``key``: ``features`` (0/1 per vocabulary position, exact and
    case-sensitive match) and ``known_items`` (distinct known items).

    Rows sharing a key are copies; they collapse here.  A NULL or empty
    list gives all zeros.
    """
    size = vocabulary.select(F.count(F.lit(1))).scalar()
    vocab = broadcast_catalog(vocabulary.select(F.col("symptom").alias("_item"), "pos"))
    exploded = items.select(key, F.explode_outer(F.array_distinct(list_col)).alias("_item"))
    found = (exploded.join(vocab, "_item", "left").groupBy(key)
             .agg(F.collect_set("pos").alias("_pos")))
    feats = F.transform("_all", lambda p: F.when(F.array_contains("_pos", p), 1).otherwise(0))
    return (found.withColumn("_all", F.sequence(F.lit(1), size.cast("int")))
            .select(key, feats.cast("array<int>").alias("features"),
                    F.size("_pos").cast("int").alias("known_items")))


def disease_features(cases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Feature vector and label of every distinct case."""
    labels = cases.groupBy("case_id").agg(F.first("label").alias("label"))
    return (multi_hot(cases, vocabulary, "case_id", "symptoms").join(labels, "case_id")
            .select("case_id", "label", "features", "known_items"))


def _pipeline() -> Pipeline:
    index = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc")
    nb = NaiveBayes(featuresCol="vec", labelCol="label_index", modelType="bernoulli",
                    smoothing=1.0, predictionCol="prediction_index")
    return Pipeline(stages=[index, nb])


def fit_disease_model(features: DataFrame) -> PipelineModel:
    """Fits the classifier on labelled feature rows."""
    train = features.where(F.col("label").isNotNull()).withColumn(
        "vec", array_to_vector(F.col("features").cast("array<double>")))
    return _pipeline().fit(train)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds ``predicted``: the label the model scores highest."""
    labels = model.stages[0].labels
    scored = model.stages[1].transform(features.withColumn(
        "vec", array_to_vector(F.col("features").cast("array<double>"))))
    back = IndexToString(inputCol="prediction_index", outputCol="predicted", labels=labels)
    return back.transform(scored).drop("vec", "rawPrediction", "probability", "prediction_index")


def held_out(case_id: F.Column) -> F.Column:
    return case_id % 5 == 0


def holdout_predictions(features: DataFrame) -> DataFrame:
    """Fits on cases with ``case_id % 5 != 0``; predicts the rest."""
    labelled = features.where(F.col("label").isNotNull())
    model = fit_disease_model(labelled.where(~held_out(F.col("case_id"))))
    return predict(model, labelled.where(held_out(F.col("case_id")))).select(
        "case_id", "label", "predicted")


def evaluate(predictions: DataFrame) -> DataFrame:
    """Per held-out label: support, predictions, precision and recall."""
    support = predictions.groupBy("label").agg(
        F.count(F.lit(1)).alias("support"),
        F.count(F.when(F.col("predicted") == F.col("label"), 1)).alias("_correct"))
    made = predictions.groupBy(F.col("predicted").alias("label")).agg(
        F.count(F.lit(1)).alias("predicted_count"))
    j = support.join(made, "label", "left").withColumn(
        "predicted_count", F.coalesce("predicted_count", F.lit(0)).cast("bigint"))
    return j.select("label", "support", "predicted_count",
                    F.when(F.col("predicted_count") > 0, F.col("_correct") / F.col("predicted_count"))
                    .alias("precision"), (F.col("_correct") / F.col("support")).alias("recall"))


def predict_requests(model: PipelineModel, requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Prediction and message per predict post; a NULL list fails."""
    posts = requests.select("request_id", F.col("form.symptoms").alias("symptoms"))
    feats = multi_hot(posts, vocabulary, "request_id", "symptoms")
    scored = predict(model, feats)
    failed = posts.where(F.col("symptoms").isNull()).select("request_id").withColumn("_f", F.lit(1))
    out = scored.join(failed, "request_id", "left")
    pred = F.when(F.col("_f").isNull(), F.col("predicted"))
    return out.select("request_id", pred.alias("predicted"),
                      F.concat(F.lit("Predicted Disease: "), pred).alias("message"))


def vocabulary_gaps(requests: DataFrame, cases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """List items the vocabulary does not know, per source, with counts."""
    vocab = broadcast_catalog(vocabulary.select(F.col("symptom").alias("item")))
    lowered = broadcast_catalog(vocabulary.select(F.lower("symptom").alias("_l")).distinct()
                                .withColumn("case_only", F.lit(True)))
    items = (requests.select(F.lit("predict").alias("source"),
                             F.explode("form.symptoms").alias("item"))
             .unionByName(cases.select(F.lit("cases").alias("source"),
                                       F.explode("symptoms").alias("item"))))
    unknown = items.where(F.col("item").isNotNull()).join(vocab, "item", "left_anti")
    counted = unknown.groupBy("source", "item").agg(F.count(F.lit(1)).alias("occurrences"))
    return (counted.join(lowered, F.lower(counted["item"]) == lowered["_l"], "left")
            .select("source", "item", "occurrences",
                    F.coalesce("case_only", F.lit(False)).alias("case_only")))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
