"""Trained models beat simple baselines on clients, samples, images and papers they did not see."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from partyframe.operators.evaluate import auc_of
from partyframe.plans import model_jobs, risk_jobs
from partyframe.plans.clients import read_aligned


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def clients(spark, folder):
    return read_aligned(spark, folder).select("uid", "y").cache()


@pytest.fixture(scope="module")
def duration_auc(spark, folder):
    return risk_jobs.duration_auc(spark, folder)


def labelled(spark, folder, table, key, label):
    return spark.read.parquet(f"{folder}/{table}.parquet").select(key, F.col(label).alias("truth")).dropDuplicates([key])


def accuracy(pred, truth, key, column="pred"):
    return pred.join(truth, key).agg(F.avg((F.col(column) == F.col("truth")).cast("double"))).first()[0]


def majority_share(df):
    counts = [r["count"] for r in df.groupBy("truth").count().collect()]
    return max(counts) / sum(counts)


def test_logistic_report_beats_duration(spark, folder, duration_auc):
    assert risk_jobs.lr_risk_report(spark, folder).first()["auc"] >= duration_auc + 0.02


def test_boosted_trees_beat_duration(spark, folder, clients, duration_auc):
    scored = risk_jobs.xgb_risk_scorecard(spark, folder).join(clients, "uid")
    assert auc_of(scored, "prob", "y") >= duration_auc + 0.02


def test_reloaded_logistic_model_gives_the_same_scores(spark, folder):
    weights = {r["term"]: r["weight"] for r in risk_jobs.logistic_sgd_fit(spark, folder).collect()}
    rf = risk_jobs.risk_features(read_aligned(spark, folder))
    z = F.lit(weights.pop("intercept"))
    for term, w in weights.items():
        z = z + F.col(term) * F.lit(w)
    want = rf.scaled().select("uid", (1 / (1 + F.exp(-z))).alias("want"))
    both = risk_jobs.model_export_reload(spark, folder).join(want, "uid")
    assert both.agg(F.max(F.abs(F.col("score") - F.col("want")))).first()[0] < 1e-6


def test_dense_network(spark, folder):
    truth = labelled(spark, folder, "lab_panels", "sample_id", "label")
    assert auc_of(model_jobs.mlp_fit(spark, folder).join(truth, "sample_id"), "score", "truth") >= 0.8


def test_mixed_logistic(spark, folder):
    truth = labelled(spark, folder, "lab_panels", "sample_id", "label")
    pred = model_jobs.mixed_frame_logistic(spark, folder)
    assert accuracy(pred, truth, "sample_id") >= majority_share(pred.join(truth, "sample_id")) + 0.05


def test_split_network(spark, folder, clients, duration_auc):
    assert auc_of(model_jobs.split_network_fit(spark, folder).join(clients, "uid"), "prob", "y") >= duration_auc + 0.02


def test_multiclass_boosting(spark, folder):
    truth = labelled(spark, folder, "skin_exams", "exam_id", "diagnosis")
    pred = model_jobs.boost_multiclass(spark, folder)
    assert 1 - accuracy(pred, truth, "exam_id") <= 0.5 * (1 - majority_share(pred.join(truth, "exam_id")))


def test_digits(spark, folder):
    truth = labelled(spark, folder, "digit_images", "image_id", "label")
    assert accuracy(model_jobs.federated_average_fit(spark, folder), truth, "image_id") >= 0.7


def test_image_scores_are_probabilities(spark, folder):
    for r in model_jobs.image_classifier_scoring(spark, folder).limit(50).collect():
        assert sum(r["scores"]) == pytest.approx(1.0) and r["pred"] == int(np.argmax(r["scores"]))
