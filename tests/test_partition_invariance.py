"""Results do not depend on how rows are partitioned: the same statistics, metrics, splits and trees."""

import numpy as np
import pandas as pd
import pytest
from partyframe.models.boosting import BoostParams, fit_boosted_trees
from partyframe.operators.evaluate import binary_metrics
from partyframe.plans.clients import aligned_clients
from partyframe.sources.tables import read_table


def _aligned(spark, sf_dir, parts):
    profiles = read_table(spark, sf_dir, "bank_profiles").repartition(parts)
    contacts = read_table(spark, sf_dir, "bank_contacts").repartition(parts)
    return aligned_clients(profiles, contacts)


def test_binary_metrics_same_on_any_partitioning(spark):
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame({"y": rng.integers(0, 2, 3000), "score": np.round(rng.uniform(size=3000), 3)})
    a = binary_metrics(spark.createDataFrame(pdf).repartition(2), "score", "y")
    b = binary_metrics(spark.createDataFrame(pdf).repartition(13), "score", "y")
    assert a["auc"] == pytest.approx(b["auc"], abs=1e-12)
    assert a["ks"] == pytest.approx(b["ks"], abs=1e-12)
    assert a["f1"] == b["f1"]


def test_boosted_trees_same_on_any_partitioning(spark):
    rng = np.random.default_rng(10)
    pdf = pd.DataFrame({"a": rng.integers(0, 20, 800).astype(float), "b": rng.integers(0, 5, 800).astype(float)})
    pdf["y"] = ((pdf["a"] > 9) ^ (pdf["b"] > 2)).astype(int)
    params = BoostParams(rounds=2, max_depth=3, eta=0.3, reg_lambda=1.0, max_bin=8)
    one = fit_boosted_trees(spark.createDataFrame(pdf).repartition(1), ["a", "b"], "y", params)
    many = fit_boosted_trees(spark.createDataFrame(pdf).repartition(9), ["a", "b"], "y", params)
    for t1, t2 in zip(one.trees, many.trees):
        for k1, k2 in zip(t1, t2):
            assert k1.keys() == k2.keys()
            for node in k1:
                assert k1[node][0] == k2[node][0]
                if k1[node][0] == "split":
                    assert k1[node] == k2[node]
                else:
                    assert k1[node][1] == pytest.approx(k2[node][1], abs=1e-9)
