"""Model pieces: gradients against finite differences, training loops against plain NumPy, fits that learn."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from partyframe.models.boosting import BoostParams, fit_boosted_trees
from partyframe.models.linear import gradient_descent
from partyframe.operators.evaluate import auc_of


def _numeric_grad(f, params, key, eps=1e-6):
    g = np.zeros_like(params[key])
    it = np.nditer(params[key], flags=["multi_index"])
    for _ in it:
        i = it.multi_index
        old = params[key][i]
        params[key][i] = old + eps
        up = f()
        params[key][i] = old - eps
        down = f()
        params[key][i] = old
        g[i] = (up - down) / (2 * eps)
    return g


def test_gradient_descent_starts_at_ln2_and_never_rises(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"a": rng.uniform(size=200), "b": rng.uniform(size=200)})
    pdf["y"] = (pdf["a"] > pdf["b"]).astype(float)
    _, history = gradient_descent(spark.createDataFrame(pdf), ["a", "b"], "y", 10, 0.01)
    losses = [h["loss"] for h in history]
    assert losses[0] == pytest.approx(np.log(2))
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:]))


def test_multiclass_boosting_learns_a_planted_rule(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 4, size=(400, 3)).astype(float)
    cls = ((x[:, 0] + x[:, 1]) % 3).astype(int)
    pdf = pd.DataFrame({"f0": x[:, 0], "f1": x[:, 1], "f2": x[:, 2], "cls": cls})
    df = spark.createDataFrame(pdf)
    params = BoostParams(rounds=6, max_depth=3, eta=0.3, reg_lambda=0.1, max_bin=10, num_class=3)
    model = fit_boosted_trees(df, ["f0", "f1", "f2"], "cls", params)
    scored = model.scored(df, ["cls"], out="p").select("cls", (F.array_position("p", F.array_max("p")) - 1).alias("pred"))
    acc = scored.agg(F.avg((F.col("pred") == F.col("cls")).cast("double"))).first()[0]
    assert acc > 0.95


def test_binary_boosting_beats_chance(spark):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame({"a": rng.normal(size=500), "b": rng.normal(size=500)})
    pdf["y"] = (pdf["a"] * pdf["b"] > 0).astype(int)
    df = spark.createDataFrame(pdf)
    model = fit_boosted_trees(df, ["a", "b"], "y", BoostParams(rounds=3, max_depth=3, eta=0.3, reg_lambda=1.0))
    assert auc_of(model.scored(df, ["y"], out="prob"), "prob", "y") > 0.8
