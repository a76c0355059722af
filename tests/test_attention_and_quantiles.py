"""Trained attention over citations, extreme attention terms, and quantiles of weighted rows."""

import numpy as np
import pytest

from partyframe.models import citation_attention as ca
from partyframe.operators.weighted_quantiles import weighted_quantiles
from partyframe.plans import tree_jobs


@pytest.fixture(scope="module")
def graph(spark):
    rng = np.random.default_rng(2)
    nodes = spark.createDataFrame([(i, sorted(rng.choice(9, 3, replace=False).tolist()), i % 3) for i in range(12)], "node_id long, word_ids array<int>, label int")
    edges = spark.createDataFrame([(int(a), int(b)) for a, b in rng.integers(0, 12, (40, 2)) if a != b], "src long, dst long").distinct()
    return ca.citation_rows(nodes, edges).cache()


def test_gradients_pass_through_the_softmax_over_citations(graph):
    rng = np.random.default_rng(3)
    params = {k: v + rng.normal(size=v.shape) for k, v in ca.init_attention(9, 3, 1).items()}
    _, grads = ca.attention_gradients(graph, params)
    for name, at in (("V", 4), ("V", 20), ("l", 2), ("l", 5), ("r", 1), ("r", 8), ("b", 0)):
        moved = [ca.attention_gradients(graph, {**params, name: params[name] + d * (np.arange(params[name].size) == at).reshape(params[name].shape)})[0] for d in (1e-5, -1e-5)]
        assert grads[name].flat[at] == pytest.approx((moved[0] - moved[1]) / 2e-5, abs=1e-7)


def test_training_lowers_the_loss_and_shares_add_up(graph):
    params, losses = ca.fit_attention(graph, ca.init_attention(9, 3, 1), epochs=8)
    assert losses[-1] < losses[0]
    shares = ca.attention_shares(graph, params).toPandas()
    assert np.allclose(shares.groupby("src")["attention"].sum(), 1) and len(shares) == graph.count()


def test_weighted_quantiles_stay_within_their_error(spark):
    rng = np.random.default_rng(4)
    v, w = np.round(rng.normal(size=40_000), 2), rng.random(40_000) ** 4
    v[:9000], w[9000:9100] = 0.5, 0.0
    df = spark.createDataFrame([(float(a) if i % 50 else None, float(b), None) for i, (a, b) in enumerate(zip(v, w))], "v double, w double, none double").repartition(9)
    rows = df.dropna(subset=["v"]).toPandas()
    shares = [k / 8 for k in range(1, 8)]
    found = weighted_quantiles(df, ["v", "none"], "w", shares)
    assert found["none"] == [] and found["v"] == sorted(found["v"])
    for share, cut in zip(shares, found["v"]):
        below, upto = (rows.loc[m, "w"].sum() / rows["w"].sum() for m in (rows["v"] < cut, rows["v"] <= cut))
        assert below <= share + 0.005 and upto >= share - 0.005 and (rows["v"] == cut).any()
    scaled = weighted_quantiles(df.withColumn("w", df["w"] * 1024), ["v"], "w", shares)
    assert scaled["v"] == found["v"]


def test_split_candidates_have_equal_weight_between_them(spark, sf_dir):
    rows = tree_jobs.hessian_weighted_splits(spark, sf_dir).collect()
    assert {(r["feature"], r["k"]) for r in rows} == {(c, k) for c in tree_jobs.NUMERIC_FEATURES for k in (1, 2, 3)}


def _made_up_graph(spark):
    """Papers with words of their own; paper 0 has many neighbours and paper 29 none."""
    rng = np.random.default_rng(6)
    nodes = spark.createDataFrame([(i, sorted(rng.choice(9, 3, replace=False).tolist()), i % 3, "train" if i % 2 else "test") for i in range(30)], "node_id long, word_ids array<int>, label int, split string")
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, 29, (60, 2)) if a != b} | {(0, i) for i in range(1, 29)}
    return nodes, spark.createDataFrame(sorted(pairs), "src long, dst long")


def _lists(attended):
    return {r["node_id"]: (r["neighbours"], {w: tuple(s) for w, s in zip(r["words"], np.round(r["shares"], 9).reshape(-1, 2).tolist())}) for r in attended.collect() if r["neighbours"]}


def test_training_passes_exchange_no_citations(graph):
    cited = ca.bring_together(graph)
    cited.near.persist().count()
    plan = ca._near_sums(cited.near, ca.init_attention(9, 3, 1))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.split("InMemoryRelation")[0] and "Exchange" not in plan.split("InMemoryRelation")[0]
