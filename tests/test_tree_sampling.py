"""Sampling, losses and models fitted side by side in boosted trees."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from partyframe.models.boosting import SQUARED_ERROR, BoostParams, Sampling, fit_boosted_trees
from partyframe.plans import risk_jobs, tree_jobs


@pytest.fixture(scope="module")
def rows(spark):
    noise = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000)) / 1000
    made = spark.range(3000).select("id", *[noise(i).alias(f"x{i}") for i in range(6)])
    return made.withColumn("y", (F.col("x0") + F.col("x1") * F.col("x2") > 0.8).cast("int")).withColumn("z", 3 * F.col("x0") - F.col("x3")).cache()


def _splits(tree):
    """The tree with leaves rounded: their last digits depend on the order of sums."""
    return {n: (kind[0], round(kind[1], 9)) if kind[0] == "leaf" else kind for n, kind in tree.items()}


FEATURES = [f"x{i}" for i in range(6)]
PARAMS = BoostParams(rounds=2, max_depth=3, max_bin=10)


def test_draws_do_not_depend_on_partitions(rows):
    half = Sampling(rows=0.5, tree_columns=0.5, level_columns=0.7)
    one, other = (fit_boosted_trees(rows.repartition(n), FEATURES, "y", PARAMS, key="id", sampling=half) for n in (2, 7))
    assert one.rows == other.rows
    assert [_splits(classes[0]) for classes in one.trees] == [_splits(classes[0]) for classes in other.trees]
    assert all(abs(n - 1500) <= 2 * 3000**0.5 for r in one.rows for n in r) and one.rows[0] != one.rows[1]
    for tree, level in (((0, 0), 0), ((1, 0), 2)):
        assert half.columns(6, tree, level).sum() == 2  # half of six, and 70% of these
    assert Sampling().columns(6, (0, 0), 0).all()


def test_models_side_by_side_equal_single_ones(rows):
    split = rows.withColumn("even", F.when(F.col("id") % 2 == 0, F.col("y"))).withColumn("odd", F.when(F.col("id") % 2 == 1, F.col("y")))
    cuts = {c: [k / 10 for k in range(1, 10)] for c in FEATURES}
    both = fit_boosted_trees(split, FEATURES, ["even", "odd"], PARAMS, known_cuts=cuts)
    for k, label in enumerate(("even", "odd")):
        alone = fit_boosted_trees(split.filter(f"{label} is not null"), FEATURES, label, PARAMS, known_cuts=cuts)
        for t in range(2):
            assert _splits(alone.trees[t][0]) == _splits(both.trees[t][k])


def test_flags_of_a_category_share_a_column(rows):
    levels = [f"level_{v}" for v in range(5)]  # ids that end in 5 to 9 have none of them
    flagged = rows.withColumns({c: (F.col("id") % 10 == v).cast("int") for v, c in enumerate(levels)})
    flagged = flagged.withColumn("y", (F.col("x0") + 0.4 * F.col("level_1") + 0.3 * F.col("level_3") > 0.8).cast("int"))
    names, cuts = ["x0", *levels, "x1"], {c: [k / 10 for k in range(1, 10)] for c in ("x0", "x1")}
    apart = fit_boosted_trees(flagged, names, "y", PARAMS, known_cuts={**cuts, **{c: [0.0] for c in levels}})
    shared = fit_boosted_trees(flagged, names, "y", PARAMS, known_cuts=cuts, flags=[levels])
    assert [_splits(classes[0]) for classes in shared.trees] == [_splits(classes[0]) for classes in apart.trees]
    assert {"level_1", "level_3"} <= {kind[1] for classes in shared.trees for kind in classes[0].values()}


def test_squared_error_leaves_hold_shrunken_mean_residuals(rows):
    params = BoostParams(rounds=1, max_depth=1, reg_lambda=0.0, eta=0.5, max_bin=10)
    data = rows.toPandas()
    model = fit_boosted_trees(rows, FEATURES, ["z"], params, loss=SQUARED_ERROR, base=[data["z"].mean()], barred={0: ["x3"]})
    tree = model.trees[0][0]
    _, feature, cut = tree[0]
    left = data[feature] <= cut
    residual = data["z"] - data["z"].mean()
    assert feature == "x0" and [tree[1][1], tree[2][1]] == pytest.approx([0.5 * residual[left].mean(), 0.5 * residual[~left].mean()])
    got = {r["id"]: r["p"] for r in model.scored(rows, ["id"], out="p").collect()}
    assert got[5] == pytest.approx(data["z"].mean() + tree[1 if left[data["id"] == 5].iloc[0] else 2][1])


def test_sampling_search(spark, data_root):
    rows = tree_jobs.boost_sampling_search(spark, f"{data_root}/sf0.01").toPandas()
    assert len(rows) == 12 and rows["chosen"].sum() == 3 and rows["auc"].notna().all()
    means = rows.groupby(["subsample", "colsample_bytree", "colsample_bylevel"])["auc"].mean()
    assert means.max() >= risk_jobs.duration_auc(spark, f"{data_root}/sf0.01") + 0.02
    assert rows[rows["chosen"]]["auc"].mean() == pytest.approx(means.max())
    all_rows = rows.groupby("fold")["rows"].first()
    for r in rows.itertuples():
        n = all_rows.sum() - all_rows[r.fold]
        assert all(abs(t - r.subsample * n) <= 2 * n**0.5 for t in r.tree_rows) and (r.subsample < 1 or set(r.tree_rows) == {n})


def test_gaps_are_estimated_better_than_by_the_mean(spark, data_root, tmp_path):
    out = tree_jobs.lab_gap_estimates(spark, f"{data_root}/sf0.01", f"{tmp_path}/gaps").toPandas()
    assert out["estimate"].notna().all() and not out.duplicated(["sample_id", "feature"]).any()
    filled = spark.read.parquet(f"{tmp_path}/gaps/filled").toPandas()
    assert filled.notna().all().all()
    known = out.dropna()
    rmse = ((known["actual"] - known["estimate"]) ** 2).groupby(known["feature"]).mean() ** 0.5
    spread = known.groupby("feature")["actual"].std(ddof=0)
    assert (rmse < spread).mean() > 0.9
    errors = spark.read.parquet(f"{tmp_path}/gaps/errors").toPandas().set_index("feature")
    assert np.allclose(errors["rmse"].sort_index(), rmse.sort_index())
