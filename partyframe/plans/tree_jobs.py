"""Boosted trees over clients and lab samples: the choice of sampling and the estimation of missing measurements."""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.functions.hashing import seeded_uniform
from partyframe.models.boosting import SQUARED_ERROR, Sampling, fit_boosted_trees
from partyframe.operators.evaluate import ranking_by_group
from partyframe.operators.weighted_quantiles import weighted_quantiles
from partyframe.plans.clients import NUMERIC_FEATURES, SPLIT_SEED, TRAIN_SHARE, cleaned_features, read_aligned, with_split
from partyframe.plans.eval_jobs import GIVEN_MODEL
from partyframe.plans.model_jobs import EXAM_BOOST
from partyframe.plans.risk_jobs import XGB_PARAMS, risk_features
from partyframe.session import scratch_path
from partyframe.sources.tables import LAB_FEATURES, read_table

FOLDS = 3
SAMPLED_SHARE = 0.8
CANDIDATES = (Sampling(), Sampling(rows=SAMPLED_SHARE), Sampling(tree_columns=SAMPLED_SHARE), Sampling(level_columns=SAMPLED_SHARE))


def boost_sampling_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-fold cross-validation of four ways to sample rows and columns for the risk trees, on training clients.

    All twelve models are fitted side by side, so the table is read as often as for one.
    ``tree_rows`` lists the rows that each tree drew, and ``chosen`` marks the way with the highest mean AUC.
    """
    rf = risk_features(read_aligned(spark, base_dir))
    width = TRAIN_SHARE / FOLDS
    u = seeded_uniform("uid", SPLIT_SEED)
    fold = F.when(u < width, 1).when(u < 2 * width, 2).otherwise(3)
    train = rf.raw().filter("split = 'train'").withColumn("fold", fold)
    models = [(c, f) for c in CANDIDATES for f in range(1, FOLDS + 1)]
    labels = {f"without_{f}": F.when(F.col("fold") != f, F.col("y")) for f in range(1, FOLDS + 1)}
    trees = fit_boosted_trees(
        train.withColumns(labels), rf.names, [f"without_{f}" for _, f in models], XGB_PARAMS, flags=rf.groups, key="uid", sampling=[c for c, _ in models]
    )
    scores = trees.scored(train, ["fold", "y"], out="scores").select("fold", "y", F.posexplode("scores").alias("model", "score"))
    held_out = scores.filter(F.col("fold") == F.col("model") % FOLDS + 1)
    found = {r["model"]: r for r in ranking_by_group(held_out, "model", "score", "y", [], [0]).collect()}
    rf.stored.unpersist()

    aucs = [found[i]["auc"] if i in found else None for i in range(len(models))]
    means = [sum(a or 0.0 for a in aucs[i : i + FOLDS]) for i in range(0, len(models), FOLDS)]
    best = CANDIDATES[means.index(max(means))]
    rows = [
        (c.rows, c.tree_columns, c.level_columns, f, found[i]["rows"] if i in found else 0, found[i]["positives"] if i in found else 0, [r[i] for r in trees.rows], aucs[i], c == best)
        for i, (c, f) in enumerate(models)
    ]
    return spark.createDataFrame(rows, "subsample double, colsample_bytree double, colsample_bylevel double, fold int, rows bigint, positives bigint, tree_rows array<bigint>, auc double, chosen boolean")


def lab_gap_estimates(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every missing measurement of the lab panel, and every held-out one, estimated from the sample's others.

    One regression model for each feature, all fitted side by side with squared error from the training mean. Under
    ``root`` go ``errors``, with RMSE, RMSLE and MAPE of each feature over held-out values, and ``filled``, the samples without gaps.
    """
    root = root or scratch_path(spark, "lab-gaps")
    samples = read_table(spark, base_dir, "lab_panels").dropDuplicates(["sample_id"])
    finite = lambda c: F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.col(c))
    held_out = seeded_uniform("sample_id", SPLIT_SEED) >= TRAIN_SHARE
    samples = samples.select("sample_id", "label", held_out.alias("held_out"), *[finite(c).alias(c) for c in LAB_FEATURES]).persist(StorageLevel.MEMORY_AND_DISK)
    train = samples.filter("not held_out")
    means = train.agg(*[F.avg(c).alias(c) for c in LAB_FEATURES]).first()
    model = fit_boosted_trees(
        train.select(*LAB_FEATURES), LAB_FEATURES, LAB_FEATURES, replace(EXAM_BOOST, num_class=1), loss=SQUARED_ERROR, base=[means[c] or 0.0 for c in LAB_FEATURES], barred={i: [c] for i, c in enumerate(LAB_FEATURES)}
    )
    scored = model.scored(samples, ["sample_id", "label", "held_out", *LAB_FEATURES], out="estimates")
    known = F.array(*[F.lit(means[c] is not None) for c in LAB_FEATURES])
    estimate = lambda i: F.when(known[i], F.col("estimates")[i])
    scored.select("sample_id", "label", *[F.coalesce(c, estimate(i)).alias(c) for i, c in enumerate(LAB_FEATURES)]).write.parquet(f"{root}/filled")
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("actual"), estimate(i).alias("estimate")) for i, c in enumerate(LAB_FEATURES)]))
    estimates = scored.select("sample_id", "held_out", each).filter("held_out or actual is null")
    estimates.select("sample_id", "feature", "actual", "estimate").write.parquet(f"{root}/estimates")
    samples.unpersist()

    out = spark.read.parquet(f"{root}/estimates")
    off = F.col("actual") - F.col("estimate")
    logs = F.log1p(F.greatest("actual", F.lit(0.0))) - F.log1p(F.greatest("estimate", F.lit(0.0)))
    errors = out.groupBy("feature").agg(F.sqrt(F.avg(off * off)).alias("rmse"), F.sqrt(F.avg(logs * logs)).alias("rmsle"), F.avg(F.abs(F.try_divide(off, F.col("actual")))).alias("mape"))
    errors.coalesce(1).write.parquet(f"{root}/errors")
    return out


def hessian_weighted_splits(spark: SparkSession, base_dir: str, sketch_eps: float = XGB_PARAMS.sketch_eps) -> DataFrame:
    """Cut points of each numeric feature between bins of equal second-derivative weight p (1 - p) over the training clients.

    p is the given client model's score. A feature without values or weight has no rows.
    """
    aligned = read_aligned(spark, base_dir)
    scores = cleaned_features(aligned).select("uid", GIVEN_MODEL.score().alias("p")).filter("p is not null")
    train = with_split(aligned).filter("split = 'train'").join(scores, "uid").withColumn("weight", F.col("p") * (1 - F.col("p")))
    bins = round(1 / sketch_eps)
    found = weighted_quantiles(train, NUMERIC_FEATURES, "weight", [k / bins for k in range(1, bins)])
    rows = [(c, k, v) for c, cuts in found.items() for k, v in enumerate(cuts, start=1)]
    return spark.createDataFrame(rows, "feature string, k int, split double")
