"""The credit-risk chain over the aligned bank clients: features, models, reports and scorecards.

Encoders and scalers are fitted on training clients only (the seeded 80/20
split by uid) and applied to every client; model weights stay bound to
feature names.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.functions.hashing import seeded_uniform
from partyframe.models.boosting import BoostedTrees, BoostParams, fit_boosted_trees
from partyframe.models.linear import LinearModel, newton_logistic, wald_table
from partyframe.models.mllib_logistic import fit_l2_logistic
from partyframe.operators import features as fe
from partyframe.operators.clean import fill_mode
from partyframe.operators.evaluate import binary_metrics, prediction_vs_actual, scorecard_points
from partyframe.operators import stats
from partyframe.plans.clients import NUMERIC_FEATURES, SPLIT_SEED, TRAIN_SHARE, encode_client_categories, read_aligned, with_split
from partyframe.session import scratch_path

ONE_HOT = ["job", "marital", "contact", "month", "day", "poutcome"]
ORDINAL = ["education", "credit_default", "housing", "loan"]
# The flagship logistic settings: L2 penalty 0.5 on mini-batches of 1,024, read as the objective
# mean log loss + 0.5 |w|^2 / (2 * 1024).
L2_PENALTY = 0.5
BATCH_ROWS = 1024


@dataclass
class RiskFeatures:
    """Cleaned clients with their split, and the features that models read from them.

    ``raw`` holds unscaled features for trees, ``scaled`` the standardised ones
    for linear models; both are projections of the stored clients.
    """

    #: The cached rows that ``clients`` comes from.
    stored: DataFrame
    clients: DataFrame
    flags: dict[str, Column]
    scaler: fe.Scaler
    #: The levels of each category.
    levels: dict[str, list]
    numeric: list[str] = field(default_factory=lambda: [*NUMERIC_FEATURES, *ORDINAL])

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.flags]

    @property
    def groups(self) -> list[list[str]]:
        """The flags of each category."""
        return [[f"{c}_{v}" for v in levels] for c, levels in self.levels.items()]

    def raw(self) -> DataFrame:
        return self.clients.select("uid", "y", "split", *self.numeric, *[v.alias(c) for c, v in self.flags.items()])

    def scaled(self) -> DataFrame:
        """Missing values become 0, the training mean."""
        return self.raw().select("uid", "y", "split", *[F.coalesce(self.scaler.column(c), F.lit(0.0)).alias(c) for c in self.names])

    def _numbers(self) -> dict[str, Column]:
        return {c: F.coalesce(self.scaler.column(c), F.lit(0.0)) for c in self.numeric}

    def _per_flag(self, flag: str) -> float:
        """What a standardised flag gains where it is 1; nothing if it is the same in all training rows."""
        scale = self.scaler.scale[flag]
        return 1.0 / scale if scale else 0.0

    def fit_logistic(self) -> LinearModel:
        """The weights of the features in ``scaled``.

        Flags are fitted without moving their mean to 0, which leaves most of them 0 and changes the intercept only.
        """
        columns = {**self._numbers(), **{f"{c}_level": fe.level_number(c, levels) for c, levels in self.levels.items()}}
        train = self.clients.filter("split = 'train'").select("y", *[v.alias(c) for c, v in columns.items()])
        flags = {f"{c}_level": {f: self._per_flag(f) for f in own} for c, own in zip(self.levels, self.groups)}
        model = fit_l2_logistic(train, self.numeric, "y", l2=L2_PENALTY / BATCH_ROWS, categories=flags)
        model.intercept += sum(model.weights[f] * self._per_flag(f) * self.scaler.centre[f] for f in self.flags)
        return LinearModel({f: model.weights[f] for f in self.names}, model.intercept)

    def logistic_score(self, model: LinearModel) -> Column:
        """The model's score of a row of ``clients``, as over ``scaled``, with one look-up per category instead of a term per flag."""
        gains = {f: model.weights[f] * self._per_flag(f) for f in self.flags}
        logit = F.lit(model.intercept - sum(g * self.scaler.centre[f] for f, g in gains.items()))
        for c, value in self._numbers().items():
            logit = logit + F.lit(model.weights[c]) * value
        for (c, levels), own in zip(self.levels.items(), self.groups):
            logit = logit + F.array(*[F.lit(gains[f]) for f in own], F.lit(0.0))[fe.level_number(c, levels)]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))

    def fit_trees(self) -> BoostedTrees:
        return fit_boosted_trees(self.raw().filter("split = 'train'"), self.names, "y", XGB_PARAMS, flags=self.groups)


def risk_features(aligned: DataFrame) -> RiskFeatures:
    """Cleaned features, six categories as 0/1 flags; levels, means and deviations come from training rows."""
    # Stored before missing values are filled, so that finding the fills doesn't align the parties once more.
    stored = with_split(encode_client_categories(aligned)).drop("u").persist(StorageLevel.MEMORY_AND_DISK)
    clients = fill_mode(stored, ORDINAL)
    train = clients.filter("split = 'train'")
    scaler = fe.fit_standard(train, [*NUMERIC_FEATURES, *ORDINAL])
    flags, known = {}, {}
    for c, counts in fe.level_counts(train, ONE_HOT).items():
        known[c] = [v for v in counts if v is not None]
        flags.update(fe.one_hot_columns(c, known[c]))
        for v in known[c]:  # a flag's mean and deviation follow from its share
            share = counts[v] / sum(counts.values())
            scaler.centre[f"{c}_{v}"], scaler.scale[f"{c}_{v}"] = share, math.sqrt(share * (1 - share))
    return RiskFeatures(stored, clients, flags, scaler, known)


def _report_row(spark: SparkSession, m: dict) -> DataFrame:
    return spark.createDataFrame(
        [(m["positives"], m["negatives"], m["total"], m["auc"], m["ks"], m["f1"])],
        "positives bigint, negatives bigint, total bigint, auc double, ks double, f1 double",
    )


def lr_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the L2 logistic model on training clients and report test counts, AUC, KS and F1."""
    rf = risk_features(read_aligned(spark, base_dir))
    model = rf.fit_logistic()
    test = rf.clients.filter("split = 'test'").select("uid", "y", rf.logistic_score(model).alias("score"))
    report = _report_row(spark, binary_metrics(test, "score", "y"))
    rf.stored.unpersist()
    return report


def logistic_sgd_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship L2 logistic model's weights by term (intercept and each standardised feature)."""
    rf = risk_features(read_aligned(spark, base_dir))
    model = rf.fit_logistic()
    rf.stored.unpersist()
    return model.to_table(spark)


XGB_PARAMS = BoostParams(rounds=3, max_depth=5, eta=0.3, reg_lambda=0.2, base_score=0.5, sketch_eps=0.25)


def xgb_risk_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees on training clients; test clients' probabilities and scorecard points."""
    rf = risk_features(read_aligned(spark, base_dir))
    scored = rf.fit_trees().scored(rf.raw().filter("split = 'test'"), ["uid"])
    return scored.select("uid", "prob", scorecard_points(F.col("prob")).alias("points"))


def boosted_trees_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The boosted trees saved as a table of nodes and read back.

    Fails if the reloaded trees score a test client differently.
    """
    path = path or scratch_path(spark, "trees")
    rf = risk_features(read_aligned(spark, base_dir))
    model = rf.fit_trees()
    model.to_table(spark).coalesce(1).write.parquet(path)
    nodes = spark.read.parquet(path)
    reloaded = BoostedTrees.from_table(nodes, model.base_margin)
    test = rf.raw().filter("split = 'test'")
    both = reloaded.scored(model.scored(test, ["uid", *rf.names], out="before"), ["before"], out="after")
    changed = both.filter(~F.col("before").eqNullSafe(F.col("after"))).count()
    rf.stored.unpersist()
    if changed:
        raise ValueError(f"{changed} clients are scored differently by the reloaded trees")
    return nodes.select("tree", "node", "feature", "split", "left_node", "right_node", "missing_left", "value")


def model_export_reload(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Fit the logistic model, save it as a parameter table, reload it and score every aligned client."""
    rf = risk_features(read_aligned(spark, base_dir))
    path = path or f"{scratch_path(spark, 'model')}/logistic"
    rf.fit_logistic().save(spark, path)
    return rf.scaled().select("uid", LinearModel.load(spark, path).score().alias("score"))


PVALUE_FEATURES = ["age", "balance", "duration", "campaign", "pdays", "previous"]


def coefficient_pvalues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wald p-values of an unpenalised logistic model of y on the standardised numeric features of test clients."""
    aligned = read_aligned(spark, base_dir)
    rows = aligned.filter(seeded_uniform("uid", SPLIT_SEED) >= TRAIN_SHARE).dropna(subset=PVALUE_FEATURES)
    scaler = fe.fit_standard(rows, PVALUE_FEATURES)
    scaled = rows.select("y", *[scaler.column(c).alias(c) for c in PVALUE_FEATURES]).cache()
    model, info = newton_logistic(scaled, PVALUE_FEATURES, "y", l2=0.0)
    scaled.unpersist()
    return wald_table(spark, model, info["fisher"], info["converged"])


def risk_control_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """End to end: align, clean, WOE-bin duration, encode, scale, split, train logistic and boosted models, report.

    One row per model with test AUC, KS, F1, the gap between mean score and
    observed rate, and the stability index of the score between training and
    test clients over ten equal-width bins.
    """
    rf = risk_features(read_aligned(spark, base_dir))
    # Supervised ChiMerge bins of duration, fitted on training rows, as an extra feature.
    bins = fe.fit_chimerge(rf.clients.filter("split = 'train'"), "duration", "y", target_bins=4)
    woe = fe.bin_woe(bins)
    rules = [{**b, "woe": woe[b["bin_no"]]} for b in bins]
    rf.clients = rf.clients.withColumn("duration_woe", fe.woe_of_bins(F.col("duration").cast("double"), rules))
    rf.numeric.append("duration_woe")
    rf.scaler.centre["duration_woe"], rf.scaler.scale["duration_woe"] = 0.0, 1.0
    columns = ["uid", "y", "split"]
    scored = {
        "logistic": rf.clients.select(*columns, rf.logistic_score(rf.fit_logistic()).alias("score")),
        "boosted_trees": rf.fit_trees().scored(rf.raw(), columns, out="score"),
    }
    rows = []
    for name, s in scored.items():
        s = s.persist(StorageLevel.MEMORY_AND_DISK)
        t = s.filter(F.col("split") == "test")
        m = binary_metrics(t, "score", "y")
        pva = prediction_vs_actual(t, "score", "y").first()["pva"]
        edges = [k / 10 for k in range(1, 10)]
        binned = s.withColumn("b", fe.bin_by_edges("score", edges))
        psi = stats.stability_index(binned.filter(F.col("split") == "train"), binned.filter(F.col("split") == "test"), "b").first()
        rows.append((name, m["positives"], m["negatives"], m["auc"], m["ks"], m["f1"], pva, psi["stability_index"]))
        s.unpersist()
    rf.stored.unpersist()
    return spark.createDataFrame(
        rows,
        "model string, positives bigint, negatives bigint, auc double, ks double, f1 double, pva double, score_stability double",
    )


def duration_auc(spark: SparkSession, base_dir: str) -> float | None:
    """Test AUC of raw duration alone, the baseline the risk models must beat."""
    aligned = read_aligned(spark, base_dir).filter(seeded_uniform("uid", SPLIT_SEED) >= TRAIN_SHARE)
    return binary_metrics(aligned, "duration", "y")["auc"]
