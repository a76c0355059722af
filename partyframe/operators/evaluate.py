"""Evaluation of scores against labels: AUC, KS, F1, bucket reports, losses and scorecards.

Binary metrics start from the score histogram (one row per distinct score
with positive and negative counts, combined map-side, so a score held by a
third of all rows is one row). Ordered quantities such as AUC and KS come
from distributed running totals over that histogram, never from a window over
all rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from partyframe.operators.features import bin_by_edges
from partyframe.operators.ordering import global_positions, running_totals

#: Smallest share of a bin in a stability index, so that an empty bin has a finite part.
MIN_SHARE = 1e-6


def score_histogram(df: DataFrame, score: str, label: str) -> DataFrame:
    """Distinct scores with their positive and negative counts (rows with a null score or label dropped)."""
    scored = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    return scored.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("double").alias("neg"),
    )


def binary_metrics(df: DataFrame, score: str, label: str, threshold: float = 0.5) -> dict:
    """Positives, negatives, AUC (ties one half), KS (thresholds at distinct scores, score >= t) and F1 at ``score > threshold``."""
    hist = score_histogram(df, score, label).persist(StorageLevel.MEMORY_AND_DISK)
    totals = hist.agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.when(F.col("s") > threshold, F.col("pos")).otherwise(0.0)).alias("tp"),
        F.sum(F.when(F.col("s") > threshold, F.col("neg")).otherwise(0.0)).alias("fp"),
    ).first()
    P, N = totals["P"] or 0.0, totals["N"] or 0.0
    tp, fp = totals["tp"] or 0.0, totals["fp"] or 0.0
    auc = ks = None
    if P > 0 and N > 0:
        cum = running_totals(hist, ["s"], ["pos", "neg"])
        neg_before = F.col("neg_cum") - F.col("neg")
        pos_before = F.col("pos_cum") - F.col("pos")
        tpr = (F.lit(P) - pos_before) / F.lit(P)
        fpr = (F.lit(N) - neg_before) / F.lit(N)
        row = cum.agg(
            F.sum(F.col("pos") * (neg_before + 0.5 * F.col("neg"))).alias("pairs"),
            F.max(F.abs(tpr - fpr)).alias("ks"),
        ).first()
        auc = row["pairs"] / (P * N)
        ks = row["ks"]
    hist.unpersist()
    fn = P - tp
    f1 = 0.0 if (tp + fp) == 0 or P == 0 else (2 * tp / (2 * tp + fp + fn))
    return {"positives": int(P), "negatives": int(N), "total": int(P + N), "auc": auc, "ks": ks, "f1": f1}


def binary_summary(df: DataFrame, score: str, label: str, threshold: float = 0.5) -> DataFrame:
    """One-row summary report: positives, negatives, total, auc, ks, f1."""
    m = binary_metrics(df, score, label, threshold)
    return df.sparkSession.createDataFrame(
        [(m["positives"], m["negatives"], m["total"], m["auc"], m["ks"], m["f1"])],
        "positives bigint, negatives bigint, total bigint, auc double, ks double, f1 double",
    )


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: auc (null when a class is absent), positives, negatives."""
    m = binary_metrics(df, score, label)
    return df.sparkSession.createDataFrame(
        [(m["auc"], m["positives"], m["negatives"])], "auc double, positives bigint, negatives bigint"
    )


def bucket_report(df: DataFrame, score: str, label: str, key: str, buckets: int = 20) -> DataFrame:
    """Equal-frequency buckets by score descending (ties by key): counts and cumulative precision, recall, FPR, lift."""
    rows = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        key, F.col(score).cast("double").alias("__s"), F.col(label).alias("__y")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    n = rows.count()
    if n == 0:
        return df.sparkSession.createDataFrame(
            [], "bucket int, rows bigint, positives bigint, min_score double, precision double, recall double, fpr double, lift double"
        )
    ranked = global_positions(rows, [F.col("__s").desc(), F.col(key).asc()], out="__r")
    rows.unpersist()  # the positions are in the checkpoint folder
    bucketed = ranked.withColumn("bucket", (F.floor(F.col("__r") * buckets / F.lit(n)) + 1).cast("int"))
    per = bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("__y") == 1, 1).otherwise(0)).alias("positives"),
        F.min("__s").alias("min_score"),
    )
    upto = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    cum = per.withColumns(
        {
            "__rows_c": F.sum("rows").over(upto),
            "__pos_c": F.sum("positives").over(upto),
            "__P": F.sum("positives").over(everything),
            "__N": F.sum(F.col("rows") - F.col("positives")).over(everything),
        }
    )
    precision = F.try_divide(F.col("__pos_c").cast("double"), F.col("__rows_c"))
    base_rate = F.try_divide(F.col("__P").cast("double"), F.col("__P") + F.col("__N"))
    return cum.select(
        "bucket",
        F.col("rows").cast("bigint"),
        F.col("positives").cast("bigint"),
        "min_score",
        precision.alias("precision"),
        F.try_divide(F.col("__pos_c").cast("double"), F.col("__P")).alias("recall"),
        F.try_divide((F.col("__rows_c") - F.col("__pos_c")).cast("double"), F.col("__N")).alias("fpr"),
        F.try_divide(precision, base_rate).alias("lift"),
    )


def clip(p: Column, eps: float) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))


def log_loss_term(score: Column, label: Column, eps: float = 1e-15) -> Column:
    p = clip(score.cast("double"), eps)
    y = label.cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def loss_metrics(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: log loss, half MSE, RMSE and the error rate of ``score > 0.5``."""
    s, y = F.col(score).cast("double"), F.col(label).cast("double")
    wrong = ((s > 0.5).cast("int") != F.col(label)).cast("double")
    return df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).agg(
        F.avg(log_loss_term(s, y)).alias("log_loss"),
        F.avg(0.5 * (s - y) * (s - y)).alias("half_mse"),
        F.sqrt(F.avg((s - y) * (s - y))).alias("rmse"),
        F.avg(wrong).alias("error"),
    )


def threshold_accuracy(df: DataFrame, score: str, label: str, threshold: float = 0.5) -> DataFrame:
    """One row: rows and the share where ``score > threshold`` (strictly) equals the label."""
    hit = ((F.col(score) > threshold).cast("int") == F.col(label)).cast("double")
    return df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(hit).alias("accuracy")
    )


def masked_evaluate(df: DataFrame, score: str, label: str, weight: str) -> DataFrame:
    """Weighted log loss and accuracy: sum w m / sum w; null when the weights sum to 0."""
    w = F.col(weight).cast("double")
    hit = ((F.col(score) > 0.5).cast("int") == F.col(label)).cast("double")
    agg = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).agg(
        F.sum(w).alias("__w"),
        F.sum(w * log_loss_term(F.col(score), F.col(label))).alias("__l"),
        F.sum(w * hit).alias("__a"),
    )
    return agg.select(
        F.coalesce(F.col("__w"), F.lit(0)).cast("bigint").alias("weight_sum"),
        F.when(F.col("__w") > 0, F.col("__l") / F.col("__w")).alias("log_loss"),
        F.when(F.col("__w") > 0, F.col("__a") / F.col("__w")).alias("accuracy"),
    )


def prediction_vs_actual(df: DataFrame, score: str, label: str, target=1) -> DataFrame:
    """Mean score, observed rate of ``label == target`` and their absolute gap."""
    agg = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).agg(
        F.avg(F.col(score).cast("double")).alias("mean_score"),
        F.avg((F.col(label) == F.lit(target)).cast("double")).alias("actual_rate"),
    )
    return agg.withColumn("pva", F.abs(F.col("mean_score") - F.col("actual_rate")))


def scorecard_points(prob: Column, base_odds: float = 20.0, base_score: float = 600.0, pdo: float = 20.0) -> Column:
    """Credit points: base_score + (pdo / ln 2) (ln((1 - p) / p) - ln base_odds), p clipped to [1e-9, 1 - 1e-9]; null without p."""
    p = F.when(prob.isNotNull(), clip(prob.cast("double"), 1e-9))
    return F.lit(base_score) + F.lit(pdo / math.log(2)) * (F.log((F.lit(1.0) - p) / p) - F.lit(math.log(base_odds)))


def multiclass_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Confusion counts per (label, pred) with accuracy, micro precision and error repeated on every row."""
    counts = df.groupBy(F.col(label).alias(label), F.col(pred).alias(pred)).agg(F.count(F.lit(1)).alias("cnt"))
    everything = Window.partitionBy()
    total = F.sum("cnt").over(everything)
    right = F.sum(F.when(F.col(label) == F.col(pred), F.col("cnt")).otherwise(0)).over(everything)
    acc = right / total
    return counts.select(
        label, pred, F.col("cnt").cast("bigint"), acc.alias("accuracy"), acc.alias("micro_precision"), (1 - acc).alias("merror")
    )


def shift_parts(expected: Sequence[int], actual: Sequence[int]) -> list[float]:
    """Each bin's part of the stability index, from counts per bin; shares are floored at ``MIN_SHARE``."""
    e, a = ([max(n / sum(counts), MIN_SHARE) for n in counts] for counts in (expected, actual))
    return [(y - x) * math.log(y / x) for x, y in zip(e, a)]


def ranking_by_group(df: DataFrame, group: str, score: str, label: str, edges: Sequence[float], expected: Sequence[int]) -> DataFrame:
    """Per group: rows, positives, mean score, actual rate, AUC, KS, F1 at score > 0.5, area under precision and recall, and score shift.

    The shift compares the group's scores, binned by ``edges``, with the
    ``expected`` counts per bin; it is null if those are all 0. Running totals go
    over all groups at once, so a group that holds most rows is spread over tasks;
    what stood before a group is then subtracted.
    """
    hist = df.groupBy(group, F.col(score).alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"), F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg")
    )
    cum = running_totals(hist, [F.col(group), F.col("s").desc()], ["pos", "neg"]).persist(StorageLevel.MEMORY_AND_DISK)
    n = F.col("pos") + F.col("neg")
    bins = bin_by_edges("s", edges)
    groups = cum.groupBy(group).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        (F.sum(F.col("s") * n) / F.sum(n)).alias("mean_score"),
        F.min(F.col("pos_cum") - F.col("pos")).alias("pos_before"),
        F.min(F.col("neg_cum") - F.col("neg")).alias("neg_before"),
        F.sum(F.when(F.col("s") > 0.5, F.col("pos")).otherwise(0)).alias("hits"),
        F.sum(F.when(F.col("s") > 0.5, n).otherwise(0)).alias("called"),
        F.array(*[F.sum(F.when(bins == b, n).otherwise(0)) for b in range(1, len(expected) + 1)]).alias("bins"),
    )
    tp, fp = F.col("pos_cum") - F.col("pos_before"), F.col("neg_cum") - F.col("neg_before")
    areas = cum.join(groups.select(group, "P", "N", "pos_before", "neg_before"), group).groupBy(group).agg(
        F.sum(F.col("neg") * (tp - F.col("pos") / 2)).alias("pairs"),
        F.sum(tp / (tp + fp) * F.col("pos")).alias("precision"),
        F.max(F.abs(F.try_divide(tp, F.col("P")) - F.try_divide(fp, F.col("N")))).alias("ks"),
    )
    shift = F.lit(None).cast("double")
    if sum(expected):
        share = lambda b: F.greatest(F.col("bins")[b] / (F.col("P") + F.col("N")), F.lit(MIN_SHARE))
        shares = [max(e / sum(expected), MIN_SHARE) for e in expected]
        shift = sum(((share(b) - e) * F.log(share(b) / e) for b, e in enumerate(shares)), F.lit(0.0))
    return groups.join(areas, group).select(
        group,
        (F.col("P") + F.col("N")).alias("rows"),
        F.col("P").alias("positives"),
        "mean_score",
        (F.col("P") / (F.col("P") + F.col("N"))).alias("actual_rate"),
        F.try_divide("pairs", F.col("P").cast("double") * F.col("N")).alias("auc"),
        "ks",
        F.coalesce(F.try_divide(2.0 * F.col("hits"), F.col("called") + F.col("P")), F.lit(0.0)).alias("f1"),
        F.try_divide("precision", F.col("P").cast("double")).alias("pr_area"),
        shift.alias("stability_index"),
    )


def auc_of(df: DataFrame, score: str, label: str) -> float | None:
    return binary_metrics(df, score, label)["auc"]
