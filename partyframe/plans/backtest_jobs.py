"""Backtest of the clients' risk model: every month is scored by a model that knows earlier months only."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.models.growing_windows import fit_windows, growing_windows, score_windows
from partyframe.operators import features as fe
from partyframe.operators.evaluate import ranking_by_group
from partyframe.plans.client_jobs import month_start_utc
from partyframe.plans.clients import NUMERIC_FEATURES, encode_client_categories, read_aligned
from partyframe.plans.risk_jobs import BATCH_ROWS, L2_PENALTY, ONE_HOT, ORDINAL

REPORT = (
    "month bigint, train_rows bigint, train_positives bigint, clients bigint, positives bigint, "
    "auc double, ks double, f1 double, mean_score double, actual_rate double"
)


def out_of_time_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of contact but the first: how the logistic risk model, trained on all earlier months, ranks and calibrates.

    Fills, categories, means and deviations come from earlier months too, so later
    data never change a month's row. Ranking and mean score are null while the earlier months lack a class.
    """
    encoded = encode_client_categories(read_aligned(spark, base_dir, contact_time="contacted_at"))
    month = F.unix_micros(month_start_utc(F.col("contacted_at")))
    clients = encoded.select(month.alias("contact_month"), "y", *NUMERIC_FEATURES, *ORDINAL, *ONE_HOT).persist(StorageLevel.MEMORY_AND_DISK)
    flags = {}
    for c, counts in fe.level_counts(clients, ONE_HOT).items():
        flags.update(fe.one_hot_columns(c, sorted(v for v in counts if v is not None)))
    features = [*NUMERIC_FEATURES, *ORDINAL, *flags]
    rows = clients.select("contact_month", "y", *NUMERIC_FEATURES, *ORDINAL, *[v.alias(c) for c, v in flags.items()])
    windows = growing_windows(rows, "contact_month", features, "y", by_mode=ORDINAL)
    fit_windows(rows, "contact_month", features, "y", windows, l2=L2_PENALTY / BATCH_ROWS)
    sizes = {r["contact_month"]: r for r in clients.groupBy("contact_month").agg(F.count(F.lit(1)).alias("clients"), F.sum("y").alias("positives")).collect()}
    scored = score_windows(rows, "contact_month", features, "y", windows)
    ranking = {r["contact_month"]: r for r in ranking_by_group(scored, "contact_month", "score", "y", [], []).collect()}
    clients.unpersist()
    report = []
    for w in windows:
        n, positives = sizes[w.period]["clients"], sizes[w.period]["positives"]
        ranked = [ranking[w.period][c] if w.period in ranking else None for c in ("auc", "ks", "f1", "mean_score")]
        report.append((w.period, w.rows, w.positives, n, positives, *ranked, positives / n))
    return spark.createDataFrame(report, REPORT).withColumn("month", F.timestamp_micros("month"))
