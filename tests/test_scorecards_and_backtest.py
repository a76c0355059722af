"""Points per attribute, models that know earlier periods only, scored client lists and training with noise."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from partyframe.models.growing_windows import fit_windows, growing_windows, score_windows
from partyframe.models.mllib_logistic import fit_l2_logistic
from partyframe.operators.evaluate import auc_of, binary_metrics, ranking_by_group
from partyframe.operators.features import fit_standard
from partyframe.operators.scorecards import fit_card, total_points
from partyframe.plans import backtest_jobs, handover_jobs, risk_jobs
from partyframe.sources.tables import BANK_CONTACTS_SCHEMA


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duration_auc(spark, folder):
    return risk_jobs.duration_auc(spark, folder)


@pytest.fixture(scope="module")
def loans(spark):
    """Made-up loans with missing values, whose label depends on the amount and the colour."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(900):
        amount, colour = int(rng.integers(0, 50)), ["red", "blue", None][int(rng.integers(0, 3))]
        odds = math.exp(0.06 * amount - 2.5 + (colour == "red"))
        rows.append((i, i // 300, None if i % 17 == 0 else amount, colour, int(rng.integers(1, 4)) if i % 5 else None, int(rng.random() < odds / (1 + odds))))
    return spark.createDataFrame(rows, "id int, period long, amount int, colour string, grade int, y int").cache()


def test_attribute_points_add_up_to_the_score(loans):
    card = fit_card(loans, ["amount"], ["colour"], "y", l2=0.0)
    rows = [r.asDict() for r in card.collect()]
    red = next(r for r in rows if r["value"] == "red")
    n = {(r["colour"], r["y"]): r["count"] for r in loans.groupBy("colour", "y").count().collect()}
    good, bad = (sum(v for (_, y), v in n.items() if y == k) for k in (1, 0))
    assert red["woe"] == pytest.approx(math.log((n["red", 1] / good) / (n["red", 0] / bad)))
    for feature in ("amount", "colour"):
        ratios = [r["points"] / r["woe"] for r in rows if r["feature"] == feature]
        assert np.allclose(ratios, ratios[0])
    assert {r["bin_no"] for r in rows if r["feature"] == "amount"} == {0, 1, 2, 3, 4}
    odds = F.exp((F.lit(600.0) - total_points(card)) / F.lit(20 / math.log(2)) - F.lit(math.log(20)))
    assert loans.agg(F.avg(odds / (1 + odds)) - F.avg("y")).first()[0] == pytest.approx(0.0, abs=1e-4)
    unseen = loans.limit(1).select(F.lit("green").alias("colour"), F.lit(10**9).alias("amount")).select(total_points(card)).first()[0]
    last = max((r for r in rows if r["feature"] == "amount"), key=lambda r: r["bin_no"])
    assert unseen == pytest.approx(next(r["points"] for r in rows if r["feature"] == "base") + last["points"])


def test_no_card_without_both_classes(loans):
    for rows in (loans.filter("y = 1"), loans.filter("false")):
        card = fit_card(rows, ["amount"], ["colour"], "y", l2=0.1)
        assert card.count() == 0 and loans.select(total_points(card).alias("p")).filter("p IS NOT NULL").count() == 0


def test_each_period_is_scored_by_a_model_of_earlier_ones(loans):
    features = ["amount", "grade"]
    windows = growing_windows(loans, "period", features, "y", by_mode=["grade"])
    fit_windows(loans, "period", features, "y", windows, l2=0.01)
    got = {(r["period"], round(r["score"], 4)) for r in score_windows(loans, "period", features, "y", windows).collect()}
    expected = set()
    for period in (1, 2):
        earlier = loans.filter(F.col("period") < period)
        mode = earlier.agg(F.mode("grade", True)).first()[0]
        filled = loans.fillna({"grade": mode})
        scaler = fit_standard(filled.filter(F.col("period") < period), features)
        scaled = filled.select("period", "y", *[F.coalesce(scaler.column(c), F.lit(0.0)).alias(c) for c in features])
        model = fit_l2_logistic(scaled.filter(F.col("period") < period), features, "y", l2=0.01, tol=1e-12)
        expected |= {(period, round(r[0], 4)) for r in scaled.filter(F.col("period") == period).select(model.score()).collect()}
    assert len(got) == len(expected)
    assert all(p == q and abs(a - b) < 2e-4 for (p, a), (q, b) in zip(sorted(got), sorted(expected)))


def test_all_periods_read_their_features_from_the_same_columns(loans):
    windows = growing_windows(loans, "period", ["amount", "grade"], "y", by_mode=["grade"])
    rows = loans.filter("period < 2").select("amount", "grade").toPandas().to_numpy(dtype=float, na_value=np.nan)
    shared = windows[-1].shared_columns(rows.T)
    for w in windows:
        assert np.allclose(shared.T @ w.from_shared(windows[-1]), w.design(rows), atol=1e-12)


def test_later_periods_and_their_categories_change_nothing(loans):
    known = loans.withColumn("late", (F.col("period") == 2).cast("int"))
    both = []
    for rows in (known, known.filter("period < 2")):
        windows = growing_windows(rows, "period", ["amount", "late"], "y")
        fit_windows(rows, "period", ["amount", "late"], "y", windows, l2=0.01)
        both.append(windows[0].weights)
    assert np.allclose(*both, atol=1e-12)


def test_periods_without_both_classes_are_not_scored(loans):
    rows = loans.withColumn("y", F.when(F.col("period") == 0, 0).otherwise(F.col("y")).cast("int"))
    windows = growing_windows(rows, "period", ["amount"], "y")
    fit_windows(rows, "period", ["amount"], "y", windows, l2=0.01)
    assert {r["period"] for r in score_windows(rows, "period", ["amount"], "y", windows).collect()} == {2}
    assert growing_windows(loans.filter("false"), "period", ["amount"], "y") == []


def test_ranking_by_group_equals_ranking_of_each_group(loans):
    scored = loans.select("period", "y", (F.coalesce("amount", F.lit(0)) / 50).alias("score"))
    for r in ranking_by_group(scored, "period", "score", "y", [], []).collect():
        one = binary_metrics(scored.filter(F.col("period") == r["period"]), "score", "y")
        assert [r["auc"], r["ks"], r["f1"]] == pytest.approx([one["auc"], one["ks"], one["f1"]])


def test_backtest_beats_duration(spark, folder, duration_auc):
    report = backtest_jobs.out_of_time_backtest(spark, folder).collect()
    assert len(report) == 11 and np.mean([r["auc"] for r in report]) >= duration_auc + 0.02


def test_client_lists_are_scored_or_explained(spark, tmp_path):
    # Made-up list lines: (file, line, client, education, housing, loan, failed).
    lines = [
        (1, 2, 7, " Primary", "YES ", "no", False), (2, 2, 7, "tertiary", "no", "no", False), (2, 3, 7, None, "no", "no", False),
        (1, 3, 8, "secondary", "yes", "no", False), (1, 4, 9, "secondary", "yes", "no", False), (1, 5, None, "primary", "no", "no", False),
        (3, 2, 8, "primary", "no", "no", True), (1, 6, 10, "unknown", "no", "no", False),
    ]
    parsed = spark.createDataFrame(lines, "file_id long, line_no long, client_id long, education string, housing string, loan string, failed boolean")
    contact = {"contact": "cell", "day": 1, "month": "may", "duration": 100, "campaign": 2, "pdays": 1, "previous": 0, "poutcome": "x", "y": "no"}
    contacts = spark.createDataFrame([{**contact, "uid": u} for u in (7, 8, 10)], BANK_CONTACTS_SCHEMA)
    got = {r["client_id"]: r for r in handover_jobs.score_client_lines(parsed, contacts, str(tmp_path / "lines")).collect()}
    assert {k: (r["file_id"], r["line_no"], r["status"]) for k, r in got.items()} == {
        7: (2, 3, "incomplete"), 8: (1, 3, "scored"), 9: (1, 4, "no_contact"), 10: (1, 6, "incomplete"),
    }
    score = 1 / (1 + math.exp(3 - 0.4 + 0.2 + 0.7 - 0.4))
    assert got[8]["score"] == pytest.approx(score)
    assert got[8]["points"] == pytest.approx(600 + 20 / math.log(2) * (math.log((1 - score) / score) - math.log(20)))
    assert all(r["score"] is None and r["points"] is None for k, r in got.items() if k != 8)
    kept = spark.read.parquet(str(tmp_path / "lines" / "quarantined=true"))
    assert {(r["file_id"], r["line_no"]) for r in kept.collect()} == {(1, 5), (3, 2)}
