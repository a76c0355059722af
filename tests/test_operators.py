"""Operators on small rows built here, including odd rows (nulls, ties, repeats), against brute-force answers."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from partyframe.operators import evaluate as ev
from partyframe.operators.align import intersect_parties, parties_common_keys
from partyframe.operators.ordering import global_positions, running_totals
from partyframe.functions.hashing import seeded_uniform


def test_binary_metrics_worked_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "y int, score double")
    m = ev.binary_metrics(df, "score", "y")
    assert m["auc"] == pytest.approx(0.75)
    assert m["ks"] == pytest.approx(0.5)
    assert m["f1"] == pytest.approx(2 / 3)


def test_auc_matches_pair_count_with_ties_and_nulls(spark):
    rows = [(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.2), (0, 0.9), (1, None), (None, 0.3), (1, 0.2), (0, 0.7)]
    df = spark.createDataFrame(rows, "y int, score double")
    clean = [(y, s) for y, s in rows if y is not None and s is not None]
    pos = [s for y, s in clean if y == 1]
    neg = [s for y, s in clean if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert ev.auc_of(df, "score", "y") == pytest.approx(pairs / (len(pos) * len(neg)))
    # any strictly increasing change of the scores keeps the AUC
    squashed = df.withColumn("score", F.exp(F.col("score") * 3))
    assert ev.auc_of(squashed, "score", "y") == pytest.approx(pairs / (len(pos) * len(neg)))


def test_auc_single_class_is_null_and_constant_scores_half(spark):
    one = spark.createDataFrame([(1, 0.2), (1, 0.4)], "y int, score double")
    assert ev.auc_of(one, "score", "y") is None
    flat = spark.createDataFrame([(1, 0.3), (0, 0.3), (0, 0.3)], "y int, score double")
    assert ev.auc_of(flat, "score", "y") == pytest.approx(0.5)


def test_scorecard_points(spark):
    df = spark.createDataFrame([(1 / 21,), (1 / 41,)], "p double")
    got = [r[0] for r in df.select(ev.scorecard_points(F.col("p"))).collect()]
    assert got[0] == pytest.approx(600.0)
    assert got[1] == pytest.approx(620.0)


def test_intersection_is_commutative_and_keeps_repeats(spark):
    ids = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "a"), (3, "a"), (2, "b"), (3, "b"), (4, "b"), (None, "a"), (None, "b"), (3, "c")],
        "id bigint, party string",
    )
    ab = sorted(tuple(r) for r in intersect_parties(ids, "id", "party", ["a", "b"]).select("party", "id").collect())
    ba = sorted(tuple(r) for r in intersect_parties(ids, "id", "party", ["b", "a"]).select("party", "id").collect())
    assert ab == ba == [("a", 2), ("a", 2), ("a", 3), ("b", 2), ("b", 3)]
    common = [r["id"] for r in parties_common_keys(ids, "id", "party", ["a", "b", "c"]).collect()]
    assert common == [3]


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("k"), (F.col("id") % 3).alias("g")).repartition(7)
    got = global_positions(df, ["k"], out="pos").orderBy("k").collect()
    assert [r["pos"] for r in got] == list(range(500))
    grouped = global_positions(df, ["k"], partition_by=["g"], out="pos").collect()
    for g in range(3):
        ks = sorted((r["k"], r["pos"]) for r in grouped if r["g"] == g)
        assert [p for _, p in ks] == list(range(len(ks)))


def test_running_totals_match_python(spark):
    values = [(i, float((i * 37) % 11)) for i in range(300)]
    df = spark.createDataFrame(values, "k int, v double").repartition(5)
    got = {r["k"]: r["v_cum"] for r in running_totals(df, ["k"], ["v"]).collect()}
    acc = 0.0
    for k, v in values:
        acc += v
        assert got[k] == pytest.approx(acc)


def test_seeded_split_is_stable_and_partition_free(spark):
    a = spark.range(0, 1000).repartition(3).select("id", seeded_uniform("id").alias("u"))
    b = spark.range(0, 1000).repartition(11).select("id", seeded_uniform("id").alias("u"))
    assert dict(a.collect()) == dict(b.collect())
    u = a.agg(F.min("u"), F.max("u")).first()
    assert 0.0 <= u[0] and u[1] < 1.0
