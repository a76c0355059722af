"""Steps of the risk models whose cost must not grow faster than the clients. The rows are made up for the tests."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from partyframe.models.boosting import _bin_numbers
from partyframe.models.mllib_logistic import fit_l2_logistic
from partyframe.operators.features import SKETCHES, approx_split_points, bin_by_cuts
from partyframe.plans.risk_jobs import BATCH_ROWS, L2_PENALTY, risk_features


@pytest.fixture(scope="module")
def aligned(spark):
    """Clients as both parties' current rows give them; some have no education, job or day."""
    number = lambda seed, n: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    pick = lambda *values: F.array(*[F.lit(v) for v in values])[number(str(values), len(values))]
    return spark.range(1, 2001).select(
        F.col("id").alias("uid"), (18 + number(1, 60)).alias("age"), pick("clerk", "nurse", "cook", None).alias("job"), pick("single", "married").alias("marital"),
        pick("primary", "tertiary", "unknown").alias("education"), pick("no", "yes").alias("credit_default"), number(2, 5000).cast("bigint").alias("balance"),
        pick("no", "yes", None).alias("housing"), pick("no", "yes", "unknown").alias("loan"), pick("phone", "letter").alias("contact"),
        F.when(number(3, 9) > 0, 1 + number(4, 28)).alias("day"), pick("jan", "may", "dec").alias("month"), number(5, 900).alias("duration"),
        number(6, 5).alias("campaign"), F.when(number(7, 3) > 0, number(8, 300)).alias("pdays"), number(9, 4).alias("previous"),
        pick("success", "failure").alias("poutcome"), (number(5, 900) + number(10, 500) > 900).cast("int").alias("y"),
    )


def test_clients_are_aligned_once(spark, aligned):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        seen.add(1)
        return value

    features = risk_features(aligned.withColumn("education", counted("education")))
    assert features.raw().filter("education is null").count() == 0
    features.stored.unpersist()
    assert seen.value == 2000


def test_one_task_merges_few_sketches(spark):
    sc = spark.sparkContext
    rows = spark.range(3000).select((F.col("id") % 100).cast("double").alias("x")).repartition(4 * SKETCHES * sc.defaultParallelism).cache()
    rows.count()
    sc.setJobGroup("sketches", "quantile sketches")
    assert approx_split_points(rows, ["x"], 0.25) == {"x": [24.0, 49.0, 74.0]}
    sc.setLocalProperty("spark.jobGroup.id", None)
    rows.unpersist()
    stages = [sc.statusTracker().getStageInfo(s) for j in sc.statusTracker().getJobIdsForGroup("sketches") for s in sc.statusTracker().getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s and s.numCompletedTasks) <= SKETCHES * sc.defaultParallelism


def test_bins_of_a_block_follow_the_cuts(spark):
    values, cuts = [None, -math.inf, -1.0, 0.0, 0.5, 2.0, 2.5, math.nan], [-1.0, 0.0, 2.0]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, x double")
    want = [r[0] for r in rows.orderBy("i").select(F.coalesce(bin_by_cuts("x", cuts) + 1, F.lit(0))).collect()]
    assert _bin_numbers(pa.array(values, pa.float64()), cuts).tolist() == want == [0, 1, 1, 2, 3, 3, 4, 4]


def test_sparse_categories_give_the_weights_of_standardised_flags(aligned):
    features = risk_features(aligned)
    train = features.scaled().filter("split = 'train'")
    dense = fit_l2_logistic(train, features.names, "y", l2=L2_PENALTY / BATCH_ROWS)
    sparse = features.fit_logistic()
    assert list(sparse.weights) == features.names and "job_clerk" in sparse.weights
    assert [sparse.intercept, *sparse.weights.values()] == pytest.approx([dense.intercept, *dense.weights.values()], abs=1e-4)
    looked_up = features.clients.select("uid", features.logistic_score(sparse).alias("score"))
    summed = features.scaled().select("uid", sparse.score().alias("want"))
    assert looked_up.join(summed, "uid").agg(F.count("uid"), F.max(F.abs(F.col("score") - F.col("want")))).first() == (2000, pytest.approx(0, abs=1e-12))
    features.stored.unpersist()
