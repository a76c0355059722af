"""Watching a client model in use: score shift, and volume, calibration and ranking by month of contact.

The scores are those of the given client model in ``eval_jobs``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.operators import evaluate as ev
from partyframe.operators.features import bin_by_edges
from partyframe.plans.client_jobs import month_start_utc
from partyframe.plans.client_sql import CURRENT_CONTACTS_CTE, CURRENT_PROFILES_CTE, U_SQL
from partyframe.plans.clients import (
    CONTACT_ORDER,
    EDUCATION_CODES,
    FLAG_CODES,
    cleaned_features,
    current_profiles,
    read_aligned,
    with_split,
)
from partyframe.operators.clean import fill_mode, map_values
from partyframe.plans.eval_jobs import GIVEN_MODEL, SCORED_CTE
from partyframe.plans.stream_jobs import stream_source
from partyframe.session import scratch_path
from partyframe.sources.tables import BANK_CONTACTS_SCHEMA, read_table
from partyframe.streaming.upserts import contacts_batch, upsert_stream

SHIFT_BINS = 10


def _scored_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients with a score, their split and the time of their current contact; cached."""
    cleaned = cleaned_features(read_aligned(spark, base_dir, contact_time="contacted_at"))
    scored = with_split(cleaned.select("uid", "y", "contacted_at", GIVEN_MODEL.score().alias("score")).filter("score IS NOT NULL"))
    return scored.select("split", "y", "contacted_at", "score").persist(StorageLevel.MEMORY_AND_DISK)


def _training_edges(scored: DataFrame) -> list[float] | None:
    """Inner edges of equal-width bins over the training scores; None without any."""
    lo, hi = scored.filter("split = 'train'").agg(F.min("score"), F.max("score")).first()
    return None if lo is None else [lo + k * (hi - lo) / SHIFT_BINS for k in range(1, SHIFT_BINS)]


def score_stability_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shift of the scores between training and test clients over ten equal-width bins, empty bins included."""
    schema = "bin int, train_rows bigint, test_rows bigint, part double, stability_index double"
    scored = _scored_split(spark, base_dir)
    edges = _training_edges(scored)
    counts = {} if edges is None else {
        (r["split"], r["bin"]): r["count"] for r in scored.groupBy("split", bin_by_edges("score", edges).alias("bin")).count().collect()
    }
    scored.unpersist()
    train, test = ([counts.get((s, b), 0) for b in range(1, SHIFT_BINS + 1)] for s in ("train", "test"))
    if not sum(train) or not sum(test):
        return spark.createDataFrame([], schema)
    parts = ev.shift_parts(train, test)
    return spark.createDataFrame([(b + 1, train[b], test[b], parts[b], sum(parts)) for b in range(SHIFT_BINS)], schema)


def monthly_model_monitoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test clients per month of contact: volume, calibration, AUC, area under precision and recall, and score shift."""
    scored = _scored_split(spark, base_dir)
    edges = _training_edges(scored)
    expected = [0] * SHIFT_BINS
    if edges is not None:
        for r in scored.filter("split = 'train'").groupBy(bin_by_edges("score", edges).alias("bin")).count().collect():
            expected[r["bin"] - 1] = r["count"]
    test = scored.filter("split = 'test'").select(month_start_utc(F.col("contacted_at")).alias("month"), "y", "score")
    report = ev.ranking_by_group(test, "month", "score", "y", edges or [], expected)
    scored.unpersist()
    return report.select("month", F.col("rows").alias("clients"), "positives", "mean_score", "actual_rate", "auc", "pr_area", "stability_index")


def contacts_stream_scoring(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Score clients as their contacts stream in, against the current profiles; each client's latest score and points.

    The current profiles are prepared once for the stream, missing flags and
    education filled by their most frequent value. Clients without a profile get no score.
    """
    root = root or scratch_path(spark, "scoring_stream")
    current = current_profiles(read_table(spark, base_dir, "bank_profiles"))
    coded = current.select(
        "uid", map_values("education", EDUCATION_CODES, "int").alias("education"), *[map_values(c, FLAG_CODES, "int").alias(c) for c in ("housing", "loan")]
    )
    profiles_path = scratch_path(spark, "scoring_profiles")
    coded.write.parquet(profiles_path)
    profiles = fill_mode(spark.read.schema(coded.schema).parquet(profiles_path), ["education", "housing", "loan"])

    def scored_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        valid, quarantined = contacts_batch(batch)
        joined = valid.select("uid", *CONTACT_ORDER).join(profiles, "uid")
        return joined.select("uid", *CONTACT_ORDER, GIVEN_MODEL.score().alias("score")), quarantined

    table = upsert_stream(spark, stream_source(base_dir, "bank_contacts"), BANK_CONTACTS_SCHEMA, root, "uid", CONTACT_ORDER, scored_batch)
    return table.read().select("uid", "loaded_at", "score", ev.scorecard_points(F.col("score")).alias("points"))


_SPLIT_CTE = f"""{SCORED_CTE},
s AS (SELECT uid, y, score, CASE WHEN {U_SQL} < 0.8 THEN 'train' ELSE 'test' END AS split FROM scored),
r AS (SELECT min(score) AS lo, max(score) AS hi FROM s WHERE split = 'train'),
b AS (SELECT s.*, 1 + (SELECT count(*) FROM range(1, 10) k(k) WHERE r.lo + k.k * (r.hi - r.lo) / 10 <= s.score) AS bin FROM s, r),
e AS (SELECT k.k AS bin, count(b.bin) AS train_rows, greatest(count(b.bin) / (SELECT count(*) FROM s WHERE split = 'train'), 1e-6) AS e
      FROM range(1, 11) k(k) LEFT JOIN b ON b.bin = k.k AND b.split = 'train' GROUP BY k.k)"""

SCORE_STABILITY_INDEX_SQL = f"""WITH {_SPLIT_CTE},
t AS (SELECT e.bin, count(b.bin) AS test_rows, greatest(count(b.bin) / (SELECT count(*) FROM s WHERE split = 'test'), 1e-6) AS a
      FROM e LEFT JOIN b ON b.bin = e.bin AND b.split = 'test' GROUP BY e.bin)
SELECT CAST(bin AS INTEGER) AS bin, train_rows, test_rows, (a - e) * ln(a / e) AS part, sum((a - e) * ln(a / e)) OVER () AS stability_index
FROM e JOIN t USING (bin)"""

MONTHLY_MODEL_MONITORING_SQL = f"""WITH {_SPLIT_CTE},
m AS (SELECT date_trunc('month', c.loaded_at) AS month, b.y, b.score, b.bin FROM b JOIN cur_con c USING (uid) WHERE split = 'test'),
h AS (SELECT month, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM m GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY month) AS p, sum(neg) OVER (PARTITION BY month) AS n
      FROM h WINDOW w AS (PARTITION BY month ORDER BY score DESC)),
rank AS (SELECT month, CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(neg * (tp - pos + pos / 2)) / (max(p) * max(n)) END AS auc,
                CASE WHEN max(p) > 0 THEN sum(tp / (tp + fp) * pos) / max(p) END AS pr_area FROM c GROUP BY month),
v AS (SELECT month, count(*) AS clients, sum(y) AS positives, avg(score) AS mean_score, avg(y) AS actual_rate FROM m GROUP BY month),
k AS (SELECT v.month, e.bin, e.e, greatest((SELECT count(*) FROM m WHERE m.month = v.month AND m.bin = e.bin) / v.clients, 1e-6) AS a FROM v, e),
psi AS (SELECT month, sum((a - e) * ln(a / e)) AS stability_index FROM k GROUP BY month)
SELECT month, clients, CAST(positives AS BIGINT) AS positives, mean_score, actual_rate, auc, pr_area, stability_index
FROM v JOIN rank USING (month) JOIN psi USING (month)"""

CONTACTS_STREAM_SCORING_SQL = f"""WITH {CURRENT_PROFILES_CTE}, {CURRENT_CONTACTS_CTE},
n AS (SELECT uid, CASE education WHEN 'primary' THEN 1 WHEN 'secondary' THEN 2 WHEN 'tertiary' THEN 3 END AS education,
             CASE housing WHEN 'no' THEN 0 WHEN 'yes' THEN 1 END AS housing, CASE loan WHEN 'no' THEN 0 WHEN 'yes' THEN 1 END AS loan FROM cur_prof),
f AS (SELECT uid,
        coalesce(education, (SELECT education FROM n WHERE education IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS education,
        coalesce(housing, (SELECT housing FROM n WHERE housing IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS housing,
        coalesce(loan, (SELECT loan FROM n WHERE loan IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS loan FROM n),
p AS (SELECT c.uid, c.loaded_at, 1 / (1 + exp(-(-3 + 0.004 * duration - 0.1 * campaign - 0.7 * housing - 0.5 * loan + 0.2 * education))) AS score
      FROM cur_con c JOIN f USING (uid)),
q AS (SELECT *, CASE WHEN score IS NOT NULL THEN greatest(least(score, 1 - 1e-9), 1e-9) END AS clipped FROM p)
SELECT uid, loaded_at, score, 600 + (20 / ln(2)) * (ln((1 - clipped) / clipped) - ln(20)) AS points FROM q"""
