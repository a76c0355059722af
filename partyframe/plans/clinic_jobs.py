"""Jobs over clinic exams (``skin_exams``) held by rows across two clinics (the ``clinic`` column).

Exact copies share an exam_id, so distinct exams are one row per exam_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.functions.vectors import argmax
from partyframe.operators.clean import fill_constant as fill_with_constant
from partyframe.operators.clean import fill_mode as fill_with_mode
from partyframe.operators.stats import weighted_vector_average as weighted_average
from partyframe.sources.tables import EXAM_FINDINGS, read_table

FILLED = [*EXAM_FINDINGS, "age"]
EXAM_COLUMNS = ["exam_id", "clinic", *EXAM_FINDINGS, "age", "diagnosis"]

FILL_CONSTANT_SQL = "SELECT exam_id, clinic, " + ", ".join(f"coalesce({c}, 0) AS {c}" for c in FILLED) + ", diagnosis FROM skin_exams"

FILL_MODE_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM skin_exams), m AS (SELECT "
    + ", ".join(f"(SELECT {c} FROM d WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_{c}" for c in FILLED)
    + ") SELECT exam_id, clinic, "
    + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in FILLED)
    + ", diagnosis FROM d, m"
)

CROSS_PARTY_AGGREGATE_SQL = """WITH d AS (SELECT DISTINCT * FROM skin_exams)
SELECT clinic, count(*) AS exams, count(age) AS ages, sum(age) AS age_sum, sum(age) / count(age) AS age_mean
FROM d GROUP BY ROLLUP (clinic)"""

WEIGHTED_VECTOR_AVERAGE_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM skin_exams WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in EXAM_FINDINGS)
    + ") "
    + " UNION ALL ".join(f"SELECT {i} AS pos, avg({c}) AS value FROM d" for i, c in enumerate(EXAM_FINDINGS))
)

ARGMAX_LABEL_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM skin_exams), a AS (SELECT exam_id, ["
    + ", ".join(EXAM_FINDINGS)
    + "] AS v FROM d), p AS (SELECT exam_id, CAST(list_position(v, list_max(v)) - 1 AS INTEGER) AS top FROM a) "
    + "SELECT exam_id, top, CASE WHEN top IS NOT NULL THEN ["
    + ", ".join(f"'{c}'" for c in EXAM_FINDINGS)
    + "][top + 1] END AS name FROM p"
)

PARTY_SHAPES_SQL = (
    "SELECT clinic, count(*) AS rows, count(DISTINCT exam_id) AS distinct_exams, 37 AS columns, "
    "['bigint', 'string', " + ", ".join(["'int'"] * 35) + "] AS types FROM skin_exams GROUP BY clinic"
)


def distinct_exams(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "skin_exams").dropDuplicates(["exam_id"])


def fill_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every missing finding and age set to 0; repeats kept."""
    exams = read_table(spark, base_dir, "skin_exams")
    return fill_with_constant(exams, FILLED, 0).select(*EXAM_COLUMNS)


def fill_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing findings and ages set to each column's mode over distinct exams (ties to the smallest)."""
    exams = distinct_exams(spark, base_dir)
    return fill_with_mode(exams, FILLED).select(*EXAM_COLUMNS)


def party_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clinic's share: rows, distinct exams, and the table's column count and types."""
    exams = read_table(spark, base_dir, "skin_exams")
    types = [f.dataType.simpleString() for f in exams.schema.fields]
    counts = exams.groupBy("clinic").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.countDistinct("exam_id").cast("bigint").alias("distinct_exams")
    )
    return counts.select(
        "clinic", "rows", "distinct_exams", F.lit(len(types)).cast("int").alias("columns"), F.array(*[F.lit(t) for t in types]).alias("types")
    )


def cross_party_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum and mean of patient age per clinic and over all clinics (a rollup; partial sums combine map-side)."""
    exams = distinct_exams(spark, base_dir)
    rolled = exams.rollup("clinic").agg(
        F.count(F.lit(1)).alias("exams"), F.count("age").alias("ages"), F.sum("age").alias("age_sum")
    )
    return rolled.select(
        "clinic",
        F.col("exams").cast("bigint"),
        F.col("ages").cast("bigint"),
        F.col("age_sum").cast("bigint"),
        F.when(F.col("ages") > 0, F.col("age_sum") / F.col("ages")).alias("age_mean"),
    )


def weighted_vector_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clinics' finding-mean vectors averaged element-wise, weighted by each clinic's exam count."""
    exams = distinct_exams(spark, base_dir).dropna(subset=EXAM_FINDINGS)
    per_clinic = exams.groupBy("clinic").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(F.col(c).cast("double")) for c in EXAM_FINDINGS]).alias("means")
    )
    return weighted_average(per_clinic, "means", "n")


def argmax_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position and name of each exam's highest-graded finding (first on ties; null when all are null)."""
    exams = distinct_exams(spark, base_dir)
    scores = F.array(*[F.col(c) for c in EXAM_FINDINGS])
    names = F.array(*[F.lit(c) for c in EXAM_FINDINGS])
    top = argmax(scores)
    return exams.select("exam_id", top.alias("top"), F.when(top.isNotNull(), F.element_at(names, top + 1)).alias("name"))
