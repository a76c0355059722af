"""Jobs over what parties hand over: client lists as CSV text, and intersections delivered to their receivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partyframe.operators.clean import latest_per_key, map_values, trim_lower
from partyframe.operators.deliver import deliver_intersection
from partyframe.operators.evaluate import scorecard_points
from partyframe.plans.clients import EDUCATION_CODES, FLAG_CODES, current_contacts
from partyframe.plans.eval_jobs import GIVEN_MODEL
from partyframe.session import scratch_path
from partyframe.sources.csv_texts import read_csv_texts
from partyframe.sources.tables import read_table

CLIENT_LIST_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job", T.StringType()),
        T.StructField("marital", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("default", T.StringType()),
        T.StructField("balance", T.LongType()),
        T.StructField("housing", T.StringType()),
        T.StructField("loan", T.StringType()),
    ]
)

INTERSECT_DELIVER_SORTED_SQL = """WITH a AS (
  SELECT id FROM party_ids WHERE party = 'alice' AND id IN (SELECT id FROM party_ids WHERE party = 'bob'))
SELECT 'alice' AS party, row_number() OVER (ORDER BY id) AS position, id FROM a"""


def csv_party_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line of the client lists under a declared schema, with what failed to fit it."""
    return read_csv_texts(read_table(spark, base_dir, "client_csv_files"), "file_id", "content", CLIENT_LIST_SCHEMA)


def csv_intersection_to_all(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Intersect alice's client lists with bob's contacts and give both their own rows; the rows delivered per party and client."""
    tables = {"alice": csv_party_scan(spark, base_dir), "bob": read_table(spark, base_dir, "bank_contacts")}
    keys = {"alice": "client_id", "bob": "uid"}
    outputs = deliver_intersection(spark, tables, keys, root or scratch_path(spark, "delivered"))
    counts = [
        rows.groupBy(F.col(keys[party]).alias("client_id")).agg(F.count(F.lit(1)).alias("delivered")).select(F.lit(party).alias("party"), "client_id", "delivered")
        for party, rows in outputs.items()
    ]
    return counts[0].unionByName(counts[1])


def intersect_deliver_sorted(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Alice alone receives her ids that bob also holds, in ascending order; bob's output stays empty."""
    ids = read_table(spark, base_dir, "party_ids").select("party", "id")
    tables = {p: ids.filter(F.col("party") == p) for p in ("alice", "bob")}
    outputs = deliver_intersection(spark, tables, {"alice": "id", "bob": "id"}, root or scratch_path(spark, "delivered"), receivers=["alice"], position="position")
    return outputs["alice"].unionByName(outputs["bob"]).select("party", "position", "id")


def csv_client_scoring(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Score the clients in the party's lists, and say why the others can't be scored."""
    lines = csv_party_scan(spark, base_dir)
    return score_client_lines(lines, read_table(spark, base_dir, "bank_contacts"), root or scratch_path(spark, "client-lines"))


def score_client_lines(lines: DataFrame, contacts: DataFrame, root: str) -> DataFrame:
    """One row per client of the parsed list lines: status, score under the given model, and credit points.

    The newest line counts, by file and then by line, with the client's current valid
    contact. A client is ``no_contact`` without one, ``incomplete`` if a value that the
    model needs is missing, else ``scored``; nothing is filled. Lines that fail the schema or name
    no client are kept under ``root``, in ``quarantined=true``.
    """
    flagged = lines.withColumn("quarantined", F.col("failed") | F.col("client_id").isNull())
    flagged.write.partitionBy("quarantined").parquet(root)
    kept = lines.sparkSession.read.schema(flagged.schema).parquet(root).filter("NOT quarantined")
    values = kept.select(
        "client_id",
        "file_id",
        "line_no",
        map_values(trim_lower("education"), EDUCATION_CODES, "int").alias("education"),
        *[map_values(trim_lower(c), FLAG_CODES, "int").alias(c) for c in ("housing", "loan")],
    )
    newest = latest_per_key(values, "client_id", ["file_id", "line_no"])
    current = current_contacts(contacts).select(F.col("uid").alias("client_id"), "duration", "campaign", F.lit(True).alias("reached"))
    score = GIVEN_MODEL.score()
    status = F.when(F.col("reached").isNull(), "no_contact").when(score.isNull(), "incomplete").otherwise("scored")
    scored = newest.join(current, "client_id", "left").select("client_id", "file_id", "line_no", status.alias("status"), score.alias("score"))
    return scored.withColumn("points", scorecard_points(F.col("score")))
