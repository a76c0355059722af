"""Jobs over the parties' id sets (``party_ids``: id, party): intersections, checks, reports and stand-in sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.operators.align import intersect_parties, intersection_report, key_precheck, parties_common_keys
from partyframe.sources.id_sets import planned_id_sets
from partyframe.sources.tables import read_table

THREE_PARTIES = ["alice", "bob", "carol"]

INTERSECT_IDS_TWO_PARTY_SQL = """SELECT party, id FROM party_ids
WHERE party IN ('alice', 'bob') AND id IN (
  SELECT id FROM party_ids WHERE party = 'alice' INTERSECT SELECT id FROM party_ids WHERE party = 'bob')"""

INTERSECT_IDS_THREE_PARTY_SQL = """SELECT id, count(*) AS holders FROM party_ids
WHERE party IN ('alice', 'bob', 'carol') AND id IS NOT NULL
GROUP BY id HAVING count(DISTINCT party) = 3"""

INTERSECT_PRECHECK_SQL = """WITH k AS (SELECT party, id, count(*) AS n FROM party_ids GROUP BY party, id)
SELECT party, sum(n) AS rows, sum(CASE WHEN id IS NULL THEN n ELSE 0 END) AS null_ids, count(id) AS distinct_ids,
       sum(CASE WHEN id IS NOT NULL AND n > 1 THEN 1 ELSE 0 END) AS repeated_ids,
       sum(n) - sum(CASE WHEN id IS NULL THEN n ELSE 0 END) - count(id) AS surplus_rows,
       sum(CASE WHEN id IS NULL THEN n ELSE 0 END) = 0 AND sum(CASE WHEN id IS NOT NULL AND n > 1 THEN 1 ELSE 0 END) = 0 AS ok
FROM k GROUP BY party"""

INTERSECT_REPORT_SQL = """WITH m AS (SELECT id FROM party_ids WHERE party IN ('alice','bob','carol') AND id IS NOT NULL
                  GROUP BY id HAVING count(DISTINCT party) = 3)
SELECT party, count(*) AS input_rows, count(m.id) AS matched_rows, count(DISTINCT m.id) AS matched_ids
FROM party_ids p LEFT JOIN m USING (id) WHERE party IN ('alice','bob','carol') GROUP BY party"""


def intersect_ids_two_party(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alice's and bob's own rows whose id both hold; repeats kept; ids compared as 64-bit integers."""
    ids = read_table(spark, base_dir, "party_ids")
    return intersect_parties(ids, "id", "party", ["alice", "bob"]).select("party", "id")


def intersect_ids_three_party(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids held by alice, bob and carol, with their row count over the three parties."""
    return parties_common_keys(read_table(spark, base_dir, "party_ids"), "id", "party", THREE_PARTIES)


def intersect_precheck(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per party: null ids, repeated ids and the rows intersection would keep twice."""
    return key_precheck(read_table(spark, base_dir, "party_ids"), "id", "party")


def intersect_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per party: input rows, matched rows and matched ids of the three-party intersection."""
    return intersection_report(read_table(spark, base_dir, "party_ids"), "id", "party", THREE_PARTIES)


def generate_id_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three 18-digit id sets sized like the parties' sets, with a planned half overlap with set 1."""
    ids = read_table(spark, base_dir, "party_ids")
    sizes = ids.filter(F.col("id").isNotNull()).groupBy("party").agg(F.countDistinct("id").alias("n")).collect()
    by_party = {r["party"]: r["n"] for r in sizes}
    return planned_id_sets(spark, by_party.get("alice", 0), by_party.get("carol", 0))
