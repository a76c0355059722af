"""Generated id sets with a planned overlap, as stand-ins for intersection tests and benchmarks.

Ids come from ``spark.range`` through an injective map into the 18-digit
range, so sets of any size are generated in parallel and never collide by
accident: set 1 uses indices [0, len1), the rest of set 2 and set 3 use
disjoint index ranges after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ID_LOW = 10**17
ID_SPAN = 9 * 10**17
# An odd multiplier below the span; i -> (i * A) mod span is injective on [0, span) because gcd(A, span) = 1.
SCRAMBLE = 614_889_782_588_491_411


def scrambled_id(index: Column) -> Column:
    """An 18-digit id for a non-negative index, distinct for distinct indices below 9e17."""
    product = index.cast("decimal(38,0)") * F.lit(SCRAMBLE).cast("decimal(38,0)")
    return (F.pmod(product, F.lit(ID_SPAN).cast("decimal(38,0)")) + F.lit(ID_LOW)).cast("bigint")


def planned_id_sets(spark: SparkSession, len1: int, len3: int, seed: int = 42) -> DataFrame:
    """Rows (set_no, id): set 1 has len1 ids; set 2 len1 ids, floor(len1 / 2) from set 1;
    set 3 len3 ids, floor(len3 / 2) from set 1, drawn independently of set 2."""
    shared2, shared3 = len1 // 2, len3 // 2
    base = spark.range(0, len1).select(F.col("id").alias("i"))
    set1 = base.select(F.lit(1).alias("set_no"), scrambled_id(F.col("i")).alias("id"))
    # Shares of set 1 picked by two independent seeded hashes of the index, exact in size via rank.
    from partyframe.operators.ordering import global_positions

    ranked = base.withColumn("__h2", F.xxhash64(F.col("i"), F.lit(seed))).withColumn("__h3", F.xxhash64(F.col("i"), F.lit(seed + 1)))
    pick2 = global_positions(ranked.select("i", "__h2"), ["__h2", "i"], out="__p").filter(F.col("__p") < shared2)
    pick3 = global_positions(ranked.select("i", "__h3"), ["__h3", "i"], out="__p").filter(F.col("__p") < shared3)
    own2 = spark.range(len1, len1 + (len1 - shared2)).select(F.col("id").alias("i"))
    own3 = spark.range(2 * len1, 2 * len1 + (len3 - shared3)).select(F.col("id").alias("i"))
    set2 = pick2.select("i").unionByName(own2).select(F.lit(2).alias("set_no"), scrambled_id(F.col("i")).alias("id"))
    set3 = pick3.select("i").unionByName(own3).select(F.lit(3).alias("set_no"), scrambled_id(F.col("i")).alias("id"))
    return set1.unionByName(set2).unionByName(set3).select(F.col("set_no").cast("int"), "id")
