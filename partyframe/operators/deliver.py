"""Delivering an intersection: each receiver gets its own matching rows in an output of its own."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.operators.align import intersect_key
from partyframe.operators.ordering import global_positions


def deliver_intersection(
    spark: SparkSession, tables: Mapping[str, DataFrame], keys: Mapping[str, str], root: str, receivers: Collection[str] | None = None, position: str | None = None
) -> dict[str, DataFrame]:
    """Write the matching rows of two parties to ``{root}/{party}`` and read them back.

    ``tables`` and ``keys`` name each party's rows and key column; the names may
    differ, the values compare as 64-bit integers. A party outside ``receivers``
    (default: both) gets an output without rows. Rows keep all columns and repeats.
    With ``position`` they are written in key order, under a number from 1 without gaps.
    """
    (one, left), (other, right) = tables.items()
    shared = "__key"
    matched = intersect_key(*(t.withColumn(shared, F.col(keys[p]).cast("long")) for p, t in ((one, left), (other, right))), shared)
    outputs = {}
    for party, rows in zip((one, other), matched):
        columns = tables[party].columns
        if receivers is not None and party not in receivers:
            rows = spark.createDataFrame([], rows.schema)
        if position:
            # The hash of the whole row settles the order of rows with the same key.
            rows = global_positions(rows.withColumn("__row", F.xxhash64(*columns)), [shared, "__row"], out=position)
            rows = rows.withColumn(position, F.col(position) + 1)
            columns = [position, *columns]
        rows.select(*columns).write.parquet(f"{root}/{party}")
        outputs[party] = spark.read.schema(rows.select(*columns).schema).parquet(f"{root}/{party}")
    return outputs
