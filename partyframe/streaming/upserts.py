"""Streaming ingestion of party tables into current-state tables.

A stream of raw rows is read with a declared schema and applied micro-batch
by micro-batch with ``foreachBatch``: each batch is cleaned and validated,
invalid rows go to a quarantine side table with their reason, and valid rows
are upserted by key into a versioned current table. The commit log keeps the
batch id, so a batch replayed after a restart changes nothing, and Spark's
checkpoint records which input each batch read: a restart neither loses nor
doubles rows. The merge keeps the largest row per
key by its ordering columns, so arrival order and batch sizes never change
the result, and a late older version never wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partyframe.sources.current_table import CurrentTable


def upsert_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    root: str,
    key: str,
    order: list[str],
    prepare: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]],
    max_files_per_trigger: int | None = None,
) -> CurrentTable:
    """Run the stream over everything available now, then stop; returns the current table.

    ``prepare`` maps a raw micro-batch to (valid rows to upsert, quarantined rows or None).
    """
    table = CurrentTable(spark, f"{root}/table", key, order)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_path)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        valid, quarantined = prepare(batch)
        sides = {"quarantine": quarantined} if quarantined is not None else None
        table.merge(valid, batch=batch_id, sides=sides)

    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def contacts_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean and validate contact rows; valid ones with y as 1/0, invalid ones with their reason."""
    from partyframe.plans.clients import CONTACT_COLUMNS, FLAG_CODES, checked_contacts
    from partyframe.operators.clean import map_values

    checked = checked_contacts(batch)
    valid = checked.filter(F.col("problem").isNull()).select(
        "uid", *[map_values("y", FLAG_CODES, "int").alias("y") if c == "y" else F.col(c) for c in CONTACT_COLUMNS], "loaded_at"
    )
    quarantined = checked.filter(F.col("problem").isNotNull())
    return valid, quarantined


def profiles_batch(batch: DataFrame) -> tuple[DataFrame, None]:
    from partyframe.plans.clients import clean_profiles

    return clean_profiles(batch), None
