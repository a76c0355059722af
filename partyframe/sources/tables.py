"""Declared schemas of the party tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BANK_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job", T.StringType()),
        T.StructField("marital", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("credit_default", T.StringType()),
        T.StructField("balance", T.LongType()),
        T.StructField("housing", T.StringType()),
        T.StructField("loan", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BANK_CONTACTS_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("contact", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("campaign", T.IntegerType()),
        T.StructField("pdays", T.IntegerType()),
        T.StructField("previous", T.IntegerType()),
        T.StructField("poutcome", T.StringType()),
        T.StructField("y", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LAB_FEATURES = [f"f{i:02d}" for i in range(1, 31)]
EXAM_FINDINGS = [f"f{i:02d}" for i in range(1, 34)]

SCHEMAS = {"bank_profiles": BANK_PROFILES_SCHEMA, "bank_contacts": BANK_CONTACTS_SCHEMA}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
