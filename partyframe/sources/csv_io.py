"""Headed CSV per party: written without an index and read back with a declared schema.

The options keep the round trip lossless: null stays distinct from empty
text, leading and trailing spaces are kept, and timestamps carry
microseconds. Schemas are always declared; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

#: The reader gives an empty field the first of these and a quoted empty one the second, and then nulls the first.
READ_MARKS = {"nullValue": "\x00null", "emptyValue": ""}


def write_party_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write one headed CSV folder for a party (one file per partition)."""
    df.write.options(**{**CSV_OPTIONS, "sep": sep}).csv(path)


def read_party_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";") -> DataFrame:
    """Read a headed CSV folder with a declared schema; malformed rows fail the read."""
    return spark.read.options(**{**CSV_OPTIONS, **READ_MARKS, "sep": sep, "mode": "FAILFAST", "multiLine": "true"}).schema(schema).csv(path)


def export_and_reload(spark: SparkSession, df: DataFrame, path: str, sep: str = ";") -> DataFrame:
    """Write a table as headed CSV and read it back with the table's own schema."""
    write_party_csv(df, path, sep)
    return read_party_csv(spark, path, df.schema, sep)
