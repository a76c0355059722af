"""Tables and files in the session's shared folder."""

from __future__ import annotations

import re

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.session import scratch_path

#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a table of short rows, marked for a broadcast if it has at most ``BROADCAST_ROWS``; else Spark shuffles it for a join."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back: later steps neither recompute it nor depend on executors that ran it."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system and path of a folder that Spark names, for code in tasks."""
    if "://" not in uri and not uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri
    return arrow_fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))
