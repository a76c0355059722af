"""Running user functions on party data: one party's rows, several parties' aligned blocks, or item batches.

User functions take and return pandas frames and run through ``mapInPandas``,
so data moves between the JVM and Python in Arrow batches, partition by
partition, and never through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import DataFrame

from partyframe.operators.align import concat_columns


def map_party(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of one party's rows."""

    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def apply_joint(blocks: Mapping[str, DataFrame], key: str, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Join the parties' blocks on the key, then apply ``fn`` to each aligned batch."""
    frames = list(blocks.values())
    joined = frames[0]
    for f in frames[1:]:
        joined = joined.join(f, key, "inner")
    return map_party(joined, fn, schema)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, batch_rows: int = 10_000) -> DataFrame:
    """Apply ``fn`` to many items in batches of at most ``batch_rows`` rows per call."""

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                yield fn(pdf.iloc[start : start + batch_rows])

    return df.mapInPandas(run, schema)


__all__ = ["map_party", "apply_joint", "map_batches", "concat_columns"]
