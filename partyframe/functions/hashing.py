"""Seeded randomness that depends only on a key and a seed.

Every party that holds a key computes the same number for it, on any
partitioning and in any order, so splits and samples agree across parties
without exchanging rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def seeded_uniform(key: Column | str, seed: int = 1234) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('<seed>:<key>') over 2^32."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def seeded_uniform_sql(key_sql: str, seed: int = 1234) -> str:
    """The same number as a DuckDB expression, for reference queries."""
    return (
        f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8)) AS BIGINT)"
        f" / 4294967296.0)"
    )


def split_label(key: Column | str, train_share: float = 0.8, seed: int = 1234) -> Column:
    """'train' when the seeded uniform is below the share, else 'test'."""
    return F.when(seeded_uniform(key, seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
