"""Reading tables that parties hold by rows (horizontal), by columns (vertical) or both (mixed)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partyframe.operators.align import align_on_key, unique_by_key


def read_horizontal(sources: Mapping[str, DataFrame], party_col: str = "party") -> DataFrame:
    """Union same-schema party tables by column name, tagged by party; every row kept.

    Column names and types must agree exactly; a difference is an error,
    never a silent cast.
    """
    items = list(sources.items())
    first_name, first = items[0]
    reference = sorted((f.name, f.dataType.simpleString()) for f in first.schema.fields if f.name != party_col)
    out = None
    for name, df in items:
        fields = sorted((f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name != party_col)
        if fields != reference:
            raise ValueError(f"party {name} does not match party {first_name}: {fields} vs {reference}")
        tagged = df.drop(party_col).withColumn(party_col, F.lit(name)) if party_col in df.columns else df.withColumn(party_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def read_vertical(blocks: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Join column blocks of the same rows on a key; every block must hold exactly the same keys.

    The key sets are compared with a full outer join on the distinct keys; a
    key missing from any block fails the job.
    """
    frames = list(blocks.items())
    joined = None
    for name, df in frames:
        df = unique_by_key(df, key, name)
        if joined is None:
            joined = df
            continue
        present_left = F.lit(True)
        left = joined.withColumn("__l", present_left)
        right = df.withColumn("__r", F.lit(True))
        both = left.join(right, key, "full_outer")
        joined = both.withColumn(
            "__ok",
            F.when(F.col("__l").isNull() | F.col("__r").isNull(), F.raise_error(F.lit(f"party {name} disagrees on the row set"))).otherwise(F.lit(True)),
        ).filter(F.col("__ok")).drop("__l", "__r", "__ok")
    return joined


def read_vertical_keyed(blocks: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Keep the keys every party holds and align on them (inner join; repeats rejected)."""
    frames = list(blocks.values())
    out = frames[0]
    for f in frames[1:]:
        out = align_on_key(out, f, key)
    return out


def read_mixed(blocks: Mapping[int, Mapping[str, DataFrame]], key: str, block_col: str = "block") -> DataFrame:
    """Row blocks, each a vertical frame: join within each block, then stack by name with the block number."""
    out = None
    for b, parties in blocks.items():
        table = read_vertical(parties, key).withColumn(block_col, F.lit(b).cast("int"))
        out = table if out is None else out.unionByName(table)
    return out


def write_party_blocks(blocks: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write each party's share to its own folder; returns the folder per party."""
    paths = {}
    for party, df in blocks.items():
        path = f"{root.rstrip('/')}/party={party}"
        df.write.parquet(path)
        paths[party] = path
    return paths
