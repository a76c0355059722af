"""Aligning parties: key intersection, checks and reports, and column or row concatenation.

All of these are ordinary joins and aggregates inside one trust domain;
nothing here hides one party's rows from another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def intersect_key(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Each side keeps its own rows whose key the other side holds (repeats kept).

    A left-semi join per side on the distinct keys of the other; key parts are
    compared column by column (never concatenated), and null keys never match.
    """
    keys = _keys(key)
    left_keys = _non_null(left.select(*keys), keys).distinct()
    right_keys = _non_null(right.select(*keys), keys).distinct()
    return left.join(right_keys, keys, "left_semi"), right.join(left_keys, keys, "left_semi")


def common_keys(frames: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Distinct keys held by every frame, with ``holders``: their total row count.

    One union of per-frame key counts and one aggregate, so the result does
    not depend on the order in which frames are combined.
    """
    keys = _keys(key)
    parts = []
    for i, frame in enumerate(frames):
        counted = _non_null(frame.select(*keys), keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
        parts.append(counted.withColumn("__frame", F.lit(i)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    grouped = stacked.groupBy(*keys).agg(
        F.countDistinct("__frame").alias("__frames"), F.sum("__rows").alias("holders")
    )
    return grouped.filter(F.col("__frames") == len(frames)).select(*keys, F.col("holders").cast("bigint"))


def intersect_parties(df: DataFrame, key: str | Sequence[str], party_col: str, parties: Sequence[str]) -> DataFrame:
    """Rows of the named parties (in one long table) whose key all of those parties hold."""
    keys = _keys(key)
    scoped = df.filter(F.col(party_col).isin(list(parties)))
    holders = _non_null(scoped.select(party_col, *keys), keys).groupBy(*keys).agg(
        F.countDistinct(party_col).alias("__parties")
    )
    matched = holders.filter(F.col("__parties") == len(set(parties))).select(*keys)
    return scoped.join(matched, keys, "left_semi")


def parties_common_keys(df: DataFrame, key: str | Sequence[str], party_col: str, parties: Sequence[str]) -> DataFrame:
    """Distinct keys held by every named party, with ``holders``, their rows over those parties."""
    keys = _keys(key)
    scoped = _non_null(df.filter(F.col(party_col).isin(list(parties))).select(party_col, *keys), keys)
    grouped = scoped.groupBy(*keys).agg(
        F.countDistinct(party_col).alias("__parties"), F.count(F.lit(1)).alias("holders")
    )
    return grouped.filter(F.col("__parties") == len(set(parties))).select(*keys, "holders")


def key_precheck(df: DataFrame, key: str, party_col: str) -> DataFrame:
    """Per party: rows, null keys, distinct keys, repeated keys and surplus rows.

    One aggregate per (party, key), then one per party; both combine map-side.
    """
    per_key = df.groupBy(party_col, key).agg(F.count(F.lit(1)).alias("__n"))
    per_party = per_key.groupBy(party_col).agg(
        F.sum("__n").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("__n")).otherwise(0)).alias("null_ids"),
        F.count(F.col(key)).alias("distinct_ids"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("__n") > 1), 1).otherwise(0)).alias("repeated_ids"),
    )
    return per_party.select(
        F.col(party_col),
        F.col("rows").cast("bigint"),
        F.col("null_ids").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        F.col("repeated_ids").cast("bigint"),
        (F.col("rows") - F.col("null_ids") - F.col("distinct_ids")).cast("bigint").alias("surplus_rows"),
        ((F.col("null_ids") == 0) & (F.col("repeated_ids") == 0)).alias("ok"),
    )


def intersection_report(df: DataFrame, key: str, party_col: str, parties: Sequence[str]) -> DataFrame:
    """Per party: input rows, rows whose key every party holds, and the number of such keys."""
    scoped = df.filter(F.col(party_col).isin(list(parties)))
    per_key = scoped.groupBy(key, party_col).agg(F.count(F.lit(1)).alias("__n"))
    holders = per_key.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__parties"))
    matched = holders.filter(F.col("__parties") == len(set(parties))).select(key, F.lit(True).alias("__hit"))
    tagged = per_key.join(matched, key, "left")
    report = tagged.groupBy(party_col).agg(
        F.sum("__n").alias("input_rows"),
        F.sum(F.when(F.col("__hit"), F.col("__n")).otherwise(0)).alias("matched_rows"),
        F.count(F.when(F.col("__hit"), F.lit(1))).alias("matched_ids"),
    )
    return report.select(
        party_col,
        F.col("input_rows").cast("bigint"),
        F.col("matched_rows").cast("bigint"),
        F.col("matched_ids").cast("bigint"),
    )


def unique_by_key(df: DataFrame, key: str | Sequence[str], side: str) -> DataFrame:
    """Pass rows through, failing the job if a key occurs twice.

    The check is one aggregate on the key; when the input is already
    partitioned by the key (as after taking current rows) it adds no exchange.
    """
    keys = _keys(key)
    others = [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.first(F.struct(*others)).alias("__row"))
    checked = grouped.withColumn(
        "__row",
        F.when(F.col("__n") == 1, F.col("__row")).otherwise(
            F.raise_error(F.concat(F.lit(f"alignment rejected: {side} repeats key "), F.to_json(F.struct(*keys))))
        ),
    )
    return checked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])


def align_on_key(left: DataFrame, right: DataFrame, key: str | Sequence[str], validate: bool = True) -> DataFrame:
    """Join two parties' column blocks on a shared key into one row per key held by both.

    Column names other than the key must not clash. With ``validate`` each side
    is checked for repeated keys first, and a repeat fails the job.
    """
    keys = _keys(key)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        raise ValueError(f"columns held by both parties: {sorted(clash)}")
    if validate:
        left = unique_by_key(left, keys, "left")
        right = unique_by_key(right, keys, "right")
    return left.join(right, keys, "inner")


def concat_columns(blocks: Mapping[str, DataFrame], key: str, feature_order: Sequence[str], out: str = "features") -> DataFrame:
    """Join aligned blocks on the key and pack the named columns into one array in ``feature_order``.

    The order follows column names, never the order in which blocks are joined.
    """
    frames = list(blocks.values())
    joined = frames[0]
    for f in frames[1:]:
        joined = joined.join(f, key, "inner")
    extra = [c for c in joined.columns if c != key and c not in feature_order]
    return joined.select(key, F.array(*[F.col(c).cast("double") for c in feature_order]).alias(out), *extra)


def concat_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack row blocks by column name, keeping repeats; differing columns or types are an error."""
    first = frames[0]
    for f in frames[1:]:
        if f.schema.simpleString() != first.schema.simpleString():
            if sorted(f.dtypes) != sorted(first.dtypes):
                raise ValueError(f"row blocks differ: {first.dtypes} vs {f.dtypes}")
    out = first
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
