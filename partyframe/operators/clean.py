"""Cleaning: text normalisation, value maps, fills and taking the current version per key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trim_lower(column: Column | str) -> Column:
    """Text with leading and trailing spaces removed, lower-cased."""
    col = F.col(column) if isinstance(column, str) else column
    return F.lower(F.trim(col))


def clean_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim and lower-case the given text columns in one projection."""
    return df.withColumns({c: trim_lower(c) for c in columns})


def map_values(column: Column | str, mapping: Mapping, data_type: str | None = None) -> Column:
    """Map values by a dictionary; anything unmapped, the sentinel included, becomes null.

    The result takes the type of the mapped values (or ``data_type``), so a
    text flag turns into a number and never leaves text behind.
    """
    col = F.col(column) if isinstance(column, str) else column
    expr = None
    for old, new in mapping.items():
        value = F.lit(new) if data_type is None else F.lit(new).cast(data_type)
        expr = F.when(col == F.lit(old), value) if expr is None else expr.when(col == F.lit(old), value)
    if expr is None:
        return F.lit(None).cast(data_type or "string")
    return expr.otherwise(F.lit(None).cast(data_type) if data_type else F.lit(None))


def replace_values(df: DataFrame, mappings: Mapping[str, Mapping], data_type: str | None = None) -> DataFrame:
    """Apply ``map_values`` to several columns in one projection."""
    return df.withColumns({c: map_values(c, m, data_type) for c, m in mappings.items()})


def fill_constant(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """Replace nulls in the given columns by a constant, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in columns})


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with each column's most frequent non-null value; ties go to the smallest.

    All columns are fitted in one aggregate; the per-partition count maps are
    merged map-side before the single small exchange.
    """
    return df.agg(*[F.mode(F.col(c), True).alias(c) for c in columns])


def fill_mode(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Replace nulls by each column's mode, fitted on ``fit_on`` (default: ``df``).

    The fitted state is one row (a value per column), read back and applied
    as literals, so the fill stays a single projection over the data.
    """
    modes = column_modes(fit_on if fit_on is not None else df, columns).first().asDict()
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(modes[c]).cast(types[c])) for c in columns if modes[c] is not None}
    )


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the largest by ``order`` (earlier columns first, null smallest).

    Every partition first keeps its own best row per key, so exact copies and hot
    keys shrink before the exchange, and the result does not depend on file order.
    The remaining columns close the ordering, which makes the choice deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in [*order, *rest]])
    return df.withColumn("__rank", F.row_number().over(best_first)).filter("__rank = 1").drop("__rank")
