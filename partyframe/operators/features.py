"""Feature engineering as fit (one aggregate, small state) and transform (one projection).

Fitted state is read back to the driver only when its size is bounded by the
number of columns or bins, or is as wide as the model that uses it. Codes of
categories stay a table that is joined, so any number of them works.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from partyframe.operators.ordering import global_positions

#: Level codes that may be sent to every executor; above it Spark shuffles the join.
BROADCAST_LEVELS = 100_000

#: Quantile sketches per core. One task merges them all, so their number must not grow with the table.
SKETCHES = 2


# --- categories ---------------------------------------------------------------------------


def level_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Rows per value of several columns in one job, values ascending, nulls under None.

    For one-hot columns, whose number is the width of the model that reads them.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])
    types = dict(df.dtypes)
    convert = {c: int if types[c] in ("tinyint", "smallint", "int", "bigint") else float if types[c] in ("float", "double") else str for c in columns}
    out: dict[str, dict] = {c: {} for c in columns}
    for r in df.select(F.inline(pairs)).groupBy("c", "v").count().collect():
        out[r["c"]][None if r["v"] is None else convert[r["c"]](r["v"])] = r["count"]
    return {c: dict(sorted(v.items(), key=lambda kv: (kv[0] is None, kv[0]))) for c, v in out.items()}


def label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Codes of text columns as a table (column, value, code): 0-based in code-point order per column, nulls left out."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    levels = df.select(F.inline(pairs)).filter(F.col("value").isNotNull()).distinct()
    return global_positions(levels, ["value"], partition_by=["column"], out="code")


def encode_labels(df: DataFrame, codes: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add the code of each column (name -> new name) by joining ``label_codes``; null and unknown values get null."""
    small = codes.count() <= BROADCAST_LEVELS
    for c, out in columns.items():
        own = codes.filter(F.col("column") == c).select(F.col("value").alias(f"__{c}"), F.col("code").cast("int").alias(f"__{c}_code"))
        joined = df.join(F.broadcast(own) if small else own, F.col(c) == F.col(f"__{c}"), "left")
        df = joined.withColumn(out, F.col(f"__{c}_code")).drop(f"__{c}", f"__{c}_code")
    return df


def one_hot_columns(column: str, levels: Sequence) -> dict[str, Column]:
    """One 0/1 column ``{column}_{level}`` per level; null or unseen gives all zeros."""
    return {f"{column}_{v}": F.coalesce((F.col(column) == F.lit(v)).cast("int"), F.lit(0)) for v in levels}


def level_number(column: str, levels: Sequence) -> Column:
    """The 0-based place of a row's value in ``levels``; null or unseen gives their number."""
    place = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(column)) if levels else F.lit(0)
    return F.coalesce(F.when(place > 0, place - 1), F.lit(len(levels))).cast("int")


def one_hot_long(df: DataFrame, key: str, column: str, levels: Sequence) -> DataFrame:
    """One row per key and level with its 0/1 flag, for long-form output."""
    each = df.select(key, column, F.explode(F.lit(list(levels))).alias("__level"))
    flag = F.coalesce((F.col(column) == F.col("__level")).cast("int"), F.lit(0))
    return each.select(key, F.concat(F.lit(f"{column}_"), F.col("__level")).alias("column"), flag.alias("flag"))


# --- scaling ------------------------------------------------------------------------------


@dataclass
class Scaler:
    """Per-column centre and scale; ``transform`` is ``(x - centre) / scale``, 0 where scale is 0."""

    centre: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)

    def column(self, c: str) -> Column:
        centre, scale = self.centre.get(c), self.scale.get(c)
        if centre is None or scale is None:
            return F.lit(None).cast("double")
        if scale == 0:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c).cast("double") - F.lit(centre)) / F.lit(scale)

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None, prefix: str = "") -> DataFrame:
        cols = list(columns or self.centre)
        return df.withColumns({f"{prefix}{c}": self.column(c) for c in cols})


def fit_standard(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Means and population standard deviations of all columns in one aggregate."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return Scaler({c: row[f"m_{c}"] for c in columns}, {c: row[f"s_{c}"] for c in columns})


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Minimum and range of all columns in one aggregate."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo_{c}"), F.max(F.col(c).cast("double")).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    centre, scale = {}, {}
    for c in columns:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        centre[c] = lo
        scale[c] = None if lo is None else hi - lo
    return Scaler(centre, scale)


def row_max_normalize(values: Column) -> Column:
    """Divide an array by its largest absolute non-null element; all zero or null stays unchanged."""
    peak = F.array_max(F.transform(values, lambda x: F.abs(x)))
    return F.when((peak.isNull()) | (peak == 0), values).otherwise(F.transform(values, lambda x: x / peak))


# --- binning ------------------------------------------------------------------------------


def equal_width_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Inner edges of ``bins`` equal-width bins between lo and hi."""
    width = (hi - lo) / bins
    return [lo + k * width for k in range(1, bins)]


def bin_by_edges(column: Column | str, edges: Sequence[float]) -> Column:
    """1-based bin: 1 below the first edge, ``k + 1`` when ``x >= edges[k - 1]``; outer bins open; null stays null."""
    col = F.col(column) if isinstance(column, str) else column
    expr = None
    for k, edge in enumerate(edges, start=1):
        cond = col < F.lit(edge)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    last = F.lit(len(edges) + 1)
    expr = last if expr is None else expr.otherwise(last)
    return F.when(col.isNotNull(), expr).cast("int")


def fit_equal_width(df: DataFrame, column: str, bins: int) -> list[float]:
    row = df.agg(F.min(F.col(column).cast("double")).alias("lo"), F.max(F.col(column).cast("double")).alias("hi")).first()
    if row["lo"] is None:
        return []
    return equal_width_edges(row["lo"], row["hi"], bins)


def approx_split_points(df: DataFrame, columns: Sequence[str], sketch_eps: float, accuracy: int = 10000) -> dict[str, list]:
    """About ``1 / sketch_eps`` bins per column: inner cut points from a quantile sketch.

    One aggregate of ``percentile_approx`` over all columns; every cut point
    is a value present in its column. A value that fills several bins is repeated.
    """
    n_bins = max(2, int(round(1.0 / sketch_eps)))
    probs = [k / n_bins for k in range(1, n_bins)]
    row = df.select(*columns).coalesce(SKETCHES * df.sparkSession.sparkContext.defaultParallelism).agg(
        *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns]
    ).first()
    return {c: list(row[c] or []) for c in columns}


def bin_by_cuts(column: Column | str, cuts: Sequence[float]) -> Column:
    """0-based bin under right-closed cuts: bin k holds ``cuts[k-1] < x <= cuts[k]``; null stays null."""
    col = F.col(column) if isinstance(column, str) else column
    expr = None
    for k, cut in enumerate(cuts):
        cond = col <= F.lit(cut)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    last = F.lit(len(cuts))
    expr = last if expr is None else expr.otherwise(last)
    return F.when(col.isNotNull(), expr).cast("int")


def exact_quantile_cuts(df: DataFrame, column: str, steps: int = 100) -> list[float]:
    """Distinct exact quantiles at k/steps, k = 1..steps-1: the smallest value whose cumulative share reaches k/steps.

    That value is the order statistic at 0-based rank ceil(k n / steps) - 1,
    found with distributed running counts over the value histogram.
    """
    from partyframe.operators.stats import non_null_counts, values_at_ranks

    n = non_null_counts(df, [column])[column]
    if not n:
        return []
    ranks = sorted({-(-k * n // steps) - 1 for k in range(1, steps)})
    values = values_at_ranks(df, [column], {column: ranks})[column]
    return sorted({values[r] for r in ranks})


# --- weight of evidence ------------------------------------------------------------------


def woe_expr(pos: Column, neg: Column, pos_total: Column, neg_total: Column) -> Column:
    """ln((pos / P) / (neg / N)) with a zero count replaced by 0.5; null if all labels are the same."""
    p = F.when(pos == 0, F.lit(0.5)).otherwise(pos.cast("double"))
    n = F.when(neg == 0, F.lit(0.5)).otherwise(neg.cast("double"))
    return F.log(F.try_divide(F.try_divide(p, pos_total), F.try_divide(n, neg_total)))


def iv_part_expr(pos: Column, neg: Column, pos_total: Column, neg_total: Column) -> Column:
    p = F.when(pos == 0, F.lit(0.5)).otherwise(pos.cast("double"))
    n = F.when(neg == 0, F.lit(0.5)).otherwise(neg.cast("double"))
    return (F.try_divide(p, pos_total) - F.try_divide(n, neg_total)) * woe_expr(pos, neg, pos_total, neg_total)


def woe_table(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per feature and group (null its own group): rows, positives, woe and iv_part.

    The features are unpivoted in the JVM and counted in one aggregate that
    combines map-side; totals come from a window over the small grouped table.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    long = df.select(F.col(label).alias("__y"), F.inline(pairs))
    grouped = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col("__y") == 1, 1).otherwise(0)).alias("positives")
    )
    per_feature = Window.partitionBy("feature")
    with_totals = grouped.withColumn("negatives", F.col("rows") - F.col("positives")).withColumns(
        {"__P": F.sum("positives").over(per_feature), "__N": F.sum("negatives").over(per_feature)}
    )
    pos, neg, P, N = F.col("positives"), F.col("negatives"), F.col("__P"), F.col("__N")
    return with_totals.select(
        "feature",
        "value",
        F.col("rows").cast("bigint"),
        F.col("positives").cast("bigint"),
        woe_expr(pos, neg, P, N).alias("woe"),
        iv_part_expr(pos, neg, P, N).alias("iv_part"),
    )


def information_values(woe: DataFrame) -> DataFrame:
    """Per feature: information value, number of groups and rank (1 = largest, ties share the smaller rank)."""
    per_feature = woe.groupBy("feature").agg(F.sum("iv_part").alias("iv"), F.count(F.lit(1)).alias("groups"))
    return per_feature.withColumn("rank", F.rank().over(Window.orderBy(F.col("iv").desc())).cast("int"))


# --- ChiMerge ---------------------------------------------------------------------------


def chi_square_2x2(a_pos: float, a_neg: float, b_pos: float, b_neg: float) -> float:
    """Chi-square of two adjacent bins by label; cells with zero expected count add 0."""
    total = a_pos + a_neg + b_pos + b_neg
    if total == 0:
        return 0.0
    rows = [(a_pos, a_neg), (b_pos, b_neg)]
    col_pos, col_neg = a_pos + b_pos, a_neg + b_neg
    chi = 0.0
    for pos, neg in rows:
        row_total = pos + neg
        for observed, col_total in ((pos, col_pos), (neg, col_neg)):
            expected = row_total * col_total / total
            if expected > 0:
                chi += (observed - expected) ** 2 / expected
    return chi


def chimerge(bins: list[dict], target_bins: int) -> list[dict]:
    """Merge adjacent bins with the smallest chi-square (leftmost on ties) until ``target_bins`` remain.

    ``bins`` are dicts with lo, hi, rows and positives in value order; the
    histogram has at most one entry per starting cut, so this runs on the
    driver over a bounded list.
    """
    bins = [dict(b) for b in bins]
    while len(bins) > target_bins:
        best, best_chi = 0, math.inf
        for i in range(len(bins) - 1):
            a, b = bins[i], bins[i + 1]
            chi = chi_square_2x2(a["positives"], a["rows"] - a["positives"], b["positives"], b["rows"] - b["positives"])
            if chi < best_chi:
                best, best_chi = i, chi
        a, b = bins[best], bins[best + 1]
        bins[best : best + 2] = [{"lo": a["lo"], "hi": b["hi"], "rows": a["rows"] + b["rows"], "positives": a["positives"] + b["positives"]}]
    return bins


def fit_chimerge(df: DataFrame, column: str, label: str, target_bins: int, start_steps: int = 100) -> list[dict]:
    """Supervised bins of a numeric column: exact percentile cuts, then ChiMerge.

    Returns bins in value order with ``bin_no`` from 1, plus a null bin
    (``bin_no`` 0) when the column has nulls.
    """
    df = df.select(column, label).persist(StorageLevel.MEMORY_AND_DISK)
    cuts = exact_quantile_cuts(df, column, start_steps)
    prebin = bin_by_cuts(F.col(column).cast("double"), cuts)
    counts = (
        df.select(prebin.alias("b"), F.col(label).alias("y"))
        .groupBy("b")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).alias("positives"))
        .collect()
    )
    df.unpersist()
    by_bin = {r["b"]: (r["rows"], r["positives"]) for r in counts}
    start = []
    for k in range(len(cuts) + 1):
        rows, positives = by_bin.get(k, (0, 0))
        start.append({"lo": cuts[k - 1] if k > 0 else None, "hi": cuts[k] if k < len(cuts) else None, "rows": rows, "positives": positives})
    merged = chimerge(start, target_bins)
    out = [{"bin_no": i + 1, **b} for i, b in enumerate(merged)]
    if None in by_bin:
        rows, positives = by_bin[None]
        out.insert(0, {"bin_no": 0, "lo": None, "hi": None, "rows": rows, "positives": positives})
    return out


def bin_woe(bins: Sequence[Mapping]) -> dict[int, float | None]:
    """Weight of evidence per ``bin_no``, a zero count replaced by 0.5; null if a class is absent."""
    pos = sum(b["positives"] for b in bins)
    neg = sum(b["rows"] - b["positives"] for b in bins)
    if not pos or not neg:
        return {b["bin_no"]: None for b in bins}
    return {b["bin_no"]: math.log(((b["positives"] or 0.5) / pos) / (((b["rows"] - b["positives"]) or 0.5) / neg)) for b in bins}


def woe_of_bins(column: Column | str, rules: Sequence[Mapping]) -> Column:
    """The ``woe`` of the bin that holds a value, from rules with bin_no, lo, hi and woe."""
    mapping = F.create_map(*[x for r in rules for x in (F.lit(r["bin_no"]), F.lit(r["woe"]).cast("double"))])
    return F.element_at(mapping, bin_number(column, rules))


def bin_number(column: Column | str, bins: Sequence[Mapping]) -> Column:
    """The ``bin_no`` of a value under fitted (lo, hi] bins; outer bins open; null to the null bin if fitted."""
    col = F.col(column) if isinstance(column, str) else column
    value_bins = [b for b in bins if b["bin_no"] > 0]
    expr = None
    for b in value_bins[:-1]:
        cond = col <= F.lit(b["hi"])
        expr = F.when(cond, F.lit(b["bin_no"])) if expr is None else expr.when(cond, F.lit(b["bin_no"]))
    last = F.lit(value_bins[-1]["bin_no"]) if value_bins else F.lit(None)
    expr = last if expr is None else expr.otherwise(last)
    null_bin = F.lit(0) if any(b["bin_no"] == 0 for b in bins) else F.lit(None)
    return F.when(col.isNull(), null_bin).otherwise(expr).cast("int")
