"""Quantiles of weighted rows from a summary that merges: every part of the data is summed up once, and the summaries meet in a tree."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Summary = tuple[np.ndarray, np.ndarray]


def compress(values: np.ndarray, weights: np.ndarray, points: int) -> Summary:
    """At most about ``points`` of the sorted values, each with the weight from the last one kept up to itself.

    The weight up to a kept value is exact. Between two kept values lies at most 1 / ``points`` of all weight, or a single value.
    """
    order = np.argsort(values, kind="stable")
    values, total = values[order], np.cumsum(weights[order])
    if not len(values) or total[-1] <= 0:
        return values[:0], total[:0]
    last = np.r_[values[1:] != values[:-1], True]  # of equal values
    values, total = values[last], total[last]
    step = np.floor(total * points / total[-1])
    kept = np.r_[step[1:] > step[:-1], True] | np.r_[True, step[1:] > step[:-1]]  # on both sides of each step
    return values[kept], np.diff(total[kept], prepend=0.0)


def weighted_quantiles(df: DataFrame, columns: Sequence[str], weight: str, shares: Sequence[float], points: int = 2000) -> dict[str, list[float]]:
    """For each column and share the smallest value up to which that share of the weight lies; none without any weight.

    Rows count by ``weight``; null values and rows without a positive weight are passed over. Each merge adds an error of
    at most 1 / ``points`` of all weight. Only summaries of that size leave a task.
    """
    names = list(columns)

    def merge(one: list[Summary], other: list[Summary]) -> list[Summary]:
        return [compress(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]), points) for a, b in zip(one, other)]

    def summarise(batches):
        found = [(np.zeros(0), np.zeros(0))] * len(names)
        for batch in batches:
            w = batch.column("__w").to_numpy(zero_copy_only=False)
            own = []
            for i in range(len(names)):
                v = batch.column(f"__v{i}").to_numpy(zero_copy_only=False)
                used = ~np.isnan(v) & (w > 0)
                own.append((v[used], w[used]))
            found = merge(found, own)
        rows = [{"column": i, "value": v.tobytes(), "weight": w.tobytes()} for i, (v, w) in enumerate(found)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("column", pa.int32()), ("value", pa.binary()), ("weight", pa.binary())]))

    rows = df.select(F.col(weight).cast("double").alias("__w"), *[F.col(c).cast("double").alias(f"__v{i}") for i, c in enumerate(names)])
    parts = rows.mapInArrow(summarise, "column int, value binary, weight binary").rdd
    summaries = parts.map(lambda r: (r["column"], (np.frombuffer(bytes(r["value"])), np.frombuffer(bytes(r["weight"])))))
    merged = dict(summaries.reduceByKey(lambda a, b: merge([a], [b])[0]).collect())
    out = {}
    for i, name in enumerate(names):
        values, weights = merged.get(i, (np.zeros(0), np.zeros(0)))
        total = np.cumsum(weights)
        out[name] = [float(values[min(np.searchsorted(total, s * total[-1] * (1 - 1e-12)), len(values) - 1)]) for s in shares] if len(values) else []
    return out
