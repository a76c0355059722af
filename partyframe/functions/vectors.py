"""Array and vector functions as Spark column expressions (evaluated in the JVM, no Python per row)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(values: Column, weights: Sequence[float]) -> Column:
    """Sum of values[i] * weights[i]."""
    terms = [values.getItem(i) * F.lit(float(w)) for i, w in enumerate(weights)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def dot_arrays(a: Column, b: Column) -> Column:
    """Dot product of two equal-length array columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def relu(x: Column) -> Column:
    return F.greatest(x, F.lit(0.0))


def leaky_relu(x: Column, slope: float = 0.2) -> Column:
    return F.when(x >= 0, x).otherwise(F.lit(slope) * x)


def softmax(values: Column) -> Column:
    """exp(a_i - max a) / sum_j exp(a_j - max a)."""
    peak = F.array_max(values)
    shifted = F.transform(values, lambda v: F.exp(v - peak))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(shifted, lambda v: v / total)


def first_position(values: Column, probe) -> Column:
    """0-based position of the first element equal to ``probe``, or -1 (also for an empty array)."""
    return (F.array_position(values, probe) - 1).cast("int")


def argmax(values: Column) -> Column:
    """0-based position of the largest non-null element, the first on ties; null when all are null."""
    peak = F.array_max(values)
    return F.when(peak.isNull(), F.lit(None).cast("int")).otherwise((F.array_position(values, peak) - 1).cast("int"))
