"""Logistic models with weights bound to feature names: scoring, fitting and parameter tables.

Scoring is one projection (``intercept + sum w_f x_f`` then the sigmoid), so
it stays inside whole-stage code generation. Fitting never moves rows to the
driver: each optimisation step is one distributed aggregate of the gradient
(and, for Newton steps, of X^T W X), and only the d-sized results are read back.
"""

from __future__ import annotations

import math
from decimal import Decimal
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTERCEPT = "intercept"


@dataclass
class LinearModel:
    """A logistic model: ``intercept`` plus a weight per named feature."""

    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = 0.0
    # Exact decimal arithmetic for short decimal weights over integer features, so that
    # inputs with mathematically equal logits get equal scores (ties stay ties).
    exact: bool = False

    def logit(self) -> Column:
        if self.exact:
            out = F.lit(Decimal(repr(float(self.intercept))))
            for name, w in self.weights.items():
                out = out + F.lit(Decimal(repr(float(w)))) * F.col(name).cast("decimal(20,0)")
            return out.cast("double")
        out = F.lit(float(self.intercept))
        for name, w in self.weights.items():
            out = out + F.lit(float(w)) * F.col(name).cast("double")
        return out

    def score(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))

    def predict(self, df: DataFrame, key: str, out: str = "score") -> DataFrame:
        return df.select(key, self.logit().alias("logit"), self.score().alias(out))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(INTERCEPT, float(self.intercept))] + [(k, float(v)) for k, v in self.weights.items()]
        return spark.createDataFrame(rows, "term string, weight double")

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        rows = {r["term"]: r["weight"] for r in table.collect()}
        intercept = rows.pop(INTERCEPT, 0.0)
        return cls(rows, intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls.from_table(spark.read.schema("term string, weight double").parquet(path))


def _margin(features: Sequence[str], w: np.ndarray, b: float) -> Column:
    out = F.lit(float(b))
    for name, wi in zip(features, w):
        out = out + F.lit(float(wi)) * F.col(name).cast("double")
    return out


def _logistic_sums(df: DataFrame, features: Sequence[str], label: str, w: np.ndarray, b: float) -> np.ndarray:
    """[rows, log-loss sum, correct at 0.5, gradient sums (d), intercept gradient sum] over all rows.

    Each partition sums with NumPy over its Arrow batches and the partial
    vectors are added in a tree reduce. The weights travel in the task
    closure, so every step runs the same plan (no literal-driven code
    generation per step).
    """
    cols = list(features)
    weights, bias = np.asarray(w, dtype=float), float(b)

    def partial(batches):
        acc = np.zeros(len(cols) + 4)
        for pdf in batches:
            if not len(pdf):
                continue
            x = pdf[cols].to_numpy(dtype=np.float64)
            y = pdf[label].to_numpy(dtype=np.float64)
            p = 1.0 / (1.0 + np.exp(-(x @ weights + bias)))
            r = p - y
            acc[0] += len(pdf)
            acc[1] += float(np.sum(-np.log(p * y + (1.0 - p) * (1.0 - y))))
            acc[2] += float(np.sum((p > 0.5).astype(float) == y))
            acc[3:-1] += x.T @ r
            acc[-1] += float(r.sum())
        yield pd.DataFrame({"sums": [acc.tolist()]})

    parts = df.select(*cols, label).mapInPandas(partial, "sums array<double>")
    return parts.rdd.map(lambda r: np.asarray(r["sums"])).treeReduce(lambda a, c: a + c, depth=2)


def logistic_gradient_step(df: DataFrame, features: Sequence[str], label: str, w: np.ndarray, b: float) -> tuple[float, np.ndarray, float, int]:
    """Mean log loss, mean gradient of the weights and of the intercept, and the row count, in one pass."""
    sums = _logistic_sums(df, features, label, w, b)
    n = int(sums[0])
    if n == 0:
        return float("nan"), np.zeros(len(features)), 0.0, 0
    return float(sums[1] / n), sums[3:-1] / n, float(sums[-1] / n), n


def gradient_descent(
    df: DataFrame, features: Sequence[str], label: str, epochs: int, rate: float, history_on: Mapping[str, DataFrame] | None = None
) -> tuple[LinearModel, list[dict]]:
    """Full-batch gradient descent from zero weights; the loss is recorded before each update.

    ``history_on`` adds, per epoch, the log loss and accuracy (score > 0.5) of
    the current weights on other tables (for example validation rows).
    """
    w = np.zeros(len(features))
    b = 0.0
    history = []
    for epoch in range(1, epochs + 1):
        loss, grad, gb, _ = logistic_gradient_step(df, features, label, w, b)
        entry = {"epoch": epoch, "loss": loss}
        for name, other in (history_on or {}).items():
            entry.update(evaluate_logistic(other, features, label, w, b, prefix=f"{name}_"))
        history.append(entry)
        w = w - rate * grad
        b = b - rate * gb
    return LinearModel(dict(zip(features, w.tolist())), b), history


def evaluate_logistic(df: DataFrame, features: Sequence[str], label: str, w: np.ndarray, b: float, prefix: str = "") -> dict:
    sums = _logistic_sums(df, features, label, w, b)
    n = sums[0]
    return {f"{prefix}loss": float(sums[1] / n) if n else None, f"{prefix}accuracy": float(sums[2] / n) if n else None}


def newton_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    l2: float = 0.0,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> tuple[LinearModel, dict]:
    """Minimise mean log loss + (l2 / 2) |w|^2 (intercept not penalised) by Newton's method.

    Each iteration is one distributed aggregate of the gradient and of
    X^T W X with W = p(1 - p) (d(d+1)/2 sums); the d x d solve runs on the
    driver. Returns the model and the final Fisher information (unscaled by
    the row count) for standard errors. ``info['converged']`` is False when
    the optimum does not exist (separable data) or iterations run out.
    """
    d = len(features) + 1
    theta = np.zeros(d)
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    converged = False
    n = 0
    hess = np.eye(d)
    for _ in range(max_iter):
        margin = cols[0] * F.lit(float(theta[0]))
        for j in range(1, d):
            margin = margin + cols[j] * F.lit(float(theta[j]))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
        y = F.col(label).cast("double")
        wgt = p * (F.lit(1.0) - p)
        aggs = [F.count(F.lit(1)).alias("n")]
        aggs += [F.sum((p - y) * cols[j]).alias(f"g{j}") for j in range(d)]
        aggs += [F.sum(wgt * cols[i] * cols[j]).alias(f"h{i}_{j}") for i in range(d) for j in range(i, d)]
        row = df.agg(*aggs).first()
        n = row["n"]
        if not n:
            break
        grad = np.array([row[f"g{j}"] for j in range(d)]) / n
        hess = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                hess[i, j] = hess[j, i] = row[f"h{i}_{j}"]
        penalty = np.full(d, l2)
        penalty[0] = 0.0
        grad = grad + penalty * theta
        h = hess / n + np.diag(penalty)
        try:
            step = np.linalg.solve(h, grad)
        except np.linalg.LinAlgError:
            break
        theta = theta - step
        # Without an optimum the loss flattens while the steps stay long and the information vanishes.
        if np.max(np.abs(step)) < tol * max(1.0, float(np.max(np.abs(theta)))):
            eigen = np.linalg.eigvalsh(h)
            converged = bool(np.all(np.isfinite(theta)) and eigen[0] > 1e-10 * max(1.0, eigen[-1]))
            break
    model = LinearModel(dict(zip(features, theta[1:].tolist())), float(theta[0]))
    return model, {"converged": converged, "fisher": hess, "n": n}


def wald_table(spark: SparkSession, model: LinearModel, fisher: np.ndarray, converged: bool) -> DataFrame:
    """Per term: coef, se = sqrt(diag((X^T W X)^-1)), z and the two-sided normal p-value."""
    terms = [INTERCEPT, *model.weights]
    coefs = [model.intercept, *model.weights.values()]
    rows = []
    cov = None
    if converged:
        try:
            cov = np.linalg.inv(fisher)
        except np.linalg.LinAlgError:
            cov = None
    for i, (t, c) in enumerate(zip(terms, coefs)):
        if cov is None or cov[i, i] <= 0:
            rows.append((t, None, None, None, None))
            continue
        se = math.sqrt(cov[i, i])
        z = c / se
        rows.append((t, float(c), se, z, math.erfc(abs(z) / math.sqrt(2.0))))
    return spark.createDataFrame(rows, "term string, coef double, se double, z double, p_value double")
