"""Logistic models for a backtest: one per period, each fitted on all rows of earlier periods only.

All models are fitted side by side. A pass over the rows adds up the gradients and
curvatures of every model, so the number of Spark jobs does not grow with the
number of periods, and only sums sized by features and periods reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Window:
    """What is known before ``period``: how features are filled and scaled, and the weights fitted so far."""

    period: int
    rows: int
    positives: int
    fill: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    #: Features that some earlier row lacks.
    gaps: np.ndarray
    weights: np.ndarray = field(init=False)

    def __post_init__(self):
        self.used = np.flatnonzero(self.scale > 0)
        self.weights = np.zeros(len(self.used) + 1)

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.rows

    def design(self, x: np.ndarray) -> np.ndarray:
        """Standardised features that vary before the period, after a column of ones."""
        part = x[:, self.used]
        filled = np.where(np.isnan(part), self.fill[self.used], part)
        return np.column_stack([np.ones(len(x)), (filled - self.centre[self.used]) / self.scale[self.used]])

    def shared_columns(self, x: np.ndarray) -> np.ndarray:
        """A row of ones, one for each feature on this window's scale with 0 where it is missing, and for each of ``gaps`` one that says where."""
        scaled = (x - self.centre[:, None]) / np.where(self.scale > 0, self.scale, 1.0)[:, None]
        return np.concatenate([np.ones((1, x.shape[1])), np.nan_to_num(scaled, copy=False), np.isnan(x[self.gaps])])

    def from_shared(self, last: Window) -> np.ndarray:
        """The matrix that turns ``shared_columns`` of a later window into this one's design."""
        place, scale = np.arange(1, len(self.weights)), self.scale[self.used]
        out = np.zeros((1 + len(self.scale) + len(last.gaps), len(self.weights)))
        out[0] = np.r_[1.0, (last.centre - self.centre)[self.used] / scale]
        out[1 + self.used, place] = np.where(last.scale > 0, last.scale, 1.0)[self.used] / scale
        for row, c in enumerate(last.gaps, start=1 + len(self.scale)):
            out[row, place[self.used == c]] = (self.fill[c] - last.centre[c]) / scale[self.used == c]
        return out


def _add(a: tuple, b: tuple) -> tuple:
    """Count, mean and sum of squared deviations of two groups together."""
    n = a[0] + b[0]
    share = np.divide(b[0], n, out=np.zeros_like(n), where=n > 0)
    gap = b[1] - a[1]
    return n, a[1] + gap * share, a[2] + b[2] + gap * gap * a[0] * share


def growing_windows(df: DataFrame, period: str, features: Sequence[str], label: str, by_mode: Sequence[str] = ()) -> list[Window]:
    """One window for every period but the first.

    Missing values become the most frequent earlier value (ties: the smallest) of the features
    ``by_mode``, before means and deviations are taken, and the earlier mean of the others.
    """
    sums = [F.struct(F.count(c).alias("n"), F.avg(F.col(c).cast("double")).alias("mean"), F.var_pop(F.col(c).cast("double")).alias("var")).alias(c) for c in features]
    periods = df.groupBy(period).agg(F.count(F.lit(1)).alias("rows"), F.sum(label).alias("positives"), F.array(*sums).alias("sums")).orderBy(period).collect()
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in by_mode]) if by_mode else None
    counts = df.select(period, F.inline(pairs)).filter("value IS NOT NULL").groupBy(period, "feature", "value").count().collect() if by_mode else []
    windows, rows, positives = [], 0, 0
    seen = (np.zeros(len(features)), np.zeros(len(features)), np.zeros(len(features)))
    for p in periods:
        if rows:
            fill = seen[1].copy()
            for c in by_mode:
                often: dict[float, int] = {}
                for r in counts:
                    if r["feature"] == c and r[period] < p[period]:
                        often[r["value"]] = often.get(r["value"], 0) + r["count"]
                if often:
                    fill[features.index(c)] = min(often, key=lambda v: (-often[v], v))
            moded = np.isin(features, by_mode) & (seen[0] > 0)
            n, mean, squares = _add(seen, (np.where(moded, rows - seen[0], 0.0), fill, np.zeros(len(features))))
            windows.append(Window(p[period], rows, positives, fill, mean, np.sqrt(squares / np.maximum(n, 1)), np.flatnonzero(seen[0] < rows)))
        n = np.array([s["n"] for s in p["sums"]], dtype=float)
        seen = _add(seen, (n, np.array([s["mean"] or 0.0 for s in p["sums"]]), np.array([(s["var"] or 0.0) * s["n"] for s in p["sums"]])))
        rows, positives = rows + p["rows"], positives + int(p["positives"])
    return windows


def _loss_sums(df: DataFrame, period: str, features: Sequence[str], label: str, windows: list[Window]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Per window the sums of log loss, its gradient and its second derivatives over all earlier rows.

    The windows' designs are linear in columns that all of them share. So these are built once for a
    batch, in order of period, and each window sums over its own first rows.
    """
    last, sizes = windows[-1], [len(w.weights) for w in windows]
    ends = np.cumsum([1 + d + d * d for d in sizes])
    maps = [w.from_shared(last) for w in windows]

    def partial(batches):
        weights = np.stack([m @ w.weights for m, w in zip(maps, windows)])
        losses, gradients, curvatures = np.zeros(len(maps)), np.zeros(weights.shape), np.zeros((*weights.shape, weights.shape[1]))
        for batch in batches:
            when = batch.column(period).to_numpy(zero_copy_only=False)
            order = np.argsort(when, kind="stable")
            counts = np.searchsorted(when[order], [w.period for w in windows])
            order = order[: counts[-1]]
            x = last.shared_columns(np.stack([batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False)[order] for c in features]))
            y, margins = batch.column(label).to_numpy()[order].astype(np.float64), weights @ x
            for i, n in enumerate(counts):
                margin, t, z = margins[i, :n], y[:n], x[:, :n]
                p = 0.5 * (1.0 + np.tanh(0.5 * margin))
                losses[i] += np.sum(np.logaddexp(0.0, margin) - t * margin)
                gradients[i] += z @ (p - t)
                curvatures[i] += (z * (p * (1.0 - p))) @ z.T
        sums = np.concatenate([np.r_[loss, m.T @ g, (m.T @ c @ m).ravel()] for m, loss, g, c in zip(maps, losses, gradients, curvatures)])
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    parts = df.select(period, label, *features).mapInArrow(partial, "sums binary")
    total = parts.rdd.map(lambda r: np.frombuffer(bytes(r["sums"]))).treeReduce(np.add, depth=2)
    return [(total[e - 1 - d - d * d], total[e - d - d * d : e - d * d], total[e - d * d : e].reshape(d, d)) for d, e in zip(sizes, ends)]


def fit_windows(df: DataFrame, period: str, features: Sequence[str], label: str, windows: Sequence[Window], l2: float, passes: int = 100, tol: float = 1e-12) -> None:
    """Set every window's weights to the minimum of mean log loss + l2 / 2 * |w|^2, the intercept free, by Newton's method.

    A step that raises a window's loss is halved. Windows without both classes keep zero weights.
    Raises ``RuntimeError`` if a window has not converged after ``passes``.
    """
    open_windows = [w for w in windows if w.has_both_classes]
    best = {w.period: (w.weights, np.inf, np.zeros(0)) for w in open_windows}
    for _ in range(passes):
        if not open_windows:
            return
        going = []
        for w, (loss, gradient, curvature) in zip(open_windows, _loss_sums(df, period, features, label, open_windows)):
            penalty = np.r_[0.0, np.full(len(w.weights) - 1, l2)]
            loss = loss / w.rows + 0.5 * np.sum(penalty * w.weights**2)
            start, lowest, step = best[w.period]
            if loss > lowest + tol:
                step = step / 2
            else:
                gradient = gradient / w.rows + penalty * w.weights
                start, lowest, step = w.weights, loss, np.linalg.solve(curvature / w.rows + np.diag(penalty), gradient)
                if gradient @ step < tol:
                    continue
            best[w.period] = (start, lowest, step)
            w.weights = start - step
            going.append(w)
        open_windows = going
    if open_windows:
        raise RuntimeError(f"models of {len(open_windows)} periods did not converge in {passes} passes")


def score_windows(df: DataFrame, period: str, features: Sequence[str], label: str, windows: Sequence[Window]) -> DataFrame:
    """period, label and score of the rows in periods whose window saw both classes, each by its own period's model."""
    models = {w.period: w for w in windows if w.has_both_classes}

    def run(batches):
        for rows in batches:
            for p, part in rows.groupby(period):
                if p in models:
                    z = models[p].design(part[list(features)].to_numpy(dtype=np.float64, na_value=np.nan))
                    yield pd.DataFrame({period: part[period], label: part[label], "score": 0.5 * (1.0 + np.tanh(0.5 * (z @ models[p].weights)))})

    return df.select(period, label, *features).mapInPandas(run, f"{period} bigint, {label} int, score double")
