"""Second-order gradient-boosted trees on binned features, built level by level with Spark aggregates.

Each feature is cut into a few quantile bins (a sketch over the training
rows). Bins, labels and margins are stored as NumPy blocks of some thousand rows
each. For every tree level one pass over the blocks sums
gradients and hessians per (class, node, feature, bin) with NumPy; only these
small histograms are exchanged. Split finding over them runs on the driver. A
row's node follows from its bins and the splits so far, so nothing is stored
between levels. 0/1 features of which a row has at most one, such as the flags of a
category, are stored and summed up as one column. Fitted trees name features and values, not bins: any table
with the feature columns can be scored in one pass, and the trees can be
saved as a table of nodes.

Gains follow Chen and Guestrin (2016): ``gain = 1/2 [G_L^2/(H_L+l) + G_R^2/(H_R+l) - G^2/(H+l)] - gamma``,
leaf ``-eta * T(G) / (H + l)`` with T soft-thresholding by ``alpha``. Gains are
rounded before comparison and ties go to the lowest feature, then bin, so the
summation order of the aggregate never changes a split.

Several models can be fitted side by side over the same features, each with its
own label column, rows and sampling. They share every pass over the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partyframe.operators.features import approx_split_points
from partyframe.session import checkpoint_root


@dataclass(frozen=True)
class Loss:
    """``gradients`` (of margins and labels, rows x classes) gives first and second derivatives, ``outputs`` turns margins into predictions."""

    gradients: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    outputs: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Sampling:
    """Shares drawn without replacement: of rows and of columns for each tree, and of the tree's columns for each level.

    Draws depend on the seed, the tree and the row's key or the column's place, never on partitions. A share of 1 takes all.
    """

    rows: float = 1.0
    tree_columns: float = 1.0
    level_columns: float = 1.0
    seed: int = 1234

    def columns(self, n: int, tree: tuple[int, int], depth: int) -> np.ndarray:
        """Which of ``n`` columns a level of a tree may split on."""
        draw = lambda chosen, share, *at: np.random.default_rng([self.seed, *tree, *at]).permutation(chosen)[: max(1, round(share * len(chosen)))]
        level = draw(np.sort(draw(np.arange(n), self.tree_columns)), self.level_columns, depth + 1)
        return np.isin(np.arange(n), level)

    def drawn(self, keys: np.ndarray, tree: tuple[int, int]) -> np.ndarray:
        """Which rows a tree is grown on, from their hashed keys."""
        salt = np.random.default_rng([self.seed, *tree, 0]).integers(0, 1 << 63, dtype=np.uint64)
        x = keys.view(np.uint64) ^ salt
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
        return (x >> np.uint64(11)) * 2.0**-53 < self.rows


#: Tasks per core in which a level's sums are taken.
PASS_TASKS = 4


@dataclass
class BoostParams:
    rounds: int = 3
    max_depth: int = 5
    eta: float = 0.3
    reg_lambda: float = 1.0
    alpha: float = 0.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    sketch_eps: float = 0.25
    max_bin: int | None = None
    base_bins: int = 64
    base_score: float = 0.5
    num_class: int = 1


NODE_SCHEMA = (
    "tree int, class int, node int, feature string, split double, left_node int, right_node int, missing_left boolean, value double"
)


@dataclass
class BoostedTrees:
    """Fitted trees: per round and class, a dict node -> ("split", feature, value) or ("leaf", value).

    Node ``n`` has the children ``2n + 1`` and ``2n + 2``. A row goes left when
    its feature is null or at most the split value.
    """

    base_margin: float | Sequence[float]
    num_class: int = 1
    trees: list[list[dict]] = field(default_factory=list)
    loss: Loss | None = None
    #: How many rows each tree was grown on.
    rows: list[list[int]] = field(default_factory=list)

    def scored(self, df: DataFrame, keep: Sequence[str], out: str = "prob") -> DataFrame:
        """``keep`` plus the class probabilities or other predictions (an array for several classes or models), one Arrow batch at a time."""
        loss = self.loss or default_loss(self.num_class)
        used = sorted({kind[1] for classes in self.trees for tree in classes for kind in tree.values() if kind[0] == "split"})
        several = self.num_class > 1
        kept = df.select(*keep).schema
        schema = T.StructType([*kept.fields, T.StructField(out, T.ArrayType(T.DoubleType()) if several else T.DoubleType())])

        def run(batches):
            for batch in batches:
                # A null goes left at every split, as the smallest value would.
                values = {c: pc.fill_null(batch.column(f"__f{i}"), -math.inf).to_numpy(zero_copy_only=False) for i, c in enumerate(used)}
                margins = np.full((batch.num_rows, self.num_class), self.base_margin, np.float64)
                for classes in self.trees:
                    for k, tree in enumerate(classes):
                        margins[:, k] += _leaf_values(tree, values, batch.num_rows)
                p = loss.outputs(margins)
                result = pa.array(list(p), pa.list_(pa.float64())) if several else pa.array(p[:, 0])
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], result], names=schema.names)

        return df.select(*keep, *[F.col(f"`{c}`").cast("double").alias(f"__f{i}") for i, c in enumerate(used)]).mapInArrow(run, schema)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """One row per node; trees count from 1, classes and nodes from 0."""
        rows = []
        for t, classes in enumerate(self.trees, start=1):
            for k, tree in enumerate(classes):
                for n, kind in sorted(tree.items()):
                    if kind[0] == "split":
                        rows.append((t, k, n, kind[1], float(kind[2]), 2 * n + 1, 2 * n + 2, True, None))
                    else:
                        rows.append((t, k, n, None, None, None, None, None, float(kind[1])))
        return spark.createDataFrame(rows, NODE_SCHEMA)

    @classmethod
    def from_table(cls, nodes: DataFrame, base_margin: float = 0.0) -> BoostedTrees:
        """Trees from a node table, whose size depends on the model's settings only."""
        rows = nodes.collect()
        num_class = 1 + max((r["class"] for r in rows), default=0)
        trees = [[{} for _ in range(num_class)] for _ in range(max((r["tree"] for r in rows), default=0))]
        for r in rows:
            kind = ("leaf", r["value"]) if r["feature"] is None else ("split", r["feature"], r["split"])
            trees[r["tree"] - 1][r["class"]][r["node"]] = kind
        return cls(base_margin, num_class, trees)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-margins))


def _softmax(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _logistic_gradients(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = _logistic(margins)
    return p - labels, p * (1.0 - p)


def _softmax_gradients(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = _softmax(margins)
    return p - (labels == np.arange(margins.shape[1])), 2.0 * p * (1.0 - p)


def _squared_gradients(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return margins - labels, np.ones_like(margins)


def _same(margins: np.ndarray) -> np.ndarray:
    return margins


#: For 0/1 labels, for classes from 0, and for numbers, whose leaves then hold shrunken mean residuals.
LOGISTIC = Loss(_logistic_gradients, _logistic)
SOFTMAX = Loss(_softmax_gradients, _softmax)
SQUARED_ERROR = Loss(_squared_gradients, _same)


def default_loss(num_class: int) -> Loss:
    return LOGISTIC if num_class == 1 else SOFTMAX


def _soft(g: np.ndarray, alpha: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - alpha, 0.0)


def _score(g: np.ndarray, h: np.ndarray, p: BoostParams) -> np.ndarray:
    return _soft(g, p.alpha) ** 2 / np.maximum(h + p.reg_lambda, 1e-300)


def candidate_bins(h: np.ndarray, eps: float) -> np.ndarray:
    """Local proposal per feature: True for bins where the running hessian passes a multiple of ``eps`` of the node's total."""
    steps = max(1, round(1.0 / eps))
    total = h.sum(axis=1, keepdims=True)
    passed = np.floor(np.cumsum(h, axis=1) * steps / np.where(total > 0, total, 1.0) + 1e-9)
    passed = np.minimum(passed, steps - 1)
    return np.diff(passed, axis=1, prepend=0.0) > 0


def best_split(g: np.ndarray, h: np.ndarray, p: BoostParams, eps: float | None = None, columns: np.ndarray | None = None) -> tuple[int, int] | None:
    """Feature and last left bin of a node's best split, from its sums per feature and bin; None if no split gains.

    With ``eps`` only the node's locally proposed candidates are tried, and with ``columns`` only these features.
    """
    left_g, left_h = np.cumsum(g, axis=1), np.cumsum(h, axis=1)
    total_g, total_h = left_g[:, -1:], left_h[:, -1:]
    right_g, right_h = total_g - left_g, total_h - left_h
    gain = 0.5 * (_score(left_g, left_h, p) + _score(right_g, right_h, p) - _score(total_g, total_h, p)) - p.gamma
    allowed = (left_h >= p.min_child_weight) & (right_h >= p.min_child_weight)
    if eps is not None:
        allowed &= candidate_bins(h, eps)
    if columns is not None:
        allowed &= columns[:, None]
    gain = np.where(allowed, np.round(gain, 9), 0.0)
    gain[:, -1] = 0.0
    best = int(np.argmax(gain))
    return divmod(best, g.shape[1]) if gain.flat[best] > 0 else None


def _place(tree: dict, values: Mapping | _FeatureBins, rows: int) -> np.ndarray:
    """The node of each row under the splits so far; ``values`` gives a column per feature."""
    node = np.zeros(rows, np.int64)
    for n in sorted(tree):
        if tree[n][0] == "split":
            here = np.flatnonzero(node == n)
            node[here] = 2 * n + np.where(values[tree[n][1]][here] <= tree[n][2], 1, 2)
    return node


def _leaf_values(tree: dict, values: Mapping | _FeatureBins, rows: int) -> np.ndarray:
    leaves = np.zeros(max(tree) + 1)
    for n, kind in tree.items():
        if kind[0] == "leaf":
            leaves[n] = kind[1]
    return leaves[_place(tree, values, rows)]


@dataclass(frozen=True)
class _Places:
    """Where features are stored: each has a column of bins, or as a flag a level of a column that it shares."""

    at: list[tuple[int, int | None]]
    columns: int

    def bins(self, stored: np.ndarray) -> _FeatureBins:
        return _FeatureBins(self, stored)

    def spread(self, sums: np.ndarray) -> np.ndarray:
        """Sums by node, feature and bin from those by node, column and bin. A flag is 0 in bin 1 and 1 in bin 2."""
        out = np.zeros((len(sums), len(self.at), sums.shape[2]))
        for i, (column, level) in enumerate(self.at):
            if level is None:
                out[:, i] = sums[:, column]
            else:
                out[:, i, 1] = np.delete(sums[:, column], level, axis=1).sum(axis=1)
                out[:, i, 2] = sums[:, column, level]
        return out


@dataclass(frozen=True)
class _FeatureBins:
    """The bins of each feature over some rows."""

    places: _Places
    stored: np.ndarray

    def __getitem__(self, feature: int) -> np.ndarray:
        column, level = self.places.at[feature]
        return self.stored[column] if level is None else 1 + (self.stored[column] == level)


@dataclass(frozen=True)
class _Block:
    """Some rows of the training table: bins by stored column, labels and margins by row, and hashed keys if rows are sampled."""

    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    keys: np.ndarray


def _bin_numbers(values: pa.Array, cuts: Sequence[float]) -> np.ndarray:
    """Bin 0 holds nulls; the others follow in value order, each up to and with its cut."""
    bins = 1 + np.searchsorted(cuts, values.to_numpy(zero_copy_only=False))
    return np.where(values.is_null().to_numpy(zero_copy_only=False), 0, bins)


def _blocks(table: DataFrame, cuts: Sequence[Sequence[float]], groups: int, labels: int, bases: Sequence[float], dtype: np.dtype) -> RDD:
    """A block for each Arrow batch of a table of labels ``__y``, features ``__x``, groups' levels ``__g`` and perhaps ``__key``."""
    def pack(batches):
        for batch in batches:
            bins = [_bin_numbers(batch.column(f"__x{i}"), c) for i, c in enumerate(cuts)]
            bins += [batch.column(f"__g{i}").to_numpy() for i in range(groups)]
            y = np.stack([batch.column(f"__y{i}").to_numpy(zero_copy_only=False) for i in range(labels)], axis=1)
            keys = batch.column("__key").to_numpy() if "__key" in batch.schema.names else np.empty(0, np.int64)
            yield pa.RecordBatch.from_pydict({"bins": [np.stack(bins).astype(dtype).tobytes()], "labels": [y.tobytes()], "keys": [keys.tobytes()]})

    def unpack(row):
        y = np.frombuffer(row["labels"]).reshape(-1, labels)
        return _Block(np.frombuffer(row["bins"], dtype).reshape(-1, len(y)), y, np.tile(np.array(bases, np.float64), (len(y), 1)), np.frombuffer(row["keys"], np.int64))

    return table.mapInArrow(pack, "bins binary, labels binary, keys binary").rdd.map(unpack)


def _add_trees(blocks: RDD, places: _Places, trees: list[dict]) -> RDD:
    """The blocks with each row's margins moved by the leaves it falls into."""
    def moved(block: _Block) -> _Block:
        bins = places.bins(block.bins)
        return replace(block, margins=block.margins + np.stack([_leaf_values(tree, bins, len(block.labels)) for tree in trees], axis=1))

    return blocks.map(moved)


def _level_histograms(blocks: RDD, places: _Places, trees: list[dict], open_nodes: list[tuple[int, int]], n_bins: int, loss: Loss, sampling: Sequence[Sampling], round_no: int) -> dict:
    """Gradient and hessian sums per feature and bin, and the rows: {(class, open node): (g, h, n)}.

    Rows without a label and rows that the tree didn't draw are left out. Each partition adds its blocks into dense histograms, sized by open
    nodes, columns and bins, never by rows; a tree reduce adds these. Nodes
    that no row reaches are left out.
    """
    shape = (len(open_nodes), places.columns, n_bins)
    width = places.columns * n_bins
    slots: dict[int, dict[int, int]] = {}
    for i, (k, node) in enumerate(open_nodes):
        slots.setdefault(k, {})[node] = i

    def partial(part):
        g_hist, h_hist, count = np.zeros(shape), np.zeros(shape), np.zeros(len(open_nodes))
        for block in part:
            bins, cell = places.bins(block.bins), block.bins + np.arange(0, width, n_bins)[:, None]
            g, h = loss.gradients(block.margins, block.labels)
            for k, nodes in slots.items():
                number = np.full(2 * max(nodes) + 3, -1)
                number[list(nodes)] = np.arange(len(nodes))
                at = np.where(np.isnan(g[:, k]), -1, number[_place(trees[k], bins, len(g))])
                if sampling[k].rows < 1:
                    at[~sampling[k].drawn(block.keys, (round_no, k))] = -1
                rows = np.flatnonzero(at >= 0)
                slot = list(nodes.values())
                count[slot] += np.bincount(at[rows], minlength=len(nodes))
                cells = (at[rows] * width + cell[:, rows]).ravel()
                for hist, sums in ((g_hist, g), (h_hist, h)):
                    hist[slot] += np.bincount(cells, np.tile(sums[rows, k], places.columns), len(nodes) * width).reshape(-1, *shape[1:])
        yield np.concatenate([g_hist.ravel(), h_hist.ravel(), count])

    total = blocks.mapPartitions(partial).treeReduce(np.add, depth=2)
    size = math.prod(shape)
    g_all, h_all, n_all = places.spread(total[:size].reshape(shape)), places.spread(total[size : 2 * size].reshape(shape)), total[2 * size :]
    return {key: (g_all[i], h_all[i], int(n_all[i])) for i, key in enumerate(open_nodes) if n_all[i] > 0}


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str | Sequence[str],
    params: BoostParams,
    known_cuts: Mapping[str, Sequence[float]] | None = None,
    keep_going: Callable[[BoostedTrees], bool] | None = None,
    loss: Loss | None = None,
    base: Sequence[float] | None = None,
    key: str | None = None,
    sampling: Sampling | Sequence[Sampling] = Sampling(),
    barred: Mapping[int, Sequence[str]] | None = None,
    flags: Sequence[Sequence[str]] = (),
) -> BoostedTrees:
    """Fit boosted trees; ``label`` is 0/1 for one class, or 0..K-1 with ``params.num_class = K``.

    Several labels give as many models, fitted side by side, and their predictions as an array. Each
    leaves out the rows where its own label is null, has its own ``base`` margin and may have its own
    ``sampling``, and ``barred`` names features that a model may not use. Rows are sampled by their ``key``.

    ``known_cuts`` gives the cut points of features that need no sketch. ``flags`` lists groups of
    features that are 0 or 1, of which a row has at most one, as a category's one-hot columns are:
    a group costs no more than one other feature. After each round ``keep_going`` sees the trees so far and
    may end the fit. The blocks of bins and margins are written to the
    checkpoint folder once a round, which cuts the lineage.
    """
    # Fine base bins from one global sketch; with sketch_eps each node then proposes about 1 / eps
    # candidates from its own hessian-weighted quantiles (the local proposal), while max_bin fixes the bins.
    known = {**(known_cuts or {}), **{c: [0.0] for group in flags for c in group}}
    sketched = [c for c in features if c not in known]
    found = approx_split_points(df, sketched, 1.0 / (params.max_bin or params.base_bins)) if sketched else {}
    cuts = [sorted(set(known[c] if c in known else found[c])) for c in features]
    local_eps = params.sketch_eps if params.max_bin is None else None
    level = {c: (g, i) for g, group in enumerate(flags) for i, c in enumerate(group, start=1)}
    single = [i for i, c in enumerate(features) if c not in level]
    places = _Places([(len(single) + level[c][0], level[c][1]) if c in level else (single.index(i), None) for i, c in enumerate(features)], len(single) + len(flags))
    n_bins = max([2 + max((len(v) for v in cuts), default=0), *[1 + len(group) for group in flags]])
    labels = [label] if isinstance(label, str) else list(label)
    K = params.num_class if isinstance(label, str) else len(labels)
    loss = loss or (default_loss(K) if isinstance(label, str) else LOGISTIC)
    samplings = [sampling] * K if isinstance(sampling, Sampling) else list(sampling)
    if key is None and any(s.rows < 1 for s in samplings):
        raise ValueError("rows are sampled by their key: name its column")
    start = math.log(params.base_score / (1 - params.base_score)) if loss is LOGISTIC else 0.0
    bases = [start] * K if base is None else [float(b) for b in base]
    usable = [np.array([c not in (barred or {}).get(k, ()) for c in features]) for k in range(K)]
    model = BoostedTrees(bases[0] if base is None else bases, K, loss=loss)
    checkpoint_root(df.sparkSession)
    # A group's column holds 0 for rows without a flag.
    levels = [F.coalesce(*[F.when(F.col(c) > 0, i) for i, c in enumerate(group, start=1)], F.lit(0)) for group in flags]
    table = df.select(
        *[F.col(c).cast("double").alias(f"__y{i}") for i, c in enumerate(labels)],
        *[F.col(features[f]).cast("double").alias(f"__x{i}") for i, f in enumerate(single)],
        *[c.alias(f"__g{i}") for i, c in enumerate(levels)],
        *([F.xxhash64(key).alias("__key")] if any(s.rows < 1 for s in samplings) else []),
    )
    # Every level passes over the table, so a few tasks per core do, each with more rows.
    table = table.coalesce(PASS_TASKS * df.sparkSession.sparkContext.defaultParallelism)
    blocks = _blocks(table, [cuts[i] for i in single], len(flags), len(labels), bases, np.min_scalar_type(n_bins)).persist(StorageLevel.MEMORY_AND_DISK)
    for r in range(params.rounds):
        trees: list[dict] = [{} for _ in range(K)]
        for depth in range(params.max_depth + 1):
            open_nodes = [(k, n) for k in range(K) for n in _open_nodes(trees[k], depth)]
            if not open_nodes:
                break
            hists = _level_histograms(blocks, places, trees, open_nodes, n_bins, loss, samplings, r)
            if not depth:
                model.rows.append([hists[k, 0][2] if (k, 0) in hists else 0 for k in range(K)])
            columns = [usable[k] & samplings[k].columns(len(features), (r, k), depth) for k in range(K)]
            for k, node in open_nodes:
                if (k, node) not in hists:
                    trees[k][node] = ("leaf", 0.0)
                    continue
                g, h, _ = hists[k, node]
                split = best_split(g, h, params, local_eps, columns[k]) if depth < params.max_depth else None
                if split is None:
                    trees[k][node] = ("leaf", float(-params.eta * _soft(g[0].sum(), params.alpha) / (h[0].sum() + params.reg_lambda)))
                else:
                    trees[k][node] = ("split", *split)
        model.trees.append([_by_value(tree, features, cuts) for tree in trees])
        if keep_going is not None and not keep_going(model):
            break
        if r + 1 < params.rounds:
            moved = _add_trees(blocks, places, trees).persist(StorageLevel.MEMORY_AND_DISK)
            moved.checkpoint()
            moved.count()  # stores them while those they come from are still there
            blocks.unpersist()
            blocks = moved
    blocks.unpersist()
    return model


def _by_value(tree: dict, features: Sequence[str], cuts: list[list[float]]) -> dict:
    """The tree with feature names and split values; after bin 0 the split is below every value, so only nulls go left."""
    return {n: ("split", features[k[1]], cuts[k[1]][k[2] - 1] if k[2] else -math.inf) if k[0] == "split" else k for n, k in tree.items()}


def _open_nodes(tree: dict, depth: int) -> list[int]:
    """Nodes at ``depth`` reachable through splits and not yet decided."""
    level = [0]
    for _ in range(depth):
        nxt = []
        for n in level:
            kind = tree.get(n)
            if kind is not None and kind[0] == "split":
                nxt += [2 * n + 1, 2 * n + 2]
        level = nxt
    return [n for n in level if n not in tree]
