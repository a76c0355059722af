"""Text quality by a factorisation machine.

Features are the hashed words of a text (by their share of it), bins of
statistics of its structure, and bins of a number from its metadata. Every pair
of features interacts through low-rank factors. The sum over all pairs is half
of (the square of the summed factors less the sum of their squares), so a text
is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partyframe.llm.batches import span_hashes, text_slices

WORDS = 1 << 15
BINS = 16
#: Shares of all characters or words, each from 0 to 1.
STATISTICS = ("upper-case letters", "digits", "signs", "white space", "line ends", "words that repeat", "word length / 20", "most frequent word")
RANK = 8
FEATURES = WORDS + BINS * (len(STATISTICS) + 2)

_KIND = np.zeros(256, np.uint8)  # of a byte: 1 lower-case or not ASCII, 2 upper case, 3 digit, 4 sign, 5 white space, 6 line end
_KIND[33:127] = 4
_KIND[[*range(97, 123), *range(128, 256)]] = 1
_KIND[65:91], _KIND[48:58], _KIND[[9, 11, 12, 13, 32]], _KIND[10] = 2, 3, 5, 6


@dataclass(frozen=True)
class FactorisationMachine:
    """A bias, a weight for each feature, and ``RANK`` factors for each."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray, ids: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
        """The probability of label 1 for ``count`` texts; feature ``ids[i]`` of text ``rows[i]`` has ``values[i]``. Rows ascend, and every text has a feature."""
        starts = np.searchsorted(rows, np.arange(count))
        own = self.factors[ids] * values[:, None]
        summed = np.add.reduceat(own, starts)
        pairs = 0.5 * (summed**2 - np.add.reduceat(own**2, starts)).sum(axis=1)
        margin = self.bias + np.add.reduceat(self.weights[ids] * values, starts) + pairs
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def features(texts: list[str | None], sizes: list[int | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) of whole texts and their metadata numbers, by row; a text without words still has its bins."""
    count = len(texts)
    raw = [(t or "").encode() for t in texts]
    lengths = np.array([len(r) for r in raw])
    data = np.frombuffer(b"".join(raw), np.uint8)
    owner = np.repeat(np.arange(count), lengths)
    kind = _KIND[data]
    shares = np.bincount(owner * 8 + kind, minlength=8 * count).reshape(count, 8) / np.maximum(lengths, 1)[:, None]
    word = (kind > 0) & (kind < 4)
    joined = np.append(False, word[1:] & word[:-1] & (owner[1:] == owner[:-1])) if len(data) else word
    starts = np.flatnonzero(word & ~joined)
    ends = np.flatnonzero(word & ~np.append(joined[1:], False)) + 1
    small = np.where(kind == 2, data + 32, data).astype(np.uint8)
    ids = (span_hashes(small, starts, ends) >> np.uint64(64 - 15)).astype(np.int64)
    of = owner[starts]
    words = np.maximum(np.bincount(of, minlength=count), 1)
    keys, times = np.unique(of * WORDS + ids, return_counts=True)
    rows, ids = keys // WORDS, keys % WORDS
    most = np.zeros(count)
    np.maximum.at(most, rows, times)
    statistics = np.column_stack(
        [shares[:, 2], shares[:, 3], shares[:, 4], shares[:, 5], shares[:, 6], 1 - np.bincount(rows, minlength=count) / words, np.bincount(of, weights=ends - starts, minlength=count) / words / 20, most / words]
    )
    bins = np.minimum(np.sqrt(np.clip(statistics, 0, 1)) * BINS, BINS - 1).astype(np.int64)
    scale = lambda x: np.minimum(np.log2(np.maximum(x, 0) + 1), BINS - 1).astype(np.int64)
    meta = scale(np.array([-1 if s is None else s for s in sizes], np.float64))
    bins = np.column_stack([bins, scale(lengths), meta]) + WORDS + BINS * np.arange(len(STATISTICS) + 2)
    rows = np.concatenate([rows, np.repeat(np.arange(count), bins.shape[1])])
    ids = np.concatenate([ids, bins.reshape(-1)])
    values = np.concatenate([np.sqrt(times / words[keys // WORDS]), np.full(bins.size, 0.5)]).astype(np.float32)
    order = np.argsort(rows, kind="stable")
    return rows[order], ids[order], values[order]


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 12, rate: float = 0.1, decay: float = 1e-5, seed: int = 5) -> FactorisationMachine:
    """Fit (ids, values, label) examples on the logistic loss by AdaGrad over small batches."""
    rng = np.random.default_rng(seed)
    weights, factors, bias = np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, RANK)), 0.0
    seen_w, seen_f, seen_b = np.full(FEATURES, 1e-3), np.full((FEATURES, RANK), 1e-3), 1e-3
    for _ in range(epochs if examples else 0):
        order = rng.permutation(len(examples))
        for first in range(0, len(order), 64):
            batch = [examples[i] for i in order[first : first + 64]]
            ids, values = np.concatenate([e[0] for e in batch]), np.concatenate([e[1] for e in batch]).astype(np.float64)
            rows = np.repeat(np.arange(len(batch)), [len(e[0]) for e in batch])
            wrong = FactorisationMachine(bias, weights, factors).scores(rows, ids, values, len(batch)) - np.array([e[2] for e in batch])
            own = factors[ids] * values[:, None]
            summed = np.add.reduceat(own, np.searchsorted(rows, np.arange(len(batch))))
            step = wrong[rows] * values / len(batch)
            used, at = np.unique(ids, return_inverse=True)
            for target, seen, slope in ((weights, seen_w, step[:, None]), (factors, seen_f, step[:, None] * (summed[rows] - own))):
                total = np.column_stack([np.bincount(at, weights=c, minlength=len(used)) for c in slope.T])
                total = total.reshape(target[used].shape) + decay * target[used]
                seen[used] += total**2
                target[used] -= rate * total / np.sqrt(seen[used])
            seen_b += wrong.mean() ** 2
            bias -= rate * wrong.mean() / np.sqrt(seen_b)
    return FactorisationMachine(float(bias), weights.astype(np.float32), factors.astype(np.float32))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str, text: str, size: str, label: str, sample: int = 8000) -> FactorisationMachine:
    """Fit on labelled documents: at most about ``sample`` of them, drawn by a hash of ``key``.

    ``size`` is a number from the metadata. Labels other than 0 and 1 are left out;
    without labelled rows every text scores 0.5 or close to it.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64("key"), "key", "label").limit(sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "t"):
                rows, ids, values = features(part["t"].to_pylist(), part["size"].to_pylist())
                cuts = np.searchsorted(rows, np.arange(1, part.num_rows))
                packed = [[x.tobytes() for x in np.split(column, cuts)] for column in (ids.astype(np.int32), values)]
                yield pa.RecordBatch.from_arrays([part["key"], part["label"], pa.array(packed[0], pa.binary()), pa.array(packed[1], pa.binary())], names=["key", "label", "ids", "values"])

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("t"), F.col(size).cast("long").alias("size"))
    rows = texts.join(F.broadcast(drawn), "key").select(F.col("key").cast("long").alias("key"), "label", "t", "size").mapInArrow(encode, "key long, label int, ids binary, values binary").collect()
    rows.sort(key=lambda r: (r["key"], r["label"], bytes(r["ids"])))
    return train([(np.frombuffer(r["ids"], np.int32), np.frombuffer(r["values"], np.float32), r["label"]) for r in rows])


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str, size: str) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, from each whole text; null texts count as empty."""
    fields = [f for f in docs.schema.fields if f.name != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                found = model.scores(*features(part[text].to_pylist(), part[size].to_pylist()), part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.float64())], names=[*part.schema.names, "score"])

    return docs.select([F.col(f"`{f.name}`") for f in fields]).mapInArrow(score, T.StructType([*fields, T.StructField("score", T.DoubleType())]))
