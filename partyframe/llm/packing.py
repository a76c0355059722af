"""Packing tokenised documents into sequences of a fixed length.

A grouping genetic algorithm works on whole sequences: a child takes well-filled
sequences from one parent, drops what they hold twice from the other, and
best-fits the displaced documents. Pieces are dealt by a hash into groups of
bounded size. Each group evolves on several islands, whose best packings move on
to the next island between epochs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partyframe.llm.batches import text_slices
from partyframe.llm.storage import materialise
from partyframe.llm.tokens import KEPT_WORDS, encoder

#: Pieces in one group, on average.
GROUP = 8192


def cut_pieces(docs: DataFrame, key: str, text: str, vocabulary: str, end_id: int, length: int, keep_words: int = KEPT_WORDS) -> DataFrame:
    """(key, piece, start, length, ids_crc32): the token ids of each text and ``end_id``, cut from the end into pieces of ``length``; only the first may be shorter.

    ``keep_words``: how many words each Python worker remembers, for speed alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = encoder(vocabulary, keep_words), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch, "t"):
                rows = []
                for k, ids in zip(part["key"].to_pylist(), tokens.encode(part["t"].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % length or length, n + 1, length)]
                    rows += [(k, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], names=["key", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("t"))
    return rows.mapInArrow(encode, "key long, piece int, start long, length long, ids_crc32 long")


class _Stock:
    """Items by size, to take the one or two that fill a room best."""

    def __init__(self, sizes: np.ndarray, items: np.ndarray, capacity: int):
        order = items[np.argsort(sizes[items], kind="stable")]
        self.items, ends = order.tolist(), np.cumsum(np.bincount(sizes[items], minlength=capacity + 1))
        self.ends, self.left = ends.tolist(), np.diff(ends, prepend=0)
        self._count()

    def _count(self) -> None:
        """``below``: the largest size in stock up to each size, 0 for none."""
        self.below = np.maximum.accumulate(np.where(self.left > 0, np.arange(len(self.left)), 0))

    def take(self, size: int) -> int:
        self.left[size] -= 1
        if not self.left[size]:
            self._count()
        return self.items[self.ends[size] - 1 - int(self.left[size])]

    def best(self, room: int) -> list[int]:
        """The sizes of the one or two items that leave the least room; one alone where it is as good."""
        one = int(self.below[room])
        if one in (0, room):
            return [one] if one else []
        sizes = np.flatnonzero(self.left[: one + 1])
        second = self.below[np.minimum(room - sizes, sizes)]
        second[(second == sizes) & (self.left[sizes] < 2)] = 0
        at = int(np.argmax(np.where(second > 0, sizes + second, 0)))
        return [int(sizes[at]), int(second[at])] if second[at] and sizes[at] + second[at] > one else [one]


def best_fit(sizes: np.ndarray, items: np.ndarray, free: list[int], capacity: int, rng: np.random.Generator | None = None) -> np.ndarray:
    """Put ``items`` where they leave the least room: first in the bins with ``free`` room, then in new ones, each begun with the largest item left.

    Every room is filled with the best one or two items until none fits. ``rng`` lets some new bins begin with any item, so
    that packings differ. Returns each item's bin.
    """
    whole = items[sizes[items] == capacity]  # each fills a bin
    stock, placed = _Stock(sizes, items[sizes[items] < capacity], capacity), dict(zip(whole.tolist(), range(len(free), len(free) + len(whole))))

    def fill(b: int, room: int) -> None:
        while room and (found := stock.best(room)):
            for size in found:
                placed[stock.take(size)] = b
                room -= size

    for b in sorted(range(len(free)), key=free.__getitem__):
        if len(placed) < len(items):
            fill(b, free[b])
    b = len(free) + len(whole)
    while len(placed) < len(items):
        lead = int(stock.below[-1])
        if rng is not None and rng.random() < 0.1:
            lead = int(rng.choice(np.flatnonzero(stock.left)))
        placed[stock.take(lead)] = b
        fill(b, capacity - lead)
        b += 1
    return np.array([placed[i] for i in items.tolist()], np.int64)


def _quality(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then fuller ones."""
    fill = np.bincount(bins, weights=sizes)
    fill = fill[fill > 0] / capacity
    return -len(fill), float((fill**2).mean())


def crossover(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of ``one`` with some of the fullest bins of ``other``.

    What these hold twice breaks up bins of ``one``. The emptiest bins and a few others break up too,
    and all displaced items are fitted in anew.
    """
    fill, own = np.bincount(other, weights=sizes), np.bincount(one, weights=sizes)
    full = np.flatnonzero(fill >= np.quantile(fill[fill > 0], 0.5))
    taken = np.isin(other, rng.choice(full, max(1, len(full) // 20), replace=False))
    used = np.flatnonzero(own)
    emptiest = used[np.argsort(own[used])][: max(2, len(used) // 20)]
    broken = np.isin(one, np.concatenate([one[taken], emptiest, rng.choice(used, max(1, len(used) // 20))]))
    displaced = np.flatnonzero(broken & ~taken)
    child = np.where(taken, other + len(own), one)
    kept = ~broken | taken
    _, numbers = np.unique(child[kept], return_inverse=True)
    child[kept] = numbers
    free = (capacity - np.bincount(numbers, weights=sizes[kept])).astype(np.int64).tolist() if kept.any() else []
    child[displaced] = best_fit(sizes, displaced, free, capacity)
    return child


def evolve(sizes: np.ndarray, elite: np.ndarray | None, capacity: int, seed: int, generations: int = 200, population: int = 6) -> np.ndarray:
    """The best packing (a bin for each item) after some generations, or as soon as no packing can have fewer bins."""
    rng, items = np.random.default_rng(seed), np.arange(len(sizes))
    least = -(-int(sizes.sum()) // capacity)
    people = [best_fit(sizes, items, [], capacity) if elite is None else elite]
    ranked = [(_quality(sizes, people[0], capacity), 0)]
    while -ranked[0][0][0] > least and len(people) < population:
        people.append(best_fit(sizes, items, [], capacity, rng))
        ranked = sorted(((_quality(sizes, p, capacity), i) for i, p in enumerate(people)), reverse=True)
    for _ in range(generations):
        if -ranked[0][0][0] <= least:
            break
        one, other = (people[i] for i in rng.permutation(len(people))[:2])
        child = crossover(sizes, one, other, capacity, rng)
        score = _quality(sizes, child, capacity)
        if score > ranked[-1][0]:
            people[ranked[-1][1]] = child
            ranked = sorted([*ranked[:-1], (score, ranked[-1][1])], reverse=True)
    return people[ranked[0][1]]


def pack(spark: SparkSession, pieces: DataFrame, length: int, islands: int = 2, epochs: int = 2) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence of ``length`` tokens each lies in, and where, without gaps.

    Needs a column ``length`` of 1 to ``length``. Columns named ``row_id``, ``sequence_id`` or ``offset`` are
    replaced; the other columns pass through.
    An empty table gives an empty result. Repeated rows are packed as often as they
    occur.
    """
    rows = materialise(spark, pieces.drop("sequence_id", "offset").withColumn("row_id", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(rows.count() / GROUP))
    state = rows.select("row_id", F.col("length").alias("size"), F.pmod(F.xxhash64("row_id"), F.lit(groups)).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.lit(None).cast("long").alias("bin"))

    def epoch_of(epoch: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def live(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("row_id", ignore_index=True)
            island = int(rows["island"].iloc[0])
            elite = None if rows["bin"].isna().any() else rows["bin"].to_numpy(np.int64)
            rows["bin"] = evolve(rows["size"].to_numpy(np.int64), elite, length, seed=1000 * epoch + island)
            rows["island"] = (island + 1) % islands  # the best packing moves on to the next island
            return rows

        return live

    for epoch in range(epochs):
        state = materialise(spark, state.groupBy("group", "island").applyInPandas(epoch_of(epoch), state.schema), "islands")
    bins = state.groupBy("group", "island", "bin").agg(F.sum("size").alias("fill")).groupBy("group", "island").agg(F.count(F.lit(1)).alias("bins"), F.sum(F.col("fill") * F.col("fill")).alias("squares"))
    best = bins.groupBy("group").agg(F.max_by("island", F.struct(-F.col("bins"), "squares", "island")).alias("island"))
    chosen = state.join(best, ["group", "island"], "left_semi").select("row_id", (F.col("group") * (1 << 32) + F.col("bin")).alias("sequence_id"))
    placed = rows.join(chosen, "row_id")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row_id").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("row_id")
