"""Near duplicates by SimHash fingerprints.

Equal fingerprints collapse first. The rest are found by the general pigeonhole
principle: the 64 bits are dealt into m parts, and two fingerprints within
``max_bits`` of each other must agree within t_i bits in some part i whenever the
t_i add up to max_bits - m + 1. Bits that go together share a part, and the t_i
come from a dynamic programme over candidate counts estimated on a bounded sample;
the sample decides only how fast the search is, never what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.llm.batches import text_slices
from partyframe.llm.components import connected_components
from partyframe.llm.storage import materialise

SEED = 42
#: Fingerprints compared in one piece; a larger group is dealt out as pairs of such blocks.
BLOCK = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(key, print) of every row; the fingerprint is held as a signed 64-bit number."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "t"):
                prints = np.array([fingerprint(t, shingle) for t in part["t"].to_pylist()], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part["key"], pa.array(prints)], names=["key", "print"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("t"))
    return rows.mapInArrow(encode, "key long, print long")


def plan_masks(sample: np.ndarray, total: int, max_bits: int) -> list[int]:
    """The bit masks to group fingerprints by, so that any two within ``max_bits`` agree under at least one.

    ``sample``: distinct fingerprints; ``total``: how many there are in all. A part
    with tolerance t gives one mask for every way to leave t of its bits out.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    centred = bits - bits.mean(axis=0)
    alike = np.abs(centred.T @ centred)
    scale = (total / max(len(sample), 1)) ** 2 / 2

    def masks_of(part: list[int], t: int) -> list[int]:
        return [sum(1 << b for b in part if b not in out) for out in combinations(part, t)]

    def cost(part: list[int], t: int) -> float:
        if t < 0:
            return 0.0
        masks = masks_of(part, t)
        tried = masks[:: max(1, len(masks) // 8)]
        pairs = 0.0
        for mask in tried:
            same = np.unique(sample & np.uint64(mask), return_counts=True)[1].astype(np.float64)
            # pairs within the sample, or what an even spread would give where the sample shows none
            pairs += max((same * (same - 1)).sum() * scale, total**2 / 2 / 2.0 ** (len(part) - t))
        return len(masks) * (20.0 * total + pairs / len(tried))  # a row dealt out costs about as much as 20 comparisons

    best: tuple[float, list[int]] = (np.inf, [])
    for m in range(1, max_bits + 3):
        free, parts = list(range(64)), []
        for i in range(m):
            size = len(free) // (m - i)
            part = [free.pop(0)]
            while len(part) < size:
                nearest = max(free, key=lambda b: alike[part, b].sum())
                free.remove(nearest)
                part.append(nearest)
            parts.append(part)
        states: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            costs = {t: cost(part, t) for t in range(-1, min(2, max_bits) + 1)}
            after: dict[int, tuple[float, list[int]]] = {}
            for spent, (c, ts) in states.items():
                for t, extra in costs.items():
                    if spent + t not in after or c + extra < after[spent + t][0]:
                        after[spent + t] = (c + extra, [*ts, t])
            states = after
        found = states.get(max_bits - m + 1)
        if found and found[0] < best[0]:
            best = (found[0], [mask for part, t in zip(parts, found[1]) if t >= 0 for mask in masks_of(part, t)])
    return best[1]


def _tree(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that join what is within ``max_bits`` in one group, each fingerprint reached once."""
    left, a, b = np.arange(len(prints)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            if near.any():
                a += [at] * int(near.sum())
                b += left[near].tolist()
                queue += left[near].tolist()
                left = left[~near]
    return a, b


def _links(probe: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``probe``: small runs all at once, larger ones each by a search tree."""
    starts = np.flatnonzero(np.r_[True, probe[1:] != probe[:-1]])
    sizes = np.diff(np.r_[starts, len(probe)])
    small = np.repeat(sizes <= 16, sizes)
    run = np.repeat(np.arange(len(starts)), sizes)
    a, b = [], []
    for k in range(1, min(16, len(probe))):
        near = np.flatnonzero(small[k:] & (run[k:] == run[:-k]))
        near = near[np.bitwise_count(prints[near] ^ prints[near + k]) <= max_bits]
        a.append(nodes[near])
        b.append(nodes[near + k])
    for i in np.flatnonzero(sizes > 16):
        own = slice(starts[i], starts[i] + sizes[i])
        x, y = _tree(prints[own], max_bits)
        a.append(nodes[own][x])
        b.append(nodes[own][y])
    return (np.concatenate(a), np.concatenate(b)) if a else (nodes[:0], nodes[:0])


def near_duplicate_components(spark: SparkSession, docs: DataFrame, key: str, text: str, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(key, print, component): rows whose fingerprints are linked, directly or through others, share the smallest key among them.

    Two rows are linked if their fingerprints differ in ``max_bits`` bits or fewer.
    A null or empty text has fingerprint 0 and is linked like any other; a row
    without a key has no component. Repeated rows stay.
    """
    prints = materialise(spark, fingerprints(docs, key, text, shingle), "prints")
    distinct = materialise(spark, prints.where("key is not null").groupBy("print").agg(F.min("key").alias("node")), "distinct-prints")
    total = distinct.count()
    sample = np.array([r[0] for r in distinct.select("print").orderBy(F.xxhash64("print")).limit(4096).collect()], np.int64).view(np.uint64)
    masks = plan_masks(sample, total, max_bits) if total else [0]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    values = F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed])
    dealt = distinct.select("node", "print", F.posexplode(values).alias("mask", "value"))
    crowded = dealt.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK).select("mask", "value", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.expr("transform(filter(sequence(0, blocks - 1), x -> x != own), x -> struct(least(x, own) as i, greatest(x, own) as j))")
    dealt = (
        dealt.join(crowded, ["mask", "value"], "left")
        .withColumn("own", block)
        .withColumn("pair", F.explode(F.when(F.col("blocks") > 1, others).otherwise(F.expr("array(struct(0 as i, 0 as j))"))))
        .select("node", "print", F.xxhash64("mask", "value", "pair.i", "pair.j").alias("probe"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3

        def out(columns: list[np.ndarray]) -> pa.RecordBatch:
            a, b = _links(columns[0], columns[1].view(np.uint64), columns[2], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            if batch.num_rows:
                rest = [np.concatenate([old, batch[c].to_numpy()]) for old, c in zip(rest, ("probe", "print", "node"))]
                cut = int(np.searchsorted(rest[0], rest[0][-1]))  # the last run may go on in the next batch
                if cut:
                    yield out([c[:cut] for c in rest])
                    rest = [c[cut:] for c in rest]
        if len(rest[0]):
            yield out(rest)

    links = dealt.repartition("probe").sortWithinPartitions("probe").mapInArrow(link, "a long, b long")
    components = connected_components(spark, links)
    of_print = distinct.join(components, distinct["node"] == components["node"], "left").select("print", F.coalesce("component", distinct["node"]).alias("component"))
    return prints.join(of_print, "print", "left").select("key", "print", F.when(F.col("key").isNotNull(), F.col("component")).alias("component"))
