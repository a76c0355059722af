"""Fingerprints of texts from content-defined chunks.

A gear hash over the last 32 bytes sets the chunk boundaries, so an edit moves
only those near it. Boundaries are normalised: hard to meet in short chunks,
easy in long ones. A fingerprint is the set of a text's chunk digests with their
lengths, and two texts are alike as far as the shorter lies in the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.llm.batches import mix, span_hashes, text_slices
from partyframe.llm.storage import materialise

#: Bytes in a chunk: at least, until boundaries get easier, at most. The gear hash sees 32 bytes, all of the same chunk.
SHORTEST, NORMAL, LONGEST = 32, 96, 256
#: A boundary follows a byte whose hash is below these, before and after NORMAL bytes.
HARD, EASY = 1 << (32 - 7), 1 << (32 - 5)
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash h = 2 h + gear[byte] of the last 32, by doubling the span five times."""
    h = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        if len(h) > span:
            h[span:] = h[span:] + (h[:-span] << np.uint32(span))
    return h


def chunk(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of each chunk of the texts that lie at ``starts`` to ``ends`` in ``data``."""
    hashes = gear_hashes(data)
    hard, easy = (np.append(np.flatnonzero(hashes < below), len(data) + LONGEST) for below in (HARD, EASY))
    at, live, found = starts.copy(), np.flatnonzero(starts < ends), []
    while len(live):  # the next chunk of every text that has one
        start, end = at[live], ends[live]
        first = hard[np.searchsorted(hard, start + SHORTEST - 1)] + 1
        later = np.minimum(easy[np.searchsorted(easy, start + NORMAL - 1)] + 1, start + LONGEST)
        stop = np.minimum(np.where(first < start + NORMAL, first, later), end)
        found.append((live, start, stop))
        at[live] = stop
        live = live[stop < end]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(c) for c in zip(*found))


def chunk_sets(texts: list[str]) -> list[np.ndarray]:
    """For each text the sorted set of its chunks: digest * 256 + length - 1, in 40 bits."""
    raw = [t.encode() for t in texts]
    ends = np.cumsum([len(r) for r in raw])
    data = np.frombuffer(b"".join(raw), np.uint8)
    text, start, stop = chunk(data, ends - [len(r) for r in raw], ends)
    keys = (span_hashes(data, start, stop) >> np.uint64(32)) << np.uint64(8) | (stop - start - 1).astype(np.uint64)
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    if len(keys):
        new = np.append(True, (text[1:] != text[:-1]) | (keys[1:] != keys[:-1]))
        text, keys = text[new], keys[new]
    return np.split(keys, np.searchsorted(text, np.arange(1, len(texts))))


def likeness(one: set[int], other: set[int]) -> float:
    """The share of the shorter text's chunks, by length, that the other has too; 1 for two empty texts, 0 for one."""
    if not one or not other:
        return float(one == other)
    size = lambda chunks: sum((c & 255) + 1 for c in chunks)
    return size(one & other) / min(size(one), size(other))


def edited(text: str, after: str) -> str:
    """``text`` with its last half replaced by as much of ``after``, or all of it."""
    half = len(text) // 2
    return text[: len(text) - half] + after[:half]


def _compared(keys: list[int | None], texts: list[str], after: list[str]) -> dict[str, list]:
    changed = [edited(t, a) for t, a in zip(texts, after)]
    known: dict[str, int] = {}
    for t in [*texts, *after, *changed]:
        known.setdefault(t, len(known))
    chunks = chunk_sets(list(known))
    prints = [c.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex() for c in chunks]
    sets = [set(c.tolist()) for c in chunks]
    own, then, new = ([known[t] for t in each] for each in (texts, after, changed))
    return {
        "key": keys,
        "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
        "fingerprint": [prints[i] for i in own],
        "edited_fingerprint": [prints[i] for i in new],
        "near_edited": [likeness(sets[i], sets[j]) for i, j in zip(own, new)],
        "near_next": [likeness(sets[i], sets[j]) for i, j in zip(own, then)],
    }


_COLUMNS = "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_FIELDS = [("key", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
_ENDS = [("part", pa.int64()), ("head", pa.string()), ("tail", pa.string())]


def fingerprint_with_edits(spark: SparkSession, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The fingerprint of every text, and of an edited copy that takes its last half from the next document.

    The next document is the one with the next smaller ``key``; after the last comes
    the first. Null texts are empty. Rows with equal keys follow in the order of
    their texts' hashes, rows without a key come last. Texts are dealt out and sorted
    once: each partition leaves its last document to be joined with the first of the
    next one.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, head, key, last = pa.schema(_FIELDS + _ENDS), None, None, None
        for batch in batches:
            for part in text_slices(batch, "t"):
                keys, texts = part["key"].to_pylist(), [t or "" for t in part["t"].to_pylist()]
                if last is None:
                    head = texts[0]
                else:
                    keys, texts = [key, *keys], [last, *texts]
                key, last = keys[-1], texts[-1]
                if len(texts) > 1:
                    rows = _compared(keys[:-1], texts[:-1], texts[1:])
                    yield pa.RecordBatch.from_pydict(rows | {name: [None] * (len(texts) - 1) for name, _ in _ENDS}, schema)
        if last is not None:
            yield pa.RecordBatch.from_pylist([{"key": key, "part": TaskContext.get().partitionId(), "head": head, "tail": last}], schema)

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(_compared(*(batch[c].to_pylist() for c in ("key", "tail", "after"))), pa.schema(_FIELDS))

    order = F.col("key").desc_nulls_last(), F.xxhash64("t")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("t")).repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialise(spark, rows.mapInArrow(compare, f"{_COLUMNS}, part long, head string, tail string"), "fingerprints")
    ends = found.where("part is not null")
    parts = sorted(r[0] for r in ends.select("part").collect())  # one number for each partition
    following = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part long, then long")
    pairs = ends.select("key", "part", "tail").join(following, "part").join(ends.select(F.col("part").alias("then"), F.col("head").alias("after")), "then")
    return found.where("part is null").drop("part", "head", "tail").union(pairs.select("key", "tail", "after").mapInArrow(join_ends, _COLUMNS))
