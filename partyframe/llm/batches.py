"""NumPy helpers over batches of texts: bounded slices, word spans and span hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with up to ``limit`` bytes of text and ``rows`` rows each; a longer text stands alone, whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = min(max(start + 1, int(np.searchsorted(ends, before + limit, "right"))), start + rows)
        yield batch.slice(start, stop - start)
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can serve as a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal spans wherever they stand.

    Prefix sums of byte * base**position give every span in two look-ups; the
    inverse power takes the position out again.
    """
    n = len(data) + 1
    powers = np.full(n, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    powers[1:] = _INVERSE
    np.multiply.accumulate(powers, out=powers)
    return mix((sums[ends] - sums[starts]) * powers[starts] + (ends - starts).astype(np.uint64))


def lowering_table(blanks: Iterable[int], breaks: Iterable[int] = ()) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and turns ``blanks`` into spaces and ``breaks`` into full stops."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for b in blanks:
        table[b] = 32
    for b in breaks:
        table[b] = 46
    return bytes(table)


def blank_chunks(data: bytes, limit: int = 4 << 20) -> Iterator[bytes]:
    """Parts of about ``limit`` bytes, cut only at spaces; a longer word stays whole."""
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + limit)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop]
        start = stop
