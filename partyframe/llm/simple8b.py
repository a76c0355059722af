"""Simple-8b: runs of small numbers packed into 64-bit words.

The top four bits of a word select how many numbers the other 60 bits hold, and
how wide each is. A number of more than 60 bits follows an escape word in full.
Blocks of a fixed count of numbers are coded on their own, so that both ways
work on all blocks at once.
"""

from __future__ import annotations

import numpy as np

#: (numbers in a word, bits of each) by selector.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = 15
BLOCK = 1024

_COUNTS = np.array([n for n, _ in LAYOUTS] + [0, 1])


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of unsigned 64-bit ``numbers``, and where each block of ``BLOCK`` numbers begins among them."""
    numbers = np.ascontiguousarray(numbers, np.uint64)
    total = len(numbers)
    blocks = -(-total // BLOCK)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.minimum(np.arange(1, blocks + 1) * BLOCK, total)
    widths = np.full((blocks, BLOCK + LAYOUTS[0][0]), 255, np.uint8)  # no word reaches over the end of its block
    flat = np.full(blocks * BLOCK, 255, np.uint8)
    flat[:total] = np.frexp(numbers.astype(np.float64))[1]
    widths[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    widest, reach = {1: widths}, 1  # by count: the bits that so many numbers need from each place on
    choice = np.full((blocks, BLOCK), ESCAPE, np.int8)
    for selector in range(len(LAYOUTS) - 1, -1, -1):  # the densest that fits stays
        count, bits = LAYOUTS[selector]
        if count > reach:
            half = max(n for n in widest if 2 * n >= count)
            widest[count] = np.maximum(widest[half][:, : half - count or None], widest[half][:, count - half :])
            reach = count
        fits = widest[count][:, :BLOCK] <= bits
        if not fits.any():
            break
        choice[fits] = selector
    choice = choice.reshape(-1)
    heads = np.zeros(total, bool)
    at, live = np.arange(blocks) * BLOCK, np.arange(blocks)
    while len(live):  # one word of every unfinished block in each step
        start = at[live]
        heads[start] = True
        at[live] = start + _COUNTS[choice[start]]
        live = live[at[live] < ends[live]]
    start = np.flatnonzero(heads)
    chosen = choice[start]
    size = 1 + (chosen == ESCAPE)
    slot = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(chosen == selector)
        if len(own):
            first, word = start[own], np.full(len(own), selector << 60, np.uint64)
            for i in range(count):
                word |= numbers[first + i] << np.uint64(i * bits)
            words[slot[own]] = word
    own = np.flatnonzero(chosen == ESCAPE)
    words[slot[own]] = np.uint64(ESCAPE) << np.uint64(60)
    words[slot[own] + 1] = numbers[start[own]]
    return words, slot[np.searchsorted(start, np.arange(blocks) * BLOCK)]


def decode(words: np.ndarray, blocks: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` numbers that ``encode`` packed into ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int8)
    escapes = np.flatnonzero(selectors == ESCAPE)
    if len(escapes):  # a number in full may look like an escape itself: read those of each block in turn
        raw = np.zeros(len(words), bool)
        for i in escapes.tolist():
            if not raw[i]:
                raw[i + 1] = True
        heads = np.flatnonzero(~raw)
    else:
        heads = np.arange(len(words))
    chosen = selectors[heads]
    counts = _COUNTS[chosen]
    place = np.cumsum(counts) - counts
    numbers = np.zeros(total, np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(chosen == selector)
        if len(own):
            word, first = words[heads[own]], place[own]
            for i in range(count):
                numbers[first + i] = word >> np.uint64(i * bits) & np.uint64((1 << bits) - 1)
    own = np.flatnonzero(chosen == ESCAPE)
    numbers[place[own]] = words[heads[own] + 1]
    return numbers
