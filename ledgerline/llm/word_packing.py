"""Simple-8b packing of non-negative integers into 64-bit words.

The top four bits of a word select how many values its other 60 bits hold and
how wide each is.  A value that needs more than 60 bits is an escape: its word
holds the value's place in a list of plain 64-bit values.

Values are packed in blocks of ``BLOCK``; each block starts a new word and its
word offset is stored, so blocks decode on their own, and all words with the
same selector decode in one step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# How many values a word holds, by selector; 60 // count is their width in bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
ESCAPE = 14
BLOCK = 4096


@dataclass
class Packed:
    """``offsets[k]`` is the first word of block ``k``; ``size`` values in all."""

    words: np.ndarray
    offsets: np.ndarray
    escapes: np.ndarray
    size: int


def selectors_that_fit(values: np.ndarray) -> np.ndarray:
    """For each position, the selector that takes the most values from there on.

    If a count fits, all smaller ones do, so the number of counts that fit is
    the answer.  The largest of the next ``n`` values grows from smaller windows.
    """
    if not len(values) or values.max() < 2**32:
        values = values.astype(np.uint32)

    def ahead(window: np.ndarray, by: int) -> np.ndarray:
        return np.concatenate([window[by:], np.zeros(min(by, len(window)), window.dtype)])

    largest, size = values, 1
    fitting = np.zeros(len(values), np.int8)
    for count in sorted(set(COUNTS.tolist())):
        while size < count:
            step = min(size, count - size)
            largest = np.maximum(largest, ahead(largest, step))
            size += step
        width = 60 // count
        fitting += (largest < 2**width) if width < 32 or values.dtype == np.uint64 else True
    return (ESCAPE - fitting).astype(np.int8)


def pack(values: np.ndarray) -> Packed:
    values = np.ascontiguousarray(values, np.uint64)
    blocks = -(-len(values) // BLOCK)
    room = BLOCK + int(COUNTS[0])  # zeros after each block fill up its last word
    padded = np.zeros((blocks, room), np.uint64)
    ends = np.minimum(BLOCK, len(values) - BLOCK * np.arange(blocks))
    inside = np.arange(room) < ends[:, None]
    padded[inside] = values
    flat = padded.ravel()

    selector = selectors_that_fit(flat)

    # All blocks advance together, a word at a time.
    start = np.arange(blocks) * room
    stop, at, taken = start + ends, start.copy(), []
    open_blocks = np.arange(blocks)
    while len(open_blocks):
        taken.append(at[open_blocks])
        at[open_blocks] += COUNTS[selector[at[open_blocks]]]
        open_blocks = open_blocks[at[open_blocks] < stop[open_blocks]]
    firsts = np.sort(np.concatenate(taken)) if taken else np.empty(0, np.int64)

    chosen = selector[firsts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(ESCAPE):
        own = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s] if len(own) else 0):
            words[own] |= flat[firsts[own] + k] << np.uint64(k * (60 // COUNTS[s]))
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return Packed(words, np.searchsorted(firsts, start), flat[firsts[escaped]], len(values))


def unpack(packed: Packed) -> np.ndarray:
    selectors = (packed.words >> np.uint64(60)).astype(np.int64)
    held = COUNTS[selectors]
    # A block's last word may hold fill; the next block starts right after its own values.
    before = np.cumsum(held) - held
    starts = packed.offsets.astype(np.int64)
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(selectors))))
    place = before - before[starts][block] + block * BLOCK if len(starts) else before
    values = np.zeros(len(starts) * BLOCK + int(COUNTS[0]), np.uint64)
    limit = (block + 1) * BLOCK
    for s in range(ESCAPE):
        own = np.flatnonzero(selectors == s)
        width = 60 // int(COUNTS[s])
        for k in range(COUNTS[s] if len(own) else 0):
            real = own[place[own] + k < limit[own]]
            values[place[real] + k] = (packed.words[real] >> np.uint64(k * width)) & np.uint64(2**width - 1)
    own = np.flatnonzero(selectors == ESCAPE)
    values[place[own]] = packed.escapes[(packed.words[own] & np.uint64(2**60 - 1)).astype(np.int64)]
    return values[: packed.size]
