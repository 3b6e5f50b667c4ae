"""Finding 64-bit fingerprints within a Hamming radius by comparing bit planes.

Fingerprints are stored vertically: plane ``p`` packs bit ``p`` of 64
fingerprints into one word, so one logical operation updates 64 distances.
"""

from __future__ import annotations

import numpy as np

QUERIES_AT_ONCE = 512
DENSE_PLANES = 24


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of packed words; word ``w`` of row ``p`` has bit ``p`` of fingerprints ``64 w`` to ``64 w + 63``."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _count(counters: list[np.ndarray], over: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add two planes of differences to the bitwise counters by carry-save addition; return lanes that overflowed."""
    if not counters:
        return over | first | second
    half = counters[0] ^ first
    carry = (counters[0] & first) | (half & second)
    counters[0] = half ^ second
    for k in range(1, len(counters)):
        counters[k], carry = counters[k] ^ carry, counters[k] & carry
    return over | carry


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int):
    """Yield index arrays ``(i, j)`` of all pairs with at most ``radius`` differing bits, a strip of ``left`` at a time.

    The counters start so high that they overflow at ``radius + 1`` differences.
    After the first planes, words whose 64 lanes have all overflowed are dropped.
    """
    planes = bit_planes(right)
    width, words = radius.bit_length(), planes.shape[1]
    start = (1 << width) - 1 - radius
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    for low in range(0, len(left), QUERIES_AT_ONCE):
        strip = left[low : low + QUERIES_AT_ONCE].astype("<u8")
        masks = bit_planes(strip)  # only its bits are needed, one full word per query and plane
        masks = np.unpackbits(np.ascontiguousarray(masks).view(np.uint8), axis=1, bitorder="little")[:, : len(strip)].astype(np.uint64) * ones
        shape = (len(strip), words)
        counters = [np.full(shape, ones if start >> k & 1 else 0, np.uint64) for k in range(width)]
        over = np.zeros(shape, np.uint64)
        for p in range(0, DENSE_PLANES, 2):
            over = _count(counters, over, planes[p] ^ masks[p][:, None], planes[p + 1] ^ masks[p + 1][:, None])
        q, w = np.nonzero(over != ones)
        counters, over = [c[q, w] for c in counters], over[q, w]
        for p in range(DENSE_PLANES, 64, 2):
            over = _count(counters, over, planes[p][w] ^ masks[p][q], planes[p + 1][w] ^ masks[p + 1][q])
            if p % 8 == 6:
                open_ = over != ones
                q, w, over, counters = q[open_], w[open_], over[open_], [c[open_] for c in counters]
        hits = np.unpackbits(np.ascontiguousarray(~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = np.nonzero(hits)
        i, j = q[row] + low, w[row] * 64 + lane
        inside = j < len(right)
        yield i[inside], j[inside]


def lowest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the lowest node that the links ``(i, j)`` connect it to."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[i], labels[j])
        new = labels.copy()
        for ends in (i, j, labels[i], labels[j]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new
