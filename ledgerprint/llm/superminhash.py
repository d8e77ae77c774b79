"""SuperMinHash signatures of many sets at a time.

Each element brings a random number and a slot for every level, where the slots over all
levels are a permutation; a slot keeps the smallest level-plus-number that any element
brings to it.  Compared with independent hashes this lowers the variance of the share of
equal slots, which estimates the Jaccard similarity.  Values of later levels are larger, so
a set is finished as soon as all of its slots are filled.
"""

from __future__ import annotations

import numpy as np

SLOTS = 128
_EMPTY = np.uint32(0xFFFFFFFF)
#: Elements worked on at a time; each may need a permutation of SLOTS bytes.
CHUNK = 100_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit integers from 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _signed(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    signatures = np.full(len(sizes) * SLOTS, _EMPTY)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = None
    for level in range(SLOTS):
        drawn = mixed(elements + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        number = (drawn >> np.uint64(39)).astype(np.uint32) | np.uint32(level << 25)
        pick = level + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(SLOTS - level) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, level]
        np.minimum.at(signatures, owner * SLOTS + slot, number)
        open_sets = (signatures.reshape(-1, SLOTS) == _EMPTY).any(axis=1)
        still = open_sets[owner]
        if not still.any():
            break
        if order is None:
            order = np.tile(np.arange(SLOTS, dtype=np.uint8), (int(still.sum()), 1))
            order[np.arange(len(order)), pick[still]] = 0
        elif not still.all():
            order = order[still]
        elements, owner = elements[still], owner[still]
    return signatures.reshape(-1, SLOTS)


def signatures(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of SLOTS 32-bit values for each set.

    ``elements`` holds the sets' distinct 64-bit hashes one set after the other, ``sizes``
    how many each has.  An empty set's values are all the largest one.
    """
    ends = np.cumsum(sizes)
    out, first, at = [], 0, 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, at + CHUNK, "right")))
        end = int(ends[last - 1])
        out.append(_signed(elements[at:end].view(np.uint64), sizes[first:last]))
        first, at = last, end
    return np.concatenate(out) if out else np.empty((0, SLOTS), np.uint32)


def bands(signed: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` slots; sets that agree in a band share its key."""
    parts = signed.reshape(len(signed), -1, rows).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, parts.shape[1] + 1, dtype=np.uint64), parts.shape[:2])
    for r in range(rows):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, r])
    return key.view(np.int64)
