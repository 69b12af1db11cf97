"""Finding passages that start at several places of a byte array, by putting suffixes in order.

Suffixes are ordered by their first ``DEPTH`` bytes.  Longer ties are settled by ranks that were computed before for the
places of a difference cover: from any two places, some equal distance below ``PERIOD`` leads to two places of the cover.
"""

from __future__ import annotations

import numpy as np

PERIOD, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
DEPTH = 32


def _distances() -> np.ndarray:
    """For two places modulo the period, the smallest distance from both to places of the cover."""
    place = np.arange(PERIOD)
    covered = np.isin((place[:, None] + place) % PERIOD, COVER)
    return (covered[:, None, :] & covered[None, :, :]).argmax(2)


DISTANCE = _distances()


def _ranks(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks; equal pairs have equal ranks."""
    return np.unique((first.astype(np.uint64) << np.uint64(32)) | then.astype(np.uint64), return_inverse=True)[1]


def short_ranks(data: np.ndarray) -> np.ndarray:
    """The rank of the ``DEPTH`` bytes at every place that has so many after it."""
    words = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | data[k : k + len(words)]
    ranks = np.unique(words, return_inverse=True)[1]
    for width in (8, 16):
        ranks = _ranks(ranks[:-width], ranks[width:])
    return ranks


def cover_ranks(short: np.ndarray, size: int, length: int) -> np.ndarray:
    """The rank of at least ``length`` bytes at the cover's places below ``size``; other places hold 0."""
    places = (np.arange(0, size, PERIOD)[:, None] + COVER).ravel()
    places = places[places < size]
    ranks = short[places]
    for further in range(DEPTH, length, DEPTH):
        ranks = _ranks(ranks, short[places + further])
    out = np.zeros(size, np.int64)
    out[places] = ranks
    return out


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts``, whether its ``length`` bytes (``DEPTH`` at least) also begin at another of them."""
    found = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return found
    size = len(data) + PERIOD
    short = short_ranks(np.append(data, np.zeros(PERIOD + length + 2 * DEPTH, np.uint8)))
    cover = cover_ranks(short, size, length)
    order = np.argsort(short[starts], kind="stable")
    group = short[starts[order]]
    active = np.arange(len(order))
    random = np.random.default_rng(0)
    while True:  # each round parts every group of ties at one of its members
        new = np.append(True, group[1:] != group[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(group)))
        tied = np.repeat(sizes > 1, sizes)
        if not tied.any():
            break
        pivot = np.repeat(first + (random.random(len(first)) * sizes).astype(np.int64), sizes)[tied]
        number = np.repeat(np.arange(len(first)), sizes)[tied]
        at, other = starts[order[active[tied]]], starts[order[active[pivot]]]
        ahead = DISTANCE[at % PERIOD, other % PERIOD]
        part = 3 * number + 1 + np.sign(cover[at + ahead] - cover[other + ahead])
        active = active[tied]
        again = np.argsort(part, kind="stable")
        order[active] = order[active[again]]
        part = part[again]
        open_ = part % 3 != 1  # the others equal the chosen member over the whole length
        active, group = active[open_], part[open_]
        if not len(group):
            break
    left, right = starts[order[:-1]], starts[order[1:]]
    same = np.ones(len(left), bool)
    for k in [*range(0, length - DEPTH, DEPTH), length - DEPTH]:
        same &= short[left + k] == short[right + k]
    found[order[:-1][same]] = found[order[1:][same]] = True
    return found
