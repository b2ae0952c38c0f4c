"""Suffix arrays by two-stage sorting, and runs of text shared by 50 bytes."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` (bytes), ordered by their first
    ``depth`` bytes at least.

    Only suffixes smaller than their successor are compared directly. Every
    other suffix is its first byte followed by a smaller suffix, so a scan
    over the buckets of equal first bytes, in order, finds it behind the
    suffix that follows it.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    after = np.append(data[1:].astype(np.int16), -1)
    change = np.flatnonzero(np.append(data[:-1] != data[1:], True))
    follow = change[np.searchsorted(change, np.arange(n))]
    smaller = data < after[follow]  # than its successor, looking past equal bytes
    padded = np.append(data, np.zeros(depth + 8, np.uint8))
    starts = np.flatnonzero(smaller)
    words = [np.zeros(len(starts), np.uint64) for _ in range(-(-depth // 8))]
    for i, word in enumerate(words):
        for j in range(8):
            word |= padded[starts + 8 * i + j].astype(np.uint64) << np.uint64(56 - 8 * j)
    direct = starts[np.lexsort(words[::-1])]
    first = data[direct]
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[n - 1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        induced = waiting[byte]
        at = 0
        while at < len(induced):  # runs of equal bytes induce within their bucket
            before = induced[at] - 1
            before = before[before >= 0]
            again = before[(data[before] == byte) & ~smaller[before]]
            if len(again):
                induced.append(again)
            at += 1
        own = direct[np.searchsorted(first, byte, "left") : np.searchsorted(first, byte, "right")]
        bucket = np.concatenate([*induced, own]) if induced else own
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        values = data[before]
        for value in np.unique(values):
            waiting[value].append(before[values == value])
    return np.concatenate(order)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For every suffix but the first in ``order``, how many bytes, up to
    ``depth``, it shares with the one before it."""
    padded = np.append(data, np.zeros(depth, np.uint8))
    shared = np.zeros(max(0, len(order) - 1), np.int64)
    open_ = np.arange(len(shared))
    for i in range(depth):
        a, b = order[open_] + i, order[open_ + 1] + i
        open_ = open_[(np.maximum(a, b) < len(data)) & (padded[a] == padded[b])]
        shared[open_] += 1
    return shared


def earlier_windows(pieces: list[bytes], owners: np.ndarray, width: int) -> list[np.ndarray]:
    """For every piece, which of its ``width``-byte windows also start in a
    piece with a smaller owner."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), sizes)
    order = suffix_array(data, width)
    group = np.cumsum(np.append(True, common_prefixes(data, order, width) < width)) - 1
    inside = (begins + sizes - width)[piece[order]] >= order
    order, group = order[inside], group[inside]
    owner = owners[piece[order]]
    least = np.full(group.max() + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, group, owner)
    found = np.zeros(len(data), bool)
    found[order] = least[group] < owner
    return [found[b : b + max(0, s - width + 1)] for b, s in zip(begins, sizes)]
