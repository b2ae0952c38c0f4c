"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Bytes that are hashed together; bounds a worker's memory.
BATCH_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, A-Z lowered) and,
    for every text, where its words begin in that list (one entry more than
    texts)."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = _SPACE[data]
    begin = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    sums = np.concatenate(([_U(0)], np.cumsum(_BYTES[data] * np.multiply.accumulate(powers), dtype=np.uint64)))
    powers[1:] = _INVERSE
    hashes = mix((sums[end] - sums[begin]) * np.multiply.accumulate(powers)[begin])
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(begin, starts)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every text's ``width``-word shingles. A
    text with fewer words has its whole sequence as one shingle; without
    words, or null, the set is empty."""
    batch: list[bytes] = []
    size = 0
    for text in texts:
        batch.append((text or "").encode())
        size += len(batch[-1])
        if size >= BATCH_BYTES:
            yield from _sets(batch, width)
            batch, size = [], 0
    yield from _sets(batch, width)


def _sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    if not texts:
        return
    words, at = word_hashes(texts)
    count = max(0, len(words) - width + 1)
    joined = np.zeros(count, np.uint64)
    for i in range(width):
        joined = joined * _BASE + words[i : i + count]
    joined = mix(joined)
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= width:
            yield np.unique(joined[a : b - width + 1])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for i in range(a, b):
                whole = mix(whole * _BASE + words[i : i + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)
