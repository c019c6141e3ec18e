"""Hashes of the words of texts, computed on whole buffers in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Bytes hashed at once; words are never cut.
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def small_batches(batches: Iterable, rows: int = 500) -> Iterator:
    """Arrow batches cut into parts of at most ``rows`` rows, so that a worker
    holds the Python copies of few texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(n, b, np.uint64)) for b in (_BASE, _INVERSE))


def combine(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the sequence ``values[start:end]`` for each span.

    A span's polynomial in the base is a difference of two running sums, moved
    to the power 0 by the inverse, so the time does not depend on its length.
    """
    size = CHUNK if len(values) < CHUNK else 1 << len(values).bit_length()
    powers, inverse = _powers(size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hashed_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each run of bytes other than spaces."""
    found, at = [], 0
    while at < len(data):
        end = len(data)
        if end - at > CHUNK:
            end = data.rfind(b" ", at, at + CHUNK) + 1 or data.find(b" ", at + CHUNK) + 1 or len(data)
        codes = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = codes != 32
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        found.append((starts + at, ends + at, combine(_VALUES[codes], starts, ends)))
        at = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def word_hashes(texts: Iterable[str | None], table: bytes) -> Iterator[np.ndarray]:
    """The word hashes of each text (none for null), after its UTF-8 bytes have
    gone through ``table``.  Short texts are hashed together."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass").translate(table))
        size += len(group[-1]) + 1
        if size >= CHUNK // 2:
            yield from _split(group)
            group, size = [], 0
    yield from _split(group)


def _split(group: list[bytes]) -> Iterator[np.ndarray]:
    starts, _, hashes = hashed_words(b" ".join(group))
    limits = np.cumsum([len(g) + 1 for g in group])
    yield from np.split(hashes, np.searchsorted(starts, limits))[:len(group)]


def byte_table(separators: bytes) -> bytes:
    """A translation of bytes: separators to spaces, A-Z to lower case."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for c in separators:
        table[c] = 32
    return bytes(table)


#: White space alone separates words.
SPACES = byte_table(bytes(range(9, 14)))
#: So do control characters and ASCII punctuation.
PLAIN = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row; of all words if there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    found = words[:n].copy()
    for i in range(1, size):
        found = found * np.uint64(_BASE) + words[i:i + n]
    return mix(found)


def occurrence_numbered(items: np.ndarray) -> np.ndarray:
    """Hashes that tell an item's first, second, third occurrence apart."""
    order = np.argsort(items, kind="stable")
    ordered, place = items[order], np.arange(len(items))
    first = np.append(True, ordered[1:] != ordered[:-1])[:len(items)]
    number = place - np.maximum.accumulate(np.where(first, place, 0))
    numbered = np.empty_like(items)
    numbered[order] = mix(ordered + number.astype(np.uint64) * np.uint64(_INVERSE))
    return numbered
