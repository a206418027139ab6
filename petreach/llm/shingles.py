"""Hashed word shingles of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 5
_CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WEIGHTS = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers_of: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; a table for common lengths is kept."""
    known = _powers_of.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, _CHUNK_BYTES * 5 // 4), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= _CHUNK_BYTES * 5 // 4:
            _powers_of[base] = known
    return known[:n]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin (with the end).

    Words are runs of bytes other than space and the controls 9 to 13; A-Z count as a-z.
    """
    buf = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    inside = _IS_WORD[buf]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[buf] * _powers(_BASE, len(buf)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(buf))[starts])
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, begins)


def shingle_sets(texts: list[str | None], width: int = WIDTH) -> Iterator[np.ndarray]:
    """Per text its sorted distinct shingle hashes; a shorter text is one shingle, one without words none."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode())
        size += len(chunk[-1])
        if size >= _CHUNK_BYTES:
            yield from _sets(chunk, width)
            chunk, size = [], 0
    if chunk:
        yield from _sets(chunk, width)


def _sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    words, bounds = word_hashes(texts)
    windows = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        windows += words[k : k + len(windows)] * _WEIGHTS[k]
    windows = mixed(windows)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            yield distinct(windows[a : b - width + 1])
        elif b > a:
            yield mixed(np.sum(words[a:b] * _WEIGHTS[: b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield words[:0]
