"""Vectorised hashing of words and byte strings, run inside Spark tasks.

Hashes are polynomials over the bytes modulo 2**64 with an odd base, so a
prefix sum gives the hash of any stretch of a text in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    h = h ^ (h >> U64(33))
    h = h * U64(0xFF51AFD7ED558CCD)
    h ^= h >> U64(33)
    h *= U64(0xC4CEB9FE1A85EC53)
    h ^= h >> U64(33)
    return h


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=U64)
    if fold_case:
        codes[65:91] += U64(32)
    return mix(codes + U64(1))


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < length."""
    up, down = np.full(length, BASE, U64), np.full(length, BASE_INVERSE, U64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(20, (length - 1).bit_length()))


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of data[:i] for each i from 0 to len(data)."""
    out = np.zeros(len(data) + 1, U64)
    up, _ = powers(len(data) + 1)
    np.cumsum(_byte_values(fold_case)[data] * up[: len(data)], out=out[1:])
    return out


def stretch_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end], equal for equal bytes wherever they stand."""
    _, down = powers(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def text_slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's texts as UTF-8 bytes and bounds, some ``limit`` bytes at a time.

    Null texts count as empty.  A text longer than the limit comes alone and whole.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(column))
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts, and where each text's words begin.

    Words are what ASCII white space separates.  Text i has the words
    ``hashes[firsts[i]:firsts[i + 1]]``.
    """
    if not len(data):
        return np.empty(0, U64), np.zeros(len(bounds), np.int64)
    space = np.zeros(256, bool)
    space[list(WHITE_SPACE)] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = stretch_hashes(prefix_hashes(data, fold_case), starts, ends)
    return hashes, np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has one element, its whole sequence; one without
    words has none.  A-Z and a-z count as equal.
    """
    for data, bounds in text_slices(column):
        hashes, firsts = word_hashes(data, bounds)
        joined = hashes.copy()
        for k in range(1, words):
            joined[:-k] = joined[:-k] * U64(BASE) + hashes[k:]
        joined = mix(joined)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            if b - a >= words:
                yield np.unique(joined[a : b - words + 1])
            elif b > a:
                whole = U64(b - a)
                for h in hashes[a:b]:
                    whole = U64((int(whole) * BASE + int(h)) & 0xFFFFFFFFFFFFFFFF)
                yield mix(np.array([whole]))
            else:
                yield np.empty(0, U64)
