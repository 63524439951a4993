"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  For every sample,
each word has random numbers of its own, gamma-distributed, that turn its
weight into a score; the word with the lowest score is the sample.  Two texts
draw the same sample with a chance equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklake.llm.text import mix, text_slices, word_hashes

SAMPLES = 128
HEX_DIGITS = 4
TABLE_BITS = 16


@cache
def _random_numbers() -> tuple[np.ndarray, ...]:
    """Shared random numbers: r and log c, both of Gamma(2, 1), and b in [0, 1).

    ``steps`` picks the entries of a word for each sample.
    """
    rng = np.random.default_rng(20)
    size = 1 << TABLE_BITS
    r = rng.gamma(2, 1, size).astype(np.float32)
    log_c = np.log(rng.gamma(2, 1, size)).astype(np.float32)
    b = rng.random(size, np.float32)
    steps = rng.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1)
    return r, log_c, b, (log_c + r * b - r).astype(np.float32), steps


def weighted_samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 16-bit value for each sample of the weighted, distinct terms."""
    r, log_c, b, single, steps = _random_numbers()
    best = np.full(SAMPLES, np.inf, np.float32)
    drawn = np.zeros(SAMPLES, np.uint64)
    order = np.arange(SAMPLES)
    for k in range(0, len(terms), 2048):
        t, w = terms[k : k + 2048], weights[k : k + 2048]
        place = ((t >> np.uint64(32)).astype(np.uint32)[:, None] * steps) >> np.uint32(32 - TABLE_BITS)
        score = single[place]
        level = np.zeros(score.shape, np.uint64) if (w != 1).any() else None
        if level is not None:
            heavy = np.flatnonzero(w != 1)
            at = place[heavy]
            steps_up = np.floor(np.log(w[heavy])[:, None].astype(np.float32) / r[at] + b[at])
            score[heavy] = log_c[at] - r[at] * (steps_up - b[at]) - r[at]
            level[heavy] = steps_up.astype(np.int64).astype(np.uint64)
        low = score.argmin(0)
        found = score[low, order]
        better = found < best
        values = t[low] if level is None else t[low] + level[low, order] * np.uint64(0x9E3779B97F4A7C15)
        drawn[better] = values[better]
        best[better] = found[better]
    return (mix(drawn) >> np.uint64(48)).astype(">u2")


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each whole text as a string of hexadecimal digits.

    A-Z and a-z count as equal.  Texts without words, null among them, share one
    fingerprint.  Call ``ship_package`` first on a cluster.
    """

    @F.arrow_udf("string")
    def signed(texts: pa.Array) -> pa.Array:
        out = []
        for data, bounds in text_slices(texts):
            hashes, firsts = word_hashes(data, bounds)
            for a, b in zip(firsts[:-1], firsts[1:], strict=True):
                terms, counts = np.unique(hashes[a:b], return_counts=True)
                out.append(weighted_samples(terms, counts).tobytes().hex())
        return pa.array(out, pa.string())

    return signed(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints, 0 to 1."""

    @F.arrow_udf("double")
    def alike(x: pa.Array, y: pa.Array) -> pa.Array:
        samples = [np.frombuffer("".join(c.to_pylist()).encode(), f"S{HEX_DIGITS}").reshape(-1, SAMPLES) for c in (x, y)]
        return pa.array((samples[0] == samples[1]).mean(axis=1), pa.float64())

    return alike(a, b)
