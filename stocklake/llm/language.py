"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of their vectors, each rotated by its place, and a text is the sum of
its runs.  A language's prototype is the sum over texts of that language; a
text belongs to the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklake.session import ship_package

UNKNOWN = "und"
SPACE = 32


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass
class Letters:
    """Random vectors of letters; any process derives the same ones from the seed."""

    dimensions: int
    seed: int = 7
    places: np.ndarray = field(default_factory=lambda: np.full(0x110000, -1, np.int32))
    vectors: list = field(default_factory=list)

    def __post_init__(self) -> None:
        self.rotated = np.empty((3, 0, self.dimensions), np.int8)

    def index(self, codes: np.ndarray) -> np.ndarray:
        new = np.unique(codes[self.places[codes] < 0])
        if len(new):
            signs = [np.random.default_rng((self.seed, int(c))).integers(0, 2, self.dimensions, np.int8) * 2 - 1 for c in new]
            self.places[new] = self.rotated.shape[1] + np.arange(len(new))
            added = np.stack([np.roll(np.stack(signs).astype(np.int8), k, axis=1) for k in (2, 1, 0)])
            self.rotated = np.concatenate([self.rotated, added], axis=1)
        return self.places[codes]

    def profile(self, text: str | None) -> np.ndarray | None:
        """The text's vector of length 1; None if it has no letter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _is_letter()[codes]
        if not letter.any():
            return None
        codes = np.where(letter, codes, SPACE)
        codes = np.concatenate([[SPACE], codes[letter | np.append(True, letter[:-1])], [SPACE]])
        codes = codes[np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))]
        at = self.index(codes).astype(np.int64)
        runs, counts = np.unique((at[:-2] << 42) | (at[1:-1] << 21) | at[2:], return_counts=True)
        total = np.zeros(self.dimensions, np.float32)
        low = (1 << 21) - 1
        for k in range(0, len(runs), 4096):
            r = runs[k : k + 4096]
            bound = self.rotated[0, r >> 42] * self.rotated[1, (r >> 21) & low] * self.rotated[2, r & low]
            total += counts[k : k + 4096].astype(np.float32) @ bound.astype(np.float32)
        length = np.linalg.norm(total)
        return total / length if length else total


@cache
def letters(dimensions: int) -> Letters:
    """One set per worker process, kept from batch to batch."""
    return Letters(dimensions)


@dataclass(frozen=True)
class LanguageProfiles:
    """Prototypes of the learned languages, rows of length 1."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """A struct (lang_pred string, score double) for each whole text.

        ``und`` with score 0 stands for a null text, one without letters, or no
        learned language; the score is the cosine with the prototype, at least 0.
        """
        languages, prototypes = self.languages, self.prototypes

        @F.pandas_udf("lang_pred string, score double")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            vectors = letters(prototypes.shape[1])
            best = []
            for t in texts:
                v = vectors.profile(t) if languages else None
                if v is None:
                    best.append((UNKNOWN, 0.0))
                else:
                    near = prototypes @ v
                    k = int(near.argmax())
                    best.append((languages[k], float(min(1.0, max(0.0, near[k])))))
            return pd.DataFrame(best, columns=["lang_pred", "score"])

        return predicted(text)


def learn_languages(docs: DataFrame, max_per_language: int = 4000, dimensions: int = 1024) -> LanguageProfiles:
    """Prototypes from rows with text and lang; other columns are ignored.

    At most about ``max_per_language`` different texts of each language are read, chosen
    by a hash of the text, so the sample has a fixed bound at any input size.
    Every text counts alike, however long and however often it occurs.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where("text is not null and lang is not null").select("lang", "text")
    counts = labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").agg(F.count("*").alias("n"))
    limits = {r.lang: float(max_per_language << 20) / r.n for r in counts.collect()}  # one row a language, like the result
    if not limits:
        return LanguageProfiles((), np.zeros((0, dimensions), np.float32))
    limit = F.create_map(*[F.lit(x) for item in limits.items() for x in item])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < limit).distinct().repartition(24)

    def summed(batches):
        vectors, sums = letters(dimensions), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                v = vectors.profile(text)
                if v is not None:
                    sums[lang] = sums.get(lang, 0) + v.astype(np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": [v.tolist() for v in sums.values()]})

    parts = sample.mapInPandas(summed, "lang string, total array<double>").collect()  # 24 rows a language at most
    totals: dict[str, np.ndarray] = {}
    for row in sorted(parts, key=lambda r: (r.lang, r.total[:8])):
        totals[row.lang] = totals.get(row.lang, 0) + np.array(row.total)
    names = tuple(sorted(totals))
    matrix = np.array([totals[x] / max(np.linalg.norm(totals[x]), 1e-9) for x in names], np.float32)
    return LanguageProfiles(names, matrix.reshape(len(names), dimensions))
