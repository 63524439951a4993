"""Rows that hold a block of texts, and counts that such blocks share.

A block lists the hashes it needs counts for, sorted and each once.  The lists are
cut into ranges, each range is summed over all blocks in one task, and the totals
return to the blocks in the order of their lists.  So neither the table of all counts
nor a row for each hash is ever needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


#: Blocks in a file.  Spark reads many rows of a file at once, and a block is a large row.
FILE_BLOCKS = 16


def shrink(values: np.ndarray, ordered: bool = False) -> bytes:
    """The values, compressed byte place by byte place, after their number.

    Of ordered values only the differences are kept.
    """
    values = values.astype(np.uint64)
    if ordered:
        values = np.diff(values, prepend=np.uint64(0))
    return len(values).to_bytes(8, "little") + pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def grow(held: bytes, ordered: bool = False) -> np.ndarray:
    """The values that ``shrink`` was given."""
    places = pa.decompress(held[8:], 8 * int.from_bytes(held[:8], "little"), "zstd")
    values = np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(values, dtype=np.uint64) if ordered else values


RANGE_ENTRIES = 1 << 21


def corpus_totals(
    blocks: DataFrame, listed: Callable[[dict], Iterator[tuple[np.ndarray, np.ndarray]]], entries: int, range_entries: int = RANGE_ENTRIES
) -> DataFrame:
    """The sums over all blocks of the counts that each block lists.

    ``listed`` takes a block's row and yields, for each kind of hash, the sorted
    different hashes and their counts.  ``entries`` is how many there are in all, about,
    and ``range_entries`` how many one task sums at a time.
    Returns (block, kind, part, totals, total, different): the totals of a part of a
    block's hashes of a kind; and, in one row of each range, the sum of its totals and
    the number of those above 0.
    """
    ranges = max(1, -(-entries // range_entries))
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)

    def dealt(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for kind, (names, counts) in enumerate(listed(row)):
                    cuts = np.searchsorted(names, edges)
                    parts = [(k, a, b) for k, (a, b) in enumerate(zip(np.split(names, cuts), np.split(counts, cuts), strict=True)) if len(a)]
                    yield pa.RecordBatch.from_pydict({
                        "kind": pa.array([kind] * len(parts), pa.int32()), "part": pa.array([k for k, _, _ in parts], pa.int64()),
                        "block": pa.array([row["block"]] * len(parts), pa.int64()),
                        "names": pa.array([shrink(a, True) for _, a, _ in parts], pa.binary()), "counts": pa.array([shrink(b) for _, _, b in parts], pa.binary()),
                    })

    def summed(table: pa.Table) -> pa.Table:
        names = [grow(x, True) for x in table["names"].to_pylist()]
        different, which = np.unique(np.concatenate(names), return_inverse=True)
        totals = np.bincount(which, weights=np.concatenate([grow(x) for x in table["counts"].to_pylist()]))
        back = np.split(totals[which], np.cumsum([len(x) for x in names])[:-1])
        only_first = np.arange(len(names)) == 0
        return pa.table({
            "block": table["block"], "kind": table["kind"], "part": table["part"], "totals": pa.array([shrink(x) for x in back], pa.binary()),
            "total": pa.array(only_first * int(totals.sum()), pa.int64()), "different": pa.array(only_first * int((totals > 0).sum()), pa.int64()),
        })

    rows = blocks.mapInArrow(dealt, "kind int, part long, block long, names binary, counts binary")
    return rows.groupBy("kind", "part").applyInArrow(summed, "block long, kind int, part long, totals binary, total long, different long")


def totals_of(rows: pa.Table, kind: int) -> np.ndarray:
    """A block's totals of one kind, in the order of its hashes, from its rows of ``corpus_totals``."""
    rows = rows.sort_by([("kind", "ascending"), ("part", "ascending")])
    held = [grow(x) for x, k in zip(rows["totals"].to_pylist(), rows["kind"].to_pylist(), strict=True) if k == kind]
    return np.concatenate(held).astype(np.int64) if held else np.empty(0, np.int64)
