"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors at the median of a random projection, again and
again, until few are left together.  A vector close to a split goes to both
sides.  All vectors of a leaf are compared, and links found in any tree count.

The splits are learned from at most ``SAMPLE`` vectors, a tree in each task.  Then
every vector goes straight to its leaves, so the only large shuffle is the one that
brings a leaf's vectors together.

Each split may part a pair in one tree, so deeper forests get more trees.  A node
whose vectors are mostly near each other is not split: every split would part
many links there, so it becomes a leaf of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklake.llm.components import connected_components
from stocklake.session import ship_package, work_root

LEAF = 400
BLOCK = 1000
#: Unused directions in which the spread of a node is measured.
SPREAD = 4
#: Most vectors, about, that the splits are learned from.
SAMPLE = 1 << 16
#: Pairs of a leaf that are looked at together.
PAIRS = 1 << 14


def _directions(length: int, tree: int, levels: int) -> np.ndarray:
    return np.random.default_rng((5, length, tree)).standard_normal((length, levels + SPREAD))


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, in double precision, scaled to length one."""
    vectors = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    vectors /= np.abs(vectors).max(1)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _grow_tree(levels: int, least: float, margin: float, share: float):
    """Splits a sample, ``share`` of all vectors; a node's two parts are numbered one after the other."""

    def grown(rows: pa.Table) -> pa.Table:
        length, tree = rows["length"][0].as_py(), rows["tree"][0].as_py()
        at = _unit(rows["vector"].combine_chunks()) @ _directions(length, tree, levels)
        middle, part, size = [], [], []
        nodes = [(np.arange(len(at)), 0, np.inf)]
        for inside, level, before in nodes:  # which grow on the way
            # the sum of the variances in all dimensions, which is 1 less the mean cosine of two vectors
            spread = at[inside, levels:].var(0).mean()
            size.append(len(inside) / share)
            if level == levels or size[-1] <= LEAF or len(inside) > 0.85 * before or spread <= 2 * (1 - least):
                middle.append(0.0)
                part.append(-1)
                continue
            here = at[inside, level]
            middle.append(float(np.median(here)))
            part.append(len(nodes))
            nodes += [(inside[side], level + 1, len(inside)) for side in (here - middle[-1] <= margin, here - middle[-1] >= -margin)]
        return pa.table({"length": pa.array([length], pa.int32()), "tree": pa.array([tree], pa.int32()), "middle": [middle], "part": pa.array([part], pa.list_(pa.int32())), "size": [size]})

    return grown


@dataclass
class Forest:
    """The trees for vectors of one length, their nodes numbered through."""

    length: int
    levels: int
    margin: float
    roots: np.ndarray
    middle: np.ndarray
    part: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, trees: list, levels: int, margin: float) -> Forest:
        roots = np.cumsum([0] + [len(t.part) for t in trees])
        part = np.concatenate([np.where(np.array(t.part) < 0, -1, np.array(t.part) + root) for t, root in zip(trees, roots)])
        blocks = np.ceil(np.concatenate([t.size for t in trees]) / BLOCK).astype(np.int64)
        return cls(trees[0].length, levels, margin, roots[:-1], np.concatenate([t.middle for t in trees]), part, np.maximum(blocks, 1))

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaves of all trees that hold each vector: its place and the leaf."""
        trees = range(len(self.roots))
        at = unit @ np.concatenate([_directions(self.length, t, self.levels)[:, : self.levels] for t in trees], 1)
        row, node = np.repeat(np.arange(len(unit)), len(trees)), np.tile(self.roots, len(unit))
        column, found = np.tile(np.arange(len(trees)) * self.levels, len(unit)), []
        while len(row):
            ended = self.part[node] < 0
            found.append((row[ended], node[ended]))
            row, node, column = row[~ended], node[~ended], column[~ended]
            off = at[row, np.minimum(column, at.shape[1] - 1)] - self.middle[node]
            sides = off <= self.margin, off >= -self.margin
            node = np.concatenate([self.part[node[side]] + k for k, side in enumerate(sides)])
            row, column = (np.concatenate([x[side] for side in sides]) for x in (row, column + 1))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (row, node)


def _block(rows: np.ndarray, blocks: np.ndarray | int) -> np.ndarray:
    return (rows.view(np.uint64) % np.asarray(blocks, np.uint64)).astype(np.int64)


def _cells(forests: dict[int, Forest]):
    """The cells in which a vector is compared: its leaves, or pairs of blocks of a large leaf.

    A length that the sample missed is rare, and its vectors share one cell.
    """

    @F.arrow_udf("array<long>")
    def cells(rows: pa.Array, vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        places, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for length in np.unique(lengths):
            which = np.flatnonzero(lengths == length)
            forest = forests.get(int(length))
            if forest is None:
                places.append(which)
                found.append(np.full(len(which), -int(length)))
                continue
            row, leaf = forest.leaves(_unit(vectors.take(pa.array(which))))
            times = forest.blocks[leaf]
            block = _block(rows.to_numpy()[which[row]], times)
            row, leaf, block = (np.repeat(x, times) for x in (row, leaf, block))
            other = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            places.append(which[row])
            found.append(leaf << 32 | np.minimum(block, other) << 16 | np.maximum(block, other))
        places, found = np.concatenate(places), np.concatenate(found)
        order = np.argsort(places, kind="stable")
        ends = np.searchsorted(places[order], np.arange(len(rows) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[order], pa.int64()))

    return cells


def _compare(forests: dict[int, Forest], least: float):
    """Compares the vectors of one cell.  A pair counts in the first leaf, by number, that both vectors share."""

    def compared(rows: pa.Table) -> pa.Table:
        cell, ids, copies = rows["cell"][0].as_py(), rows["row"].to_numpy(), rows["copies"].to_numpy()
        unit = _unit(rows["vector"].combine_chunks())
        near = unit @ unit.T >= least
        np.fill_diagonal(near, False)
        forest, leaf = forests.get(unit.shape[1]), cell >> 32
        if cell >= 0 and cell >> 16 & 0xFFFF != cell & 0xFFFF:
            block = _block(ids, forest.blocks[leaf])
            near &= block[:, None] != block
        some = np.flatnonzero(near.any(1))
        near, ids, copies = near[np.ix_(some, some)], ids[some], copies[some]
        links = np.zeros(len(some), np.int64)
        if len(some):
            row, held = forest.leaves(unit[some]) if cell >= 0 else (some[:0], some[:0])
            names, held = np.unique(held[held < leaf], return_inverse=True), row[held < leaf]
            inside = np.zeros((len(some), len(names[0]) or 1), bool)
            inside[held, names[1]] = True
            inside = np.packbits(inside, axis=1)
            one, two = np.nonzero(np.triu(near))
            for k in range(0, len(one), PAIRS):
                a, b = one[k : k + PAIRS], two[k : k + PAIRS]
                new = ~(inside[a] & inside[b]).any(1)
                np.add.at(links, a[new], copies[b[new]])
                np.add.at(links, b[new], copies[a[new]])
        label = np.arange(len(some))
        while len(some):
            low = np.minimum(label, np.where(near, label, len(some)).min(1))
            if (low == label).all():
                break
            label = low
        return pa.table({"row": ids, "links": links, "label": ids[label]})

    return compared


def link_embeddings(vectors: DataFrame, least: float = 0.9, trees: int = 10) -> DataFrame:
    """Near duplicates by cosine: (vec_id, n_links, component_id, kept), a row for each row of ``vectors``.

    Reads vec_id and embedding.  Vectors with a cosine of ``least`` or more are
    linked if a tree brings them together; none below it are.  n_links counts the
    other vectors linked directly, component_id is the smallest vec_id that links
    reach, and kept marks the row that has it.  Vectors that are null, empty or
    zero, or hold null or non-finite numbers, are linked with nothing.  Equal vectors
    take part as one, and leaves that cannot be split further are compared in
    blocks, so large groups of copies meet in no single task.  ``trees`` is their
    number for a table of one leaf; each doubling of the table adds one.
    """
    ship_package(vectors.sparkSession)
    work_root(vectors.sparkSession)
    single = vectors.schema["embedding"].dataType.elementType.simpleString() == "float"
    parts = F.col("embedding").cast("array<float>" if single else "array<double>")
    sound = F.size("embedding") > 0
    sound &= ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, F.xxhash64("embedding", F.lit(1))).alias("row"), F.when(sound, parts).alias("vector"))
    distinct = rows.where("row is not null").groupBy("row").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")).checkpoint()

    count = distinct.count()
    doublings = (count // LEAF).bit_length()
    levels, trees = doublings + 3, trees + doublings
    margin = 0.35 * (2 - 2 * least) ** 0.5
    share = min(1.0, SAMPLE / max(1, count))
    sample = distinct.where(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < share * (1 << 20))
    grown = (
        sample.select(F.size("vector").alias("length"), "vector", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
        .groupBy("length", "tree").applyInArrow(_grow_tree(levels, least, margin, share), "length int, tree int, middle array<double>, part array<int>, size array<double>")
    ).collect()
    forests = {n: Forest.of(sorted((t for t in grown if t.length == n), key=lambda t: t.tree), levels, margin) for n in {t.length for t in grown}}

    found = (
        distinct.select("row", "copies", "vector", F.explode(_cells(forests)("row", "vector")).alias("cell"))
        .groupBy("cell").applyInArrow(_compare(forests, least), "row long, links long, label long").checkpoint()
    )
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("row").alias("a"), F.col("label").alias("b"))).withColumnRenamed("node", "row")
    whole = rows.drop("vector").join(distinct.select("row", "copies"), "row", "left").join(links, "row", "left").join(groups, "row", "left")
    whole = whole.withColumn("component", F.coalesce("component", "row"))
    lowest = whole.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("low"))
    component_id = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("low"))
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return whole.join(lowest, "component", "left").select(
        "vec_id", n_links.alias("n_links"), component_id.alias("component_id"), F.col("vec_id").eqNullSafe(component_id).alias("kept")
    )
