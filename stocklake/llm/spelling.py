"""Groups words with their misspelled forms, by k-d trees over their letter counts.

One edit changes few letter counts: a replaced letter takes one away and adds one,
a missing letter only takes one away.  Words of each length are therefore put in a
k-d tree over these counts, and a word looks for others of its own length, and of one
letter more or less, only in the boxes that so small a change can reach.  What it
finds there is compared letter by letter.

Cuts near the root come from a sample of the words and deal the words out to tasks;
which cuts these are does not change the result.  Each task then divides its words
further.  No pairs are written: a word's neighbours are counted where they are found.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklake.session import ship_package, work_root

#: Runs of Latin letters, the multiplication and division signs among them.
RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
#: Place of each letter's count; words have no capital A to Z.
PLACE = np.zeros(256, np.int64)
PLACE[[*range(0x61, 0x7B), *range(0xC0, 0x100)]] = np.arange(90)
CAPITALS = {c: c + 32 for c in range(65, 91)}
MOST_COUNTED = 300_000
#: Words whose counts decide on the cuts near the root, about; words in a task's tree, about; and words compared at once.
SAMPLE = 1 << 16
TREE_WORDS = 1 << 13
LEAF_WORDS = 32
SEARCHES = 1 << 16


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A-Z as a-z, and how often each occurs.

    Only words of at least ``least_length`` letters that occur at least
    ``least_count`` times.  Null texts have no words.
    """
    ship_package(docs.sparkSession)

    def counted(batches):
        found = Counter()

        def rows():
            held = [(w, n) for w, n in found.items() if len(w) >= least_length]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in held], pa.string()), pa.array([n for _, n in held], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                found.update(RUN.findall(text.translate(CAPITALS) if text else ""))
                if len(found) > MOST_COUNTED:
                    yield rows()
        yield rows()

    counts = docs.select("text").mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter stands in each word; ``codes`` has a row for each word."""
    counts, rows = np.zeros((len(codes), 90), np.int32), np.arange(len(codes))
    for column in PLACE[codes].T:
        counts[rows, column] += 1
    return counts


def grow_tree(counts: np.ndarray, most: float, leaves: list[np.ndarray], rows: np.ndarray | None = None):
    """A node (letter, cut, words with up to cut of the letter, the others) or the number of a leaf.

    Leaves have up to ``most`` rows, or rows with nearly the same counts.
    """
    rows = np.arange(len(counts)) if rows is None else rows
    if len(rows) > most:
        held = counts[rows]
        cuts = held.mean(0).astype(np.int32)
        low = (held <= cuts).sum(0)
        letter = int(np.minimum(low, len(rows) - low).argmax())
        if low[letter] < len(rows):
            below = held[:, letter] <= cuts[letter]
            return letter, int(cuts[letter]), *(grow_tree(counts, most, leaves, rows[x]) for x in (below, ~below))
    leaves.append(rows)
    return len(leaves) - 1


def search_tree(node, counts: np.ndarray, more: int, less: int):
    """For each leaf, the words that reach its box with up to ``more`` letters more and ``less`` fewer.

    ``counts`` are the letter counts of the words that search.  Yields (leaf, their rows).
    """
    none = np.zeros(len(counts), np.int32)
    todo = [(node, np.arange(len(counts)), none, none, {})]
    while todo:
        node, rows, added, taken, box = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        letter, cut, low, high = node
        has = counts[rows, letter]
        least, most = box.get(letter, (0, np.iinfo(np.int32).max))
        fewer = taken + np.maximum(has - cut, 0) - np.maximum(has - most, 0)
        further = added + np.maximum(cut + 1 - has, 0) - np.maximum(least - has, 0)
        here, there = fewer <= less, further <= more
        todo.append((low, rows[here], added[here], fewer[here], box | {letter: (least, cut)}))
        todo.append((high, rows[there], further[there], taken[there], box | {letter: (cut + 1, most)}))


def one_edit_apart(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each of some words becomes each of the others by one edit; lengths differ by one at most."""
    if some.shape[1] > others.shape[1]:
        return one_edit_apart(others, some).T
    length = some.shape[1]
    if length == others.shape[1]:
        return sum((x[:, None] != y for x, y in zip(some.T, others.T, strict=True)), np.zeros((len(some), len(others)), np.int32)) == 1
    matched = np.zeros((len(some), len(others)), np.int32)
    for x, y in ((some.T, others.T), (some.T[::-1], others.T[::-1])):
        alike = np.ones(matched.shape, bool)
        for p in range(length):
            alike &= x[p][:, None] == y[p]
            matched += alike
    return matched >= length


def _codes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def _nearest(searching: list[bytes], held: np.ndarray, tree, leaves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each searching word, how many of the held words are near, and the first of them."""
    codes = _codes(searching)
    counts, longer = letter_counts(codes), held.shape[1] - codes.shape[1]
    near, first = np.zeros(len(codes), np.int64), np.full(len(codes), len(held))
    for leaf, rows in search_tree(tree, counts, int(longer >= 0), int(longer <= 0)):
        members = leaves[leaf]
        step = max(1, (1 << 21) // len(members))
        for k in range(0, len(rows), step):
            some = rows[k : k + step]
            hits = one_edit_apart(codes[some], held[members])
            near[some] += hits.sum(1)
            first[some] = np.minimum(first[some], np.where(hits, members, len(held)).min(1))
    return near, first


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near): how many words are one edit away, and the most frequent of them.

    ``words`` has each word once, as ``count_words`` returns them; those without a
    near word are left out.  Of equally frequent words the first by code points counts.
    """
    spark = words.sparkSession
    ship_package(spark)
    latin = words.select(F.encode("word", "ISO-8859-1").alias("word"), "n")
    total = words.count()
    sampled = F.pmod(F.xxhash64("word"), F.lit(1 << 40)) < int(min(1, SAMPLE / max(total, 1)) * (1 << 40))
    sample = [bytes(r.word) for r in latin.where(sampled).select("word").collect()]
    by_length: dict[int, list[bytes]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    trees = {length: grow_tree(letter_counts(_codes(some)), max(4, TREE_WORDS * len(sample) / max(total, 1)), []) for length, some in by_length.items()}

    def dealt(batches):
        for batch in batches:
            lengths = np.array([len(w) for w in batch["word"].to_pylist()])
            for length in set(lengths.tolist()):
                mine = np.flatnonzero(lengths == length)
                counts = letter_counts(_codes(batch["word"].take(pa.array(mine)).to_pylist()))
                for step, other in enumerate((length, length - 1, length, length + 1)):
                    near = (0, 0) if not step else (int(other >= length), int(other <= length))
                    for leaf, rows in search_tree(trees.get(other, 0), counts, *near):
                        rows = pa.array(mine[rows])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), x), t) for x, t in ((other << 32 | leaf, pa.int64()), (step, pa.int32()))]
                            + [batch["word"].take(rows), batch["n"].take(rows)], ["tree", "step", "word", "n"],
                        )

    def searched(batches):
        now, held, searching = None, [], []
        codes = tree = leaves = None

        def found():
            near, first = _nearest(searching, codes, tree, leaves)
            hit = np.flatnonzero(near)
            best = [held[k] for k in first[hit]]
            return pa.RecordBatch.from_arrays(
                [pa.array([searching[k] for k in hit], pa.binary()), pa.array(near[hit]), pa.array([n for _, n in best], pa.int64()), pa.array([w for w, _ in best], pa.binary())],
                ["word", "n_near", "near_n", "near"],
            )

        for batch in batches:
            for tree_id, step, word, n in zip(*(batch[c].to_pylist() for c in ("tree", "step", "word", "n")), strict=True):
                if (tree_id, step) != now or len(searching) >= SEARCHES:
                    if searching and held:
                        yield found()
                    searching = []
                    if now is None or tree_id != now[0]:
                        held, codes = [], None
                    now = tree_id, step
                if not step:
                    held.append((word, n))
                    continue
                if codes is None and held:
                    codes, leaves = _codes([w for w, _ in held]), []
                    tree = grow_tree(letter_counts(codes), LEAF_WORDS, leaves)
                searching.append(word)
        if searching and held:
            yield found()

    dealt_out = latin.mapInArrow(dealt, "tree long, step int, word binary, n long").repartition("tree")
    near = dealt_out.sortWithinPartitions("tree", "step", F.desc("n"), "word").mapInArrow(searched, "word binary, n_near long, near_n long, near binary")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    return best.select(
        F.decode("word", "ISO-8859-1").alias("word"), "n_near", (-F.col("best.n")).alias("near_n"), F.decode("best.near", "ISO-8859-1").alias("near")
    )


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """Every word with the spelling it is a variant of.

    Two words are near if one inserted, deleted or replaced letter makes one of the
    other.  A word's form is its most frequent near word, if that occurs at least
    ``times`` times as often; ties go to the first by code points.  Its root is where
    forms lead in the end, the word itself if it has none.  ``words`` is a table
    (word, n) as ``count_words`` returns it.

    Returns a row for each word: word, form, root, n, n_near (near words) and form_n
    (how often the form occurs).
    """
    work_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    near = words.join(near_words(words), "word", "left").checkpoint()
    has_form = F.col("near_n") >= times * F.col("n")
    rows = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("near")).alias("form"), F.when(has_form, F.col("near_n")).alias("form_n"))
    steps = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles how far a word has followed its forms
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return rows.join(steps.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
