"""Scores of whole texts by an n-gram model of the corpus, as a weighted backoff automaton.

Every n-gram of the learned texts is a state.  An arc for a known next word
leads to the longest known n-gram that then ends the text.  Without such an arc
the failure arc is taken, at its weight, to the state without the first word.
The state after a word depends on the last words alone, so the states and arcs
that a block of texts passes are found at once, and the logarithms of their
weights are added up from left to right.

No task ever holds the whole model.  A block of texts lists its own n-grams;
their counts are summed over all blocks, range by range of their hashes, and
return to the block.  Each length of n-gram has its turn, so that the lists of only
one length are on disk at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklake.llm.blocks import FILE_BLOCKS, corpus_totals, grow, shrink, totals_of
from stocklake.llm.text import BASE, mix, text_slices, word_hashes
from stocklake.session import fresh_path, passing_shuffles, ship_package

U64 = np.uint64
#: Stands after the last word of a text and before its first.
END = U64(1)
BLOCK_TOKENS = 1 << 18
#: N-grams that a task counts at a time, about.
RANGE_ENTRIES = 1 << 20
#: What every token's count is raised by in the probabilities without context.
RAISED = 0.1


def _cut(batches):
    """Blocks of whole texts: their words' hashes, and each token's place among these."""
    task, made, held, tokens = TaskContext.get().partitionId() << 32, 0, [], 0

    def block():
        rows, sizes, hashes = zip(*held, strict=True)
        words, places = np.unique(np.concatenate(hashes), return_inverse=True)
        lists = [pa.concat_arrays([r[c] for r in rows]) for c in (0, 1)]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
        held_bytes = [shrink(np.concatenate(sizes)), shrink(words, ordered=True), shrink(places)]
        return pa.RecordBatch.from_arrays(
            [pa.array([task + made], pa.int64()), *lists, *(pa.array([x], pa.binary()) for x in held_bytes), pa.array([len(places)], pa.int64())],
            ["block", "ids", "learned", "sizes", "words", "places", "tokens"],
        )

    for batch in batches:
        at = 0
        for data, bounds in text_slices(batch["text"]):
            hashes, firsts = word_hashes(data, bounds)
            rows = batch.slice(at, len(bounds) - 1)
            at += len(bounds) - 1
            held.append(((rows["doc_id"], rows["learned"]), np.diff(firsts) + 1, np.insert(hashes, firsts[1:], END)))
            tokens += len(held[-1][2])
            if tokens >= BLOCK_TOKENS:
                yield block()
                made, held, tokens = made + 1, [], 0
    if held:
        yield block()


def _grams(words: np.ndarray, places: np.ndarray, order: int):
    """For each length up to ``order``: the block's n-grams, and where they end."""
    tokens = words[places]
    grams, known = tokens, np.ones(len(tokens), bool)
    yield tokens, np.arange(len(tokens))
    for length in range(2, order + 1):
        grams = mix(np.concatenate([[END], grams[:-1]]) * U64(BASE) + tokens)
        if length > 2:  # only one END stands before a text
            known = np.concatenate([[False], known[:-1] & (tokens[:-1] != END)])
        ends = np.flatnonzero(known)
        yield grams[ends], ends


def score_texts(docs: DataFrame, learned: Column, order: int = 3, weight: float = 2000.0) -> DataFrame:
    """Log10 probabilities of all texts, by a model of those for which ``learned`` is true.

    Tokens are what ASCII white space separates, A-Z counting as a-z, and one end
    for each text.  Without context a token has the probability (c + 0.1) / (N +
    0.1 (V + 1)): c is its count, N the number of tokens and V of different ones
    in the learned texts.  After a context h it is (c(h, token) + weight p) / (c(h)
    + weight), where p is its probability after a context one word shorter.

    Returns a row for each row: doc_id, learned, n_tokens, n_known (those with c >
    0), train_tokens (N), base_score (without context) and score.  A null text
    counts as empty and has its end only; a null ``learned`` counts as false.
    Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    path, found = fresh_path(spark, "blocks"), fresh_path(spark, "totals")
    rows.mapInArrow(
        _cut, f"block long, ids array<{kind}>, learned array<boolean>, sizes binary, words binary, places binary, tokens long"
    ).write.option("maxRecordsPerFile", FILE_BLOCKS).parquet(path)
    blocks = spark.read.parquet(path)

    def listed(length):
        def of_block(row):
            times = np.repeat(np.array(row["learned"], np.int64), grow(row["sizes"]).astype(np.int64))
            *_, (grams, ends) = _grams(grow(row["words"], True), grow(row["places"]).astype(np.int64), length)
            names, which = np.unique(grams, return_inverse=True)
            yield names, np.bincount(which, weights=times[ends], minlength=len(names))

        return of_block

    entries = blocks.agg(F.sum("tokens")).first()[0] or 0
    needed = blocks.select("block", "learned", "sizes", "words", "places")
    with passing_shuffles(spark):
        for length in range(1, order + 1):
            corpus_totals(needed, listed(length), entries, RANGE_ENTRIES).withColumn("kind", F.lit(length - 1)).write.mode("append").parquet(found)
    totals = spark.read.parquet(found)
    tokens, different = (x or 0 for x in totals.where("kind = 0").agg(F.sum("total"), F.sum("different")).first())

    def scored(block: pa.Table, counts: pa.Table) -> pa.Table:
        words, places = grow(block["words"][0].as_py(), True), grow(block["places"][0].as_py()).astype(np.int64)
        before, seen = None, None
        for length, (grams, ends) in enumerate(_grams(words, places, order), 1):
            times = np.zeros(len(places))
            times[ends] = totals_of(counts, length - 1)[np.unique(grams, return_inverse=True)[1]]
            if length == 1:
                seen = times > 0
                chance = (times + RAISED) / (tokens + RAISED * (different + 1))
                alone = np.log10(chance)
                texts = times[np.flatnonzero(words[places] == END)[0]]
            else:
                context = np.concatenate([[texts if length == 2 else 0], before[:-1]])
                context[np.setdiff1d(np.arange(len(places)), ends, assume_unique=True)] = 0
                chance = (times + weight * chance) / (context + weight)
            before = times
        sizes = grow(block["sizes"][0].as_py()).astype(np.int64)
        firsts = np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": block["ids"].combine_chunks().flatten(), "learned": block["learned"].combine_chunks().flatten(), "n_tokens": sizes,
            "n_known": np.add.reduceat(seen.astype(np.int64), firsts), "train_tokens": np.full(len(sizes), tokens, np.int64),
            "base_score": np.add.reduceat(alone, firsts), "score": np.add.reduceat(np.log10(chance), firsts),
        })

    return blocks.groupBy("block").cogroup(totals.select("block", "kind", "part", "totals").groupBy("block")).applyInArrow(
        scored, f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
