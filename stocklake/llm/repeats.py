"""Removal of long passages that occur more than once, judged byte by byte.

A passage is repeated if the same ``span`` bytes begin at two places.  These strings
are compared by 64-bit names, which are sorted one range at a time, so memory is
bounded by a range and never by the corpus.  Two sieves keep most strings out of the
ranges: texts that are copies of each other take part once, and a string takes part
only if the lowest-hashed half-length string within it also occurs elsewhere, which
holds for every repeated string.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklake.llm.text import prefix_hashes, stretch_hashes, text_slices
from stocklake.session import fresh_path, ship_package

CHUNK_BYTES = 1 << 20
BUCKET_SUFFIXES = 1 << 21


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours, in time linear in the values."""
    rest = -len(values) % width
    rows = np.concatenate([values, np.repeat(values[-1:], rest)]).reshape(-1, width)
    ahead = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = best.accumulate(rows, axis=1).ravel()
    return best(ahead[: len(values) - width + 1], behind[width - 1 : len(values)])


def _marks(prefix: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's half-length strings, and the lowest of those within each span."""
    half = span // 2
    starts = np.arange(len(prefix) - half)
    strings = stretch_hashes(prefix, starts, starts + half)
    return strings, _sliding(np.minimum, strings, span - half + 1)


def _landmarks(span: int):
    """The strings that stand for a text's spans, each twice if the text repeats it."""

    @F.arrow_udf("array<long>")
    def landmarks(texts: pa.Array) -> pa.Array:
        out = []
        for data, bounds in text_slices(texts):
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if b - a < span:
                    out.append(None)
                    continue
                strings, lowest = _marks(prefix_hashes(data[a:b]), span)
                width = span - span // 2 + 1
                edge = np.zeros(width - 1, np.uint64)
                chosen = strings[strings == _sliding(np.maximum, np.concatenate([edge, lowest, edge]), width)]
                values, counts = np.unique(chosen, return_counts=True)
                out.append(np.concatenate([values, values[counts > 1]]).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return landmarks


#: Whole texts packed together; ``chunk`` is null if none of them may hold a repeated span.
CHUNK = "chunk binary, ids array<{id}>, sizes array<long>, texts array<binary>, marks array<array<long>>, copied array<boolean>"


def _pack(batches):
    """Rows of some CHUNK_BYTES of whole texts, those that may hold repeated spans apart from the others."""

    def packed(rows, id_type, suspect):
        keys, ids, sizes, texts, marks, copied = zip(*rows, strict=True)
        lists = [(ids, id_type), (sizes, pa.int64()), (texts, pa.binary()), (marks, pa.list_(pa.int64())), (copied, pa.bool_())]
        columns = [pa.array([keys[0] if suspect else None], pa.binary()), *(pa.array([v], pa.list_(t)) for v, t in lists)]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "ids", "sizes", "texts", "marks", "copied"])

    waiting, held, id_type = {True: [], False: []}, {True: 0, False: 0}, None
    for batch in batches:
        id_type = batch["doc_id"].type
        for row in zip(*(batch[c] for c in ("key", "doc_id", "n_bytes", "text", "marks", "copied")), strict=True):
            row = tuple(x.as_py() for x in row)
            suspect = row[4] is not None
            waiting[suspect].append(row)
            held[suspect] += len(row[3] or b"") + 100
            if held[suspect] >= CHUNK_BYTES:
                yield packed(waiting[suspect], id_type, suspect)
                waiting[suspect], held[suspect] = [], 0
    for suspect, rows in waiting.items():
        if rows:
            yield packed(rows, id_type, suspect)


def _distinct(names: np.ndarray) -> np.ndarray:
    """The different values, in order; ``np.unique`` would hash them, which takes longer for many."""
    names = np.sort(names)
    return np.concatenate([names[:1], names[1:][names[1:] != names[:-1]]])


def _held(names: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the wanted values are among the sorted names."""
    if not len(names):
        return np.zeros(len(wanted), bool)
    return names[np.minimum(np.searchsorted(names, wanted), len(names) - 1)] == wanted


def _suspects(text: bytes, marks: list[int], span: int) -> tuple[np.ndarray, np.ndarray]:
    """Where spans begin that may be repeated, and their names."""
    prefix = prefix_hashes(np.frombuffer(text, np.uint8))
    wanted = np.sort(np.array(marks, np.int64).view(np.uint64))
    _, lowest = _marks(prefix, span)
    at = np.flatnonzero(_held(wanted, lowest))
    return at, stretch_hashes(prefix, at, at + span)


def _repeated(names: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Which of the names occur more than once, or also ``elsewhere``, whose values are sorted."""
    order = np.argsort(names)
    ordered = names[order]
    found = _held(elsewhere, ordered)  # in order, since a search for scattered values is slow
    again = ordered[1:] == ordered[:-1]
    found[1:] |= again
    found[:-1] |= again
    repeated = np.empty(len(names), bool)
    repeated[order] = found
    return repeated


def _without(text: pa.Buffer, at: np.ndarray, span: int) -> tuple[int, int, bytes]:
    """Bytes removed, stretches removed, and what stays of a text without the spans that begin ``at`` these places."""
    depth = np.zeros(len(text) + 1, np.int32)
    depth[at] += 1
    depth[at + span] -= 1
    covered = np.cumsum(depth[:-1]) > 0
    stretches = np.count_nonzero(covered[1:] & ~covered[:-1]) + int(covered[0])
    return int(covered.sum()), stretches, np.frombuffer(text, np.uint8)[~covered].tobytes()


def remove_repeats(docs: DataFrame, span: int = 400) -> DataFrame:
    """Each document without the bytes that repeated spans cover.

    A span is ``span`` bytes of the UTF-8 text; it is repeated if the same bytes
    also begin anywhere else, in the same document or another, overlaps
    included.  All repeated spans are judged on the input and removed, first
    occurrences too.  Spans with equal 64-bit names count as equal, and texts with
    equal 128-bit digests as copies.  Reads doc_id and text and returns a row for each
    row: doc_id, n_bytes, n_removed, n_spans (removed stretches), kept_sha256 (the digest
    of the bytes that stay) and text, those bytes as a string, without characters that
    were cut in two.  A null text counts as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.substring(F.unhex(F.sha2("text", 256)), 1, 16))

    marked = rows.where(F.octet_length("text") >= span).select("key", "doc_id", _landmarks(span)("text").alias("marks")).groupBy("key").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id")).alias("one"), F.first("marks").alias("marks")
    ).checkpoint()
    each = marked.select("key", F.explode("marks").alias("mark"))
    again = each.groupBy("mark").agg(F.count("*").alias("times")).where("times > 1").select("mark")
    suspects = each.join(again, "mark").groupBy("key").agg(F.collect_set("mark").alias("marks"))
    known = marked.select("key", "copies", "one").join(suspects, "key", "left").where("copies > 1 or marks is not null")

    copied = F.coalesce(F.col("copies") > 1, F.lit(False))
    stands_for_all = ~copied | F.col("one.doc_id").eqNullSafe(F.col("doc_id"))
    path = fresh_path(spark, "repeats")
    rows.join(known, "key", "left").select(
        "key", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.when(stands_for_all, F.col("text").cast("binary")).alias("text"),
        F.when(stands_for_all, F.col("marks")).alias("marks"), copied.alias("copied"),
    ).mapInArrow(_pack, CHUNK.format(id=docs.schema["doc_id"].dataType.simpleString())).write.parquet(path)
    packed = spark.read.parquet(path)
    chunks = packed.where("chunk is not null")
    size = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, x: n + x))).first()[0] or 0
    buckets = max(8, -(-size // BUCKET_SUFFIXES))

    def named(batches):
        edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)
        for batch in batches:
            for k in range(batch.num_rows):
                found = [_suspects(t.as_buffer(), m.as_py(), span)[1] for t, m in zip(batch["texts"][k], batch["marks"][k], strict=True)]
                names = _distinct(np.concatenate(found))
                parts = np.split(names, np.searchsorted(names, edges))
                held = [(b, p.tobytes()) for b, p in enumerate(parts) if len(p)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in held], pa.int32()), pa.array([batch["chunk"][k].as_py()] * len(held), pa.binary()), pa.array([p for _, p in held], pa.binary())],
                    ["bucket", "chunk", "names"],
                )

    def sorted_bucket(batches):
        def repeated(chunks, parts):
            names, times = np.unique(np.concatenate(parts), return_counts=True)
            names = names[times > 1]
            found = [p[_held(names, p)].tobytes() for p in parts] if len(names) else []
            return pa.RecordBatch.from_arrays([pa.array(chunks[: len(found)], pa.binary()), pa.array(found, pa.binary())], ["chunk", "names"])

        now, chunks, parts = None, [], []
        for batch in batches:
            for bucket, chunk, names in zip(batch["bucket"].to_pylist(), batch["chunk"].to_pylist(), batch["names"], strict=True):
                if bucket != now and parts:
                    yield repeated(chunks, parts)
                    chunks, parts = [], []
                now = bucket
                chunks.append(chunk)
                parts.append(np.frombuffer(names.as_buffer(), np.uint64).copy())
        if parts:
            yield repeated(chunks, parts)

    def cleaned(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                texts, sizes, copied = [t.as_buffer() if t.is_valid else None for t in batch["texts"][k]], batch["sizes"][k].as_py(), batch["copied"][k].as_py()
                starts = [np.zeros(0, np.int64)] * len(texts)
                if batch["chunk"][k].is_valid:
                    found = [_suspects(t, m.as_py(), span) for t, m in zip(texts, batch["marks"][k], strict=True)]
                    elsewhere = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch["names"][k]] if batch["names"][k].is_valid else []
                    gone = _repeated(np.concatenate([names for _, names in found]), np.sort(np.concatenate([np.zeros(0, np.uint64), *elsewhere])))
                    ends = np.cumsum([len(at) for at, _ in found])
                    starts = [at[x] for (at, _), x in zip(found, np.split(gone, ends[:-1]), strict=True)]
                out = []
                for text, size, copy, at in zip(texts, sizes, copied, starts, strict=True):
                    if copy:
                        removed, stretches, kept = size, 1, b""
                    else:
                        removed, stretches, kept = _without(text, at, span) if len(at) else (0, 0, text)
                    out.append((size, removed, stretches, hashlib.sha256(kept).hexdigest(), bytes(kept).decode(errors="ignore")))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][k].values, *(pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"],
                )

    names = chunks.mapInArrow(named, "bucket int, chunk binary, names binary").repartition(buckets, "bucket").sortWithinPartitions("bucket")
    repeated = names.mapInArrow(sorted_bucket, "chunk binary, names binary").groupBy("chunk").agg(F.collect_list("names").alias("names"))
    whole = chunks.join(repeated, "chunk", "left").unionByName(packed.where("chunk is null"), allowMissingColumns=True)
    result = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string").fields])
    return whole.mapInArrow(cleaned, result)
