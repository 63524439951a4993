"""Token ids in fixed-width bit packing.

Each id takes as many bits as the largest id of the vocabulary needs.  The
files are Parquet, so that Spark's commit protocol guards them and any shared
store can hold them.  A row is a block of whole documents:

part, start     number of the part, and how many of its ids stand before the block
doc_ids         the documents, ascending
offsets         where each document begins in the block, and the block's end
bits, packed    width of an id, and the ids, lowest bit first
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklake.llm.tokens import text_encoder, tokenizer_spec
from stocklake.session import ship_package

BLOCK_IDS = 1 << 16
BLOCK = "part int, start long, doc_ids array<long>, offsets array<long>, bits int, packed binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The ids, each below 2**bits, one after another without gaps."""
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids start to stop of a block; only the bytes that hold them are read."""
    first = start * bits // 8
    data = np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - first, first)
    skip = start * bits - first * 8
    spread = np.zeros((stop - start, 32), np.uint8)
    spread[:, :bits] = np.unpackbits(data, bitorder="little")[skip : skip + (stop - start) * bits].reshape(-1, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").reshape(-1)


def write_packed(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode doc_id and text of ``docs`` and write them to the new folder ``path``.

    Documents stand in ascending doc_id order, null first, each with ``end_id``
    at its end.  Rows with the same doc_id are ordered by a hash of their text.
    A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    spec = tokenizer_spec(tokenizer)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = end_id.to_bytes(4, "little")

    def packed(batches):
        encoder, part, start = text_encoder(spec), TaskContext.get().partitionId(), 0
        names, ids = [], []

        def block():
            nonlocal start
            offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
            joined = pack_ids(np.frombuffer(b"".join(ids), "<u4"), encoder.bits)
            values = [[part], [start], [names], [offsets.tolist()], [encoder.bits], [joined]]
            start += int(offsets[-1])
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], ["part", "start", "doc_ids", "offsets", "bits", "packed"])

        held = 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                names.append(name)
                ids.append(encoder.encode(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    names, ids, held = [], [], 0
        if names:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(packed, BLOCK).write.parquet(path)


def read_packed(blocks: DataFrame, per_document, schema: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens) and the columns of ``schema`` from packed blocks.

    ``per_document`` turns a document's ids, an array of unsigned 32-bit
    integers, into the values of those columns.  ``start`` counts the ids of all
    documents before it.
    """
    ship_package(blocks.sparkSession)
    fields = blocks.sparkSession.createDataFrame([], schema).schema.names

    def unpacked(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["packed"], row["bits"], 0, row["offsets"][-1])
                at = row["offsets"]
                found = [per_document(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                columns = {
                    "part": pa.array([row["part"]] * len(found), pa.int32()), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array([row["start"] + a for a in at[:-1]], pa.int64()),
                    "n_tokens": pa.array(np.diff(at), pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns | {f: pa.array([x[k] for x in found]) for k, f in enumerate(fields)})

    sizes = blocks.groupBy("part").agg(F.max(F.col("start") + F.element_at("offsets", -1)).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))  # one row a part
    rows = blocks.mapInArrow(unpacked, f"part int, doc_id long, start long, n_tokens long, {schema}")
    return rows.join(sizes, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", *fields)
