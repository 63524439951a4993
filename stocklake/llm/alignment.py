"""Which tokens of one tokenizer stand for which of another, over a whole corpus.

Both tokenizers cut the same bytes, so the ends of their tokens are two rising
sequences, and an end that stands in both closes a group of tokens that cover the
same bytes.  Merging the sequences takes one step for each token.  Binary searches
along diagonals divide the merge of a batch of texts into pieces of equally many
steps, whatever the texts' lengths, and each piece is merged by itself.  A group that
a cut would divide belongs to the piece before, and the counts of a text that lies
in several pieces are added up again.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocklake.llm.text import text_slices
from stocklake.session import fresh_path, ship_package, work_root

PIECE_TOKENS = 1 << 18
#: Words of each tokenizer that a worker keeps, also while other steps run: some 300 bytes each.
MOST_WORDS = 120_000
SLICE_BYTES = 1 << 19
#: A space between two other characters; neither tokenizer joins what stands on its two sides.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class Words(dict):
    """Ids of the words of texts, each encoded once with the space before it."""

    def __init__(self, tokens: list[bytes], encode) -> None:
        super().__init__()
        self.tokens, self.encode = tokens, encode
        self.lengths = np.array([len(t) for t in tokens])

    def ids(self, text: str) -> np.ndarray | None:
        """Ids of a space and the text; none if the tokens' bytes are others."""
        ids = self.encode(text)
        same = b"".join([self.tokens[i] for i in ids]) == b" " + text.encode()
        return np.array(ids, "<u4") if same else None

    def learn(self, words: list[str]) -> None:
        """Encodes words without white space at their ends as one text, which is cut again where they meet."""
        ids = self.ids(" ".join(words)) if words else None
        if ids is not None:
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([1 + len(w.encode()) for w in words])) + 1
            held, ends = ids.tobytes(), (4 * ends).tolist()
            self.update(zip(words, [held[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)], strict=True))
        elif len(words) > 1:
            self.learn(words[: len(words) // 2])
            self.learn(words[len(words) // 2 :])

    def __missing__(self, word: str) -> bytes | None:
        ids = self.ids(word)
        self[word] = None if ids is None else ids.tobytes()
        return self[word]

    def texts(self, texts: list[str], words: list[list[str]]) -> list[bytes]:
        """Ids of each text, given its words; those of a text with other bytes are empty."""
        if len(self) > MOST_WORDS:
            self.clear()
        self.learn([w for w in set().union(*words) if w not in self and w and not w[0].isspace() and not w[-1].isspace()])
        out = []
        for text, parts in zip(texts, words, strict=True):
            try:
                out.append(b"".join(map(self.__getitem__, parts)))
            except TypeError:  # a word's tokens have other bytes
                ids = self.ids(text)
                out.append(b"" if ids is None else ids.tobytes())
        return out


def byte_level_words(spec: str) -> Words:
    """By a byte-level tokenizer of the tokenizers library, given its file's text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    tokenizer, parts = Tokenizer.from_str(spec), json.loads(spec)
    if parts["normalizer"] or (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or not parts["pre_tokenizer"]["use_regex"]:
        raise ValueError("not a byte-level tokenizer that splits texts at spaces")
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    letters, names = _byte_letters(), {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    tokens = [bytes(letters.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]
    return Words(tokens, lambda text: tokenizer.encode(" " + text, add_special_tokens=False).ids)


def piece_words(model: bytes) -> Words:
    """By a sentencepiece model that puts a space before a text, given its file's content."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("the model has pieces that reach over a space")
    tokens = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Words(tokens, pieces.encode)


@cache
def _both(spec: str, model: bytes) -> tuple[Words, Words, list[bytes], np.ndarray]:
    """Both tokenizers, and every id of each as text with the sign that follows it within a group and at its end."""
    a, b = byte_level_words(spec), piece_words(model)
    signs = [b"%d%c" % (i, s) for words, ends in ((a, b",|"), (b, b",;")) for i in range(len(words.tokens)) for s in ends]
    return a, b, signs, np.array([len(s) for s in signs])


def merge_cuts(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of the rising a and b are among the first ``steps`` of their merge, a before equal b."""
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        more = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(steps - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(more, high, middle)
    return low, steps - low


def _next_common(a: np.ndarray, b: np.ndarray, i: int, j: int) -> tuple[int, int]:
    """The cut moved on to where a and b next have an end in common."""
    i, j, width = max(i - 1, 0), max(j - 1, 0), 64
    while True:
        _, x, y = np.intersect1d(a[i : i + width], b[j : j + width], assume_unique=True, return_indices=True)
        if len(x):
            return i + int(x[0]) + 1, j + int(y[0]) + 1
        if width > max(len(a) - i, len(b) - j):
            return len(a), len(b)
        width *= 2


def _slices(batches):
    """The doc_ids and texts of half a megabyte of whole texts at a time."""
    for batch in batches:
        at = 0
        for data, bounds in text_slices(batch["text"], SLICE_BYTES):
            raw, bounds = data.tobytes(), bounds.tolist()
            yield batch["doc_id"].slice(at, len(bounds) - 1), [raw[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            at += len(bounds) - 1


def _aligner(spec: str, model: bytes, with_groups: bool):
    def aligned(batches):
        first, second, signs, sign_lengths = _both(spec, model)
        task, made, rows = TaskContext.get().partitionId() << 32, 0, 0
        for names, texts in _slices(batches):
            words = [(LONE_SPACE.split(t) if "  " in f" {t} " else t.split(" ")) if t else [] for t in texts]
            both = zip(first.texts(texts, words), second.texts(texts, words), strict=True)
            ids_a, ids_b = zip(*[x if all(x) else (b"", b"") for x in both], strict=True)
            n_a, n_b = (np.array([len(x) // 4 for x in ids], np.int64) for ids in (ids_a, ids_b))
            a, b = (np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in (ids_a, ids_b))
            ends_a, ends_b = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])
            docs_a, docs_b = np.cumsum(n_a), np.cumsum(n_b)
            done = docs_a + docs_b
            i, j = merge_cuts(ends_a, ends_b, np.arange(PIECE_TOKENS, len(a) + len(b), PIECE_TOKENS))
            cuts = sorted({_next_common(ends_a, ends_b, *x) for x in zip(i.tolist(), j.tolist(), strict=True)} | {(len(a), len(b))})
            digest, i0, j0, doc = hashlib.sha256(), 0, 0, 0
            for i1, j1 in cuts:
                x, y = ends_a[i0:i1], ends_b[j0:j1]
                at = np.searchsorted(y, x)
                shared = y[np.minimum(at, len(y) - 1)] == x if len(y) else np.zeros(len(x), bool)
                last_a, last_b = np.flatnonzero(shared), at[shared]
                closes = np.zeros(len(y), bool)
                closes[last_b] = True
                group_a, group_b = np.cumsum(shared) - shared, np.cumsum(closes) - closes
                written = np.empty(len(x) + len(y), np.int64)
                written[np.arange(len(x)) + np.concatenate([[0], last_b + 1])[group_a]] = 2 * a[i0:i1] + shared
                written[np.arange(len(y)) + np.concatenate([last_a + 1, [0]])[group_b]] = 2 * (len(first.tokens) + b[j0:j1]) + closes
                text = b"".join(map(signs.__getitem__, written.tolist()))
                places = np.concatenate([[0], np.cumsum(sign_lengths[written])])
                before = np.concatenate([[0], np.cumsum(shared)])

                stop = int(np.searchsorted(done, i1 + j1, "right"))
                mine = np.arange(doc, stop + (stop < len(done) and int(done[stop - 1] if stop else 0) < i1 + j1))
                upto = np.clip(done[mine] - i0 - j0, 0, len(written))
                links = np.diff(before[np.clip(docs_a[mine] - i0, 0, len(x))], prepend=0)
                digests, texts, start = [], [], 0
                for d, end in zip(mine.tolist(), upto.tolist(), strict=True):
                    part = text[places[start] : places[end] - (d < stop and end > start)]
                    digest.update(part)
                    digests.append((digest.hexdigest() if n_a[d] else "") if d < stop else None)
                    texts.append(part if with_groups else None)
                    digest, start = hashlib.sha256() if d < stop else digest, end
                pairs, which, times = np.unique(a[i0:i1][last_a] << 32 | b[j0:j1][last_b], return_inverse=True, return_counts=True)
                columns = {
                    "ids": names.take(pa.array(mine)), "rows": pa.array(task + rows + mine, pa.int64()), "n_a": pa.array(n_a[mine]), "n_b": pa.array(n_b[mine]),
                    "links": pa.array(links), "digests": pa.array(digests, pa.string()), "texts": pa.array(texts, pa.binary()), "pairs": pa.array(pairs), "times": pa.array(times),
                }
                lists = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in columns.items()}
                yield pa.RecordBatch.from_pydict({"piece": pa.array([task + made], pa.int64()), **lists, "which": pa.array([which.astype("<u4").tobytes()], pa.binary())})
                made, doc, i0, j0 = made + 1, stop, i1, j1
            rows += len(n_a)

    return aligned


def align_texts(docs: DataFrame, byte_level: str, pieces: str, with_groups: bool = False) -> DataFrame:
    """The tokens of two tokenizers, aligned text by text and counted over all texts.

    ``byte_level`` is a byte-level tokenizer's file for the tokenizers library,
    ``pieces`` a sentencepiece model; the driver reads both.  A space is put before
    each text, and special tokens are plain text.

    A group is closed where tokens of both end at the same byte, and there the two
    tokens are linked.  Returns a row for each row: doc_id, n_a, n_b (tokens),
    n_groups, n_links, n_best (links whose pair of ids is linked most often in the
    corpus among the pairs of its second id), count_sum (how often the links' pairs
    are linked in the corpus) and groups_sha256, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.  ``with_groups`` adds this text as the column groups.

    Null and empty texts, and those whose tokens have other bytes than the text, have
    no tokens, and an empty digest.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    spec, model = Path(byte_level).read_text(encoding="utf-8"), Path(pieces).read_bytes()
    kind = docs.schema["doc_id"].dataType.simpleString()

    path = fresh_path(spark, "aligned")
    docs.select("doc_id", "text").mapInArrow(
        _aligner(spec, model, with_groups), f"piece long, ids array<{kind}>, rows array<long>, n_a array<long>, n_b array<long>, links array<long>, "
        "digests array<string>, texts array<binary>, pairs array<long>, times array<long>, which binary"
    ).write.parquet(path)
    parts = spark.read.parquet(path)
    linked = parts.select("piece", F.inline(F.arrays_zip("pairs", "times")))
    counts = linked.groupBy("pairs").agg(F.sum("times").alias("count")).checkpoint()
    second_id = F.col("pairs").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(second_id.alias("b")).agg(F.max("count").alias("most"))
    counts = counts.join(most, second_id == F.col("b")).select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    counted = linked.join(counts, "pairs").groupBy("piece").agg(F.collect_list(F.struct("pairs", "count", "best")).alias("counted"))

    def added(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                counted, links = batch["counted"][k].values, batch["links"][k].values.to_numpy()
                sums = np.zeros((2, len(links) + 1), np.int64)
                if counted is not None and len(counted):
                    order = np.argsort(counted.field("pairs").to_numpy())
                    which, ends = np.frombuffer(batch["which"][k].as_py(), "<u4"), np.cumsum(links)
                    for row, name in enumerate(("count", "best")):
                        values = counted.field(name).to_numpy(zero_copy_only=False).astype(np.int64)[order][which]
                        sums[row, 1:] = np.concatenate([[0], np.cumsum(values)])[ends]
                count_sum, n_best = np.diff(sums, axis=1)
                yield pa.RecordBatch.from_pydict({
                    "row": batch["rows"][k].values, "piece": pa.array([batch["piece"][k].as_py()] * len(links), pa.int64()), "doc_id": batch["ids"][k].values,
                    "n_a": batch["n_a"][k].values, "n_b": batch["n_b"][k].values, "links": batch["links"][k].values, "n_best": pa.array(n_best),
                    "count_sum": pa.array(count_sum), "digest": batch["digests"][k].values, "text": batch["texts"][k].values,
                })

    added_up = parts.join(counted, "piece", "left").select(
        "piece", "ids", "rows", "n_a", "n_b", "links", "digests", "texts", "which", "counted"
    ).mapInArrow(added, f"row long, piece long, doc_id {kind}, n_a long, n_b long, links long, n_best long, count_sum long, digest string, text binary")
    groups = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "text"))), lambda x: x["text"].cast("string")), "")
    whole = added_up.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"), F.sum("links").alias("n_groups"), F.sum("links").alias("n_links"),
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), F.max("digest").alias("groups_sha256"), *([groups.alias("groups")] if with_groups else []),
    )
    return whole.drop("row")
