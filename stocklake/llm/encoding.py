"""BPE encoding that reuses chunks shared by documents, and decoding.

Texts are cut where a rolling hash of the last bytes says so.  A passage that
stands in several documents is therefore cut at the same places, and each of
its chunks is encoded once in a task.  A cut may split a word, so the words
around each join are encoded again until both chunks agree with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklake.llm.text import prefix_hashes, stretch_hashes, text_slices
from stocklake.llm.tokens import TextEncoder, text_encoder, tokenizer_spec

ROLLING_BYTES = 32
CHUNK_BITS = 11
MOST_STORED = 32 << 20


def content_cuts(data: np.ndarray) -> np.ndarray:
    """Places, about every 2**CHUNK_BITS bytes, that depend on the bytes before them alone.

    No cut stands within a character.
    """
    if len(data) <= ROLLING_BYTES:
        return np.empty(0, np.int64)
    ends = np.arange(ROLLING_BYTES, len(data))
    hashes = stretch_hashes(prefix_hashes(data), ends - ROLLING_BYTES, ends)
    return ends[((hashes >> np.uint64(64 - CHUNK_BITS)) == 0) & ((data[ends] & 0xC0) != 0x80)]


class ChunkEncoder:
    """Encodes texts from stored chunks; the store is emptied when it holds MOST_STORED bytes."""

    def __init__(self, encoder: TextEncoder) -> None:
        self.encoder = encoder
        self.store: dict[str, bytes] = {}
        self.stored = 0

    def chunk(self, text: str) -> bytes:
        ids = self.store.get(text)
        if ids is None:
            ids = self.encoder.encode(text)
            if self.stored > MOST_STORED:
                self.store.clear()
                self.stored = 0
            self.store[text] = ids
            self.stored += len(text) + len(ids)
        return ids

    def join(self, chunks: list[str]) -> bytes:
        """The ids of the chunks' whole text."""
        encode, done = self.encoder.encode, []
        text, ids = chunks[0], self.chunk(chunks[0])
        for following in chunks[1:]:
            after, words = self.chunk(following), 1
            while True:
                cut, end = _word_start(text, words), _word_end(following, words)
                left, right = encode(text[cut:]), encode(following[:end])
                whole = cut == 0 and end == len(following)
                if whole or (ids.endswith(left) and after.startswith(right)):
                    break
                words *= 2
            if cut:
                done.append(ids[: len(ids) - len(left)])
            between = encode(text[cut:] + following[:end])
            if end < len(following):
                done.append(between)
                text, ids = following[end:], after[len(right) :]
            else:
                text, ids = text[cut:] + following, between
        return b"".join([*done, ids])


def _parts_words(text: str, at: int) -> bool:
    """Whether a lone space or line end stands there; tokenizers treat longer runs as a whole."""
    return 0 < at < len(text) - 1 and not text[at - 1].isspace() and not text[at + 1].isspace()


def _word_start(text: str, words: int) -> int:
    """Where the space before the last words stands; 0 if there are fewer."""
    at = len(text)
    while words and at > 0:
        at = max(text.rfind(" ", 0, at), text.rfind("\n", 0, at))
        words -= _parts_words(text, at)
    return max(at, 0)


def _word_end(text: str, words: int) -> int:
    """Where the space after the first words stands; the text's length if there are fewer."""
    at = -1
    while words:
        found = [i for i in (text.find(" ", at + 1), text.find("\n", at + 1)) if i >= 0]
        if not found:
            return len(text)
        at = min(found)
        words -= _parts_words(text, at)
    return at


def _chunks(data: np.ndarray) -> list[str]:
    """A text's chunks; one without white space is joined to the next."""
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    cuts = content_cuts(data)
    seen = np.searchsorted(spaces, cuts)
    cuts = cuts[np.diff(seen, prepend=0) > 0]
    raw = data.tobytes()
    edges = [0, *cuts.tolist(), len(raw)]
    return [raw[a:b].decode("utf-8") for a, b in zip(edges[:-1], edges[1:], strict=True)]


def encode_texts(text: Column | str, tokenizer: str) -> Column:
    """The ids of each whole text as bytes; a null text counts as empty.

    ``tokenizer`` is the path of a tokenizer file on the driver.  Special tokens
    are not added, but found where the text holds them.
    """
    spec = tokenizer_spec(tokenizer)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        chunks, out = ChunkEncoder(text_encoder(spec)), []
        for data, bounds in text_slices(texts):
            out += [chunks.join(_chunks(data[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(out, pa.binary())

    return encoded(text)


def decoded_texts(column: pa.Array, encoder: TextEncoder) -> pa.Array:
    """The texts of ids held as bytes."""
    if encoder.spaced_tokens is not None:
        flat = np.frombuffer(b"".join(x for x in column.to_pylist() if x), "<u4")
        if not len(flat) or flat.max() < len(encoder.spaced_tokens):  # the library leaves out unknown ids
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes) // 4]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), encoder.spaced_tokens.take(pa.array(flat)), mask=column.is_null())
            return pc.binary_join(tokens, " ")
    texts = (None if x is None else encoder.decode(np.frombuffer(x, "<u4").tolist()) for x in column.to_pylist())
    return pa.array(list(texts), pa.string())


def decode_ids(ids: Column | str, tokenizer: str) -> Column:
    """The texts that ``encode_texts`` results stand for; null stays null."""
    spec = tokenizer_spec(tokenizer)

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        return decoded_texts(column, text_encoder(spec))

    return decoded(ids)
