"""Token ids against the tokenizers library, and packing round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stocklake.llm import encoding
from stocklake.llm.packing import pack_ids, read_packed, unpack_ids, write_packed
from stocklake.llm.tokens import TextEncoder, default_tokenizer, tokenizer_spec

TEXTS = [
    "", " \t\n", "It's  a naïve ÀÉß test, don't\n\nstop", "a <|endoftext|> b <| c", "ΟΔΟΣ Σίσυφος", "a\x1cb\x85c\xa0d e ́f",
    "日本語" * 700, "one two three four five " * 300, "x" * 3000, "3.14 (a)[b]-c",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_join_to_the_ids_of_the_whole_text(name, monkeypatch):
    monkeypatch.setattr(encoding, "CHUNK_BITS", 5)
    spec = tokenizer_spec(default_tokenizer(name))
    plain, chunks = Tokenizer.from_str(spec), encoding.ChunkEncoder(TextEncoder(spec))
    for text in [*TEXTS, " ".join(TEXTS)]:
        parts = encoding._chunks(np.frombuffer(text.encode(), np.uint8))
        assert "".join(parts) == text
        assert np.frombuffer(chunks.join(parts), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_decode_as_the_library_does(name):
    spec = default_tokenizer(name)
    plain = Tokenizer.from_file(spec)
    ids = [plain.encode(t, add_special_tokens=False).ids for t in TEXTS]
    for rows in (ids, [*ids, [5, 10**6, 7]], [[]], []):
        column = pa.array([None, *(np.array(r, "<u4").tobytes() for r in rows)], pa.binary())
        expected = [None, *(plain.decode(r, skip_special_tokens=False) for r in rows)]
        assert encoding.decoded_texts(column, TextEncoder(tokenizer_spec(spec))).to_pylist() == expected
        assert encoding.decoded_texts(column[1:], TextEncoder(tokenizer_spec(spec))).to_pylist() == expected[1:]


def test_ids_pack_into_the_fewest_bits():
    for bits in (1, 7, 16, 17, 31):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
        packed = pack_ids(ids, bits)
        assert len(packed) == -(-1001 * bits // 8)
        assert (unpack_ids(packed, bits, 0, 1001) == ids).all() and (unpack_ids(packed, bits, 333, 777) == ids[333:777]).all()


def test_encoded_and_packed_tables_give_the_texts_back(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(None, "no id"), (3, TEXTS[3]), (99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = docs.select("text", encoding.encode_texts("text", path).alias("ids"))
    assert all((r.text or "") == r.back for r in ids.select("text", encoding.decode_ids("ids", path).alias("back")).collect())

    write_packed(docs, str(tmp_path / "packed"), path, 50256)
    found = read_packed(spark.read.parquet(str(tmp_path / "packed")), lambda x: (x.tolist(),), "ids array<long>").orderBy("start").collect()
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    plain = Tokenizer.from_file(path)
    assert sorted((str(r.doc_id), r.ids) for r in found) == sorted((str(i), plain.encode(t or "").ids + [50256]) for i, t in rows)
    write_packed(docs.limit(0), str(tmp_path / "none"), path, 50256)
