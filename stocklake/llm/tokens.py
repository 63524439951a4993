"""Token ids of whole texts, exactly as the tokenizers library makes them.

Ids travel as bytes, little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

#: Parts of a tokenizer file that drop white space and encode word by word.
WORD_NORMALIZERS = [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Pieces of printable ASCII and Latin letters that the pattern splits as PARTS does; they hold no contraction or special token.
PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
MOST_PIECES = 500_000


def tokenizer_spec(path: str) -> str:
    """The tokenizer file's text, which tasks receive, so that only the driver needs the file."""
    return Path(path).read_text(encoding="utf-8")


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Encodes and decodes texts; as a dict it maps pieces without spaces to their ids.

    Tokenizers that encode word by word give a piece the same ids wherever it
    stands, so each piece is encoded once and then looked up.
    """

    def __init__(self, spec: str) -> None:
        super().__init__({"": b""})
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = {i: token for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        last = max(vocabulary)
        self.bits = last.bit_length()
        self.id_bytes = [i.to_bytes(4, "little") for i in range(last + 1)]
        self.words: dict[str, bytes] = {}
        parts = json.loads(spec)
        #: Tokens by id, if texts are decoded by putting a space between tokens, which the library does without a decoder.
        self.spaced_tokens = pa.array([vocabulary.get(i) for i in range(last + 1)]) if parts["decoder"] is None and len(vocabulary) == last + 1 else None
        splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_word = (
            (parts["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
            and [x.get("type") for x in splits] == ["Split", "ByteLevel"]
            and splits[0]["pattern"] == {"Regex": WORD_PATTERN}
            and splits[0]["behavior"] == "Removed" and splits[0]["invert"]
            and all(x["content"].startswith("<") and not (x["lstrip"] or x["rstrip"]) for x in parts["added_tokens"])
        )
        self.bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _whole(self, text: str) -> bytes:
        return b"".join([self.id_bytes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def __missing__(self, piece: str) -> bytes:
        if PLAIN.fullmatch(piece):
            words = self.words
            ids = b"".join([words.get(w) or self._word(w) for w in PARTS.findall(piece.lower())])
        else:
            ids = self._whole(piece)
        self[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        letters = word if word.isascii() else self.bytes_as_letters.pre_tokenize_str(word)[0][0]
        packed = self.id_bytes
        ids = self.words[word] = b"".join([packed[t.id] for t in self.tokenizer.model.tokenize(letters)])
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the text without special tokens added."""
        if not self.by_word:
            return self._whole(text)
        if len(self) > MOST_PIECES:
            self.clear()
            self[""] = b""
        if len(self.words) > MOST_PIECES:
            self.words.clear()
        pieces = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.__getitem__, pieces))

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@cache
def text_encoder(spec: str) -> TextEncoder:
    """One encoder per worker process, with its pieces kept from batch to batch."""
    return TextEncoder(spec)
