"""Spelling groups, scores and token alignment against brute force, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocklake.llm import alignment, blocks, scoring, spelling

DOCS = "doc_id long, text string, n long, words string, times string"


def corpus(texts):
    return [(k if k != 5 else None, t, 1, "x", None) for k, t in enumerate(texts)]


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spellings_match_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    known = ["".join(rng.choices("abcdeéÉ", k=rng.randint(5, 8))) for _ in range(150)]
    words = [w[:k] + rng.choice(["", "a", "e", w[k] * 2]) + w[k + 1 :] for w in known for k in (0, 3, 4)] + known + ["z" * 300, "z" * 299 + "y"]
    texts = [" ".join(rng.choices(words, k=900)) for _ in range(6)] + ["Zebra zebra, ZEBRA-zebrä " * 3, None, "", "12 a b", ("z" * 300 + " " + "z" * 299 + "y ") * 4]
    for name, value in (("TREE_WORDS", 20), ("SEARCHES", 50), ("MOST_COUNTED", 100)):
        monkeypatch.setattr(spelling, name, value)
    n = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m.group().lower(), t)))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    around = {w: [v for v in n if near(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n[w], len(around[w]), n[form[w]] if w in form else None) for w in n}
    found = spelling.group_spellings(spelling.count_words(spark.createDataFrame(corpus(texts), DOCS))).collect()
    assert len(found) == len(n) and {tuple(r) for r in found} == expected and len(form) > 20


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_follow_the_formula(spark, order, monkeypatch):
    monkeypatch.setattr(blocks, "RANGE_ENTRIES", 40)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "The", "cat", "sat", "on", "ÀB", "mat."], k=rng.randint(0, 12))) for _ in range(40)] + [None, "", "new words", "\n\tthe \x0bcat"]
    rows, weight = corpus(texts), 3.0
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")) + [None] for t in texts]
    counts = Counter()
    for row, words in zip(rows, tokens, strict=True):
        if row[0] is not None and row[0] % 3:
            for k in range(len(words)):
                for length in range(1, order + 1):
                    if k - length + 1 >= -1:
                        counts[tuple(([None] + words)[k - length + 2 : k + 2])] += 1
    total, different = sum(c for g, c in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (different + 1))
        return (counts[gram] + weight * chance(gram[1:])) / (counts[gram[:-1]] + weight)

    expected = {}
    for row, words in zip(rows, tokens, strict=True):
        after = [None] + words
        score = sum(math.log10(chance(tuple(after[max(0, k - order + 2) : k + 2]))) for k in range(len(words)))
        expected[row[0]] = (bool(row[0] and row[0] % 3), len(words), sum(counts[(w,)] > 0 for w in words), total, sum(math.log10(chance((w,))) for w in words), score)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = scoring.score_texts(docs, F.col("doc_id") % 3 != 0, order, weight).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:5] == expected[r.doc_id][:4] and tuple(r)[5:] == pytest.approx(expected[r.doc_id][4:])


TEXTS = [
    "the cat sat on the mat", "the cat", None, "", " two  spaces   and \n lines \n\n ", "naïve façade œuvre, it's 12345 €", "日本語 テキスト", "a <|endoftext|> </s> b",
    "has ▁ inside", "▁", "x" * 400, "tab\tand no-break　wide", "the cat sat on the mat", "emoji 👩‍👩‍👧 done", " ",
]


def test_tokens_are_aligned_as_the_libraries_cut_them(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PIECE_TOKENS", 7)
    a_file, b_file = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    first, second = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    first.encode_special_tokens = True
    names = {c: b for c, b in alignment._byte_letters().items()}

    def ends(tokens):
        return [sum(map(len, tokens[: k + 1])) for k in range(len(tokens))]

    rows, linked, groups = corpus(TEXTS), [], []
    for _, text, *_ in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(names[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
        whole = f" {text}".encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            linked.append([])
            groups.append((0, 0, ""))
            continue
        ends_a, ends_b, out, i, j = ends(bytes_a), ends(bytes_b), [], 0, 0
        linked.append([(a[ends_a.index(e)], b[ends_b.index(e)]) for e in sorted(set(ends_a) & set(ends_b))])
        for e in sorted(set(ends_a) & set(ends_b)):
            i1, j1 = ends_a.index(e) + 1, ends_b.index(e) + 1
            out.append(",".join(map(str, a[i:i1])) + "|" + ",".join(map(str, b[j:j1])))
            i, j = i1, j1
        groups.append((len(a), len(b), ";".join(out)))
    counts = Counter(x for links in linked for x in links)
    most = {b: max(c for (_, y), c in counts.items() if y == b) for _, b in counts}
    expected = Counter(
        (row[0], n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "", text)
        for row, links, (n_a, n_b, text) in zip(rows, linked, groups, strict=True)
    )
    found = alignment.align_texts(spark.createDataFrame(rows, DOCS), a_file, b_file, with_groups=True).collect()
    assert Counter(map(tuple, found)) == expected
    assert sum(n == 0 for _, n, *_ in expected) == 4


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    a_file, b_file = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    assert not spelling.group_spellings(spelling.count_words(none)).collect()
    assert not scoring.score_texts(none, F.lit(True)).collect() and not alignment.align_texts(none, a_file, b_file).collect()


def test_scores_use_three_words_unless_told_otherwise(spark):
    docs = spark.createDataFrame(corpus(["a b c", "a b c", "x b d", "x b d", "a b d"]), DOCS)
    score = lambda **order: [r.score for r in scoring.score_texts(docs, F.lit(True), weight=1.0, **order).orderBy("doc_id", "score").collect()]
    assert score() == score(order=3) != score(order=2)


def test_held_values_are_small_and_come_back():
    for values in ([], [7], [1] * 10_000, [0, 3, 2**64 - 1]):
        values = np.array(values, np.uint64)
        for ordered in (False, True):
            assert (blocks.grow(blocks.shrink(values, ordered), ordered) == values).all()
            assert len(blocks.shrink(values, ordered)) < 500
