"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from stocklake.llm.fingerprints import fingerprint, likeness
from stocklake.llm import neighbours
from stocklake.llm.language import learn_languages
from stocklake.llm.mixing import mix_sources
from stocklake.llm.neighbours import link_embeddings
from stocklake.llm.ngram_join import join_by_shingles
from stocklake.llm.pseudonyms import Pseudonyms, pseudonymise
from stocklake.llm.repeats import _distinct, _repeated, remove_repeats
from stocklake.llm.sharding import assign_shards

DOCS = "doc_id long, text string, lang string, source string, row string"


def corpus(seed=1, groups=12):
    """Random texts with edited copies, plus null, empty, short and repeated ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    texts = []
    for _ in range(groups):
        base = rng.choices(words, k=rng.randint(5, 160))
        for edits in (0, 0, 1, 2, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One", "one", "two words", "Zwölf Ölfässer " * 60]
    return [(k if k != 7 else None, t, None, f"s{k % 3}" if k % 5 else None, "x") for k, t in enumerate(texts)]


def groups_by_brute_force(rows, words, percent):
    sets = []
    for _, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        runs = [tuple(found[k : k + words]) for k in range(len(found) - words + 1)] or ([tuple(found)] if found else [])
        sets.append(set(runs))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in set(group)}
    return Counter((r[0], len(s), lowest[g]) for r, s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_shingle_join_finds_every_group(spark, words, percent):
    rows = corpus()
    found = join_by_shingles(spark.createDataFrame(rows, DOCS), words, percent).collect()
    assert Counter(map(tuple, found)) == groups_by_brute_force(rows, words, percent)


def test_repeated_bytes_are_removed_exactly(spark):
    rows, span = corpus(2), 24
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    spans = Counter(b[k : k + span] for _, b in data for k in range(len(b) - span + 1))
    expected = Counter()
    for name, b in data:
        gone = [False] * len(b)
        for k in range(len(b) - span + 1):
            if spans[b[k : k + span]] > 1:
                gone[k : k + span] = [True] * span
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        expected[(name, len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"))] += 1
    assert Counter(map(tuple, remove_repeats(spark.createDataFrame(rows, DOCS), span).collect())) == expected


@pytest.mark.parametrize(("size", "others"), [(0, 0), (1, 0), (0, 9), (1, 9), (500, 0), (500, 300)])
def test_repeated_names_are_those_counted_twice(size, others):
    rng = np.random.default_rng(size + others)
    names = rng.integers(0, 400, size).astype(np.uint64) << np.uint64(55)
    elsewhere = np.sort(rng.integers(0, 400, others).astype(np.uint64) << np.uint64(55))
    times, found = Counter(names.tolist()), set(elsewhere.tolist())
    assert _repeated(names, elsewhere).tolist() == [times[x] > 1 or x in found for x in names.tolist()]
    assert _distinct(names).tolist() == sorted(times)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = np.concatenate([centres + s * rng.standard_normal((40, 16)) for s in (0, 0.05, 0.2, 0.4)]).tolist()
    rows = list(enumerate(vectors + vectors[:3]))
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    expected = {k: int(n) - 1 for k, n in enumerate((unit @ unit.T >= 0.9).sum(1))}
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] + [1.0] * 15), (904, [float("nan")] * 16), (905, [float("inf")] * 16)]
    found = link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in found} == expected | {k: 0 for k, _ in odd}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


@pytest.mark.parametrize("size", [2000, 6000])
def test_links_of_a_large_loose_group_are_found(spark, size):
    rng = np.random.default_rng(size)
    group = rng.standard_normal(64) + rng.standard_normal((size, 64)) / 3  # a mean cosine of 0.9
    unit = np.concatenate([group, rng.standard_normal((size, 64))])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>")
    found = link_embeddings(rows).toPandas().sort_values("vec_id")["n_links"].to_numpy()
    assert (found <= expected).all() and found.sum() >= 0.999 * expected.sum()


def test_splits_learned_from_a_part_find_the_links_of_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE", 1000)
    rng = np.random.default_rng(8)
    unit = np.repeat(rng.standard_normal((1500, 32)), 3, 0) + rng.standard_normal((4500, 32)) / 5
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.9).sum(1) - 1
    rare = [(9000, [1.0, 2.0]), (9001, [2.0, 4.1])]  # a length that the part may miss
    found = link_embeddings(spark.createDataFrame(list(enumerate(unit.tolist())) + rare, "vec_id long, embedding array<double>")).toPandas()
    found = found.sort_values("vec_id")["n_links"].to_numpy()
    assert (found[:-2] <= expected).all() and found[:-2].sum() >= 0.999 * expected.sum() and found[-2:].tolist() == [1, 1]


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame(corpus(4, 40), DOCS)
    found = mix_sources(docs).toPandas()
    again = mix_sources(docs.repartition(5)).toPandas()
    assert len(found) == docs.count() and found["copies"].between(0, 2).all()
    taken = (found["copies"] * found["size"]).groupby(found["source"].fillna("none")).sum()
    target = found.groupby(found["source"].fillna("none"))["target"].first()
    assert abs(target.sum() - 1.5 * found["size"].sum()) < 1e-6 and ((taken - target).abs() <= found["size"].max() / 2).all()
    key = ["doc_id", "size", "copies"]
    assert found[key].sort_values(key).values.tolist()[:100] == again[key].sort_values(key).values.tolist()[:100]


def test_mix_takes_documents_by_their_weight(spark):
    docs = spark.createDataFrame([(f"text {k}", "s", 3 if k % 2 else 1) for k in range(800)], "text string, source string, w long")
    taken = mix_sources(docs, share=0.5, weight="w").toPandas().groupby("w")["copies"].mean()
    assert abs(taken[3] - 0.75) < 0.08 and abs(taken[1] - 0.25) < 0.08


def test_shards_have_gapless_slots_and_few_moves(spark):
    docs = spark.createDataFrame(corpus(), DOCS)
    before, after = (assign_shards(docs, "doc_id", [1.0] * n).collect() for n in (4, 5))
    for s in range(4):
        slots = sorted(r.slot for r in before if r.shard == s)
        assert slots == list(range(len(slots)))
    old = {r.doc_id: r.shard for r in before}
    assert all(r.shard in (old[r.doc_id], 4) for r in after)


def test_fingerprints_estimate_weighted_similarity(spark):
    a = "the cat sat on the mat with the hat " * 3 + "alpha beta gamma"
    b = "the cat sat on the mat with the hat " * 2 + "delta beta gamma"
    x, y = Counter(a.split()), Counter(b.split())
    exact = sum((x & y).values()) / sum((x | y).values())
    rows = spark.createDataFrame([(a, b), (a, a), (None, ""), (a, None)], "a string, b string")
    found = [r[0] for r in rows.select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert abs(found[0] - exact) < 0.2 and found[1:3] == [1.0, 1.0] and found[3] < 0.05


def test_pseudonyms_keep_format_and_can_be_undone(spark):
    # made-up personal data
    text = 'ann.lee7@mail.example, +1 (202) 555-0143, 4111 1111 1111 1111, 4111111111111112, 10.1.2.3, 1980-02-29, 2001-02-30 password=abcdef123456'
    new, found = Pseudonyms("key").replace(text)
    assert found == 6 and Pseudonyms("key", backwards=True).replace(new) == (text, 6)
    assert "4111111111111112" in new and "2001-02-30" in new and "ann.lee7" not in new and "abcdef123456" not in new
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}, \d{4} \d{4} \d{4} \d{4}, 4", new) and re.search(r", \d{4}-\d\d-\d\d, 2001", new)
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(pseudonymise("text", "key")["text"]).collect()
    assert [r[0] for r in rows] == [new, None, ""]


@pytest.mark.parametrize("value, before, after", [
    # made-up numbers that pass their checks
    ("4111 1111 1111 1111", "", " 12/27"),
    ("4111 1111 1111 1111", "", " 97.51.17.173"),
    ("4111 1111 1111 1111", "12 ", " 123"),
    ("3782 822463 10005", "No. 7 ", " 12"),
    ("4111-1111-1111-1111", "", " 5500 0000 0000 0004"),
    ("AT61 1904 3002 3457 3201", "", " EUR"),
    ("AT611904300234573201", "EU12 ", " 4111 1111 1111 1111"),
])
def test_numbers_are_found_beside_others(value, before, after):
    for key in map(str, range(40)):
        new, found = Pseudonyms(key).replace(before + value + after)
        others = Pseudonyms(key).replace(after)
        assert new == before + Pseudonyms(key).replace(value)[0] + others[0] and value not in new and found == 1 + others[1]


@pytest.mark.parametrize("value, after", [
    # made-up dates and phone numbers
    ("2024-01-05", "T10:00:00"), ("2024-01-05", "T10:00:00Z"), ("2024-01-05", " 10:00"),
    ("+44 20 7946 0958", ""), ("+33 1 23 45 67 89", " 12"), ("+44 (0)20 7946 0958", ", ext. 3"), ("+442079460958", ""),
    ("+49 170 12 34 567", " 97.51.17.173"), ("+47 22 12 34 56", " 10.1.2.3"), ("+1 (202) 555-0143", " 4111 1111 1111 1111"), ("+33.1.23.45.67.89", "."),
])
def test_dates_and_phone_numbers_in_common_forms(value, after):
    for key in map(str, range(40)):
        new, found = Pseudonyms(key).replace(value + after)
        alone, (others, more) = Pseudonyms(key).replace(value)[0], Pseudonyms(key).replace(after)
        assert new == alone + others and alone != value and found == 1 + more
        assert re.sub(r"\d", "0", alone) == re.sub(r"\d", "0", value) and alone[:3] == value[:3] or value[0] != "+"
        assert Pseudonyms(key, backwards=True).replace(new)[0] == value + after


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    rows = [(k, " ".join("".join(rng.choices(letters, k=5)) for _ in range(30)), lang, "s", "x") for k in range(60) for lang, letters in (("a", "abcdeé"), ("b", "cdefgh"))]
    profiles = learn_languages(spark.createDataFrame(rows[:80], DOCS))
    odd = [(0, None, "und", "s", "x"), (1, "12 %", "und", "s", "x")]
    found = spark.createDataFrame(rows[80:] + odd, DOCS).select("lang", profiles.predict("text")["lang_pred"].alias("found")).collect()
    assert all(r.lang == r.found for r in found)


def test_a_language_of_many_copies_is_learned(spark):
    rows = [(k, f"abc{'abcde'[k % 5]} cab", "a", "s", "x") for k in range(3000)] + [(k, "xyz zyx", "b", "s", "x") for k in range(3)]
    assert learn_languages(spark.createDataFrame(rows, DOCS), max_per_language=5).languages == ("a", "b")


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    assert not join_by_shingles(none).collect() and not remove_repeats(none).collect() and not mix_sources(none).collect()
    assert not assign_shards(none, "doc_id", [1.0]).collect()
    assert not link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect()
    assert not none.select(learn_languages(none).predict("text")).collect()


def test_joining_texts_leaves_no_shuffle_files(spark):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in files.split("\n") if "/shuffle_" in name}

    held = shuffles()
    docs = spark.createDataFrame([(k, "one two three four five six seven" + " eight" * (k % 2)) for k in range(6)], "doc_id long, text string")
    join_by_shingles(docs, 3, 60)
    for _ in range(50):  # Spark deletes them in the background
        if not (left := shuffles() - held):
            break
        time.sleep(0.1)
    assert not left
