import random
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from tapwise.llm.components import connected_components
from tapwise.llm.near_dedup import band_hashes, dart_signatures, near_duplicates, similarities


def shingles(text: str) -> dict:
    words = text.split()
    runs = Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else {}
    return {s: 1 + log(c) for s, c in runs.items()}


def similarity(a: dict, b: dict) -> float:
    union = sum(max(a.get(s, 0), b.get(s, 0)) for s in {*a, *b})
    return sum(min(a[s], b[s]) for s in {*a} & {*b}) / union if union else 0


def classes_by_hand(texts: dict, least: float) -> dict:
    """Smallest id of each component, comparing all pairs."""
    sets, name = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and name[a] != name[b] and (texts[a] == texts[b] or similarity(sets[a], sets[b]) >= least):
                low, high = sorted((name[a], name[b]))
                name = {i: low if n == high else n for i, n in name.items()}
    return name


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(5)
    elements = rng.integers(1 << 44, size=90, dtype=np.uint64)
    weights = 1 + 3 * rng.random(120)
    sets = [(elements[:60], weights[:60]), (elements[20:], weights[50:])]
    owner = np.repeat([0, 1], [60, 70])
    signature = dart_signatures(owner, np.concatenate([s for s, _ in sets]), np.concatenate([w for _, w in sets]), 2, 4000)
    a, b = (dict(zip(e.tolist(), w.tolist())) for e, w in sets)
    assert (signature[0] == signature[1]).mean() == pytest.approx(similarity(a, b), abs=0.03)


def test_similarities_equal_those_by_hand():
    texts = ["a b c d e f g", "a b c d e f h", "a b", "", "x " * 50, "x " * 9 + "y"]
    pairs = [(a, b) for a in texts for b in texts]
    got = similarities(pa.array([a for a, _ in pairs]), pa.array([b for _, b in pairs]))
    assert got.tolist() == pytest.approx([similarity(shingles(a), shingles(b)) for a, b in pairs])
    assert band_hashes(pa.array([None, "a b", " ", "a  b"])).to_pylist()[::2] == [[], []]


def test_classes_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = {}
    for group in range(25):
        base = [word() for _ in range(rng.randrange(80, 300))]
        for _ in range(rng.choice([1, 2, 3, 30])):
            words = list(base)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = word()
            texts[len(texts)] = " ".join(words)
    texts |= {900: "", 901: "", 902: "one two", 903: "one  two", 904: "one", 905: "w " * 30_000}
    rows = [*texts.items(), (None, "nobody else"), (1000, None), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS band", "2 AS copy")
    out = near_duplicates(docs).collect()
    assert len(out) == len(rows)
    expected = classes_by_hand(texts, 0.8) | {None: None, 1000: 900}
    assert {r.doc_id: r.class_id for r in out} == expected


def test_empty_table_and_components(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, 900), (900, 7), (7, 7), (5, 900)] + [(1, 1000 + i) for i in range(50)]
    random.Random(1).shuffle(chain)
    out = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert out == {i: 100 for i in range(100, 161)} | {5: 5, 7: 5, 900: 5, 1: 1} | {1000 + i: 1 for i in range(50)}


def test_copies_among_many_pages_of_one_template(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    frame, texts = words(180), {}
    for page in range(500):
        own = words(25)
        texts[page] = " ".join(frame + own)
        if page % 25 == 0:
            texts[1000 + page] = " ".join(frame + own[:4] + words(21))
    sets = {i: shingles(texts[i]) for i in (0, 1, 1000)}
    assert similarity(sets[0], sets[1]) < 0.8 < similarity(sets[0], sets[1000])
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == {i: i % 1000 for i in texts}
