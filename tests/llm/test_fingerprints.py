import random

import pyarrow as pa

from tapwise.llm.fingerprints import fingerprint, likeness, winnow


def by_hand(text: str, gram: int, window: int) -> list[int]:
    """Positions kept when the smallest hash of each window is picked one window at a time."""
    if not text:
        return []
    runs = [text[i:i + gram] for i in range(max(len(text) - gram + 1, 1))]
    value = {r: int(winnow(pa.array([r]), gram, 1).hashes[0]) for r in set(runs)}
    kept = []
    for i in range(max(len(runs) - window + 1, 1)):
        near = range(i, min(i + window, len(runs)))
        best = min(near, key=lambda j: (value[runs[j]], -j))
        if not kept or kept[-1] != best:
            kept.append(best)
    return kept


def test_positions_equal_picking_by_hand():
    rng = random.Random(3)
    texts = ["".join(rng.choice("abé漢🙂 ") for _ in range(n)) for n in (0, 1, 4, 5, 11, 12, 13, 60, 200)] + ["a" * 50, None]
    kept = winnow(pa.array(texts), 5, 8)
    for i, text in enumerate(texts):
        assert kept.positions[kept.firsts[i]:kept.firsts[i + 1]].tolist() == by_hand(text or "", 5, 8), text


def test_shared_passage_is_always_found():
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    for _ in range(50):
        shared = word(12)  # 5 + 8 - 1 characters
        kept = winnow(pa.array([word(30) + shared + word(20), word(7) + shared + word(40)]), 5, 8)
        a, b = kept.hashes[:kept.firsts[1]], kept.hashes[kept.firsts[1]:]
        assert set(a.tolist()) & set(b.tolist())


def test_columns_and_odd_rows(spark):
    long = " ".join(f"w{i % 977}x{i}" for i in range(60_000))
    rows = [(1, "same text " * 30, "same text " * 30), (2, None, ""), (3, "", "x"), (4, long, long[: len(long) // 2]), (4, "ab", "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    out = fingerprint(docs, {"f": "text", "g": "other"}, {"near": ("text", "other")}).collect()
    assert [round(r.near, 1) for r in out] == [1.0, 1.0, 0.0, 0.5, 1.0]
    assert out[0].f == out[0].g != "" and out[1].f == "" == out[1].g and out[4].f == out[4].g
    assert fingerprint(docs.limit(0), {"f": "text"}).count() == 0


def test_likeness_of_unrelated_texts():
    rng = random.Random(5)
    texts = [" ".join(str(rng.random()) for _ in range(200)) for _ in range(2)]
    assert likeness(winnow(pa.array(texts[:1])), winnow(pa.array(texts[1:])))[0] == 0


def test_short_texts_keep_their_likeness_through_an_edit():
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))
    texts = [word(90) for _ in range(100)]
    near = likeness(winnow(pa.array(texts)), winnow(pa.array([t[:60] + word(30) for t in texts])))
    assert (near > 0).all()
