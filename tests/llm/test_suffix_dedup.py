import hashlib
import random
from collections import Counter

import pytest

from tapwise.llm.suffix_dedup import earlier_text_removal, remove_earlier_text


def by_hand(rows: list[tuple], length: int) -> Counter:
    """(doc_id, bytes, removed, runs, kept) per row, from the smallest holder of every string."""
    last = 2**63 - 1
    data = [(last if i is None else i, i, (t or "").encode()) for i, t in rows]
    holder: dict[bytes, int] = {}
    for key, _, text in data:
        for i in range(len(text) - length + 1):
            window = text[i:i + length]
            holder[window] = min(holder.get(window, last), key)
    out = Counter()
    for key, doc_id, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if holder[text[i:i + length]] < key:
                gone[i:i + length] = b"\1" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[doc_id, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()] += 1
    return out


def digest(r) -> tuple:
    return (*r[:4], hashlib.sha256(bytes(r.kept)).hexdigest())


@pytest.mark.parametrize("length", [32, 50])
def test_equals_looking_at_every_string(spark, length):
    rng = random.Random(length)
    some = lambda n: "".join(rng.choice("abcdé 漢\n\0") for _ in range(n))
    passages = [some(n) for n in (20, 33, 49, 50, 51, 90, 400)] + ["a" * 130, "ab" * 70]
    rows = [(None, None), (1, None), (2, ""), (3, "short"), (None, passages[5]), (None, passages[6])]
    rows += [(rng.randrange(10_000), "".join(rng.choice(passages) if rng.random() < 0.5 else some(rng.randrange(60)) for _ in range(rng.randrange(1, 9)))) for _ in range(150)]
    rows += [(20_000, some(60_000))] + rows[-20:] + [(30_000 + i, t) for i, (_, t) in enumerate(rows[-20:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS chunk")
    assert Counter(map(digest, remove_earlier_text(docs, length).collect())) == by_hand(rows, length)


def test_generated_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, earlier_text_removal(spark, sf001).collect())) == by_hand(rows, 50)


def test_empty_table_and_bad_length(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_earlier_text(docs).count() == 0
    with pytest.raises(ValueError):
        remove_earlier_text(docs, 10)
