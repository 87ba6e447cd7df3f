import hashlib
import random
import re
from collections import Counter

import pytest

from tapwise.llm.passage_dedup import remove_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows: list[tuple], window: int) -> Counter:
    """(doc_id, words, removed, kept words) per row, by counting every window."""
    split = [WORDS.findall(text or "") for _, text in rows]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = Counter()
    for (doc_id, _), words in zip(rows, split):
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id, len(words), len(gone), kept] += 1
    return out


def made_up_corpus(seed: int) -> list[tuple]:
    """Random words with shared passages, copies, repeats inside a document, nulls and odd separators."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "é", "the", "x y", " ", "Straße"]) + str(rng.randrange(400))
    passages = [[word() for _ in range(n)] for n in (6, 7, 9, 20, 60)]
    rows = [(None, None), (1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one")]
    for i in range(60):
        words = []
        for _ in range(rng.randrange(1, 8)):
            words += rng.choice(passages) if rng.random() < 0.4 else [word() for _ in range(rng.randrange(12))]
        rows.append((10 + i, rng.choice([" ", "\n", "\t ", "\x0b"]).join(words)))
    return rows + [(200, rows[-1][1]), (200, rows[-1][1]), (201, " ".join(word() for _ in range(20_000)))]


@pytest.mark.parametrize("window", [7, 8])
def test_equals_counting_all_windows(spark, window):
    rows = made_up_corpus(window)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = remove_repeated_passages(docs, window, single_space=True).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in out) == brute_force(rows, window)


def test_untouched_text_keeps_its_layout_and_other_columns(spark):
    shared = " ".join(f"s{i}" for i in range(10))
    rows = [(1, f"  first\n{shared}\n\n  last  ", "x"), (2, f"{shared} tail", None), (3, "\tas\n it  was ", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string")
    out = {r.doc_id: (r.text, r.carry.chunk) for r in remove_repeated_passages(docs, 5, carry=["chunk"]).collect()}
    assert out == {1: ("  first\nlast  ", "x"), 2: ("tail", None), 3: ("\tas\n it  was ", "z")}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_full_window_on_generated_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {(d, n, r, digest(kept)) for d, n, r, kept in brute_force([tuple(x) for x in docs.collect()], 35)}
    out = remove_repeated_passages(docs, single_space=True).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, digest(r.text)) for r in out} == expected
