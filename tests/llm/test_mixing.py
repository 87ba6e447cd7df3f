import re
from collections import defaultdict

import pytest

from tapwise.llm.mixing import document_mix, mix_sources


def expected_targets(sizes: dict, weights=(3, 1, 2), share=1.5, cap=2) -> dict:
    """Shares by weight; what exceeds a source's cap is dealt out again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= cap * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: cap * sizes[s] for s in full}
        left -= sum(cap * sizes[s] for s in full)
        open_ -= full
    return out


def check(rows, tolerance):
    sizes, taken = defaultdict(int), defaultdict(int)
    for source, r in rows:
        sizes[source] += r.size
        taken[source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    targets = expected_targets(sizes)
    for source, r in rows:
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source], rel=1e-9)
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= tolerance(sizes[source]), (source, taken[source], targets[source])


def test_generated_documents_meet_their_targets(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    out = document_mix(spark, sf001).collect()
    assert sorted(r.doc_id for r in out) == sorted(docs)
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or "")) for r in out)
    check([(docs[r.doc_id].source, r) for r in out], lambda size: 0.01 * size + 1)
    assert sorted(out) == sorted(document_mix(spark, sf001).collect())


def test_hot_group_nulls_and_repeats(spark):
    rows = [(i, "hot", 7) for i in range(30_000)] + [(None, None, 5), (None, None, 5), (1, "", 0), (2, "é", 1), (3, "z", 400)]
    rows += [(50_000 + i, "b", i % 50) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    out = mix_sources(docs).select("doc.source", "size", "source_size", "target", "taken").collect()
    assert len(out) == len(rows)
    check([(r.source, r) for r in out], lambda size: max(400 if size in (400, 10, 1) else 4, 0))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0
