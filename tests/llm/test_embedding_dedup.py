import numpy as np

from tapwise.llm.embedding_dedup import link_embeddings


def by_hand(rows: list[tuple], cosine: float = 0.98) -> dict:
    """(links, smallest id reachable) of every vector, from all pairs."""
    unit = {}
    for i, v, label in rows:
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            v = np.array(v, np.float32).astype(np.float64)
            unit[i] = (label, v / np.sqrt(v @ v))
    near = {i: [j for j in unit if j != i and unit[i][0] == unit[j][0] and len(unit[i][1]) == len(unit[j][1])
                and unit[i][1] @ unit[j][1] >= cosine] for i in unit}
    out = {}
    for i, _, _ in sorted(rows):
        if i not in out:
            group, open_ = {i}, [i]
            while open_:
                new = [j for j in near.get(open_.pop(), []) if j not in group]
                group.update(new)
                open_ += new
            out |= {j: (len(near.get(j, [])), min(group)) for j in group}
    return out


def check(spark, rows):
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS copies", "2 AS code")
    out = link_embeddings(docs).collect()
    assert len(out) == len(rows)
    expected = by_hand(rows)
    wrong = [r for r in out if (r.n_links, r.component_id) != expected[r.vec_id]]
    assert all(r.kept == (r.vec_id == r.component_id) for r in out)
    return wrong


def test_groups_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows, centre = [], rng.standard_normal((30, 16))
    for i in range(700):
        v = centre[i % 30 if i % 3 else 0] + rng.standard_normal(16) * 0.05 * (i % 4)
        rows.append((1000 - i, v.tolist(), i % 2))
    rows += [(2000 + i, [1.0, 2.0, 3.0], 7) for i in range(600)] + [(2700, [2.0, 4.0, 6.0], 7), (2701, [1.0, 2.0, 3.0], None)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [float("inf"), 1.0], [1.0, 2.0], [1e-30, 2e-30]]
    rows += [(3000 + i, v, 1) for i, v in enumerate(odd)]
    assert len(check(spark, rows)) <= 3  # a link at the very threshold may be missed


def test_generated_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert not check(spark, rows)


def test_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_repeated_rows_stay_single(spark):
    rows = [(1, [1.0, 2.0], 5)] * 2 + [(2, [2.0, 4.0], 5), (3, None, 5), (3, None, 5)]
    out = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, out)) == [(1, 2, 1, True)] * 2 + [(2, 2, 1, False)] + [(3, 0, 3, True)] * 2
