import numpy as np

from tapwise.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score int, block string"


def by_hand(rows: list[tuple], asked: set[int], k: int = 10) -> dict:
    """(score, id) of the nearest other ids of each query, from all pairs."""
    usable = [(i, np.array(v, np.float32).astype(np.float64)) for i, v, *_ in rows
              if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {}
    for i, q in usable:
        if i in asked:
            near = {}
            for j, v in usable:
                if j != i and len(v) == len(q):
                    near[j] = min(near.get(j, np.inf), float(np.sqrt(((v - q) ** 2).sum())))
            out[i] = sorted((s, j) for j, s in near.items())[:k]
    return {i: near for i, near in out.items() if near}


def found(spark, rows, asked):
    table = spark.createDataFrame(rows, SCHEMA)
    out = {}
    for r in nearest_vectors(table, table.filter(table.vec_id.isin(asked))).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def recall(got: dict, expected: dict) -> float:
    assert {i: len(near) for i, near in got.items()} == {i: len(near) for i, near in expected.items()}
    hits = sum(len({j for _, j in near} & {j for _, j in got[i]}) for i, near in expected.items())
    return hits / sum(map(len, expected.values()))


def test_generated_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding, 1, "x") for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    asked = {r[0] for r in rows if r[0] % 5 == 0}
    assert recall(found(spark, rows, asked), by_hand(rows, asked)) >= 0.9


def test_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(8).tolist(), 1, None) for i in range(5000)]
    rows += [(10_000 + i, [1.0] * 8, 1, None) for i in range(2500)]  # a third of all rows are equal
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8, [1.0, 2.0], [2.0, 2.0], [500.0] * 8]
    rows += [(20_000 + i, v, 1, None) for i, v in enumerate(odd)] + [rows[7], rows[10], (None, [1.0] * 8, 1, None)]
    asked = {0, 7, 10, 11, 10_000, 10_005, *range(20_000, 20_009)}
    got, expected = found(spark, rows, asked), by_hand(rows, asked)
    assert recall(got, expected) >= 0.9
    assert got[10_005] == [(0.0, 10_000 + i) for i in range(11) if i != 5]
    assert [j for _, j in got[20_006]] == [20_007]
    for i, near in got.items():
        assert len({j for _, j in near}) == len(near)


def test_fewer_rows_than_asked_for_and_empty_tables(spark):
    assert found(spark, [(0, [1.0, 0.0], 1, "a"), (1, [0.0, 1.0], 1, "a")], {0}) == {0: [(2**0.5, 1)]}
    assert found(spark, [(0, [1.0, 0.0], 1, "a")], {0}) == {}
    assert found(spark, [], {0}) == {}
