from hashlib import sha256

import pytest

from tapwise.llm.manifest import document_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, n_now long"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(fields) -> str:
    return h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb_by_hand(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of nodes, and for each of them (left, right) of its path, level by level."""
    spans, sides = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for i, span in enumerate(spans):
            run = nodes[i - i % 2: i - i % 2 + 2]
            for leaf_at in span:
                sides[leaf_at].append(("".join(run[: i % 2]), "".join(run[i % 2 + 1:])))
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        spans = [sum(spans[i:i + 2], []) for i in range(0, len(spans), 2)]
    return nodes[0], sides


def by_hand(rows: list[tuple]) -> list[tuple]:
    langs = {}
    for r in sorted(rows, key=lambda r: (r[0], leaf(r[:5]))):
        langs.setdefault(r[2], []).append(r)
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: climb_by_hand([leaf(r[:5]) for r in langs[x]]) for x in order}
    root, across = climb_by_hand([trees[x][0] for x in order])
    out = []
    for x, upper in zip(order, across):
        for r, own in zip(langs[x], trees[x][1]):
            node = leaf((*r[:3], r[6], r[4]))
            for left, right in own + upper:
                node = h(left, node, right)
            proof = h(*(left + right for left, right in own + upper))
            out.append((r[0], leaf(r[:5]), trees[x][0], root, proof, node, node == root))
    return out


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_matches_a_tree_built_by_hand(spark, levels):
    rows = []
    for i in range(70):
        lang = [None, "", "en", "en", "en", "é", "z", "en"][i % 8] if i else "only"
        chars = None if i % 9 == 0 else i
        now = chars if chars is None or i % 7 else chars + 1
        rows.append((1000 - i * i, None if i % 5 == 0 else "src", lang, chars, [None, "", "ä" * i, "x" * 50_000][i % 4], "extra", now))
    rows += [rows[5], rows[6], (rows[8][0], "other", *rows[8][2:])]  # repeated rows and a repeated id
    got = document_manifest(spark.createDataFrame(rows, SCHEMA), now={"n_chars": "n_now"}, levels=levels).collect()
    assert sorted(map(tuple, got)) == sorted(by_hand(rows))


def test_one_row_and_empty_table(spark):
    rows = [(2**60 + 1, "s", "en", 1, "a", "", 1)]
    assert [tuple(r) for r in document_manifest(spark.createDataFrame(rows, SCHEMA)).collect()] == by_hand(rows)
    assert document_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    unnumbered = document_manifest(spark.createDataFrame([(None, *rows[0][1:]), rows[0]], SCHEMA)).collect()
    assert {r.doc_id for r in unnumbered} == {None, 2**60 + 1} and all(r.verified for r in unnumbered)
