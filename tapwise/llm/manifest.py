"""Merkle manifest of a table of documents: one hash for the table, a proof for every row.

The leaf of a row hashes its fields. Leaves of one language are ordered by id and folded in pairs,
level by level, to the language's hash; these are folded in the same way, by language, to the root. A row
that still hashes to its leaf leads back to the root along the hashes beside its path; any change does not.

Trees are cut into superblocks of ``2**LEVELS`` neighbouring nodes. Going up, a task reduces one superblock to
one node, and the nodes of all superblocks are the next tier. Coming down, each superblock meets the hashes
beside its own path in one task, which repeats the local levels, joins both parts of every proof and
folds the row as it is now. No task holds more than one superblock, however large a language is.

Defined cases: a null field is hashed as ``-``, so it differs from an empty one; rows without language form a
language of their own, before the others; rows that share an id are ordered by their leaves and each
keeps its row; a single leaf is its language's hash, and a single language's hash the root. An
empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tapwise.operators.ordering import global_positions
from tapwise.operators.relational import bounded_broadcast, null_safe_join
from tapwise.session import checkpointed

LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MANIFEST = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_hash(fields: Sequence[str | Column]) -> Column:
    """Hash of a row: every field as its length in bytes, a colon and its value; ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def local_levels(rows: pd.DataFrame, tier: int, height: int) -> list[list[str]]:
    """Nodes of one superblock, in order, and the levels above them; a last node without partner is hashed alone."""
    levels = [rows["node"].tolist()]
    for _ in range(min(max((int(rows["total"].iloc[0]) - 1).bit_length() - tier * height, 0), height)):
        below = levels[-1]
        levels.append([hashed(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """What stands beside the path of one node, level by level: ``<`` or ``>`` and the hash, or ``.`` for nothing."""
    beside = []
    for nodes in levels[:-1]:
        other = at ^ 1
        beside.append((("<" if other < at else ">") + nodes[other]) if other < len(nodes) else ".")
        at >>= 1
    return beside


def fold(node: str, beside: list[str]) -> str:
    for other in beside:
        node = hashed(other[1:], node) if other[0] == "<" else hashed(node, other[1:])
    return node


class Forest:
    """Trees over (tree, total, place, node) rows, in tiers of superblocks ``height`` levels high."""

    def __init__(self, leaves: DataFrame, largest: int, height: int) -> None:
        self.height, self.tiers = height, [leaves]
        while len(self.tiers) == 1 or 2 ** (height * (len(self.tiers) - 1)) < largest:
            self.tiers.append(checkpointed(self.reduced(len(self.tiers) - 1)))

    def blocks(self, tier: int) -> GroupedData:
        return self.tiers[tier].withColumn("block", F.shiftright("place", self.height)).groupBy("tree", "block")

    def reduced(self, tier: int) -> DataFrame:
        """One node for each superblock of a tier."""
        height = self.height

        def reduce(rows: pd.DataFrame) -> pd.DataFrame:
            top = local_levels(rows.sort_values("place"), tier, height)[-1]
            return rows[["tree", "total", "block"]].head(1).assign(node=top).rename(columns={"block": "place"})

        return self.blocks(tier).applyInPandas(reduce, "tree long, total long, place long, node string")

    def paths(self, tops: DataFrame, tier: int) -> DataFrame:
        """(tree, place, path) of every node of a tier, from the paths of the trees' tops."""
        if tier == len(self.tiers) - 1:
            return tops
        height = self.height

        def extend(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("place")
            levels, above = local_levels(rows, tier, height), outer["path"].iloc[0]
            return rows[["tree", "place"]].assign(path=[" ".join([*siblings(levels, i), above]).strip() for i in range(len(rows))])

        above = self.paths(tops, tier + 1).withColumnRenamed("place", "block").groupBy("tree", "block")
        return self.blocks(tier).cogroup(above).applyInPandas(extend, "tree long, place long, path string")


def proofs(rows: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    """Manifest rows of one superblock of leaves, which meets the path from there to the root."""
    rows = rows.sort_values("place")
    levels, top = local_levels(rows, 0, height), outer.iloc[0]
    above, out = top["path"].split(), []
    for i, (doc_id, leaf, now) in enumerate(zip(rows["doc_id"], rows["node"], rows["now"])):
        beside = siblings(levels, i) + above
        folded = fold(now, beside)
        out.append((doc_id, leaf, top["subroot"], top["root"], hashed(*(b[1:] for b in beside)), folded, folded == top["root"]))
    return pd.DataFrame(out, columns=[c.split()[0] for c in MANIFEST.split(", ")])


def document_manifest(docs: DataFrame, now: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS, levels: int = LEVELS) -> DataFrame:
    """Leaf, language hash, root and hash of the proof of every row, and whether the row still leads to the root.

    ``now`` names, for fields that may have changed since the manifest was drawn up, the column with the present value.
    """
    now = now or {}
    leaf, present = leaf_hash(fields), leaf_hash([now.get(f, f) for f in fields])
    differs = F.lit(False)
    for old, new in now.items():
        differs = differs | ~F.col(old).eqNullSafe(F.col(new))
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", leaf.alias("node"), F.when(differs, present).alias("now"))
    placed = global_positions(checkpointed(leaves), [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), "node", "now"])
    langs = placed.groupBy("lang").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("total"))
    langs = checkpointed(global_positions(langs, [F.col("start")], "tree"))
    count, largest = langs.agg(F.count(F.lit(1)), F.max("total")).first()
    if not count:
        return docs.sparkSession.createDataFrame([], MANIFEST)
    trees = null_safe_join(placed, bounded_broadcast(langs), ["lang"]).select(
        "tree", "total", (F.col("position") - F.col("start")).alias("place"), F.col("doc_id").cast("string"), "node", F.coalesce("now", "node").alias("now")
    )
    forest, zero = Forest(trees, largest, levels), F.lit(0).cast("long")
    subroots = forest.tiers[-1]
    across = Forest(subroots.select(zero.alias("tree"), F.lit(count).alias("total"), F.col("tree").alias("place"), "node"), count, levels)
    top = across.tiers[-1]
    outer = across.paths(top.select("tree", "place", F.lit("").alias("path")), 0)
    outer = forest.paths(outer.select(F.col("place").alias("tree"), zero.alias("place"), "path"), 1).withColumnRenamed("place", "block")
    outer = outer.join(subroots.select("tree", F.col("node").alias("subroot")), "tree").withColumn("root", F.lit(top.first()["node"]))
    proven = forest.blocks(0).cogroup(outer.groupBy("tree", "block"))
    rows = proven.applyInPandas(lambda rows, outer: proofs(rows, outer, levels), MANIFEST.replace("doc_id long", "doc_id string"))
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))
