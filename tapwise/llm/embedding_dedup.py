"""Near-duplicate embeddings by random-hyperplane hashing.

Each table cuts space with random planes, and a vector's code tells on which side of each it lies.
Vectors of one label that share a code in some table are compared by exact cosine in double
precision. The number of planes follows the number of vectors, so buckets keep their size, and the
number of tables follows from it, so a pair at the threshold is missed with probability ``MISS``.

Equal vectors are compared once and counted as often as they occur. A large bucket is cut into
blocks that meet in pairs, each in a task of its own; a task returns link counts and one link to
the group's first vector per member, never the pairs.

Defined cases: a vector that is null, zero, or holds null or non-finite components, or whose label
is null, links with nothing; so do vectors of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwise.llm.components import connected_components
from tapwise.session import checkpointed

COSINE = 0.98
MISS = 1e-3
BLOCK_ROWS = 512


def table_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """Planes per table and number of tables for so many vectors."""
    planes = min(max(round(log2(max(vectors, 2))), 8), 31)
    same_code = (1 - acos(cosine) / pi) ** planes
    return planes, ceil(log(MISS) / log(1 - same_code)) if same_code < 1 else 1


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Arrays of one length as rows of length 1 in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def plane_codes(rows: np.ndarray, planes: int, tables: int) -> np.ndarray:
    normals = np.random.default_rng(11).standard_normal((rows.shape[1], planes * tables))
    sides = (rows @ normals > 0).reshape(len(rows), tables, planes)
    return (sides * (1 << np.arange(planes))).sum(axis=2)


def first_in_group(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of n members over the links (a, b)."""
    name = np.arange(n)
    while len(a):
        low = np.minimum(name[a], name[b])
        new = name.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == name).all():
            break
        name = new
    return name


def compare_blocks(table: pa.Table, cosine: float) -> pa.Table:
    """Links between two blocks of a bucket, or within one, that no earlier table finds."""
    ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
    rows = unit_rows(table["vector"].combine_chunks())
    codes = np.stack(table["codes"].to_numpy())
    own = table["own"].to_numpy()
    inner = table["left"][0].as_py() == table["right"][0].as_py()
    left = np.flatnonzero(own == table["left"][0].as_py())
    right = left if inner else np.flatnonzero(own != table["left"][0].as_py())
    i, j = np.nonzero(rows[left] @ rows[right].T >= cosine)
    i, j = left[i], right[j]
    if inner:
        i, j = i[i < j], j[i < j]
    first = (codes[i] == codes[j]).argmax(axis=1) == table["plane_table"][0].as_py()
    i, j = i[first], j[first]
    links = np.bincount(i, copies[j], minlength=len(ids)) + np.bincount(j, copies[i], minlength=len(ids))
    linked = np.flatnonzero(links)
    to = ids[first_in_group(len(ids), i, j)]
    return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "to": to[linked]})


def link_embeddings(
    vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row; a repeated row counts as a vector of its own."""
    vectors = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label")
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    unusable = vectors.filter(~F.coalesce(usable, F.lit(False)))
    usable = vectors.filter(usable).withColumn("copy", F.md5(F.concat_ws(",", F.col("vector").cast("array<string>"))))
    groups = checkpointed(usable.groupBy("label", "copy").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    distinct = (
        usable.join(groups, ["label", "copy"]).filter("vec_id = first").dropDuplicates(["vec_id"])
        .select("vec_id", "vector", "label", "copies", F.size("vector").alias("length"))
    )
    planes, tables = table_plan(groups.count(), cosine)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                codes = plane_codes(unit_rows(part["vector"]), planes, tables)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(codes.tolist(), pa.list_(pa.int64()))], [*part.schema.names, "codes"])

    schema = distinct.schema.simpleString()[7:-1].replace(":", " ") + ", codes array<bigint>"
    signed = checkpointed(distinct.mapInArrow(sign, schema))
    bucket = ["label", "length", "plane_table", "code"]
    coded = signed.select("vec_id", "label", "length", F.posexplode("codes").alias("plane_table", "code"))
    sizes = checkpointed(coded.groupBy(*bucket).agg(F.count(F.lit(1)).alias("members")).filter("members > 1"))
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    placed = coded.join(sizes, bucket).withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *bucket, "vec_id", "own", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")
    )
    rows = met.join(signed.select("vec_id", "vector", "copies", "codes"), "vec_id")
    found = checkpointed(
        rows.groupBy(*bucket, "left", "right").applyInArrow(lambda t: compare_blocks(t, cosine), "vec_id long, links long, to long")
    )
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    named = (
        groups.join(counts.withColumnRenamed("vec_id", "first"), "first", "left").join(components.withColumnRenamed("node", "first"), "first", "left")
        .select("label", "copy", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    linked = usable.select("vec_id", "label", "copy").join(checkpointed(named), ["label", "copy"]).select("vec_id", "n_links", "component_id")
    alone = unusable.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicates of every embedding among those of its label."""
    return link_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
