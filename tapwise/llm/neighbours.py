"""Nearest neighbours of vectors by multi-index hashing.

A vector becomes a binary code: learned rotations of the centred data, each balanced by alternating
between signs and rotation, give ``BITS`` signs. A code is cut into substrings, and every
substring of every row is indexed. If two codes differ in at most ``radius`` bits, then some
substring differs in at most its share of them, so looking up all occupied values within that share
finds every code within the radius. Those are ranked by exact distance.

Rotations and radius are fitted on about ``SAMPLE_ROWS`` rows: the radius holds ``RECALL`` of the
true neighbours within the sample. Neighbours in the whole table lie closer, so it holds at least as
many of them. All rows are indexed, in blocks; every block of queries meets every block of rows
in a task of its own, and a task returns at most ``k`` rows per query. A query that finds fewer
than ``k`` in a block widens its radius there until it has them.

Defined cases: vectors that are null, empty, zero, or hold null or non-finite components take no
part; vectors of different lengths never meet; rows with the id of the query are the query itself;
of several vectors under one id the nearest counts, and a repeated query id asks once, for its least
vector. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITS, SUBSTRING_BITS = 256, 16
SAMPLE_ROWS, SAMPLE_QUERIES, RECALL = 8192, 512, 0.98
ROTATION_ROUNDS = 20
BLOCK_ROWS = (4096, 1 << 18)  # rows of a block: fewest when there are free tasks, and most
QUERY_BLOCK_ROWS = 1 << 14
PAIRS = 1 << 22  # pairs of a query and a row looked at together


class Coder(NamedTuple):
    """Signs of ``(vector - centre) @ planes``, and the radius within which neighbours are sought."""

    centre: np.ndarray
    planes: np.ndarray
    radius: int

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """Packed codes; rows of another length than the fitted one are cut or filled with the centre."""
        shared = min(rows.shape[1], len(self.centre))
        signs = (rows[:, :shared] - self.centre[:shared]) @ self.planes[:shared] > 0
        return np.packbits(signs, axis=1)


def as_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrays of one length as rows in double precision."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def bit_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)).sum(axis=-1, dtype=np.int64)


def fit_coder(rows: np.ndarray, k: int) -> Coder:
    centre = rows.mean(axis=0)
    centred = rows - centre
    values, vectors = np.linalg.eigh(centred.T @ centred)
    basis = vectors[:, np.argsort(-values)[:BITS]]
    reduced = centred @ basis
    size, planes, rng = basis.shape[1], [], np.random.default_rng(5)
    for _ in range(ceil(BITS / size)):
        turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
        for _ in range(ROTATION_ROUNDS):
            left, _, right = np.linalg.svd(reduced.T @ np.sign(reduced @ turn))
            turn = left @ right
        planes.append(basis @ turn)
    coder = Coder(centre, np.concatenate(planes, axis=1)[:, :BITS], BITS)
    codes, asked = coder.codes(rows), np.arange(min(SAMPLE_QUERIES, len(rows)))
    if len(rows) < 2:
        return coder
    far = (rows * rows).sum(axis=1) - 2 * rows[asked] @ rows.T
    far[asked, asked] = np.inf
    near = np.argpartition(far, min(k, len(rows) - 1) - 1, axis=1)[:, : min(k, len(rows) - 1)]
    return coder._replace(radius=int(np.quantile(bit_distances(codes[asked][:, None], codes[near]), RECALL, method="higher")))


def substring_shares(radius: int) -> list[int]:
    """Differing bits allowed to each substring, so that codes within the radius meet in at least one; -1 for none."""
    count = BITS // SUBSTRING_BITS
    share, rest = divmod(radius, count)
    return [share if j <= rest else share - 1 for j in range(count)]


class BlockIndex:
    """The rows of one block by the value of each substring of their codes."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, codes: np.ndarray) -> None:
        self.ids, self.rows, self.codes = ids, rows, codes
        self.distinct = np.unique(ids)
        self.tables = []
        for part in codes.view(np.uint16).T:
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self.tables.append((order, values, np.append(starts, len(order))))

    def within(self, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All (query, row) whose codes differ in at most ``radius`` bits."""
        seen = np.zeros((len(codes), len(self.ids)), bool)
        for part, share, (order, values, starts) in zip(codes.view(np.uint16).T, substring_shares(radius), self.tables):
            query, bucket = np.nonzero(np.bitwise_count(part[:, None] ^ values) <= share) if share >= 0 else (part[:0], part[:0])
            sizes = starts[bucket + 1] - starts[bucket]
            ramp = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            seen[np.repeat(query, sizes), order[np.repeat(starts[bucket], sizes) + ramp]] = True
        query, row = np.nonzero(seen)
        near = np.concatenate([
            bit_distances(codes[query[a:a + PAIRS]], self.codes[row[a:a + PAIRS]]) <= radius for a in range(0, max(len(query), 1), PAIRS)
        ])
        return query[near], row[near]

    def nearest(self, ids: np.ndarray, rows: np.ndarray, codes: np.ndarray, radius: int, k: int) -> pd.DataFrame:
        """Up to ``k`` nearest other ids of each query, and all of them if the block holds no more."""
        query, row = self.within(codes, radius)
        other = self.ids[row] != ids[query]
        query, row = query[other], row[other]
        step = max(PAIRS // rows.shape[1], 1)
        scores = [np.sqrt(((self.rows[row[a:a + step]] - rows[query[a:a + step]]) ** 2).sum(axis=1)) for a in range(0, len(row), step)]
        found = pd.DataFrame({"query": query, "vec_id": self.ids[row], "score": np.concatenate([np.zeros(0), *scores])})
        found = found.sort_values(["query", "score", "vec_id"]).drop_duplicates(["query", "vec_id"]).groupby("query").head(k)
        wanted = np.minimum(len(self.distinct) - np.isin(ids, self.distinct), k)
        few = np.flatnonzero(np.bincount(found["query"], minlength=len(ids)) < wanted)
        found = found[~found["query"].isin(few)].assign(query_id=lambda f: ids[f["query"]])[["query_id", "vec_id", "score"]]
        if not len(few):
            return found
        wider = self.nearest(ids[few], rows[few], codes[few], min(radius + BITS // 16, BITS), k)
        return pd.concat([found, wider]) if len(found) else wider


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of the ``k`` nearest rows of each query; ties go to the smaller id."""
    spark = table.sparkSession
    rows = usable_vectors(table, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    total, questions = rows.count(), asked.count()
    share = F.lit(SAMPLE_ROWS / max(total, 1) * 2**30)
    sample = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(2**30)) < share).select("vector").toArrow()["vector"]
    out = "query_id long, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = sample.combine_chunks().value_lengths().to_numpy()
    coder = fit_coder(as_rows(sample.filter(pa.array(lengths == np.bincount(lengths).argmax()))), k)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                codes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(BITS // 8), len(part), [None, pa.py_buffer(coder.codes(as_rows(part["vector"])))])
                yield pa.RecordBatch.from_arrays([*part.columns, codes.cast(pa.binary())], [*part.schema.names, "code"])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        unpack = lambda t, c: (t[c].to_numpy(), as_rows(t["vector"]), np.frombuffer(b"".join(t["code"].to_pylist()), np.uint8).reshape(len(t), -1))
        found = []
        if len(left) and len(right):
            index, (ids, vectors, codes) = BlockIndex(*unpack(left, "vec_id")), unpack(right, "query_id")
            step = max(PAIRS // len(left), 1)
            found = [index.nearest(ids[a:a + step], vectors[a:a + step], codes[a:a + step], coder.radius, k) for a in range(0, len(ids), step)]
        columns = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pa.Table.from_pandas(columns, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]), preserve_index=False)

    smallest, largest = BLOCK_ROWS
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(ceil(total / largest), min(tasks, ceil(total / smallest)))
    query_blocks = max(ceil(questions / QUERY_BLOCK_ROWS), 1)
    place = lambda frame, key, own, n, other, m: (
        frame.withColumn("length", F.size("vector")).mapInArrow(sign, frame.withColumn("length", F.size("vector")).withColumn("code", F.lit(b"")).schema)
        .withColumn(own, F.pmod(F.xxhash64(key), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
        .repartition(blocks * query_blocks, "length", "block", "query_block").groupBy("length", "block", "query_block")
    )
    met = place(rows, "vec_id", "block", blocks, "query_block", query_blocks).cogroup(
        place(asked, "query_id", "query_block", query_blocks, "block", blocks)
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = met.applyInArrow(search, out).withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def sampled_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(table, table.filter("vec_id % 100 = 0"))
