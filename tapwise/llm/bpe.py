"""Byte-level BPE: encodes texts to token ids and decodes ids to bytes.

Most pieces of a text are tokens themselves. A minimal perfect hash over the vocabulary resolves
these for a whole batch at once. The rest is merged pair by pair: a heap holds the ranks of
adjacent pairs, and the parts are linked so that a merge touches only its neighbours.

Defined cases: a null or empty text has no tokens; ids outside the vocabulary are an error.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapwise.llm.hashing import mix
from tapwise.llm.pretokens import SPLIT_PATTERN, hash_strings, split_texts

CACHED_PIECES = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """Maps n keys to n slots without collisions; other keys are told apart by their full hash.

    Keys fall into small buckets. Each bucket of several keys stores the seed that sends them
    to free slots; a bucket of one key stores its slot.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.seeds = np.zeros(max(n // 3, 1), np.int64)
        self.keys = np.zeros(max(n, 1), np.uint64)
        self.order = np.zeros(max(n, 1), np.int64)
        bucket = (keys % np.uint64(len(self.seeds))).astype(np.int64)
        sizes = np.bincount(bucket, minlength=len(self.seeds))
        members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(sizes)[:-1])
        free = np.ones(n, bool)
        for b in np.argsort(-sizes, kind="stable"):
            own = members[b]
            if len(own) < 2:
                break
            seed = 1
            while True:
                slots = self._slots(keys[own], np.int64(seed))
                if free[slots].all() and len(set(slots.tolist())) == len(own):
                    break
                seed += 1
            self.seeds[b] = seed
            free[slots] = False
            self.keys[slots], self.order[slots] = keys[own], own
        single = np.flatnonzero(sizes == 1)
        own, slots = np.array([members[b][0] for b in single], np.int64), np.flatnonzero(free)
        self.seeds[single] = -slots - 1
        self.keys[slots], self.order[slots] = keys[own], own

    def _slots(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys + np.asarray(seeds).astype(np.uint64)) % np.uint64(len(self.keys))).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key among the keys of the table, -1 for others."""
        seeds = self.seeds[(keys % np.uint64(len(self.seeds))).astype(np.int64)]
        slots = np.where(seeds < 0, -seeds - 1, self._slots(keys, seeds))
        return np.where(self.keys[slots] == keys, self.order[slots], -1)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of lowest rank merges first, the leftmost of equals."""
    n = len(piece)
    ends = list(range(1, n + 1))  # end of the part that starts at i; 0 once it is merged away
    before = list(range(-1, n))
    heap = []
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            heap.append((rank, i, i + 2))
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two parts has changed since
        ends[start], ends[middle] = end, 0
        before[end] = start
        if end < n:
            rank = ranks.get(piece[start:ends[end]])
            if rank is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        if start:
            left = before[start]
            rank = ranks.get(piece[left:end])
            if rank is not None:
                heapq.heappush(heap, (rank, left, end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:ends[i]]])
        i = ends[i]
    return out


class Encoder:
    """Encodes columns of texts; one per task, with a bounded memory of merged pieces as packed 32-bit ids."""

    def __init__(self, ranks: dict[bytes, int], table: PerfectHash, ids: np.ndarray, pattern: str):
        self.ranks, self.table, self.ids, self.pattern = ranks, table, ids, pattern
        self.merged: dict[bytes, bytes] = {}

    def _merge(self, piece: bytes) -> bytes:
        found = self.merged.get(piece)
        if found is None:
            if len(self.merged) >= CACHED_PIECES:
                self.merged.clear()
            found = array("i", merge(piece, self.ranks)).tobytes()
            if len(piece) <= 64:
                self.merged[piece] = found
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        tokens, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for pieces in split_texts(texts, self.pattern):
            known = self.table.find(pieces.hashes)
            sizes = np.ones(len(known), np.int64)
            missing = np.flatnonzero(known < 0)
            _, first, which = np.unique(pieces.hashes[missing], return_index=True, return_inverse=True)
            merged = [self._merge(pieces.of(i)) for i in missing[first]]
            lengths = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
            sizes[missing] = lengths[which]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            out = np.empty(starts[-1], np.int32)
            out[starts[:-1][known >= 0]] = self.ids[known[known >= 0]]
            flat = np.frombuffer(b"".join(merged), np.int32)
            source = (np.cumsum(lengths) - lengths)[which]
            own = lengths[which]
            step = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            out[np.repeat(starts[missing], own) + step] = flat[np.repeat(source, own) + step]
            tokens.append(out)
            ends.append(starts[pieces.firsts[1:]] + ends[-1][-1])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(tokens)))


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = (),
) -> DataFrame:
    """doc_id, the columns in ``carry`` as a struct, and ``tokens``, the ids of the text."""
    docs = docs.select(
        F.col(id_col).alias("doc_id"), (F.struct(*carry) if carry else F.lit(None).cast("int")).alias("carry"),
        F.col(text_col).alias("text"),
    )
    words = list(ranks)
    shared = docs.sparkSession.sparkContext.broadcast(
        (ranks, PerfectHash(hash_strings(words)), np.array([ranks[w] for w in words], np.int32), pattern)
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                columns = [part["doc_id"], part["carry"], encoder.encode(part["text"])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "carry", "tokens"])

    return docs.mapInArrow(task, T.StructType([*docs.schema[:2], T.StructField("tokens", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens_col: str = "tokens") -> DataFrame:
    """The rows of ``encoded`` with the bytes that their ids stand for as ``decoded``; null ids stay null."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [None if ids is None else b"".join(map(token, ids.values.to_numpy().tolist())) for ids in part[tokens_col]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])
            pa.default_memory_pool().release_unused()  # the worker process outlives the task

    return encoded.mapInArrow(task, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count of each text, and digests of its ids and of the bytes they decode to."""
    ranks = read_ranks(rank_file)
    ids = F.concat_ws(" ", F.col("tokens").cast("array<string>"))
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encoding_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
