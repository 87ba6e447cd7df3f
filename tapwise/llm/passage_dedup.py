"""Exact removal of word passages that occur more than once in a corpus.

Every document is cut into non-overlapping blocks of words, the anchors. A passage of
``window`` words that occurs twice holds a whole block at each place, so it is enough to

1. index the blocks and probe the index with every rolling window of a block's length, and
2. extend each block that another place also holds to the full windows around it, and keep
   those that occur elsewhere. Overlapping windows join to the maximal exact repeats.

Probes travel as 32-bit remainders within a shard of the index: a chance match only costs a
needless extension, which compares full hashes.

Defined cases: a null or empty text has no words; repeated rows and copies within one document
repeat each other like any other passages; texts below ``window`` words stay whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapwise.llm import chunks
from tapwise.llm.hashing import covered, distinct, keep_words, member, repeated, text_buffers, window_hashes, word_hashes

WINDOW_WORDS = 35

PROBE = pa.schema([("chunk", pa.int32()), ("shard", pa.int32()), ("probes", pa.binary()), ("blocks", pa.binary())])
ANSWER = pa.schema([("chunk", pa.int32()), ("found", pa.binary())])
ASK = pa.schema([("chunk", pa.int32()), ("shard", pa.int32()), ("windows", pa.binary())])


def block_starts(firsts: np.ndarray, block: int) -> np.ndarray:
    """First word of every whole block; blocks are laid from the start of each document."""
    whole = np.diff(firsts) // block
    ordinal = np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)
    return np.repeat(firsts[:-1], whole) + ordinal * block


def matched_blocks(table: pa.Table) -> pa.Table:
    """One shard of the index: which blocks do windows of two or more chunks equal?"""
    blocks = chunks.unpack(table["blocks"], np.uint32)
    index = distinct(np.concatenate(blocks))
    seen = np.zeros(len(index), np.int32)
    for probes in chunks.unpack(table["probes"], np.uint32):
        seen[np.searchsorted(index, probes[member(probes, index)])] += 1
    index = index[seen > 1]
    shard = np.uint64(table["shard"][0].as_py()) << np.uint64(32)
    rows = ((c, own[member(own, index)]) for c, own in zip(table["chunk"].to_pylist(), blocks))
    return chunks.pack(((c, own.astype(np.uint64) | shard) for c, own in rows if len(own)), ANSWER)


def matched_windows(table: pa.Table) -> pa.Table:
    """One shard of full window hashes: those that two or more chunks hold, back to each chunk."""
    windows = chunks.unpack(table["windows"], np.uint64)
    shared = repeated(np.concatenate(windows))
    rows = ((c, own[member(own, shared)]) for c, own in zip(table["chunk"].to_pylist(), windows))
    return chunks.pack(((c, own) for c, own in rows if len(own)), ANSWER)


def address(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard and 32-bit remainder of each hash in one number, as the index returns it."""
    high, half = hashes >> np.uint64(32), np.uint64(32)
    return ((high * np.uint64(shards)) >> half) << half | (hashes & np.uint64(0xFFFFFFFF))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    single_space: bool = False,
) -> DataFrame:
    """Drop every word that a window of ``window`` words covers whose words also start elsewhere.

    Returns doc_id, the struct ``carry`` with the columns named in it, n_words, n_removed and
    text, the kept words with their own separators or, if ``single_space``, joined by one space;
    one row for each input row.
    """
    block = (window + 1) // 2
    docs = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        (F.struct(*carry) if carry else F.lit(None).cast("int")).alias("carry"),
    )
    n = chunks.chunk_count(docs)
    dealt = chunks.deal(docs, n)

    def probe(table: pa.Table) -> pa.Table:
        words, firsts = word_hashes(*text_buffers(table["text"]))
        at, rolling = window_hashes(words, firsts, block)
        anchors = block_starts(firsts, block)
        own = distinct(rolling[np.searchsorted(at, anchors)])
        blocks = dict(chunks.by_shard(own, n))
        low = lambda h: distinct(h.astype(np.uint32))
        none = np.zeros(0, np.uint32)
        chunk = table["chunk"][0].as_py()
        rows = ((chunk, s, low(h), low(blocks[s]) if s in blocks else none) for s, h in chunks.by_shard(np.sort(rolling), n))
        return chunks.pack(rows, PROBE)

    def windows_at_anchors(docs: pa.Table, found: np.ndarray) -> tuple[np.ndarray, ...]:
        """Words of the texts, and starts and hashes of the windows around blocks that occur elsewhere."""
        words, firsts = word_hashes(*text_buffers(docs["text"]))
        anchors = block_starts(firsts, block)
        if not len(anchors):
            return firsts, anchors, words[:0]
        at, rolling = window_hashes(words, firsts, block)
        hashes = rolling[np.searchsorted(at, anchors)]
        hit = member(address(hashes, n), found) | member(hashes, repeated(rolling))
        near = np.zeros(len(words) + 1, bool)
        near[anchors[hit]] = True
        starts, full = window_hashes(words, firsts, window)
        # the one block that starts within the first `block` words of a window
        text = np.searchsorted(firsts, starts, "right") - 1
        first_block = starts + (firsts[text] - starts) % block
        keep = near[first_block]
        return firsts, starts[keep], full[keep]

    def extend(docs: pa.Table, found: pa.Table) -> pa.Table:
        _, _, full = windows_at_anchors(docs, chunks.answers(found, "found", np.uint64))
        chunk = docs["chunk"][0].as_py() if docs.num_rows else -1
        return chunks.pack(((chunk, s, h) for s, h in chunks.by_shard(distinct(full), n)), ASK)

    def rewrite(docs: pa.Table, found: pa.Table) -> pa.Table:
        raw, offsets = text_buffers(docs["text"])
        words, firsts = word_hashes(raw, offsets)
        starts, full = window_hashes(words, firsts, window)
        elsewhere = member(full, chunks.answers(found, "found", np.uint64)) | member(full, repeated(full))
        gone = covered(starts[elsewhere], window, len(words))
        removed = np.concatenate([[0], np.cumsum(gone)])[firsts]
        return pa.table({
            "doc_id": docs["doc_id"], "carry": docs["carry"],
            "n_words": np.diff(firsts), "n_removed": np.diff(removed),
            "text": keep_words(raw, offsets, firsts, gone, single_space),
        })

    dealt_groups = dealt.groupBy("chunk")
    blocks = dealt_groups.applyInArrow(probe, "chunk int, shard int, probes binary, blocks binary")
    hits = blocks.groupBy("shard").applyInArrow(matched_blocks, "chunk int, found binary")
    asked = dealt_groups.cogroup(hits.groupBy("chunk")).applyInArrow(extend, "chunk int, shard int, windows binary")
    repeats = asked.groupBy("shard").applyInArrow(matched_windows, "chunk int, found binary")
    schema = T.StructType([
        *(dealt.schema[c] for c in ("doc_id", "carry")),
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType()),
    ])
    return dealt_groups.cogroup(repeats.groupBy("chunk")).applyInArrow(rewrite, schema)


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from each document as part of repeated passages, with a digest of what is kept."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), single_space=True)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
