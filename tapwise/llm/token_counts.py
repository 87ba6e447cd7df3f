"""Token counts of texts without keeping their tokens.

A first pass finds the corpus's most frequent words in fixed-size sketches; the token counts of
their pieces form a small table that every task receives. The second pass splits each text where
it lies, looks all pieces up at once, and gives what is left to the tokenizer once per piece and
worker. No piece is shuffled. The table decides only who answers, never the answer.

Defined cases: a null or empty text has 0 bytes and 0 tokens; a special token spelled out in a
text counts as that one token, as the tokenizer itself treats it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapwise.llm.bpe import PerfectHash
from tapwise.llm.pretokens import hash_strings, split_texts

FREQUENT_WORDS = 5_000
CACHED_PIECES = 1_000_000


def frequent_words(docs: DataFrame, text_col: str = "text", k: int = FREQUENT_WORDS) -> list[str]:
    """About the k most frequent words of all texts. Sketches of bounded size merge in two steps."""
    words = docs.select(F.explode(F.split(text_col, r"[\x20\x09-\x0D]+")).alias("word"))
    sketches = words.groupBy((F.spark_partition_id() % 64).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(word, {8 * k})").alias("sketch")
    )
    combined = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {8 * k})").alias("sketch"))
    top = combined.select(F.expr(f"approx_top_k_estimate(sketch, {k})").alias("words")).first()
    return [entry["item"] for entry in top["words"] if entry["item"]] if top else []


class PieceCounter:
    """Counts the tokens of texts for a byte-level BPE tokenizer given as JSON."""

    def __init__(self, config: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(config)
        parsed = json.loads(config)
        before = parsed["pre_tokenizer"] or {}
        plain = not any(t[flag] for t in parsed["added_tokens"] for flag in ("single_word", "lstrip", "rstrip"))
        if parsed["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not plain:
            raise ValueError("the tokenizer does not encode the pieces of a text one by one")
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.table, self.lengths = PerfectHash(np.zeros(0, np.uint64)), np.zeros(1, np.int64)
        self.seen: dict[int, int] = {}

    def sizes(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]

    def learn(self, words: list[str]) -> tuple[PerfectHash, np.ndarray]:
        """The table of the pieces that the words have at the start of a text and after a space."""
        parts = pa.array([form for word in words for form in (word, f" {word}")], pa.string())
        pieces = sorted({p.of(i) for p in split_texts(parts) for i in range(len(p.hashes))})
        return PerfectHash(hash_strings(pieces)), np.array(self.sizes([p.decode() for p in pieces]) or [0], np.int64)

    def _plain(self, texts: pa.Array) -> np.ndarray:
        """Token counts of texts that hold no special tokens."""
        totals = []
        for pieces in split_texts(texts):
            known = self.table.find(pieces.hashes)
            counts = self.lengths[np.maximum(known, 0)]
            missing = np.flatnonzero(known < 0)
            hashes, first, which = np.unique(pieces.hashes[missing], return_index=True, return_inverse=True)
            keys = hashes.tolist()
            if len(self.seen) > CACHED_PIECES:
                self.seen.clear()
            new = [i for i, key in enumerate(keys) if key not in self.seen]
            at = missing[first]
            self.seen.update(zip([keys[i] for i in new], self.sizes([pieces.of(at[i]).decode() for i in new])))
            counts[missing] = np.fromiter(map(self.seen.__getitem__, keys), np.int64, len(keys))[which]
            totals.append(np.diff(np.concatenate([[0], np.cumsum(counts)])[pieces.firsts]))
        return np.concatenate(totals) if totals else np.zeros(0, np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text. Special tokens cut a text; what lies between is counted on its own."""
        parts, extra = texts.to_pylist(), np.zeros(len(texts), np.int64)
        rest, owner = [], []
        for i, text in enumerate(parts):
            if text and any(s in text for s in self.special):
                ids = [text]
                for s in self.special:
                    ids = [piece for part in ids for piece in part.split(s)]
                extra[i] = len(ids) - 1
                parts[i] = None
                rest += ids
                owner += [i] * len(ids)
        out = self._plain(pa.array(parts, pa.string()) if rest else texts) + extra
        if rest:
            np.add.at(out, owner, self._plain(pa.array(rest, pa.string())))
        return out


def count_tokens(docs: DataFrame, config: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes and n_tokens of every text, as the tokenizer with this JSON gives them."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    table, lengths = PieceCounter(config).learn(frequent_words(docs))
    shared = docs.sparkSession.sparkContext.broadcast((config, table, lengths))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        config, table, lengths = shared.value
        counter = PieceCounter(config)
        counter.table, counter.lengths = table, lengths
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counter.count(batch["text"]))], ["doc_id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return sized.mapInArrow(task, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), f.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
