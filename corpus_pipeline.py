"""Prepares a corpus for training: filter, de-duplicate, mix and encode the documents.

Every stage takes the whole output of the one before it. All but the last return the columns of
the documents. Missing values: a null text counts as empty, a null source as a source of its own,
and a document without id belongs to no group of duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwise.llm.bpe import decode, encode, read_ranks
from tapwise.llm.mixing import mix_sources, word_count
from tapwise.llm.near_dedup import near_duplicates
from tapwise.llm.passage_dedup import remove_repeated_passages
from tapwise.llm.quality import ACCEPT, fit_quality, quality_score
from tapwise.session import new_run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score, learned from all labels, is high enough."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality_score(spark, model, F.col("text")) >= ACCEPT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    first = near_duplicates(docs).filter("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id IS NULL")).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that occur more than once in what is left."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cleaned = remove_repeated_passages(docs, carry=others)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*(columns.get(c, F.col("carry")[c]).alias(c) for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the target weights of the sources take it."""
    mixed = mix_sources(docs.withColumn("_words", word_count(F.col("text"))), size_col="_words")
    repeated = mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*(F.col("doc")[c].alias(c) for c in docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; ``intact`` says that they decode to its very text.

    The ids are written before they are decoded. In one plan every running task would keep two
    worker processes, each with a vocabulary and a batch of texts.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    path = new_run_dir(spark, "encoded_tokens")
    encode(docs.withColumn("_digest", digest), ranks, carry=["lang", "source", "_digest"]).write.parquet(path)
    return decode(spark.read.parquet(path), ranks).select(
        "doc_id", "carry.lang", "carry.source", F.size("tokens").alias("n_tokens"), "tokens",
        (F.sha2("decoded", 256) == F.col("carry")["_digest"]).alias("intact"),
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("passage_dedup", drop_repeated_passages),
    ("source_mix", mix_by_source),
    ("token_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is kept as Parquet under a new run folder."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
