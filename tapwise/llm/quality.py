"""Quality scores for texts, learned from preference pairs.

A Bradley-Terry model says that text a is preferred over text b with probability
``sigmoid(score(a) - score(b))``, where a score is a weighted sum of the text's features. Each
pair joins a text labelled good with one labelled bad, so fitting is logistic regression on
feature differences. Only the order of the scores matters then; the cut between accepted and
rejected texts is the quantile of the labelled scores that separates the labels best.

Features are shares of a text's own bytes and words, so they hold for texts of any length and
alphabet. The whole text counts.

Defined cases: a null or empty text has features of zero and gets the score that these give;
labels that are null or contradict each other for one document are left out. Without a labelled
text of each kind nothing can be learned, and every text gets one score, above the cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwise.llm.hashing import slices, text_buffers, word_bounds, word_hashes

ACCEPT = 0.3
MAX_LABELLED = 20_000
LONG_WORDS = (1, 2, 4, 7, 11, 16)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: damped shares of each printable ASCII sign, of kinds of bytes, and of repeated words."""
    raw, offsets = text_buffers(texts)
    out = []
    kinds = np.full(256, 4, np.int64)  # other bytes
    kinds[32:127] = np.arange(5, 100)
    kinds[48:58], kinds[97:123], kinds[65:91], kinds[128:] = 0, 1, 2, 3
    for a, b in slices(offsets):
        part, cuts = raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        n = b - a
        text = np.repeat(np.arange(n), np.diff(cuts))
        signs = np.bincount(text * 100 + kinds[part], minlength=100 * n).reshape(n, 100) / np.maximum(np.diff(cuts), 1)[:, None]
        words, firsts = word_hashes(part, cuts)
        starts, ends = word_bounds(part, cuts)
        owner = np.repeat(np.arange(n), np.diff(firsts))
        count = np.maximum(np.diff(firsts), 1)
        share = lambda flags: np.bincount(owner, flags, minlength=n) / count
        same = lambda lag: np.append(np.zeros(min(lag, len(words)), bool), words[lag:] == words[:-lag])
        shape = [share((ends - starts) > size) for size in LONG_WORDS]
        edge = part[np.maximum(ends - 1, 0)]
        ends_in_sign = share((edge < 128) & (kinds[edge] > 4))
        repeats = [share(same(lag)) for lag in (1, 2, 3)]
        out.append(np.column_stack([np.log1p(100 * signs), *shape, ends_in_sign, *repeats]))
    return np.concatenate(out) if out else np.zeros((0, 100 + len(LONG_WORDS) + 4))


class QualityModel(NamedTuple):
    """Weights of the score, and the cut and spread that turn it into 0 to 1."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; the cut lies at ``ACCEPT``."""
        raw = ((text_features(texts) - self.centre) / self.scale) @ self.weights
        level = (raw - self.cut) / self.spread + np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(level, -30, 30)))


def fit_preferences(good: np.ndarray, bad: np.ndarray, pairs: int = 40_000, decay: float = 1e-2) -> np.ndarray:
    """Bradley-Terry weights from random pairs of a good and a bad text, by Newton's method."""
    rng = np.random.default_rng(7)
    gaps = good[rng.integers(len(good), size=pairs)] - bad[rng.integers(len(bad), size=pairs)]
    weights = np.zeros(gaps.shape[1])
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        slope = decay * weights - gaps.T @ lost / pairs
        curve = (gaps * (lost * (1 - lost))[:, None]).T @ gaps / pairs + decay * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most ``max_labelled`` labelled documents of each kind, drawn by a hash of their id."""
    clean = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
    clean = clean.filter((F.col("quality") == F.col("most")) & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    rank = F.xxhash64("doc_id")
    drawn = [clean.filter(F.col("quality") == kind).orderBy(rank, "doc_id").limit(max_labelled) for kind in (0, 1)]
    chosen = drawn[0].unionByName(drawn[1]).select("doc_id", "quality")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch["text"])
            values = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.astype(np.float32).ravel()))
            yield pa.RecordBatch.from_arrays([batch["quality"], values], ["quality", "features"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    table = rows.mapInArrow(features, "quality int, features array<float>").toArrow()
    quality = table["quality"].to_numpy()
    if len(np.unique(quality)) < 2:
        size = text_features(pa.array([""])).shape[1]
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), cut=-1.0, spread=1.0)
    x = table["features"].combine_chunks().values.to_numpy().reshape(table.num_rows, -1).astype(np.float64)
    centre, scale = x.mean(0), np.maximum(x.std(0), 1e-3)
    x = (x - centre) / scale
    weights = fit_preferences(x[quality == 1], x[quality == 0])
    scores = x @ weights
    order = np.argsort(scores, kind="stable")
    # rejecting the lowest i texts: bad ones caught less good ones lost, as shares of their kind
    bad, good = np.cumsum(quality[order] == 0), np.cumsum(quality[order] == 1)
    quantile = (np.argmax(bad / bad[-1] - good / good[-1]) + 1) / len(scores)
    return QualityModel(centre, scale, weights, float(np.quantile(scores, quantile)), max(float(scores.std()) / 4, 1e-9))


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The score of a text column from 0 to 1; higher is better."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The rows of ``docs`` with the score of their text; a column already named ``score_col`` is replaced."""
    return docs.withColumn(score_col, quality_score(docs.sparkSession, model, F.col(text_col)))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id, that no fit may see."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, by a model fitted without the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
