"""Every document beside the text of the one that follows it in the order of descending ids.

Some of the ids, drawn by hash, cut the order into ranges. The cuts are fixed before anything is moved, and
a document that opens a range is also sent to the range before it, so each range finds its
successors by itself and texts are shuffled once. The last document is followed by the first.

Defined cases: a null text counts as empty; documents without id come last; documents that share an
id are ordered by a hash of their texts and each keeps its row; a single document follows itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapwise.llm.chunks import chunk_count

CUTS_PER_RANGE = 16  # candidates for each cut, so that ranges come out alike
NO_ID = -(2**63)


def range_starts(docs: DataFrame, ranges: int) -> np.ndarray:
    """Largest id of each range, ascending; the number of ids fetched follows the number of ranges."""
    rows, largest = docs.agg(F.count(F.lit(1)), F.max("doc_id")).first()
    share = int(2**30 * min(CUTS_PER_RANGE * ranges / max(rows, 1), 1))
    drawn = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) < share).select("doc_id").distinct().toArrow()["doc_id"].to_numpy()
    drawn = np.sort(drawn)
    cuts = drawn[np.linspace(0, len(drawn) - 1, ranges + 1).astype(int)[1:]] if len(drawn) else drawn
    return np.unique(np.append(cuts, largest).astype(np.int64)) if rows else cuts


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and the text of the next document."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = chunk_count(docs)
    starts = range_starts(docs, ranges)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy()))

    place = F.col("range")
    visits = F.when(F.col("doc_id").isin(starts.tolist()), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    seen = docs.withColumn("range", range_of("doc_id")).withColumn("visitor", F.explode(visits))
    dealt = seen.withColumn("range", F.when(F.col("visitor"), F.pmod(place + 1, F.lit(max(len(starts), 1)))).otherwise(place))
    behind = Window.partitionBy("range").orderBy("visitor", F.col("doc_id").desc(), F.xxhash64("text"))
    out = dealt.repartitionById(max(len(starts), 1), "range").withColumn("next", F.lead("text").over(behind)).filter(~F.col("visitor"))
    return out.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", "next")
