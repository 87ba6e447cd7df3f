"""Documents dealt into chunks that look up their hashes in a sharded index.

A corpus-wide question such as "does this passage occur elsewhere?" would need one shuffled row
per word. Instead a chunk of documents asks once for each of its distinct hashes, packed into one
binary per shard of the index, and the answers come back to the chunk. A passage that a third of
the documents share is then one hash per chunk, so no key of any shuffle is hot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 16 << 20


def chunk_count(docs: DataFrame, text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> int:
    """Chunks of about ``chunk_bytes`` of text, and no fewer than the session's shuffle partitions."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // chunk_bytes), 1)


def deal(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, text, carry) rows with their chunk, partitioned by it. The exchange is shared by all rounds."""
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")).repartition(n, "chunk")


def by_shard(values: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted values split by shard. The high half picks the shard, so that the low half tells values apart in it."""
    shard = ((values >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    cuts = np.searchsorted(shard, np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(cuts)):
        yield int(s), values[cuts[s]:cuts[s + 1]]


def pack(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Rows of numbers and arrays as a table; arrays become binaries."""
    columns = list(zip(*rows)) or [()] * len(schema)
    packed = [[v.tobytes() if isinstance(v, np.ndarray) else v for v in column] for column in columns]
    return pa.table([pa.array(c, f.type) for c, f in zip(packed, schema)], schema=schema)


def unpack(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(b, dtype) for b in column.to_pylist()]


def answers(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """All values that the shards sent back to one chunk, sorted."""
    parts = unpack(table[column], dtype)
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, dtype)
