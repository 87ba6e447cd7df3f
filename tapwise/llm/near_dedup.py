"""Near-duplicate documents by DartMinHash signatures.

A document is the weighted set of its five-word shingles; a shingle that occurs c times weighs
``1 + ln c``, so a phrase repeated a hundred times does not drown the rest. Darts thrown at the
plane (weight, rank) of every shingle are the same in all documents, and a document is hit by
those below its shingles' weights. The earliest dart of each of the signature's coordinates is
kept: two documents agree in a coordinate with the probability of their weighted Jaccard
similarity. Only darts up to the rank that fills the coordinates are drawn, so a signature costs
little more than reading the text.

Documents that agree in a whole band of coordinates are candidates. Copies are first reduced to
one representative. Each member of a band is compared with the band's centre, which joins most
groups at once. What then still lies in different classes is compared directly in small bands. Large
bands meet a few random centres first; then blocks of their members meet in pairs, each in a task of its
own that returns links only, until all members of different classes have met. Every comparison uses
the full sets.

Defined cases: texts below five words are one shingle; equal texts always form one class, null and
empty ones included; a row without id takes the class of its copies, or null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapwise.llm.components import connected_components
from tapwise.llm.embedding_dedup import first_in_group
from tapwise.llm.hashing import distinct, mix, prefix_sums, run_hashes, slices, text_buffers, word_hashes
from tapwise.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 5
SMALL_BAND = 64
PAIRS_AT_ONCE = 500  # pairs of texts whose shingles a task holds together
CENTRE_TURNS = 3  # turns of random centres, which join most groups before blocks are compared
BLOCK_BYTES = 4 << 20  # text of a block; each text counts TEXT_BYTES more, which bounds their number
TEXT_BYTES = 2000
DENSE = 4096  # a shingle that more pairs of two blocks share is counted by a matrix product
MEETINGS_AT_ONCE = 1 << 22
ELEMENT_BITS = 44


def weighted_shingles(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slice by slice: the text number, hash and weight of every distinct shingle, sorted by the first two."""
    raw, offsets = text_buffers(texts)
    for a, b in slices(offsets):
        hashes, firsts = word_hashes(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        sizes = np.diff(firsts)
        grams = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
        text = np.repeat(np.arange(b - a), grams)
        starts = firsts[text] + np.arange(len(text)) - (np.cumsum(grams) - grams)[text]
        shingles = run_hashes(prefix_sums(hashes), starts, np.minimum(starts + words, firsts[text + 1]))
        bits = np.uint64(ELEMENT_BITS)
        keys = np.sort(text.astype(np.uint64) << bits | shingles >> (np.uint64(64) - bits))
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        counts = np.diff(np.append(new, len(keys)))
        keys = keys[new]
        yield (keys >> bits).astype(np.int64) + a, keys & np.uint64((1 << ELEMENT_BITS) - 1), 1 + np.log(counts)


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def dart_signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signature of each of n weighted sets: the bits of the earliest rank in every coordinate.

    The weight axis is cut into cells of length 1. In each cell the ranks of darts are a Poisson
    process seeded by the element and the cell. A set with coordinates left empty is thrown at
    again up to twice the rank.
    """
    out = np.zeros((n, size), np.uint32)
    total = np.bincount(owner, weights, minlength=n)
    reach = np.divide(size * (np.log(size) + 4), total, out=np.zeros(n), where=total > 0)
    cells = np.ceil(weights).astype(np.int64)
    which = np.repeat(np.arange(len(owner)), cells)
    cell = np.arange(len(which)) - np.repeat(np.cumsum(cells) - cells, cells)
    owner, width = owner[which], weights[which] - cell
    seed = mix(elements[which] + cell.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    open_ = total > 0
    while open_.any():
        live = np.flatnonzero(open_[owner])
        rank, thrown, keys = np.zeros(len(live)), 0, []
        while len(live):
            thrown += 1
            dart = mix(seed[live] + np.uint64(thrown))
            rank = rank - np.log(uniform(dart))
            near = rank <= reach[owner[live]]
            live, rank, dart = live[near], rank[near], mix(dart[near])
            hit = uniform(mix(dart)) <= width[live]
            slot = owner[live[hit]] * size + (dart[hit] % np.uint64(size)).astype(np.int64)
            keys.append(slot.astype(np.uint64) << np.uint64(32) | rank[hit].astype(np.float32).view(np.uint32))
        keys = np.sort(np.concatenate(keys))
        slot = (keys >> np.uint64(32)).astype(np.int64)
        first = np.append(True, slot[1:] != slot[:-1])[:len(slot)]
        out.reshape(-1)[slot[first]] = keys[first].astype(np.uint32)
        open_ &= (out == 0).any(axis=1)
        reach *= 2
    return out


def band_hashes(texts: pa.Array, bands: int = BANDS, rows: int = BAND_ROWS) -> pa.Array:
    """One hash per band of each text's signature; none for a text without words."""
    parts = []
    done = 0
    for owner, elements, weights in weighted_shingles(texts):
        if not len(owner):
            continue
        first, last = int(owner[0]), int(owner[-1]) + 1
        signature = dart_signatures(owner - first, elements, weights, last - first, bands * rows)
        values = signature.astype(np.uint64).reshape(-1, rows)
        mixed = np.tile(np.arange(1, bands + 1, dtype=np.uint64), last - first)
        for column in values.T:
            mixed = mix(mixed * np.uint64(0x9E3779B97F4A7C15) + column)
        parts += [[]] * (first - done) + [
            row if any_ else [] for row, any_ in zip(mixed.view(np.int64).reshape(-1, bands).tolist(), signature.any(axis=1))
        ]
        done = last
    return pa.array(parts + [[]] * (len(texts) - done), pa.list_(pa.int64()))


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle sets of each pair of texts."""
    n = len(left)
    sides = []
    for texts in (left, right):
        parts = [tuple(a) for a in weighted_shingles(texts)] or [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0))]
        sides.append([np.concatenate(column) for column in zip(*parts)])
    keys = np.concatenate([o.astype(np.uint64) << np.uint64(ELEMENT_BITS) | e for o, e, _ in sides])
    weights = np.concatenate([w for _, _, w in sides])
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    same = np.flatnonzero(keys[1:] == keys[:-1])
    owner = (keys >> np.uint64(ELEMENT_BITS)).astype(np.int64)
    shared = np.bincount(owner[same], np.minimum(weights[same], weights[same + 1]), minlength=n)
    union = np.bincount(owner, weights, minlength=n) - shared
    return np.divide(shared, union, out=np.zeros(n), where=union > 0)


def shared_weights(left: tuple, right: tuple, n: int, m: int) -> np.ndarray:
    """Weight that each of n sets shares with each of m others, both given as (owner, element, weight)."""
    out = np.zeros((n, m))
    sides = []
    for owner, elements, weights in (left, right):
        order = np.argsort(elements, kind="stable")
        sides.append([owner[order], elements[order], weights[order]])
    holders = lambda keys, side: np.searchsorted(side[1], keys, "right") - np.searchsorted(side[1], keys)
    keys = np.intersect1d(distinct(left[1]), distinct(right[1]), assume_unique=True)
    common = keys[holders(keys, sides[0]) * holders(keys, sides[1]) > DENSE]
    # every weight is at least 1: for common shingles that part is a product, and the rest stays
    for first in range(0, len(common), 2048):
        part = common[first:first + 2048]
        grids = []
        for (owner, elements, _), size in zip(sides, (n, m)):
            a, b = np.searchsorted(elements, part[0]), np.searchsorted(elements, part[-1], "right")
            place = np.searchsorted(part, elements[a:b])
            held = part[place] == elements[a:b]
            grid = np.zeros((size, len(part)), np.float32)
            grid[owner[a:b][held], place[held]] = 1
            grids.append(grid)
        out += grids[0] @ grids[1].T
    for side in sides:
        if len(common):
            place = np.searchsorted(common, side[1]).clip(max=len(common) - 1)
            side[2] = side[2] - (common[place] == side[1])
        side[:] = (column[side[2] > 0] for column in list(side))
    (owner, elements, weights), (others, other_elements, other_weights) = sides
    starts = np.searchsorted(other_elements, elements)
    met = np.searchsorted(other_elements, elements, "right") - starts
    total = np.append(0, np.cumsum(met))
    a = 0
    while a < len(met):
        b = max(int(np.searchsorted(total, total[a] + MEETINGS_AT_ONCE, "right")) - 1, a + 1)
        i = np.repeat(np.arange(a, b), met[a:b])
        j = starts[i] + np.arange(len(i)) - (total[i] - total[a])
        out += np.bincount(owner[i] * m + others[j], np.minimum(weights[i], other_weights[j]), minlength=n * m).reshape(n, m)
        a = b
    return out


def compare_blocks(table: pa.Table, similarity: float) -> pa.Table:
    """Links between two blocks of a band, or within one, as one link per member to the first of its group."""
    ids, classes = table["doc"].to_numpy(), table["class"].to_numpy()
    first = table["first"].to_numpy(zero_copy_only=False)
    left = np.flatnonzero(first)
    right = np.flatnonzero(~first) if len(left) < len(ids) else left
    if table["inner"][0].as_py() != (right is left):
        return pa.table({"a": ids[:0], "b": ids[:0]})  # one of the blocks is empty
    sets = []
    for side in (left, right)[:1 if right is left else 2]:
        parts = list(weighted_shingles(table["text"].take(pa.array(side))))
        sets.append(tuple(np.concatenate(column) for column in zip(*parts)))
    shared = shared_weights(sets[0], sets[-1], len(left), len(right))
    totals = [np.bincount(s[0], s[2], minlength=len(side)) for s, side in zip((sets[0], sets[-1]), (left, right))]
    near = shared >= similarity * (totals[0][:, None] + totals[1] - shared) * (1 - 1e-12)
    i, j = np.nonzero(near & (classes[left][:, None] != classes[right]))
    i, j = left[i], right[j]
    to = first_in_group(len(ids), i, j)
    linked = np.flatnonzero(to != np.arange(len(ids)))
    return pa.table({"a": ids[to[linked]], "b": ids[linked]})


@F.arrow_udf(T.DoubleType())
def text_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    parts = [similarities(left.slice(i, PAIRS_AT_ONCE), right.slice(i, PAIRS_AT_ONCE)) for i in range(0, len(left), PAIRS_AT_ONCE)]
    return pa.array(np.concatenate(parts) if parts else np.zeros(0))


def block_links(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links between all members (band, doc, class) of a band that lie in different classes.

    A class that fills a block has blocks of its own, which need not meet each other.
    """
    sized = checkpointed(members.join(texts.select(F.col("doc_id").alias("doc"), (F.octet_length("text") + TEXT_BYTES).alias("size")), "doc"))
    groups = sized.groupBy("band", "class").agg(F.sum("size").alias("size"))
    groups = checkpointed(groups.withColumn("alone", F.col("size") >= BLOCK_BYTES).withColumn("owner", F.when(F.col("alone"), F.col("class")).otherwise(0)))
    group = ["band", "alone", "owner"]
    counts = checkpointed(groups.groupBy(*group).agg(F.ceil(F.sum("size") / BLOCK_BYTES).cast("int").alias("blocks")))
    placed = sized.drop("size").join(groups.drop("size"), ["band", "class"]).join(counts, group)
    placed = placed.select("band", "doc", "class", F.struct("alone", "owner", F.pmod(F.xxhash64("doc"), "blocks").cast("int").alias("part")).alias("block"))
    blocks = counts.select("band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"), "alone", "owner")
    blocks = blocks.select("band", F.struct("alone", "owner", "part").alias("block"))
    left, right = (blocks.select("band", F.col("block").alias(c)) for c in ("left", "right"))
    meetings = left.join(right, "band").filter("left <= right AND NOT (left.alone AND right.alone AND left.owner = right.owner)")
    sides = meetings.withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
    met = placed.join(sides, ["band", "block"]).select(
        "band", "left", "right", "doc", "class", (F.col("block") == F.col("left")).alias("first"), (F.col("left") == F.col("right")).alias("inner")
    )
    rows = met.join(texts.withColumnRenamed("doc_id", "doc"), "doc")
    return checkpointed(rows.groupBy("band", "left", "right").applyInArrow(lambda t: compare_blocks(t, similarity), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, class_id) for every row: documents linked by a similarity of at least ``similarity``.

    A class is named by its smallest id.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    copy = F.unhex(F.md5(F.col("text").cast("binary")))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["copy"], band_hashes(batch["text"])], ["doc_id", "copy", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = checkpointed(docs.withColumn("copy", copy).mapInArrow(sign, f"doc_id {kind}, copy binary, bands array<long>"))
    first = checkpointed(signed.groupBy("copy").agg(F.min("doc_id").alias("doc")))
    single = signed.join(first, (signed["copy"] == first["copy"]) & (signed["doc_id"] == first["doc"])).select("doc", "bands")
    members = single.dropDuplicates(["doc"]).select("doc", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    members = checkpointed(members.join(checkpointed(sizes), "band"))

    # The texts of all candidates are fetched once; the hint keeps this one shuffle at every size.
    named = members.select(F.col("doc").alias("doc_id")).distinct().hint("merge")
    texts = checkpointed(docs.join(named, "doc_id").dropDuplicates(["doc_id"]))
    pair = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    def to_centre(members: DataFrame, turn: int) -> DataFrame:
        """Each member of a band with the band's centre: its smallest id, then in each turn a random member."""
        salt = F.xxhash64("band", F.lit(turn)) if turn else F.lit(0).cast("long")
        drawn = members.select("band", F.col("doc").bitwiseXOR(salt).alias("drawn")).groupBy("band").agg(F.min("drawn").alias("drawn"))
        centres = drawn.select("band", F.col("drawn").bitwiseXOR(salt).alias("centre"))
        return members.join(checkpointed(centres), "band").filter("doc != centre").select(*pair("doc", "centre"))

    def links(pairs: DataFrame) -> DataFrame:
        """Pairs whose full shingle sets are similar enough."""
        pairs = checkpointed(pairs.distinct())
        left, right = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"{c}_text")) for c in ("a", "b"))
        similar = text_similarity("a_text", "b_text") >= similarity
        return checkpointed(pairs.join(left, "a").join(right, "b").filter(similar).select("a", "b"))

    found = links(to_centre(members, 0))
    classes = connected_components(found)
    for turn in range(1, CENTRE_TURNS + 2):
        named = classes.select(F.col("node").alias("doc"), F.col("component"))
        placed = members.join(named, "doc", "left").select("band", "members", "doc", F.coalesce("component", "doc").alias("class"))
        apart = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
        placed = checkpointed(placed.filter("members > 2").join(checkpointed(apart.select("band")), "band", "left_semi"))
        large = placed.filter(F.col("members") > SMALL_BAND)
        members = large.drop("class")
        if turn > CENTRE_TURNS or placed.isEmpty():
            break
        pairs = to_centre(members, turn)
        if turn == 1:
            small = placed.filter(F.col("members") <= SMALL_BAND)
            other = small.select("band", F.col("doc").alias("other"), F.col("class").alias("other_class"))
            pairs = pairs.unionByName(small.join(other, "band").filter("doc < other AND class != other_class").select(*pair("doc", "other")))
        ends = [classes.select(F.col("node").alias(c), F.col("component").alias(f"{c}_class")) for c in ("a", "b")]
        pairs = pairs.distinct().join(ends[0], "a", "left").join(ends[1], "b", "left")
        new = links(pairs.filter(F.coalesce("a_class", "a") != F.coalesce("b_class", "b")).select("a", "b"))
        if new.isEmpty():
            break
        found = found.unionByName(new)
        classes = connected_components(found)
    if not large.isEmpty():
        new = block_links(large.select("band", "doc", "class"), texts, similarity)
        classes = connected_components(found.unionByName(new))

    named = first.join(classes.withColumnRenamed("node", "doc"), "doc", "left")
    named = checkpointed(named.select("copy", F.coalesce("component", "doc").alias("class_id")))
    return signed.select("doc_id", "copy").join(named, "copy").select("doc_id", "class_id")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, and whether the document stands for it."""
    classes = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
