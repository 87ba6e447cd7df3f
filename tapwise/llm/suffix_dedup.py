"""Removal of byte strings that an earlier document already holds, by run-length suffix indexes.

Every window of ``length`` bytes contains an anchor: the run of ``GRAM`` bytes with the smallest hash.
Equal windows have equal anchors, so windows can be sharded by anchor, and neighbouring windows with
one anchor travel together as a short span of text. Only spans whose anchor occurs at several
places are sent.

A shard joins its distinct spans to one text and builds the Burrows-Wheeler transform, which falls
into few runs as the spans repeat each other. The match length with the lexicographic predecessor is
measured at the run ends only: within a run it shrinks by one with every byte, so one pass along
the text gives all others. Windows with long matches form groups, and the smallest document of a
group keeps its copy.

Defined cases: a null or empty text has no bytes; matches within one document do not count; rows
with the same id count as one document; rows without id come last; what is removed may cut a
character in two, so the kept text is binary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwise.llm import chunks
from tapwise.llm.fingerprints import window_minima
from tapwise.llm.hashing import BYTE_VALUES, covered, distinct, member, mix, prefix_sums, repeated, rolling_hashes, run_hashes, slices, text_buffers

MATCH_BYTES = 50
GRAM = 16
PIECE_BYTES = 1 << 18
NO_ID = np.iinfo(np.int64).max
SYMBOL_BITS, PACKED = 9, 4  # the first sort takes four symbols of nine bits; symbol 0 ends a span

ANCHORS = pa.schema([("chunk", pa.int32()), ("shard", pa.int32()), ("anchors", pa.binary())])
SHARED = pa.schema([("chunk", pa.int32()), ("found", pa.binary())])
SPANS = pa.schema([(c, pa.int32()) for c in ("chunk", "shard")] + [(c, pa.binary()) for c in ("anchors", "spans", "sizes", "docs", "text")])
MARKS = pa.schema([("chunk", pa.int32()), ("spans", pa.binary()), ("marks", pa.binary())])


class Spans(NamedTuple):
    """Windows with a common anchor: first start, number of windows, hashes of anchor and bytes, and row of the text."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    row: np.ndarray


def find_spans(raw: np.ndarray, offsets: np.ndarray, length: int) -> Spans:
    parts = []
    low = np.uint64(0xFFFFFFFF)
    for a, b in slices(offsets):
        part, cuts = raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        if len(part) < length:
            continue
        sums = prefix_sums(BYTE_VALUES[part])
        grams = rolling_hashes(sums, GRAM)
        # the leftmost of equal hashes is the anchor
        minima = window_minima((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
        sizes = np.maximum(np.diff(cuts) - length + 1, 0)
        row = np.repeat(np.arange(b - a), sizes)
        starts = cuts[row] + np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
        place = (minima[starts] & low).astype(np.int64)
        first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1]))[:len(row)])
        windows = np.diff(np.append(first, len(row)))
        content = run_hashes(sums, starts[first], starts[first] + windows + length - 1)
        # the smallest hashes crowd at the low end; mixed again they spread over the shards
        parts.append((starts[first] + offsets[a], windows, mix(grams[place[first]]), content, row[first] + a))
    if not parts:
        none = np.zeros(0, np.int64)
        return Spans(none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    return Spans(*map(np.concatenate, zip(*parts)))


def gather(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many ranges behind each other."""
    step = np.ones(int(sizes.sum()), np.int64)
    firsts = np.cumsum(sizes) - sizes
    step[firsts] = starts - np.append(0, (starts + sizes - 1)[:-1])
    return raw[np.cumsum(step)]


def sort_keys(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of keys of so many bits, and where the ordered keys change."""
    low = np.uint64(len(keys).bit_length())
    if bits + int(low) <= 64:  # sorting the keys with their places beats sorting places by keys
        ordered = np.sort(keys << low | np.arange(len(keys), dtype=np.uint64))
        order = (ordered & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
        ordered >>= low
    else:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    return order, np.append(True, ordered[1:] != ordered[:-1])


def earliest_holders(text: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the spans, the smallest document that holds the window starting there.

    Bytes that start no window get ``NO_ID``.
    """
    ends = np.cumsum(sizes + 1) - 1
    symbols = np.zeros(int(ends[-1]) + 1 + 8 * length, np.uint64)
    inside = np.ones(int(ends[-1]) + 1, bool)
    inside[ends] = False
    symbols[:len(inside)][inside] = text.astype(np.uint64) + np.uint64(1)
    n = len(inside)

    # sort all suffixes by doubled prefixes; a suffix ends with its span, and equal ones keep their order
    left = np.repeat(ends, sizes + 1) - np.arange(n)
    key = np.zeros(n, np.uint64)
    for i in range(PACKED):
        key = key << np.uint64(SYMBOL_BITS) | symbols[i:i + n] * (left >= i)
    depth, levels = PACKED, []
    order, differs = sort_keys(key, SYMBOL_BITS * PACKED)
    differs |= left[order] < depth
    while True:
        named = np.full(n + 8 * length, -1, np.int32)
        named[order] = np.cumsum(differs) - 1
        levels.append((depth, named))
        if depth >= 2 * length:
            break
        bits = n.bit_length()
        key = named[:n].astype(np.uint64) << np.uint64(bits) | (named[depth:n + depth] + 1).astype(np.uint64)
        order, differs = sort_keys(key, 2 * bits)
        depth *= 2

    # the transform, its runs, and match lengths at the run ends
    transform = symbols[order - 1]
    transform[order == 0] = np.uint64(1 << SYMBOL_BITS)
    heads = np.flatnonzero(np.append(True, (transform[1:] != transform[:-1]) | (transform[1:] == 0)))  # spans begin anew
    here, above = order[heads[1:]], order[heads[1:] - 1]
    match = np.zeros(len(here), np.int64)
    for depth, named in reversed(levels):
        match += depth * (named[here + match] == named[above + match])
    for _ in range(PACKED - 1):
        next_here = symbols[here + match]
        match += (next_here == symbols[above + match]) & (next_here > 0)
    sampled = np.zeros(n, np.int64)
    lengths = np.zeros(n, np.int64)
    places = np.append(order[0], here)
    sampled[places], lengths[places] = places, np.append(0, match)
    sampled = np.maximum.accumulate(sampled)
    lengths = lengths[sampled] - (np.arange(n) - sampled)

    groups = np.flatnonzero(np.append(True, lengths[order[1:]] < length))
    owner = np.repeat(docs, sizes + 1)
    owner[left < length] = NO_ID
    least = np.minimum.reduceat(owner[order], groups)
    holder = np.empty(n, np.int64)
    holder[order] = np.repeat(least, np.diff(np.append(groups, n)))
    holder[left < length] = NO_ID
    return holder[inside]


def shared_anchors(table: pa.Table) -> pa.Table:
    """One shard: anchors that two or more chunks hold, back to each of them."""
    anchors = chunks.unpack(table["anchors"], np.uint32)
    shared = repeated(np.concatenate(anchors))
    shard = np.uint64(table["shard"][0].as_py()) << np.uint64(32)
    rows = ((c, own[member(own, shared)]) for c, own in zip(table["chunk"].to_pylist(), anchors))
    return chunks.pack(((c, own.astype(np.uint64) | shard) for c, own in rows if len(own)), SHARED)


def mark_spans(table: pa.Table, length: int) -> pa.Table:
    """One shard: which windows of each chunk's spans does a smaller document hold? One bit per window."""
    sizes = chunks.unpack(table["sizes"], np.uint8)
    chunk = np.repeat(np.arange(len(sizes)), [len(s) for s in sizes])
    sizes = np.concatenate(sizes).astype(np.int64)
    anchors, spans, docs = (np.concatenate(chunks.unpack(table[c], t)) for c, t in (("anchors", np.uint32), ("spans", np.uint64), ("docs", np.int64)))
    text = np.frombuffer(b"".join(map(zstandard.decompress, table["text"].to_pylist())), np.uint8)
    starts = np.cumsum(sizes) - sizes
    marks = np.zeros(len(sizes), np.uint64)
    order = np.lexsort((docs, spans, anchors))
    cuts = np.flatnonzero(np.append(True, anchors[order[1:]] != anchors[order[:-1]]))  # where a piece may begin
    volume = np.cumsum(sizes[order]) - sizes[order]
    pieces = cuts[np.unique(np.searchsorted(volume[cuts], np.arange(0, volume[-1] + 1, PIECE_BYTES)).clip(max=len(cuts) - 1))]
    for a, b in zip(np.append(0, pieces[pieces > 0]), np.append(pieces[pieces > 0], len(order))):
        own = order[a:b]
        new = np.append(True, spans[own[1:]] != spans[own[:-1]])
        distinct = own[new]  # with the smallest document of each span
        holder = earliest_holders(gather(text, starts[distinct], sizes[distinct]), sizes[distinct], docs[distinct], length)
        firsts = np.cumsum(sizes[distinct]) - sizes[distinct]
        windows = sizes[distinct] - length + 1
        index = np.repeat(np.arange(len(distinct)), windows)
        window = np.arange(len(index)) - (np.cumsum(windows) - windows)[index]
        gone = holder[firsts[index] + window] < docs[distinct][index]
        mark = np.zeros(len(distinct), np.uint64)
        np.bitwise_or.at(mark, index[gone], np.uint64(1) << window[gone].astype(np.uint64))
        which = np.cumsum(new) - 1
        later = docs[own] > docs[distinct][which]
        marks[own] = np.where(later, (np.uint64(1) << windows[which].astype(np.uint64)) - np.uint64(1), mark[which])
    rows = []
    for i, c in enumerate(table["chunk"].to_pylist()):
        a, b = np.searchsorted(chunk, [i, i + 1])
        own = a + np.flatnonzero(marks[a:b])
        if len(own):
            rows.append((c, spans[own], marks[own]))
    return chunks.pack(rows, MARKS)


def cut_windows(raw: np.ndarray, offsets: np.ndarray, spans: Spans, marks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and runs that each text loses with the marked windows of its spans, and the bytes left of all texts.

    Positions and counts take many times the memory of the bytes they stand for, so they are held for one slice at a time.
    """
    losses, runs, kept = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
    some = np.flatnonzero(marks)
    for a, b in slices(offsets):
        part, cuts = raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        own = some[slice(*np.searchsorted(spans.row[some], [a, b]))]
        windows = spans.windows[own]
        index = np.repeat(own, windows)
        window = np.arange(len(index)) - np.repeat(np.cumsum(windows) - windows, windows)
        gone = (marks[index] >> window.astype(np.uint64)) & np.uint64(1) > 0
        removed = covered(spans.start[index[gone]] + window[gone] - offsets[a], length, len(part))
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        inner = cuts[:-1][cuts[:-1] < len(part)]
        begins[inner] = removed[inner]
        for counts, flags in ((losses, removed), (runs, begins)):
            counts.append(np.diff(np.append(0, np.cumsum(flags))[cuts]))
        kept.append(part[~removed])
    return np.concatenate(losses), np.concatenate(runs), np.concatenate(kept)


def remove_earlier_text(docs: DataFrame, length: int = MATCH_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every byte covered by a string of ``length`` bytes that a document with a smaller id also holds.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and the kept bytes. ``length`` is 32 to 79.
    """
    if not 2 * GRAM <= length < 64 + GRAM:
        raise ValueError("length must be between 32 and 79")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    n = chunks.chunk_count(docs)
    dealt = chunks.deal(docs, n).groupBy("chunk")

    def address(anchors: np.ndarray) -> np.ndarray:
        half = np.uint64(32)
        return ((anchors >> half) * np.uint64(n)) >> half << half | (anchors & np.uint64(0xFFFFFFFF))

    def anchors(table: pa.Table) -> pa.Table:
        found = distinct(find_spans(*text_buffers(table["text"]), length).anchor)
        chunk = table["chunk"][0].as_py()
        return chunks.pack(((chunk, s, distinct(a.astype(np.uint32))) for s, a in chunks.by_shard(found, n)), ANCHORS)

    def repeated_spans(table: pa.Table, found: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, Spans]:
        """Bytes, text offsets and ids of a chunk, and its spans whose anchor occurs elsewhere."""
        raw, offsets = text_buffers(table["text"])
        ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        spans = find_spans(raw, offsets, length)
        hit = member(address(spans.anchor), chunks.answers(found, "found", np.uint64)) | member(spans.anchor, repeated(spans.anchor))
        return raw, offsets, ids, Spans(*(column[hit] for column in spans))

    def send(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return chunks.pack([], SPANS)
        raw, _, ids, spans = repeated_spans(table, found)
        docs = ids[spans.row]
        order = np.lexsort((docs, spans.content, spans.anchor))
        order = order[np.append(True, spans.content[order[1:]] != spans.content[order[:-1]])[:len(order)]]
        anchor, sizes = spans.anchor[order], spans.windows[order] + length - 1
        chunk, rows, done = table["chunk"][0].as_py(), [], 0
        for shard, own in chunks.by_shard(anchor, n):
            part = slice(done, done + len(own))
            text = gather(raw, spans.start[order[part]], sizes[part]).tobytes()
            columns = own.astype(np.uint32), spans.content[order[part]], sizes[part].astype(np.uint8), docs[order[part]]
            rows.append((chunk, shard, *columns, zstandard.compress(text, 1)))
            done += len(own)
        return chunks.pack(rows, SPANS)

    def rewrite(table: pa.Table, answers: pa.Table) -> pa.Table:
        raw, offsets = text_buffers(table["text"])
        ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        spans = find_spans(raw, offsets, length)
        names = np.concatenate([np.zeros(0, np.uint64), *chunks.unpack(answers["spans"], np.uint64)])
        marks = np.concatenate([np.zeros(0, np.uint64), *chunks.unpack(answers["marks"], np.uint64)])
        order = np.argsort(names)
        names, marks = names[order], np.append(marks[order], np.uint64(0))
        docs = ids[spans.row]
        place = np.searchsorted(names, spans.content)
        mark = marks[np.where(member(spans.content, names), place, len(names))]
        # a span that a smaller document of this chunk also holds goes as a whole
        order = np.lexsort((docs, spans.content))
        new = np.append(True, spans.content[order[1:]] != spans.content[order[:-1]])[:len(order)]
        least = docs[order][new][np.cumsum(new) - 1]
        later = order[docs[order] > least]
        mark[later] = (np.uint64(1) << spans.windows[later].astype(np.uint64)) - np.uint64(1)
        removed, runs, kept = cut_windows(raw, offsets, spans, mark, length)
        ends = np.append(0, np.cumsum(np.diff(offsets) - removed))
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(ends), pa.py_buffer(kept)])
        return pa.table({
            "doc_id": table["doc_id"], "n_bytes": np.diff(offsets), "n_removed": removed, "n_spans": runs, "kept": data.cast(pa.binary()),
        })

    asked = dealt.applyInArrow(anchors, "chunk int, shard int, anchors binary")
    shared = asked.groupBy("shard").applyInArrow(shared_anchors, "chunk int, found binary")
    sent = dealt.cogroup(shared.groupBy("chunk")).applyInArrow(
        send, "chunk int, shard int, anchors binary, spans binary, sizes binary, docs binary, text binary"
    )
    marks = sent.groupBy("shard").applyInArrow(lambda table: mark_spans(table, length), "chunk int, spans binary, marks binary")
    return dealt.cogroup(marks.groupBy("chunk")).applyInArrow(rewrite, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def earlier_text_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document that earlier documents already hold, with a digest of what is kept."""
    cleaned = remove_earlier_text(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
