"""Document fingerprints by winnowing.

The hashes of all runs of ``gram`` characters roll over a text, and every window of ``window``
neighbouring hashes keeps its smallest, the rightmost of equals. Texts that share a run of
``gram + window - 1`` characters therefore share a kept hash, and its position says where.

Defined cases: a null or empty text has an empty fingerprint; a text shorter than ``gram`` is one
run; one with fewer runs than a window is one window. Two empty fingerprints are fully alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tapwise.llm.hashing import distinct, mix, prefix_sums, run_hashes, slices, text_buffers

GRAM, WINDOW = 10, 10  # short, so that texts of a sentence or two keep several hashes
INDEX_BITS = 24
SLICE_ROWS = 250  # rows looked at together; their fingerprints are longer than their texts


class Kept(NamedTuple):
    """Kept hashes and their character positions, and the first of each text (one more at the end)."""

    hashes: np.ndarray
    positions: np.ndarray
    firsts: np.ndarray


def window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    """Minimum of each window of neighbours, from minima of half the length."""
    size = 1
    while size * 2 <= window:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    rest = window - size
    return np.minimum(keys[:len(keys) - rest], keys[rest:]) if rest else keys


def winnow(texts: pa.Array, gram: int = GRAM, window: int = WINDOW) -> Kept:
    raw, offsets = text_buffers(texts)
    hashes, positions, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    low = np.uint64((1 << INDEX_BITS) - 1)
    for a, b in slices(offsets):
        part = raw[offsets[a]:offsets[b]]
        chars = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)
        cuts = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[offsets[a:b + 1] - offsets[a]]
        sizes = np.diff(cuts)
        grams = np.where(sizes > 0, np.maximum(sizes - gram + 1, 1), 0)
        firsts = np.concatenate([[0], np.cumsum(grams)])
        place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], grams)
        starts = np.repeat(cuts[:-1], grams) + place
        ends = np.minimum(starts + gram, np.repeat(cuts[1:], grams))
        rolled = run_hashes(prefix_sums(mix(chars.astype(np.uint64) + np.uint64(1))), starts, ends)
        # later positions give smaller keys, so the rightmost of equal hashes wins
        keys = (rolled & ~low) | (low - (place.astype(np.uint64) & low))
        length = np.minimum(grams, window)
        windows = np.where(grams > 0, grams - length + 1, 0)
        owner = np.repeat(np.arange(b - a), windows)
        first_window = np.cumsum(windows) - windows
        at = firsts[owner] + np.arange(len(owner)) - first_window[owner]
        minima = np.empty(len(owner), np.uint64)
        full = length[owner] == window
        if full.any():
            minima[full] = window_minima(keys, window)[at[full]]
        short = np.flatnonzero((grams > 0) & (grams < window))
        if len(short):
            bounds = np.column_stack([firsts[short], firsts[short + 1]]).ravel()
            minima[first_window[short]] = np.minimum.reduceat(np.append(keys, low), bounds)[::2]
        new = np.ones(len(minima), bool)
        new[1:] = (minima[1:] != minima[:-1]) | (owner[1:] != owner[:-1])
        kept = minima[new]
        hashes.append(kept >> np.uint64(INDEX_BITS))
        positions.append((low - (kept & low)).astype(np.int64))
        counts.append(np.bincount(owner[new], minlength=b - a))
    return Kept(np.concatenate(hashes), np.concatenate(positions), np.cumsum(np.concatenate(counts)))


def as_strings(kept: Kept) -> pa.Array:
    """Every kept hash in text order, as ten hexadecimal digits of the hash and six of its position."""
    marks = (kept.hashes << np.uint64(INDEX_BITS) | kept.positions.astype(np.uint64)).astype(">u8").tobytes().hex()
    return pa.array([marks[16 * a:16 * b] for a, b in zip(kept.firsts[:-1], kept.firsts[1:])], pa.string())


def of_each(kept: Kept, at: np.ndarray) -> Kept:
    """What the texts at these places keep."""
    sizes = np.diff(kept.firsts)[at]
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    marks = np.arange(firsts[-1]) + np.repeat(kept.firsts[at] - firsts[:-1], sizes)
    return Kept(kept.hashes[marks], kept.positions[marks], firsts)


def likeness(left: Kept, right: Kept) -> np.ndarray:
    """Distinct hashes that both texts of a pair keep, as a share of all that either keeps."""
    n = len(left.firsts) - 1
    bits = np.uint64(INDEX_BITS)
    side = lambda k: distinct(np.repeat(np.arange(n, dtype=np.uint64), np.diff(k.firsts)) << (np.uint64(64) - bits) | k.hashes)
    a, b = side(left), side(right)
    both = np.sort(np.concatenate([a, b]))
    shared = both[1:][both[1:] == both[:-1]]
    count = lambda keys: np.bincount((keys >> (np.uint64(64) - bits)).astype(np.int64), minlength=n)
    union = count(a) + count(b) - count(shared)
    return np.where(union > 0, count(shared) / np.maximum(union, 1), 1.0)


def fingerprint(
    docs: DataFrame, fingerprints: Mapping[str, str], likenesses: Mapping[str, tuple[str, str]] | None = None,
    gram: int = GRAM, window: int = WINDOW,
) -> DataFrame:
    """Adds fingerprints of text columns, and how alike two text columns of a row are.

    ``fingerprints`` names the text column of each new string column; ``likenesses`` names the pair
    of text columns of each new number from 0 to 1. The text columns themselves are left out, and so
    are columns named like a new one. A text that occurs in several columns or rows of a batch is winnowed once.
    """
    likenesses = likenesses or {}
    texts = sorted({*fingerprints.values(), *(c for pair in likenesses.values() for c in pair)})
    others = [f for f in docs.schema if f.name not in {*texts, *fingerprints, *likenesses}]
    schema = T.StructType([
        *others, *(T.StructField(c, T.StringType()) for c in fingerprints), *(T.StructField(c, T.DoubleType()) for c in likenesses),
    ])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                different = pa.chunked_array([part[c].fill_null("") for c in texts]).combine_chunks().dictionary_encode()
                every, places = winnow(different.dictionary, gram, window), different.indices.to_numpy().reshape(len(texts), -1)
                kept = {c: of_each(every, at) for c, at in zip(texts, places)}
                columns = [part[f.name] for f in others] + [as_strings(kept[c]) for c in fingerprints.values()]
                columns += [pa.array(likeness(kept[a], kept[b])) for a, b in likenesses.values()]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                del columns, kept, every, different
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(task, schema)
