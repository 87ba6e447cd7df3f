"""Vectorised 64-bit hashes over the words and bytes of a column of texts.

Everything here works on the flat UTF-8 buffer of an Arrow string column, so a task hashes
many texts per NumPy call. Sequences are hashed with a polynomial over ``2**64`` whose terms are
random per symbol; the hash of any run is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
SLICE_BYTES = 1 << 18
SLICE_VALUES = 1 << 16
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * U(2) + U(1)
RADIX = 0x9E3779B97F4A7C15
RADIX_INVERSE = pow(RADIX, -1, 2**64)

# Space and the control characters tab to carriage return separate words.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (splitmix finaliser)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@lru_cache(maxsize=64)
def _power_table(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int = RADIX) -> np.ndarray:
    """``base**i`` modulo ``2**64`` for i below n, as products of two short tables."""
    high = _power_table(1 << (n >> 12).bit_length(), pow(base, 4096, 2**64))
    return (high[:, None] * _power_table(4096, base)).reshape(-1)[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=out[1:])
    return out


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``[start, end)`` of the values behind ``sums``, equal for equal runs."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), RADIX_INVERSE)[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` values, as ``run_hashes`` gives it."""
    return mix((sums[length:] - sums[:-length]) * powers(len(sums) - length, RADIX_INVERSE) + U(length))


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; a null text has no bytes.

    Worker processes outlive their tasks, so Arrow memory that earlier batches left is given back first.
    """
    pa.default_memory_pool().release_unused()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word, in text order; words never cross texts."""
    inside = ~SEPARATOR[raw]
    joined = inside[1:] & inside[:-1]
    cuts = offsets[1:-1]
    joined[cuts[(cuts > 0) & (cuts < len(raw))] - 1] = False
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~joined
    ends[:-1] &= ~joined
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (one more entry at the end)."""
    hashes, firsts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    count = 0
    for a, b in slices(offsets):
        part, cuts = raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts, ends = word_bounds(part, cuts)
        hashes.append(run_hashes(prefix_sums(BYTE_VALUES[part]), starts, ends))
        firsts.append(np.searchsorted(starts, cuts[1:]) + count)
        count += len(starts)
    return np.concatenate(hashes), np.concatenate(firsts)


def window_hashes(values: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all windows of ``length`` values that lie within one text."""
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, b in slices(firsts, SLICE_VALUES):
        part, cuts = values[firsts[a]:firsts[b]], firsts[a:b + 1] - firsts[a]
        n = len(part) - length + 1
        if n <= 0:
            continue
        counts = np.zeros(n + 1, np.int64)
        # the last length-1 values of each text start no window
        lows, highs = np.maximum(cuts[1:] - length + 1, cuts[:-1]), cuts[1:]
        np.add.at(counts, np.minimum(lows, n), 1)
        np.add.at(counts, np.minimum(highs, n), -1)
        own = np.flatnonzero(np.cumsum(counts)[:n] == 0)
        starts.append(own + firsts[a])
        hashes.append(rolling_hashes(prefix_sums(part), length)[own])
    return np.concatenate(starts), np.concatenate(hashes)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n positions lie in a window ``[start, start + length)``; starts ascend."""
    edges = np.bincount(starts, minlength=n + 1)
    edges -= np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(edges, out=edges)[:n] > 0


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted. Sorting takes less time and memory than the hash table of ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]]


def repeated(hashes: np.ndarray) -> np.ndarray:
    """The distinct values that occur more than once, sorted."""
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return again[np.concatenate([[True], again[1:] != again[:-1]])] if len(again) else again


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Membership of each value in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def keep_words(
    raw: np.ndarray, offsets: np.ndarray, firsts: np.ndarray, gone: np.ndarray, single_space: bool = False
) -> pa.Array:
    """The texts without the words marked in ``gone``.

    A removed word takes the separators behind it along, and all others stay as they were; with
    ``single_space`` the kept words are joined by one space instead.
    """
    texts = []
    for a, b in slices(offsets):
        part, cuts = raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts, ends = word_bounds(part, cuts)
        own = firsts[a:b + 1] - firsts[a]
        kept = np.flatnonzero(~gone[firsts[a]:firsts[b]])
        text = np.searchsorted(own, kept, "right") - 1
        if single_space:
            lows, highs = starts[kept], ends[kept] + 1
            last = np.ones(len(kept), bool)
            last[:-1] = text[1:] != text[:-1]
            highs[last] -= 1
            part = np.where(SEPARATOR[part], np.uint8(0x20), part)
        else:
            follows = np.append(starts[1:], len(part))
            follows[own[1:][own[1:] > own[:-1]] - 1] = cuts[1:][own[1:] > own[:-1]]
            lows, highs = starts[kept], follows[kept]
            lead = kept == own[text]
            lows[lead] = cuts[text[lead]]
        edges = np.zeros(len(part) + 1, np.int8)
        edges[lows] += 1
        np.subtract.at(edges, highs, 1)
        keep = np.cumsum(edges[:-1], dtype=np.int8) > 0
        sizes = np.concatenate([[0], np.cumsum(keep)])[cuts]
        data = part[keep]
        texts.append(pa.LargeStringArray.from_buffers(b - a, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data)))
    return pa.concat_arrays(texts).cast(pa.string()) if texts else pa.array([], pa.string())
