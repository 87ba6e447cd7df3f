"""Splits texts into the pieces that a byte-level BPE vocabulary encodes one by one."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from tapwise.llm.hashing import BYTE_VALUES, prefix_sums, run_hashes, slices, text_buffers

# English contractions, then words, numbers and other signs with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Pieces(NamedTuple):
    """The pieces of consecutive texts: their bytes, bounds and hashes, and each text's first piece."""

    data: bytes
    bounds: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    def of(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]]


def hash_pieces(data: bytes, bounds: np.ndarray) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    return run_hashes(prefix_sums(BYTE_VALUES[raw]), bounds[:-1], bounds[1:])


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    """The hash that each string has as a piece."""
    return hash_pieces(b"".join(strings), np.cumsum([0, *map(len, strings)]))


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> Iterator[Pieces]:
    """Pieces of a column of texts, slice by slice; the pattern must cover every character."""
    findall = regex.compile(pattern).findall
    raw, offsets = text_buffers(texts)
    for a, b in slices(offsets):
        data = raw[offsets[a]:offsets[b]].tobytes()
        pieces, firsts = [], [0]
        for i in range(a, b):
            pieces += findall(data[offsets[i] - offsets[a]:offsets[i + 1] - offsets[a]].decode())
            firsts.append(len(pieces))
        chars = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)), out=chars[1:])
        char_starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        bounds = np.append(char_starts, len(data))[chars]
        yield Pieces(data, bounds, hash_pieces(data, bounds), np.array(firsts))
