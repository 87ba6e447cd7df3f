"""Memory that the steps over a whole chunk of documents take in a worker process."""

import tracemalloc

import numpy as np

from tapwise.llm.hashing import window_hashes
from tapwise.llm.suffix_dedup import cut_windows, find_spans


def peak_bytes(step, *args) -> int:
    tracemalloc.start()
    try:
        step(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_window_hashes_hold_little_more_than_their_result():
    values = np.random.default_rng(1).integers(0, 2**63, 2_000_000).astype(np.uint64)
    assert peak_bytes(window_hashes, values, np.arange(0, len(values) + 1, 500), 18) < 36 * len(values)


def test_cutting_windows_takes_few_bytes_for_each_byte_of_text():
    raw = np.random.default_rng(2).integers(97, 123, 8_000_000).astype(np.uint8)
    offsets = np.arange(0, len(raw) + 1, 2000)
    spans = find_spans(raw, offsets, 50)
    every = (np.uint64(1) << spans.windows.astype(np.uint64)) - np.uint64(1)
    assert peak_bytes(cut_windows, raw, offsets, spans, every, 50) < 8 * len(raw)
    removed, runs, kept = cut_windows(raw, offsets, spans, every, 50)
    assert (removed == 2000).all() and (runs == 1).all() and not len(kept)
