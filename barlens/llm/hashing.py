"""Vectorised word and n-gram hashes of whole Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20  # text handled at once; a longer text is a piece of its own
PIECE_ROWS = 1 << 15
BLOCK_BYTES = 1 << 18  # bytes whose running sums are held at once

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches: ``PIECE_ROWS`` rows at most, whose ``column`` holds about ``limit`` bytes at most."""
    for batch in batches:
        size = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size) // limit
        cuts = np.flatnonzero(np.diff(group) + np.diff(np.arange(len(size)) // PIECE_ROWS)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset of each text (nulls are empty)."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word (a run without space, tab or line ends), and the number of words before each text."""
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    inside = ~space[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))[: len(raw)]
    after = np.concatenate((inside[1:], [False]))[: len(raw)]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word and the offset of each text's first word; ``lower`` folds A-Z first."""
    raw, offsets = text_bytes(texts)
    starts, ends, first = word_spans(raw, offsets)
    return span_hashes(raw, starts, ends, lower), first


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap.

    The bytes are read in blocks, so the memory needed besides the result
    doesn't grow with them. A span that runs over several blocks adds up.
    """
    out = np.zeros(len(starts), np.uint64)
    value = np.arange(1, 257, dtype=np.uint64)
    if lower:
        value[65:91] += np.uint64(32)
    powers, back = (np.full(min(len(raw), BLOCK_BYTES) + 1, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    for row in (powers, back):
        row[0] = 1
        np.cumprod(row, out=row)
    for at in range(0, len(raw), BLOCK_BYTES):
        block = raw[at : at + BLOCK_BYTES]
        one = slice(np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(block)))
        if one.start == one.stop:
            continue
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value[block] * powers[: len(block)])))
        low = np.maximum(starts[one] - at, 0)
        part = (sums[np.minimum(ends[one] - at, len(block))] - sums[low]) * back[low]
        part[:1] *= np.uint64(pow(_BASE, max(0, at - int(starts[one.start])), 1 << 64))
        out[one] += part
    return mixed(out + (ends - starts).astype(np.uint64))


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` values inside one text, and the offset of each text's first run."""
    count = np.maximum(np.diff(first) - n + 1, 0)
    offsets = np.concatenate(([0], np.cumsum(count)))
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], count)
    out = np.zeros(len(at), np.uint64)
    if len(at):
        whole = np.zeros(len(hashes) - n + 1, np.uint64)
        for i in range(n):
            whole = whole * np.uint64(_STEP) + hashes[i : len(hashes) - n + 1 + i]
        out = mixed(whole[at])
    return out, offsets
