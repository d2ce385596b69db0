"""Vectorised word and window hashing over Arrow text columns.

The functions work on the UTF-8 bytes of a whole slice of rows at once, so no
Python object is made per word. Hashes are polynomials modulo 2**64 over an odd
base, which makes every power invertible: the hash of any span is one
difference of running sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows of about ``max_bytes`` of text.

    A single longer text stays whole. Empty batches are dropped.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths) // max_bytes
        cuts = np.flatnonzero(np.diff(group)) + 1
        for first, last in zip(np.r_[0, cuts], np.r_[cuts, len(lengths)]):
            if last > first:
                yield batch.slice(first, last - first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows, and where each row starts (one more entry: the end).

    Null texts count as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word."""
    inside = ~separators[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of ``base`` modulo 2**64, and their inverses."""
    known = _powers.get(base)
    if known is None or len(known[0]) < count:
        size = 1 << max(int(count - 1).bit_length(), 10)
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        known = _powers[base] = np.cumprod(up), np.cumprod(down)
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal spans hash alike anywhere."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=sums[1:])
    length = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + length)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(data, starts, ends, BYTE_BASE)


def gram_starts(rows: np.ndarray, length: int) -> np.ndarray:
    """Starts of all runs of ``length`` neighbouring items that stay in one row."""
    ends = np.repeat(rows[1:], np.diff(rows))
    places = np.arange(rows[0], rows[-1])
    return places[places + length <= ends]


def row_of(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Index of the row that holds each place."""
    return np.searchsorted(rows, places, side="right") - 1


def signed(values: np.ndarray) -> pa.Array:
    """Hashes as Spark longs."""
    return pa.array(values.view(np.int64))
