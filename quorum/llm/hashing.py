"""Vectorised word and shingle hashing over whole Arrow text columns.

Words are maximal runs of bytes other than ``[\\x20\\x09-\\x0D]``, with A-Z lower-cased. They
are hashed to 64 bits by a polynomial over their bytes, so numpy handles all texts of a slice
at once. Equality of words, shingles and sets is judged on these hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
WORDS = ~_SPACE
#: ASCII letters and all bytes of other characters.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values; ``salt`` selects one of many."""
    x = x + np.uint64(((salt + 1) * int(_GOLDEN)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(256, dtype=np.uint64), 7)


def text_slices(batch: pa.RecordBatch, text_col: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows with about ``most`` bytes of text each (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets of each; a null counts as empty."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for every position up to ``size``."""
    if len(_powers["up"]) < size:
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 2**64))):
            factors = np.full(size + size // 4 + 1, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               made_of: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the text it belongs to; ``made_of`` marks a word's bytes."""
    inside = made_of[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the lower-cased bytes of each span."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data]] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` words of each text, sorted, and the offsets of each text's.

    A text with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, owner = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    count = np.bincount(owner, minlength=len(texts))
    begin = np.concatenate([[0], np.cumsum(count)])
    made = np.where(count == 0, 0, np.maximum(count - width + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    of = np.repeat(np.arange(len(texts)), made)
    at = np.arange(bounds[-1]) - bounds[of] + begin[of]
    value = np.zeros(len(at), dtype=np.uint64)
    length = np.minimum(count[of], width)
    for k in range(width):
        used = k < length
        value[used] = mix(value[used] + words[at[used] + k], k)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
        value[start:end].sort()
    keep = np.ones(len(value), dtype=bool)
    keep[1:] = (value[1:] != value[:-1]) | (of[1:] != of[:-1])
    return value[keep], np.concatenate([[0], np.cumsum(np.bincount(of[keep], minlength=len(texts)))])
