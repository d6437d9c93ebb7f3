"""Vectorised hashing of the words and lines in Arrow text columns.

Work goes over the raw UTF-8 bytes of a column: a running polynomial sum gives
the 64-bit hash of any stretch of bytes in constant time, so that no Python
loop touches single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Most bytes worked on at once; a single longer text is taken whole.
CHUNK_BYTES = 4 << 20
_powers: dict[int, np.ndarray] = {}

IS_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    x = (x ^ (x >> np.uint64(29))) * _SPREAD
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _power(base: int, n: int) -> np.ndarray:
    """Powers 0 to n of ``base`` modulo 2**64."""
    if base not in _powers or len(_powers[base]) <= n:
        factors = np.full(max(n + 1, CHUNK_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``; equal bytes give equal hashes anywhere."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data))[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its texts; null is empty."""
    column = column.fill_null("") if column.null_count else column
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have at most ``CHUNK_BYTES`` together, or one row each."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total + size > CHUNK_BYTES and i > start:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a text column: lower-case bytes, starts, ends, and per text the index of its first word.

    A word is a run of letters, digits and non-ASCII characters; A-Z count as a-z.
    """
    data, offsets = utf8(column)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_WORD[data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    # A text that ends in a word, followed by one that begins with a word.
    seams = offsets[1:-1][inside[offsets[1:-1]] & inside[offsets[1:-1] + 1]]
    opens[seams] = closes[seams] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return data, starts, ends, np.searchsorted(starts, offsets)


def lines(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Lines of a text column: the index of each text's first line, and all line keys.

    A key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    split = pc.split_pattern(column.fill_null(""), "\n")
    firsts = split.offsets.to_numpy().astype(np.int64)
    keys = pc.ascii_lower(pc.ascii_trim(split.flatten(), characters=" \t\n\x0b\x0c\r"))
    return firsts - firsts[0], keys
