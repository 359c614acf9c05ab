"""Vectorised access to the texts of Arrow batches.

A batch's texts lie one after another in one UTF-8 buffer.  Words and their
hashes are found for the whole buffer at once with array operations, so no
Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: White space as the word pattern ``[^\x20\x09-\x0D]+`` sees it.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``limit`` bytes of text at most."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets that part them; a missing text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if not offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def codepoints(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codepoints of UTF-8 bytes, the byte at which each begins, and the texts' offsets in codepoints."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[at].astype(np.uint32)
    tail = np.concatenate([data, np.zeros(3, np.uint8)])
    wide = np.flatnonzero(codes >= 0xC0)
    if len(wide):
        lead, place = codes[wide], at[wide]
        rest = [(tail[place + k] & 0x3F).astype(np.uint32) for k in (1, 2, 3)]
        codes[wide] = np.where(lead < 0xE0, (lead & 0x1F) << 6 | rest[0], np.where(
            lead < 0xF0, (lead & 0x0F) << 12 | rest[0] << 6 | rest[1],
            (lead & 0x07) << 18 | rest[0] << 12 | rest[1] << 6 | rest[2]))
    return codes, at, np.searchsorted(at, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, 2 * SLICE_BYTES)
        found = []
        for base in (_BASE, _BASE_INVERSE):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            found.append(np.cumprod(row, dtype=np.uint64))
        if size > 8 * SLICE_BYTES:
            return found[0], found[1]
        _powers = found[0], found[1]
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span, with A-Z lower-cased when ``fold`` is set."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] if fold else data.astype(np.uint64)) * powers[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the first word of each text (with one more entry)."""
    solid = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | first[1:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | first[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text its sorted distinct hashes of ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    data, offsets = text_buffer(texts)
    starts, ends, bounds = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    counts = np.diff(bounds)
    last = np.repeat(bounds[1:], counts)
    place = np.arange(len(hashes))
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        term = padded[k:k + len(hashes)] * (place + k < last)
        joined = (joined + term) * np.uint64(_BASE) + np.uint64(k + 1)
    joined = mix(joined)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return [_distinct(joined[a:a + n]) for a, n in zip(bounds[:-1].tolist(), sizes.tolist())]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]
