"""Fast exact word splitting and 64-bit word hashes over Arrow text columns.

Words are the runs of bytes other than ASCII white space (space, tab to
carriage return); only the letters A-Z are lower-cased. Both hold for the
UTF-8 bytes as they do for the characters. Hashes are the same in every
process and run, so they can serve as join keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 18
_WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C15

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(_WINDOW + 1, base, dtype=np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


@cache
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (by sorting, several times as fast as ``np.unique`` on hashes)."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``SLICE_BYTES`` bytes.

    Yields first row, end row, the run's UTF-8 bytes and its row offsets into
    them; a null text counts as empty. One longer text makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each row's words begin (rows + 1 entries).

    ``outside`` says of each of the 256 bytes whether it lies between words.
    """
    inside = ~outside[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; starts and ends must both be in order."""
    power, inverse = _powers()
    codes, out, first = _byte_codes(), np.empty(len(starts), dtype=np.uint64), 0
    while first < len(starts):
        base = starts[first]
        end = int(np.searchsorted(ends, base + _WINDOW, side="right"))
        if end == first:
            out[first] = xxhash.xxh64_intdigest(data[base:ends[first]].tobytes())
            first += 1
            continue
        size = ends[end - 1] - base
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(codes[data[base:base + size]] * power[:size], out=sums[1:])
        s, e = starts[first:end] - base, ends[first:end] - base
        out[first:end] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        first = end
    return out


def window_hashes(data: np.ndarray) -> Callable[[np.ndarray, int], np.ndarray]:
    """A function that gives ``span_hashes`` of spans of one length; the bytes are summed up once for all lengths."""
    if len(data) > _WINDOW:
        return lambda starts, length: span_hashes(data, starts, starts + length)
    power, inverse = _powers()
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[data] * power[:len(data)], out=sums[1:])
    return lambda starts, length: mix((sums[starts + length] - sums[starts]) * inverse[starts] + np.uint64(length))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, given the words' hashes."""
    n = len(words) - width + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(width if n > 0 else 0):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i:i + n]
    return mix(total)
