"""Probabilities of how words are spelled, to score words that a corpus never showed.

A word is spelled from its end. Its last three bytes come first, given the
group that its ending belongs to, then each byte before them given the four
that follow it, and at last the word's start. So within a group the
probabilities of all possible words sum to at most one. Each count shares what
it leaves open by the counts of a shorter context, as many shares as it saw
different bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CONTEXT = 4
_START = 257
_BITS = 9
_KIND = 50
# No group of endings has more than this many of the 257^3 possible ones.
_ENDINGS_IN_GROUP = 1 << 17


def _endings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    code = np.full(len(starts), (_CONTEXT + 2) << _KIND, dtype=np.int64)
    for back in range(1, 4):
        at = ends - back
        code += np.where(at >= starts, data[np.maximum(at, 0)].astype(np.int64) + 1, 0) << (_BITS * (back - 1))
    return code


def _steps(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word that each step before the last three bytes belongs to, and the step's byte with the three after it."""
    sizes = np.maximum(ends - starts - 2, 0)
    word = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = starts[word] + place - 1
    code = np.where(place == 0, _START, data[np.maximum(at, 0)].astype(np.int64) + 1)
    for ahead in range(1, _CONTEXT + 1):
        inside = at + ahead < ends[word]
        code += np.where(inside, data[np.where(inside, at + ahead, 0)].astype(np.int64) + 1, 0) << (_BITS * ahead)
    return word, code


def _shortened(code: np.ndarray, context: int) -> np.ndarray:
    return (code & ((1 << (_BITS * (context + 1))) - 1)) | (context + 1) << _KIND


class SpellingCounts:
    """Counts of spelling steps that take up a bounded room while words are added."""

    def __init__(self, room: int = 1 << 20) -> None:
        self._room, self._size, self._parts = room, 0, []

    def add(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count words; gives what is counted so far whenever the room is full."""
        code = _steps(data, starts, ends)[1]
        # An ending's group stands above the bits of its bytes.
        endings = _endings(data, starts, ends) + (groups.astype(np.int64) << (3 * _BITS))
        new = [endings, *(_shortened(code, k) for k in range(_CONTEXT + 1))]
        self._parts += [np.unique(part, return_counts=True) for part in new]
        self._size += sum(len(codes) for codes, _ in self._parts[-len(new):])
        if self._size > self._room:
            self._merge()
            if self._size > self._room // 2:
                yield from self.rest()

    def _merge(self) -> None:
        codes, n = (np.concatenate(column) for column in zip(*self._parts))
        order = np.argsort(codes)
        codes, n = codes[order], n[order]
        first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        self._parts = [(codes[first], np.add.reduceat(n, first))]
        self._size = len(first)

    def rest(self) -> Iterator[pa.RecordBatch]:
        """What is counted and not yet given."""
        if self._size:
            self._merge()
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in self._parts[0]], ["code", "n"])
        self._parts, self._size = [], 0


class Spelling:
    """Log probabilities of words from counts of spelling steps; any part of the counts gives a valid model."""

    def __init__(self, codes: np.ndarray, n: np.ndarray) -> None:
        order = np.argsort(codes)
        self._codes, n = codes[order], n[order]
        contexts = self._context(self._codes)
        self._contexts, of = np.unique(contexts, return_inverse=True)
        kinds = np.bincount(of, minlength=len(self._contexts))
        total = np.bincount(of, weights=n, minlength=len(self._contexts)) + kinds
        self._shares = (n / total[of] if len(n) else np.zeros(0)).astype(np.float32)
        self._open = (kinds / np.maximum(total, 1)).astype(np.float32)

    @staticmethod
    def _context(codes: np.ndarray) -> np.ndarray:
        kind = codes >> _KIND
        rest = codes & ((1 << _KIND) - 1)
        return np.where(kind == _CONTEXT + 2, rest >> (3 * _BITS), rest >> _BITS) | kind << _KIND

    @staticmethod
    def _found(table: np.ndarray, values: np.ndarray, keys: np.ndarray, missing: float) -> np.ndarray:
        if not len(table):
            return np.full(len(keys), missing)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return np.where(table[at] == keys, values[at], missing)

    def _refined(self, codes: np.ndarray, p: np.ndarray | float) -> np.ndarray:
        return (self._found(self._codes, self._shares, codes, 0.0)
                + self._found(self._contexts, self._open, self._context(codes), 1.0) * p)

    def log10(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Log10 probability of each word given the group of its ending."""
        endings = _endings(data, starts, ends) + (groups.astype(np.int64) << (3 * _BITS))
        out = np.log10(self._refined(endings, 1 / _ENDINGS_IN_GROUP))
        word, code = _steps(data, starts, ends)
        codes, back = np.unique(code, return_inverse=True)
        p: np.ndarray | float = 1 / 257
        for context in range(_CONTEXT + 1):
            p = self._refined(_shortened(codes, context), p)
        return out + np.bincount(word, weights=np.log10(p)[back] if len(word) else None, minlength=len(starts))
