"""A character n-gram model: counted on Spark, smoothed by modified Kneser-Ney.

Characters fall into 40 symbols (Latin letters without accents, hashed classes
of other letters, digits, marks, white space), so there are at most 40^4
four-grams: whatever the size of the corpus, counts and model stay small
enough to collect and to send to every task.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from keyflow.llm.tables import small_batches
from keyflow.llm.words import text_slices

SYMBOLS = 40
ORDER = 4
_OTHER_LETTERS, _DIGIT, _MARK, _OTHER = 27, 35, 36, 37


@cache
def symbol_table() -> np.ndarray:
    """Symbol of each code point below 0x2000 (0: white space and text start)."""
    table = np.full(0x2000, _OTHER, dtype=np.uint8)
    for code in range(0x2000):
        char = chr(code)
        base = unicodedata.normalize("NFD", char)[0].lower()
        if char.isspace():
            table[code] = 0
        elif "a" <= base <= "z":
            table[code] = ord(base) - 96
        elif char.isalpha() or unicodedata.combining(char):
            table[code] = _OTHER_LETTERS + code % 8
        elif char.isdigit():
            table[code] = _DIGIT
        elif char in ".,;:!?'\"()-":
            table[code] = _MARK
    return table


def symbols_of(text: str) -> np.ndarray:
    """Symbols of a text's characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    low = symbol_table()[np.minimum(codes, 0x1FFF)]
    high = np.where(codes >= 0x2E80, _OTHER_LETTERS + codes % 8, _OTHER)
    return np.where(codes < 0x2000, low, high).astype(np.int32)


def four_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every character with its three predecessors in the same text, and where each text begins."""
    symbols = symbols_of(data.tobytes().decode("utf-8", "replace"))
    lead = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    first = lead[offsets]
    if first[-1] != len(symbols):  # damaged UTF-8: place the text borders by share
        first = (offsets * len(symbols) // max(int(offsets[-1]), 1)).astype(np.int64)
    code, scale = symbols.copy(), SYMBOLS
    for back in range(1, ORDER):
        earlier = np.zeros_like(symbols)
        earlier[back:] = symbols[:-back]
        for row in range(back):
            at = first[:-1] + row
            earlier[at[at < first[1:]]] = 0
        code += earlier * scale
        scale *= SYMBOLS
    return code, first


def count_characters(docs: DataFrame) -> np.ndarray:
    """Counts of all four-grams in the ``text`` column, summed on Spark (array of 40^4)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** ORDER, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                total += np.bincount(four_grams(data, offsets)[0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["code", "n"])

    sums = docs.select("text").mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))
    with small_batches(docs.sparkSession):
        table = sums.toArrow()
    counts = np.zeros(SYMBOLS ** ORDER, dtype=np.int64)
    counts[table["code"].to_numpy()] = table["n"].to_numpy()
    return counts


def discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and 3 or more; halves where the corpus is too small to tell."""
    n = [int((counts == i).sum()) for i in range(1, 5)]
    if min(n) == 0:
        return np.array([0, 0.5, 0.5, 0.5])
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.1), i) for i in (1, 2, 3)])


def _smooth(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interpolated probabilities (contexts x symbols) and each context's weight of the lower order."""
    taken = discounts(counts)[np.minimum(counts, 3)]
    total = counts.sum(axis=1, keepdims=True)
    rest = np.where(total > 0, taken.sum(axis=1, keepdims=True) / np.maximum(total, 1), 1.0)
    lower = np.tile(lower, (len(counts) // len(lower), 1))
    return np.where(total > 0, (counts - taken) / np.maximum(total, 1), 0) + rest * lower, rest[:, 0]


@dataclass(frozen=True)
class CharacterModel:
    """Seen four-grams and contexts in sorted arrays of codes; a trigram table behind them."""

    grams: np.ndarray
    gram_scores: np.ndarray
    contexts: np.ndarray
    context_scores: np.ndarray
    trigrams: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray) -> CharacterModel:
        """Modified Kneser-Ney: lower orders count the different contexts an n-gram follows."""
        full = counts.reshape(-1, SYMBOLS)
        levels, seen = [full], counts
        for order in range(ORDER - 1, 0, -1):
            seen = (seen > 0).reshape(SYMBOLS, SYMBOLS ** order).sum(axis=0)
            levels.append(seen.reshape(-1, SYMBOLS))
        probabilities = np.full((1, SYMBOLS), 1 / SYMBOLS)
        for level in levels[:0:-1]:
            probabilities, _ = _smooth(level, probabilities)
        top, rest = _smooth(full, probabilities)
        grams, contexts = np.flatnonzero(counts), np.flatnonzero(full.any(axis=1))
        return cls(grams.astype(np.int32), np.log10(top.ravel()[grams]).astype(np.float32),
                   contexts.astype(np.int32), np.log10(rest[contexts]).astype(np.float32),
                   np.log10(probabilities.ravel()).astype(np.float32))

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of the last character of each four-gram given the other three."""
        if not len(self.grams):
            return np.full(len(codes), -np.log10(SYMBOLS))
        at = np.minimum(np.searchsorted(self.grams, codes), len(self.grams) - 1)
        out, missing = self.gram_scores[at], np.flatnonzero(self.grams[at] != codes)
        context = codes[missing] // SYMBOLS
        at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        out[missing] = (self.trigrams[codes[missing] % len(self.trigrams)]
                        + np.where(self.contexts[at] == context, self.context_scores[at], 0))
        return out
