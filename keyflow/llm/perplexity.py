"""One letter n-gram model for each language: counted on Spark, smoothed by modified Kneser-Ney.

A text is modelled as its UTF-8 bytes, so that every letter of every script
counts as itself and the chance of a letter is the product of its bytes'.
Only A-Z and a-z, all digits and all white space are alike. An n-gram of order
m is one number, ``language * 256^m`` plus its bytes; languages never share counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from keyflow.llm.characters import discounts
from keyflow.llm.tables import small_batches
from keyflow.llm.words import lower_ascii, text_slices

ORDER = 5
_LANGUAGES = 1 << (63 - 8 * ORDER)
# N-grams that a task holds before it sends them on.
_HELD_GRAMS = 1 << 20

_ALIKE = lower_ascii(np.arange(256, dtype=np.uint8))
_ALIKE[ord("0"):ord("9") + 1] = ord("0")
_ALIKE[0x09:0x0E] = ord(" ")


def language_number(language: Column) -> Column:
    """The number under which a language's n-grams are counted."""
    return F.pmod(F.xxhash64(language), F.lit(_LANGUAGES))


def letter_grams(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """N-gram that ends at each byte; zeros stand before the begin of a text."""
    letters = _ALIKE[data]
    grams = np.repeat(languages << (8 * ORDER), np.diff(offsets)) + letters
    for back in range(1, ORDER):
        earlier = np.zeros(len(letters), dtype=np.int64)
        earlier[back:] = letters[:-back]
        for row in range(back):
            at = offsets[:-1] + row
            earlier[at[at < offsets[1:]]] = 0
        grams += earlier << (8 * back)
    return grams


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams and their summed counts."""
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = _openings(grams)
    return grams[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _openings(values: np.ndarray) -> np.ndarray:
    """Positions in sorted values at which a new value begins."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def count_letters(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted n-grams and counts of the ``text`` column, for each ``language`` (a number), summed on Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = counts = np.empty(0, dtype=np.int64)
        for batch in batches:
            languages = batch["language"].to_numpy()
            for first, end, data, offsets in text_slices(batch["text"]):
                new = np.sort(letter_grams(data, offsets, languages[first:end]))
                at = _openings(new)
                grams, counts = _summed(np.concatenate((grams, new[at])),
                                        np.concatenate((counts, np.diff(np.append(at, len(new))))))
                if len(grams) > _HELD_GRAMS:
                    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])
                    grams = counts = np.empty(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])

    sums = docs.select("text", "language").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    with small_batches(docs.sparkSession):
        table = sums.toArrow()
    return _summed(table["gram"].to_numpy(), table["n"].to_numpy())


@dataclass(frozen=True)
class LetterModels:
    """For each order, from 1: sorted n-grams with their log10 probabilities, and contexts with those of the lower order."""

    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> LetterModels:
        """Modified Kneser-Ney: lower orders count the different letters an n-gram follows."""
        levels = [(grams, counts)]
        for order in range(ORDER - 1, 0, -1):
            grams = np.sort(_shorter(grams, order))
            first = _openings(grams)
            levels.append((grams[first], np.diff(np.append(first, len(grams)))))
            grams = grams[first]
        orders, lower = [], None
        for order, (grams, counts) in enumerate(reversed(levels), 1):
            own = np.split(counts, _openings(grams >> (8 * order))[1:])
            taken = np.concatenate([discounts(c)[np.minimum(c, 3)] for c in own])
            first = _openings(grams >> 8)
            sizes = np.diff(np.append(first, len(grams)))
            total = np.add.reduceat(counts, first) if len(first) else counts
            rest = (np.add.reduceat(taken, first) if len(first) else taken) / total
            before = 1 / 256 if lower is None else lower[np.searchsorted(orders[-1][0], _shorter(grams, order - 1))]
            lower = (counts - taken) / np.repeat(total, sizes) + np.repeat(rest, sizes) * before
            orders.append((grams, np.log10(lower).astype(np.float32), grams[first] >> 8, np.log10(rest).astype(np.float32)))
        return cls(orders)

    def scores(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each n-gram given the others, in its language."""
        # In order, as neighbours are then found fast.
        left = np.argsort(grams)
        out, grams = np.zeros(len(grams), dtype=np.float32), grams[left]
        for order in range(ORDER, 0, -1):
            known, chances, contexts, rests = self.orders[order - 1]
            if len(known):
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                found = known[at] == grams
                out[left[found]] += chances[at[found]]
                left, grams = left[~found], grams[~found]
                at = np.minimum(np.searchsorted(contexts, grams >> 8), len(contexts) - 1)
                out[left] += np.where(contexts[at] == grams >> 8, rests[at], 0)
            grams = _shorter(grams, order - 1)
        out[left] -= np.log10(256)
        return out


def _shorter(grams: np.ndarray, order: int) -> np.ndarray:
    """N-grams of one order more without their first byte."""
    return (grams >> (8 * order + 8) << (8 * order)) + (grams & ((1 << (8 * order)) - 1))
