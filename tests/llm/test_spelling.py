"""Spelling model: what it gives to all possible words sums to at most one. The words are made up."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm.spelling import Spelling, SpellingCounts

WORDS = ["ab", "abba", "a", "babab", "aabb", "bab", "baaab", "abab", "bb"] * 3


def spans(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(w.encode()) for w in words], dtype=np.int64)
    ends = np.cumsum(sizes)
    return np.frombuffer("".join(words).encode(), dtype=np.uint8), ends - sizes, ends


def groups(words: list[str]) -> np.ndarray:
    """Words that end in one letter share a group."""
    return np.array([ord(w[-1]) % 2 for w in words])


def learnt(words: list[str], room: int) -> Spelling:
    counts = SpellingCounts(room)
    parts = [part for word in words for part in counts.add(*spans([word]), groups([word]))] + list(counts.rest())
    table = pa.Table.from_batches(parts).group_by("code").aggregate([("n", "sum")])
    return Spelling(table["code"].to_numpy(), table["n_sum"].to_numpy())


def test_all_words_of_a_group_sum_to_at_most_one():
    model = learnt(WORDS, 1 << 20)
    every = ["".join(letters) for size in range(1, 15) for letters in product("ab", repeat=size)]
    totals = np.bincount(groups(every), weights=10 ** model.log10(*spans(every), groups(every)))
    assert (totals < 1 + 1e-5).all() and (totals > 0.5).all()


def test_each_step_is_a_distribution():
    # Words of four bytes that differ in the first: their steps share all that follows it.
    model = learnt(WORDS, 1 << 20)
    codes = np.arange(1, 258)
    for after in ((98, 98, 99), (120, 99, 99)):
        code = codes + sum(byte << (9 * (i + 1)) for i, byte in enumerate(after))
        p = 1 / 257
        for context in range(4):
            p = model._refined((code & ((1 << (9 * (context + 1))) - 1)) | (context + 1) << 50, p)
        assert p.sum() == pytest.approx(1, abs=1e-5)


def test_counts_do_not_depend_on_room_and_odd_words_have_a_probability():
    small, large = learnt(WORDS, 20), learnt(WORDS, 1 << 20)
    odd = ["x", "é漢字", "\0", "\0ab", "b" * 5000, "abab"]
    got = small.log10(*spans(odd), np.zeros(len(odd), dtype=np.int64))
    assert got == pytest.approx(large.log10(*spans(odd), np.zeros(len(odd), dtype=np.int64)))
    assert np.isfinite(got).all() and (got < 0).all()
    nothing = Spelling(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    assert nothing.log10(*spans(["abab"]), np.zeros(1, dtype=np.int64))[0] == pytest.approx(-np.log10(2 ** 17) - 2 * np.log10(257))
    assert len(large.log10(*spans([]), np.zeros(0, dtype=np.int64))) == 0
