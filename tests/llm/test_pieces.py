"""Sampled segmentations: their odds against a list of all segmentations, and long words without spaces."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import pieces, token_counts

MODEL = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()


@pytest.fixture(scope="module")
def sampler():
    return pieces.Sampler(pieces.Vocabulary(MODEL))


def drawn(sampler, text: str, copies: int) -> list[tuple[int, ...]]:
    seeds = pa.array(np.arange(copies, dtype=np.int64) * 7919)
    return [tuple(ids) for ids in pieces._sampled(sampler, seeds, pa.array([text] * copies)).to_pylist()]


@pytest.mark.parametrize("text", [" house", "naïve", "漢字 a"])
def test_odds_equal_those_of_all_segmentations(sampler, text):
    v, data = sampler.vocabulary, text.encode()
    weight_of = dict(zip(v.ids.tolist(), v.weights.tolist()))
    usable = {v.bytes_of[i]: (i, w) for i, w in weight_of.items()}

    def segmentations(rest: bytes) -> list[tuple[tuple[int, ...], float]]:
        if not rest:
            return [((), 0.0)]
        found = [usable[rest[:n]] + (n,) for n in range(1, len(rest) + 1) if rest[:n] in usable and b" " not in rest[1:n]]
        if not any(n <= 4 for *_, n in found) and not any(n >= 1 for *_, n in found):
            found = [(int(v.byte_ids[rest[0]]), -16.0, 1)]
        return [((i, *more), w + rest_weight) for i, w, n in found for more, rest_weight in segmentations(rest[n:])]

    every = segmentations(data)
    total = sum(math.exp(w) for _, w in every)
    copies = 20_000
    counts = Counter(drawn(sampler, text, copies))
    assert set(counts) <= {ids for ids, _ in every}
    for ids, weight in every:
        share = math.exp(weight) / total
        assert abs(counts[ids] - copies * share) <= 5 * math.sqrt(copies * share) + 1


def test_cuts_in_long_words_change_nothing(sampler, monkeypatch):
    text = "漢字かな交じり文の東京大学" * 30 + "https://host.example/" + "abcdefXYZ0123" * 40 + "é" * 200
    cut = drawn(sampler, text, 40)
    assert len(sampler._borders(np.frombuffer(text.encode(), dtype=np.uint8))) > 100
    monkeypatch.setattr(pieces, "_LONG_WORD", 1 << 30)
    assert drawn(pieces.Sampler(sampler.vocabulary), text, 40) == cut


def test_byte_counts_and_limit(spark):
    texts = ["word " * 1023 + "word", "word " * 1024 + "word", None, "é漢😀"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.over_limit) for r in token_counts.count_tokens(docs, file).collect()}
    assert got == {0: (5119, False), 1: (5124, True), 2: (0, False), 3: (9, False)}
