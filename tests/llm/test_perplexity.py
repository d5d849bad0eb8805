"""Letter models of languages, on made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import perplexity, quality


def made_up_text(draw: random.Random, letters: str) -> str:
    """Random words of a few syllables, made up for the tests."""
    pairs = [a + b for a, b in zip(letters[::2], letters[1::2], strict=True)]
    return " ".join("".join(draw.choices(pairs, k=draw.randint(2, 3))) for _ in range(600))


def test_each_language_has_its_own_model(spark):
    """Texts are judged by the letters of their language, also outside the Latin script."""
    draw = random.Random(5)
    # Both languages have the same letters, paired in another way.
    scripts = {"ru": "бадокунипе", "uk": "дабуконепи"}
    rows = [(i, made_up_text(draw, letters), lang) for lang, letters in scripts.items() for i in range(60)]
    names = list(scripts)
    rows += [(100 + i, made_up_text(draw, scripts[names[i ^ 1]]), names[i]) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality.with_quality(docs, F.struct("doc_id", "lang")).select("row.*", "quality.*").collect()
    assert not any(r.base_failed for r in judged)
    assert [r.doc_id for r in judged if r.doc_id >= 100 and r.kept] == []
    assert sum(r.kept for r in judged) >= 115


def test_each_step_measures_a_text_once(spark, monkeypatch, capsys):
    """Measuring twice takes twice the time and a second Python worker for each task."""
    write = quality.written

    def shown(df, name):
        df.explain()
        return write(df, name)

    monkeypatch.setattr(quality, "written", shown)
    rows = [(i, f"word{i % 7} " * (40 + i), "en" if i % 2 else None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    quality.with_quality(docs, F.struct("*")).where("quality.kept").select("row.*").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2


def test_chances_of_the_next_byte_sum_to_one():
    draw = np.random.default_rng(4)
    grams, counts = np.unique(draw.integers(0, 3, 5000) << 40 | draw.integers(97, 101, (5000, 5)) @ (1 << 8 * np.arange(5)),
                              return_counts=True)
    models = perplexity.LetterModels.fit(grams, counts)
    for context in (int(grams[0]) >> 8, int(grams[-1]) >> 8, 2 << 32, 9 << 32):
        assert (10.0 ** models.scores((context << 8) + np.arange(256))).sum() == pytest.approx(1, abs=1e-3)


def test_no_letters():
    models = perplexity.LetterModels.fit(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))
    assert models.scores(np.array([5])) == pytest.approx(-np.log10(256))
