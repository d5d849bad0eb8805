"""Phrases against plain counting, on small made-up texts."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, phrase string, language string"


def expected_rows(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        triples = [(phrase, n) for phrase, n in f.items() if len(phrase) == 3 and n >= least]
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least or any(phrase in (t[:2], t[1:]) and 100 * n >= 50 * a for t, n in triples):
                continue
            score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, total, -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows() -> list[tuple[str | None, str | None]]:
    draw = random.Random(6)
    words = ["The", "the", "of", "é", "É", "straße", "a", "b", "b", "New", "York", "New York", "in New York City", "漢字", "x\ty", "q r"]
    rows: list[tuple[str | None, str | None]] = [
        ("".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", ", ", ".", "\n", "? "]) for _ in range(draw.randint(1, 60))),
         draw.choice(["en", "en", "en", "de", None, "und"])) for _ in range(300)]
    return rows + [(None, "en"), ("", None), (" \n", "fr"), ("a a a a a a a a a a a a a", "aa"), ("z " * 3000, "zz")]


@pytest.mark.parametrize(("held", "hot", "top"), [(1 << 20, 1000, 2000), (50, 3, 7)])
def test_phrases_equal_plain_counting(spark, monkeypatch, held, hot, top):
    monkeypatch.setattr(collocations, "_HELD_ENTRIES", held)
    monkeypatch.setattr(collocations, "_HOT_SHARE", hot)
    monkeypatch.setattr(collocations, "_RANKED_AT_ONCE", held)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, lang, "x", None) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in collocations.collocations(docs, top=top).collect())
    assert got == expected_rows(rows, 10, top)


def triples_counted(monkeypatch) -> list[int]:
    """Number of stored triples, for each time that they are counted."""
    sizes, written = [], collocations.written

    def watched(df, name):
        df = written(df, name)
        if name == "phrase-triples":
            sizes.append(df.count())
        return df

    monkeypatch.setattr(collocations, "written", watched)
    return sizes


def test_triples_out_of_reach_are_not_counted(spark, monkeypatch):
    """The first places go to pairs of rare words; the many triples of common words stay far below."""
    sizes = triples_counted(monkeypatch)
    draw = random.Random(8)
    rows = [(f"left{i} right{i}", "en") for i in range(8)] * 10
    rows += [(" ".join(draw.choice("abcdefgh") for _ in range(30)), "en") for _ in range(500)]
    rows += [(None, "en"), (None, None), ("", "en"), *rows[:5]]
    docs = spark.createDataFrame([(i // 2, t, lang, "x", None) for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert sorted(tuple(r) for r in collocations.collocations(docs, top=4).collect()) == expected_rows(rows, 10, 4)
    assert sizes == [0]


def test_triples_stand_for_all_of_the_best_pairs(spark, monkeypatch):
    """Then too few phrases reach the floor, and this language alone is counted without one."""
    sizes = triples_counted(monkeypatch)
    rows = [(f"left{i} right{i} the", "en") for i in range(20)] * 10 + [(f"links{i} rechts{i}", "de") for i in range(20)] * 10
    docs = spark.createDataFrame([(i, t, lang, "x", None) for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert sorted(tuple(r) for r in collocations.collocations(docs, top=4).collect()) == expected_rows(rows, 10, 4)
    assert len(sizes) == 2


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 99_999_999_999_989, 99_999_999_999_999, 99_999_999_999_997
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(F.expr(collocations._scored("l", "r")).alias("s"))
    assert row.first().s == 10**6 * a * a // (l * r)


def test_stripes_are_sent_in_little_room():
    """Most stripes have one entry, so a row for each would take four times as much as the entries' hashes."""
    draw = np.random.default_rng(3)
    prefix, after = draw.integers(0, 1 << 63, (2, 400_000), dtype=np.uint64) * np.uint64(2)
    prefix[1::4] = prefix[::4]
    count = draw.integers(1, 9, len(prefix), dtype=np.uint64)
    batch = collocations.packed(prefix, prefix, after, count)
    assert batch.num_rows <= 1 << 13 and batch.nbytes < 30 * len(prefix)
    got = collocations.unpacked(batch)
    assert sorted(zip(*(x.tolist() for x in got), strict=True)) == sorted(zip(prefix.tolist(), after.tolist(), count.tolist(), strict=True))
    half = collocations.unpacked(batch.slice(batch.num_rows // 2))
    assert all((a[-len(b):] == b).all() for a, b in zip(got, half, strict=True))
