"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers

from keyflow.llm import (characters, fingerprints, language_model, licenses, mixing, pieces, quality,
                         token_counts, toxicity, url_rules)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, key string, row string"
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts() -> list[str | None]:
    """Random words, near and exact copies, and odd texts, all made up for the tests."""
    draw = random.Random(3)
    words = ["".join(draw.choices("aeioubdklmnrst", k=draw.randint(2, 8))) for _ in range(400)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(1, 160))) for _ in range(120)]
    for text in texts[:40]:
        parts = text.split(" ")
        parts[draw.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    return texts + [texts[0], None, "", " \n\t ", "one", "é 漢字 😀 ▁x  y\n\nz", "x" * 300, "ab " * 3000, "<|endoftext|> a"]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with clashing extra columns and nulls everywhere."""
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "k", None)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_sampled_pieces_decode_to_the_text(spark, docs, empty):
    got = pieces.segment_documents(docs, PIECES).collect()
    assert all(r.lossless and r.n_pieces == len(r.pieces) for r in got) and len(got) == docs.count()
    again = {r.doc_id: r.pieces for r in pieces.segment_documents(docs.repartition(5), PIECES).collect()}
    assert again == {r.doc_id: r.pieces for r in got}
    assert again != {r.doc_id: r.pieces for r in pieces.segment_documents(docs, PIECES, seed=1).collect()}
    assert pieces.segment_documents(empty, PIECES).count() == 0


def test_token_counts_equal_the_library(spark, docs, empty, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, cache = tokenizers.Tokenizer.from_file(file), str(tmp_path / "cache")
    expected = {i: len(library.encode(t, add_special_tokens=False)) for i, t in texts_of(docs).items()}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, file, cache).collect()} == expected
    assert spark.read.parquet(cache).count() == len(set(texts_of(docs).values()))
    assert token_counts.count_tokens(empty, file).count() == 0


def test_fingerprints_and_edited_texts(docs, empty):
    texts, got = texts_of(docs), {r.doc_id: r for r in fingerprints.fingerprint_report(docs).collect()}
    order = sorted(texts, reverse=True)
    for at, i in enumerate(order):
        text, following = texts[i], texts[order[(at + 1) % len(order)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
    assert got[0].fingerprint == got[160].fingerprint
    long = [r for i, r in got.items() if len(texts[i]) > 300]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.1
    assert fingerprints.fingerprint_report(empty).count() == 0


def test_block_tables_find_all_near_fingerprints(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(128) for _ in range(40)]
    values += [v ^ sum(1 << b for b in draw.sample(range(128), draw.randint(1, 5))) for v in values]
    signed = lambda x: x - (1 << 64) * (x >> 63)
    halves = {v: (signed(v >> 64), signed(v & (1 << 64) - 1)) for v in values}
    expected = {tuple(sorted((halves[a], halves[b]))) for a in values for b in values if 0 < (a ^ b).bit_count() <= 3}
    found = fingerprints.within_radius(spark.createDataFrame(list(halves.values()), "high long, low long"), 3).collect()
    assert {((r[0], r[1]), (r[2], r[3])) for r in found} == expected and len(found) == len(expected)


def test_block_tables_fit_every_radius(spark):
    signed = lambda x: x - (1 << 64) * (x >> 63)
    for radius in (0, 8, 31):
        # Changed bits lie evenly apart, so that they touch as many blocks as they can.
        value = random.Random(radius).getrandbits(128)
        spread = [value ^ sum(1 << at * 128 // n for at in range(n)) for n in range(1, 34)]
        rows = [(signed(v >> 64), signed(v & (1 << 64) - 1)) for v in (value, *spread)]
        expected = {tuple(sorted((rows[i], rows[j]))) for i, a in enumerate((value, *spread))
                    for j, b in enumerate((value, *spread)) if 0 < (a ^ b).bit_count() <= radius}
        found = fingerprints.within_radius(spark.createDataFrame(rows, "high long, low long"), radius).collect()
        assert {((r[0], r[1]), (r[2], r[3])) for r in found} == expected and len(found) == len(expected)


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()))
    texts, sources = texts_of(docs), {r.doc_id: r.source for r in docs.collect()}
    taken, longest = Counter(), Counter()
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id])) and r.taken <= 3 * r["size"]
        taken[sources[r.doc_id]] += r.taken
        longest[sources[r.doc_id]] = max(longest[sources[r.doc_id]], r["size"])
    targets = {sources[r.doc_id]: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target) <= longest[s] for s, target in targets.items())
    assert mixing.mixture(docs).columns == docs.columns and mixing.mix_sources(empty).count() == 0


def test_quality_counts(docs, empty):
    texts = texts_of(docs)
    from pyspark.sql import functions as F
    for r in quality.with_quality(docs, F.col("doc_id")).select("row", "quality.*").collect():
        words = WORD.findall(texts[r.row])
        runs, covered, seen, again = Counter(zip(words, words[1:], words[2:])), set(), set(), 0
        for i in range(len(words) - 2):
            covered |= {i, i + 1, i + 2} if runs[tuple(words[i:i + 3])] > 1 else set()
        for line in texts[r.row].split("\n"):
            again += bool(WORD.search(line)) and line in seen
            seen.add(line)
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), again, len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (r.base_failed and r.kept)
    assert quality.with_quality(empty, F.col("doc_id")).count() == 0


def test_character_model_sums_to_one():
    counts = np.random.default_rng(2).poisson(0.2, characters.SYMBOLS ** 4)
    model = characters.CharacterModel.fit(counts)
    for context in (0, 17, 63999):
        codes = context * characters.SYMBOLS + np.arange(characters.SYMBOLS)
        assert (10.0 ** model.scores(codes)).sum() == pytest.approx(1, abs=1e-3)


def test_language_model_scores(docs, empty):
    from pyspark.sql import functions as F
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 7 == 2).collect()}
    tokens = {i: [w.lower() for w in t.encode().split()] + [None] for i, t in texts_of(docs).items()}
    count = Counter(w for i, ws in tokens.items() if i % 7 != 2 for w in ws)
    total = sum(count.values())
    for i, ws in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws)
        assert got[i].base_score == pytest.approx(base) and got[i].n_known == sum(count[w] > 0 for w in ws)
    held_out = [r for i, r in got.items() if i % 7 == 2]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_disguised_words_are_scored_as_toxic(spark, docs, empty):
    # Invented training texts: "blorkish" and "snuvver" stand for offensive words.
    base = [t or "" for t in made_up_texts()[:100]]
    rows = [(i, f"{t} {'blorkish snuvver' if i % 2 else ''} {t[:20]}") for i, t in enumerate(base * 2)]
    train = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(None, 1), (9999, None)], "doc_id long, toxic int")
    score = toxicity.toxicity_scorer(train, labels)
    tests = ["a blorkish one", "a b l o r k i s h one", "a bl0rkish one", "a blorkiiiish one", "a friendly one", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in tests], "text string").select(score).collect()]
    assert min(got[:4]) > 0.5 > 0.3 > max(got[4:])
    assert docs.select(toxicity.toxicity_scorer(empty, labels)).count() == docs.count()


def test_all_disguises_are_undone():
    # Invented words, "snorbtass" and "grübleck", in the place of offensive ones.
    data = np.frombuffer(("snorbtass grübleck and others 455 2019 " * 300).encode(), np.uint8)
    codes, _ = characters.four_grams(data, np.array([0, len(data)]))
    restorer = toxicity.Restorer(characters.CharacterModel.fit(np.bincount(codes, minlength=characters.SYMBOLS ** 4)))
    for text in ("snorbta$$", "snorb7a55", "s  n\to\nr b t a  s s", "(s n o r b t a s s)", "snorbtaaaa$$"):
        assert restorer.text(text).strip("()") == "snorbtass"
    assert restorer.text("g r ü b l e c k") == restorer.text("grüüüübl3ck") == "grübleck"
    assert restorer.text("sn0rbtass," * 40) == "snorbtass," * 40
    assert restorer.text("s n o r b t a s s " * 40).split() == ["snorbtass"] * 40
    assert restorer.text("and 455 others, 2019!") == "and 455 others, 2019!"


def test_license_notices(spark, docs, empty):
    # Made-up texts around public license notices, one with a changed word.
    rows = [(1, "x y. Released under the MIT License. z " * 2), (2, "licensed under the Apache licence, version 2.0"),
            (3, "the version of the license"), (4, None), (5, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.NOTICES).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (1, "MIT"), (2, "Apache-2.0")]
    assert licenses.align(list("abcxdef"), list("abcydef")) == [(i, i) for i in (0, 1, 2, 4, 5, 6)]
    assert licenses.scan_licenses(empty, licenses.NOTICES).count() == 0


def test_license_texts_and_headers(spark):
    # Public license texts between made-up words, some with changed words or standing twice.
    forms, prose = licenses.common_licenses(), " ".join(t or "" for t in made_up_texts()[:20])
    rows, expected = [], []
    for name, texts in forms.items():
        for text in texts:
            words = text.split(" ")
            words[len(words) // 2:len(words) // 2 + len(words) // 50] = ["changed"] * (len(words) // 50)
            rows.append((len(rows), f"{prose} {' '.join(words)} {prose}"))
            expected.append((len(expected), name))
    rows.append((len(rows), f"(c) A. All rights reserved.\n{forms['MIT'][-1]}\n{forms['MIT'][-1]}\n{forms['BSD-2-Clause'][-1]}"))
    expected += [(len(rows) - 1, name) for name in ("All-Rights-Reserved", "BSD-2-Clause", "MIT", "MIT")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), forms).collect()
    assert sorted((r.doc_id, r.license) for r in found) == expected


def test_url_rules(spark):
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "verdict string, host string, path string")
    urls = {"http://a.example.NET/en/1": "example.net/en/", "http://example.net/de/": "net/", "https://x.org/fr/?a": "org/fr/",
            "http://notexample.com/de/": None, "http://x.net": None, "x.net/": None, None: None, "": None}
    rows = [(i, u, "clash") for i, u in enumerate([*urls, *urls])]
    got = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), rules).collect()
    assert {(r.page_id, r.rule) for r in got} == {(i, urls[u]) for i, u, _ in rows} and len(got) == len(rows)


def test_token_counter_is_kept_between_tasks():
    with open(os.path.join(os.path.dirname(PIECES), "byte_bpe_50k.json"), "rb") as file:
        content = file.read()
    counter = token_counts.token_counter(content)
    assert token_counts.token_counter(bytes(bytearray(content))) is counter
    with open(PIECES, "rb") as file:
        assert token_counts.token_counter(file.read()) is not counter
