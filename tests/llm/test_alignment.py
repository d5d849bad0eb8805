"""Token alignment against a brute-force version on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from keyflow.llm import alignment

A_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, links string, row string"


def made_up_texts() -> list[str | None]:
    draw = random.Random(4)
    words = ["".join(draw.choices("aeioubdklmnrstéß", k=draw.randint(1, 9))) for _ in range(90)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(40)]
    return texts + [texts[0], None, "", " ", "\n\n a\t b", "▁x and ▁", "one", "漢字かな 😀😀 x", "  two  spaces ", "7" * 90,
                    "<|endoftext|> <s> </s>", "xy" * 700, "a" * 400 + " b", "I'm you're 1,234.50 http://a.b/c?d=e"]


def groups_of(text: str | None, a: tokenizers.Tokenizer, b: sentencepiece.SentencePieceProcessor) -> list[tuple]:
    """Groups found by comparing all token ends."""
    if not text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    letters = alignment.byte_letters()
    parts = ([bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
             [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
              for i in ids[1] for p in [b.id_to_piece(i)]])
    if any(b"".join(p) != b" " + text.encode() for p in parts):
        return []
    ends = [[sum(map(len, p[:i + 1])) for i in range(len(p))] for p in parts]
    shared = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([i for i, end in zip(ids[s], ends[s]) if low < end <= high] for s in (0, 1))
            for low, high in zip([0] + shared, shared)]


def expected_rows(texts: list[str | None]) -> list[tuple]:
    a, b = tokenizers.Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    found = [groups_of(text, a, b) for text in texts]
    links = [Counter((x, y) for own, other in groups for x in own for y in other) for groups in found]
    count = Counter(pair for own in links for pair in own)
    highest: dict[int, int] = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    out = []
    for groups, own in zip(found, links, strict=True):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), own.total(),
                    sum(n for pair, n in own.items() if count[pair] == highest[pair[0]]),
                    sum(n * count[pair] for pair, n in own.items()), hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return out


def test_report_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in alignment.alignment_report(docs, A_FILE, B_FILE).collect()}
    assert got == dict(enumerate(expected_rows(texts)))
    assert got[texts.index("▁x and ▁")] == (0, 0, 0, 0, 0, 0, "")


def test_repeated_rows_and_empty_tables(spark):
    texts = ["same words here", "same words here", "other"]
    docs = spark.createDataFrame([(1, t, None, None) for t in texts], SCHEMA)
    got = alignment.alignment_report(docs, A_FILE, B_FILE).collect()
    assert sorted(tuple(r[1:]) for r in got) == sorted(expected_rows(texts))
    assert alignment.alignment_report(docs.limit(0), A_FILE, B_FILE).count() == 0


@pytest.mark.parametrize("limits", [(1, 1), (1 << 15, 1 << 20)])
def test_memory_limits_change_nothing(monkeypatch, limits):
    texts = made_up_texts() + ["long " * 200]
    contents = [open(name, "rb").read() for name in (A_FILE, B_FILE)]
    plain = alignment.Aligner(*contents).align(texts)
    monkeypatch.setattr(alignment, "_KNOWN_WINDOWS", limits[0])
    monkeypatch.setattr(alignment, "_LONG_TEXT", limits[1])
    aligner = alignment.Aligner(*contents)
    for text, groups in zip(texts, plain["groups"], strict=True):
        assert aligner.align([text])["groups"] == [groups]
