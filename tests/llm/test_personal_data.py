"""Personal data against plain regular expressions; every address, number and password here is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from keyflow.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + place % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            parts = [part.lstrip("0") for part in match.group().split(".")]
            if {"email": lambda: True, "ip": lambda: all(len(p) < 4 and int(p or 0) <= 255 for p in parts),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                out.append((kind, *match.span()))
    return out


def made_up_texts() -> list[str]:
    draw = random.Random(8)
    parts = ["a@b.c", "@", ".", "+", "1", "12", "255", "256", "0001", " ", "-", "(", ")", "x.y", "é", "@d.e.", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (202) 555-0143", "10.0.0.1", ".5.6.7.8", "\n", "Ab", "%", "٣", "4222222222222", "[at]"]
    return ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(3000)] + [
        "", "1" * 5000 + ".2.3.4", "0" * 5000 + "1.2.3.4", "a" * 100_000 + "@b.c", "+1 2" * 4000, "@" * 5000]


def test_plain_kinds_equal_regular_expressions():
    for text in made_up_texts():
        found = [span for span in personal_data.find_spans(text) if span[0] in personal_data.PLAIN_KINDS]
        assert found == plain_spans(text), text[:200]


@pytest.mark.parametrize(("text", "spans"), [
    ("pay DE89 3704 0044 0532 0130 00 now", ["account:4:31"]),
    ("pay DE89 3704 0044 0532 0130 01 now", []),
    ("IBAN: GB82WEST12345698765432.", ["account:6:28"]),
    ("account no. 12-345678 is closed", ["account:12:21"]),
    ("an account of 2 things", []),
    ('token = "1beb58b8af68" end', ["secret:9:21"]),
    ("password: swordfish", []),
    ("jo.doe [at] mail [dot] example", ["hidden_email:0:30"]),
    ("see ftp://jo:pw1@host.example/x.", ["login_link:4:32"]),
    ("https://host.example/a?b=c", []),
    ("0" * 5000 + "1.2.3.4", ["ip:0:5007"]),
])
def test_cued_kinds(text, spans):
    found = [":".join(map(str, s)) for s in personal_data.find_spans(text)]
    assert [f for f in found if not f.startswith(("email", "card"))] == spans


def test_report(spark):
    texts = ["mail jo@x.example or +1 (202) 555-0143", None, "", "漢 😀 jo@x.example 10.0.0.1", "none"] * 2
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in personal_data.span_report(docs).collect():
        plain = plain_spans(texts[row.doc_id] or "")
        joined = ",".join(":".join(map(str, span)) for span in plain)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert row.spans == joined
        assert row[1:5] == tuple(sum(kind == k for k, _, _ in plain) for kind in personal_data.PLAIN_KINDS)
    assert personal_data.span_report(docs.limit(0)).count() == 0
    hidden = docs.select(personal_data.masked_text("text").alias("t")).collect()
    assert [r.t for r in hidden][:5] == ["mail [email] or [phone]", None, "", "漢 😀 [email] [ip]", "none"]
