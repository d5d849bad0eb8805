"""Personal data in texts, found from anchors.

One Aho-Corasick pass finds the places where personal data can be: at-signs,
plus signs, digits, link schemes and words such as "IBAN" or "password". From
each anchor a small parser reads to the left and right as far as its kind
allows and checks what it has read. Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from keyflow.llm.tables import read_documents
from keyflow.llm.words import text_slices

# Kinds in the order in which spans are listed. The first four are plain patterns, the others need a cue.
KINDS = ("email", "ip", "card", "phone", "hidden_email", "account", "login_link", "secret")
PLAIN_KINDS = KINDS[:4]
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))

_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HIDDEN_DOMAIN = re.compile(r" ?[A-Za-z0-9-]+(?:(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]+)+", re.IGNORECASE)
_LOGIN = re.compile(r"[^\s/?#@:]{1,64}:[^\s/?#@]{1,64}@[^\s\"'<>]+")
_SECRET = re.compile(r"[\"']?[ \t]*[=:][ \t]*[\"']?([^\s\"'<>,;]{8,})")
_NUMBER = re.compile(r"(?: ?(?:no\.?|nr\.?|number|is|[:#=]))* ?([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
# The longest name or scheme read to the left of a cue.
_LONGEST_NAME = 64

# Length of an IBAN by country code, as the banks' registry sets it.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC"}
_IBAN_LENGTH = {country: length for length, countries in _IBAN_COUNTRIES.items() for country in countries.split()}

_CUES = {
    "secret": ("password", "passwd", "passwort", "contraseña", "mot de passe", "secret", "token", "api_key", "api key", "apikey"),
    "account": ("iban", "account", "passport", "ssn", "social security", "konto", "kontonummer", "reisepass", "steuer-id",
                "compte", "cuenta"),
    "hidden": ("[at]", "(at)")}


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign, kind in {"@": "at", "+": "plus", "://": "link", **dict.fromkeys("0123456789", "digit")}.items():
        automaton.add_word(sign, kind)
    for kind, words in _CUES.items():
        for word in words:
            for form in (word, word.upper(), word.capitalize()):
                automaton.add_word(form, kind)
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(n - 9 * (n > 9) for n in doubled)) % 10 == 0


def iban_end(text: str, start: int) -> int | None:
    """End of the valid IBAN that begins at ``start``; its characters may stand in groups."""
    length, at, found = _IBAN_LENGTH.get(text[start:start + 2], 0), start, ""
    while len(found) < length:
        if at < len(text) and text[at] == " " and found:
            at += 1
        if at == len(text) or not ("0" <= text[at] <= "9" or "A" <= text[at] <= "Z"):
            return None
        found += text[at]
        at += 1
    if not found or text[at:at + 1].isalnum():
        return None
    return at if int("".join(str(int(c, 36)) for c in found[4:] + found[:4])) % 97 == 1 else None


def _card_run(text: str, at: int) -> tuple[int, str]:
    """End and digits of the longest run of digits with at most one space or hyphen between two."""
    end, parts = at, []
    while True:
        run = _DIGITS.match(text, end)
        parts.append(run.group())
        end = run.end()
        if text[end:end + 1] in (" ", "-") and "0" <= text[end + 1:end + 2] <= "9":
            end += 1
        else:
            return end, "".join(parts)


def _name_start(text: str, low: int, end: int) -> int:
    """Where the name that ends at ``end`` begins, not before ``low``."""
    return low + len(text[low:end].rstrip(_NAME))


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of all personal data in a text, by kind as in ``KINDS``, then start.

    Spans of one kind never overlap; spans of different kinds may. A plain
    pattern's match that fails its check is passed over as a whole.
    """
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    # Up to where each kind has read the text.
    read = dict.fromkeys((*KINDS, "sign"), 0)

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        read[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for last, anchor in _anchors().iter(text):
        after = last + 1
        if anchor == "digit":
            if last >= read["ip"]:
                if match := _IP.match(text, last):
                    add("ip", last, match.end(), all(int(part.lstrip("0")[:4] or 0) <= 255 for part in match.groups()))
                else:
                    read["ip"] = _DIGITS.match(text, last).end()
            if last >= read["card"]:
                end, digits = _card_run(text, last)
                add("card", last, end, 13 <= len(digits) <= 19 and passes_luhn(digits))
            start = last - 2
            if start >= read["account"] and text[start:last] in _IBAN_LENGTH and not text[max(start - 1, 0):start].isalnum():
                if end := iban_end(text, start):
                    add("account", start, end)
        elif anchor == "at":
            start = _name_start(text, max(read["email"], read["sign"]), last)
            read["sign"] = after
            if start < last and (match := _DOMAIN.match(text, after)):
                add("email", start, match.end())
        elif anchor == "plus":
            if match := _PHONE.match(text, last):
                add("phone", last, match.end(), 9 <= sum(map(str.isdigit, match.group())) <= 15)
        elif anchor == "hidden":
            end = last - 3 - (text[last - 4:last - 3] == " ")
            start = _name_start(text, max(read["hidden_email"], end - _LONGEST_NAME), end)
            if start < end and (match := _HIDDEN_DOMAIN.match(text, after)):
                add("hidden_email", start, match.end())
        elif anchor == "link":
            if match := _LOGIN.match(text, after):
                add("login_link", _name_start(text, max(read["login_link"], last - _LONGEST_NAME), last - 2), match.end())
        elif anchor == "secret":
            if after >= read["secret"] and (match := _SECRET.match(text, after)) and _DIGITS.search(match[1]):
                add("secret", *match.span(1))
        elif after >= read["account"] and (match := _NUMBER.match(text, after)) and sum(map(str.isdigit, match[1])) >= 6:
            add("account", match.start(1), iban_end(text, match.start(1)) or match.end(1))
    return [span for kind in KINDS for span in found[kind]]


def masked(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    out, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in find_spans(text)):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


@F.arrow_udf(SPANS)
def personal_spans(texts: pa.Array) -> pa.Array:
    """Column of the spans of each text (code points, end exclusive); null and empty texts have none."""
    kinds, starts, ends, sizes = [], [], [], [0]
    for first, end, _, _ in text_slices(texts):
        for text in texts[first:end].to_pylist():
            for kind, start, stop in find_spans(text or ""):
                kinds.append(kind)
                starts.append(start)
                ends.append(stop)
            sizes.append(len(kinds))
    spans = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                                       ["kind", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), spans)


@F.arrow_udf(StringType())
def masked_text(texts: pa.Array) -> pa.Array:
    """Column of the texts without their personal data; null stays null."""
    return pa.array([None if text is None else masked(text) for text in texts.to_pylist()], pa.string())


def span_report(docs: DataFrame) -> DataFrame:
    """What personal data each text holds.

    Returns ``doc_id``, the numbers of plain-pattern spans ``n_email``,
    ``n_ip``, ``n_card`` and ``n_phone``, ``base_sha256`` (of those spans as
    ``kind:start:end``, comma-joined) and ``spans`` (all spans, joined alike).
    Null texts count as empty; repeated rows are each reported; an empty table
    gives an empty result.
    """
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    plain = F.filter("found", lambda s: s["kind"].isin(*PLAIN_KINDS))
    number_of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", personal_spans("text").alias("found")).select(
        "doc_id", *map(number_of, PLAIN_KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the documents table."""
    return span_report(read_documents(spark, tables_dir))
