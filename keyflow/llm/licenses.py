"""License scans by patience alignment.

Words that text and template both have exactly once are anchors; the longest
run of anchors in the same order in both is kept, and the gaps between them
are aligned in the same way. The share of the template's words matched in this
order is its coverage, which survives inserted, missing and changed words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm.tables import read_documents

# Short notices by which a text states its license.
NOTICES = {
    "All-Rights-Reserved": ["All rights reserved."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "Released under the BSD License."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     "Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                     "Licensed under CC BY-SA 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}

_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You "
    "should have received a copy of the GNU {name} along with this {work}. If not, see https://www.gnu.org/licenses/.")

# What the licenses ask to be put at the head of each file.
HEADERS = {
    "AGPL-3.0": _GNU_HEADER.format(work="program", name="Affero General Public License", version="3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License."),
    "GPL-2.0": _GNU_HEADER.format(work="program", name="General Public License", version="2"),
    "GPL-3.0": _GNU_HEADER.format(work="program", name="General Public License", version="3"),
    "LGPL-2.1": _GNU_HEADER.format(work="library", name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(work="library", name="Lesser General Public License", version="3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
}

# From this many words on, a template has rare words all along.
_LONG = 64

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))

Word = bytes


def plain_words(text: str) -> list[Word]:
    """Lower-case words without punctuation."""
    return text.encode().translate(_PLAIN).split()


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given in order of the first number, whose second numbers rise."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, second) in enumerate(pairs):
        pile = bisect_left(tails, second)
        before[i] = ends[pile - 1] if pile else -1
        tails[pile:pile + 1], ends[pile:pile + 1] = [second], [i]
    run, i = [], ends[-1] if ends else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(text: list[Word], template: list[Word]) -> list[tuple[int, int]]:
    """Matched positions (text, template), rising in both."""
    matched, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        once, own = Counter(text[a:b]), Counter(template[c:d])
        place = {text[i]: i for i in range(a, b)}
        anchors = _increasing([(j, place[template[j]]) for j in range(c, d)
                               if own[template[j]] == 1 and once[template[j]] == 1])
        for j, i in anchors:
            matched.append((i, j))
            gaps.append((a, i, c, j))
            a, c = i + 1, j + 1
        if anchors:
            gaps.append((a, b, c, d))
    return sorted(matched)


def _near(found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Matches without those at either end that stand far off from the rest."""
    first, last = 0, len(found) - 1
    far = lambda a, b: b[0] - a[0] > 8 + 3 * (b[1] - a[1])
    while first < last and far(found[first], found[first + 1]):
        first += 1
    while first < last and far(found[last - 1], found[last]):
        last -= 1
    return found[first:last + 1]


def find_notices(words: list[Word], count: Counter[Word], template: list[Word], own: Counter[Word],
                 least: float) -> Iterator[tuple[int, int, int]]:
    """Matched words, first and last word of each place where enough of the template stands.

    ``count`` and ``own`` count the words of text and template. Places are
    sought around the template's words that the text has least often, so that
    a notice may stand in a text many times.
    """
    needed = -int(-least * len(template) // 1)
    if len(words) < needed or sum(min(count[w], n) for w, n in own.items()) < needed:
        return
    done = 0
    # Any match of the required size has one of this many of the template's rarest words.
    spare = len(template) - max(1, needed) + 1
    rare = set(sorted(own, key=lambda w: (count[w], w))[:spare])
    places = [i for i, word in enumerate(words) if word in rare]
    following: dict[Word, int] = {}
    until = {}
    for i in reversed(places):
        until[i] = following.get(words[i], len(words))
        following[words[i]] = i
    latest: dict[Word, int] = {}
    tried = 0
    for at in places:
        before, latest[words[at]] = latest.get(words[at], -1), at
        if at < max(done, tried):
            continue
        start, end = max(done, at - 2 * len(template)), at + 2 * len(template)
        if own[words[at]] == 1:  # other places of the word belong to other notices
            start, end = max(start, before + 1), min(end, until[at])
        found = _near(align(words[start:end], template))
        if len(found) >= needed:
            done = start + found[-1][0] + 1
            yield len(found), start + found[0][0], done - 1
        elif len(template) >= _LONG:
            # A notice that begins later still has over half of its words, some of them rare, after this.
            tried = at + (needed - len(found)) // 2


def scan_licenses(docs: DataFrame, templates: Mapping[str, str | list[str]], least: float = 0.8) -> DataFrame:
    """``doc_id, license, coverage, first_word, last_word`` of every notice in the texts.

    ``templates`` has one or more wordings for each license. A notice counts
    from ``least`` of a wording's words; where several overlap, the one with
    most matched words less missing ones stands, then the first by name. Null
    and empty texts have none; repeated rows are each scanned, and texts are
    read whole.
    """
    plain = [(name, plain_words(text)) for name, texts in sorted(templates.items())
             for text in ([texts] if isinstance(texts, str) else texts)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = [(name, template, Counter(template)) for name, template in plain if template]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = plain_words(text.as_py() or "")
                count, found = Counter(words), []
                for name, template, own in signs:
                    found += [(len(template) - 2 * n, name, n / len(template), a, b)
                              for n, a, b in find_notices(words, count, template, own, least)]
                taken: list[tuple[int, int]] = []
                for _, name, coverage, a, b in sorted(found):
                    if all(b < x or a > y for x, y in taken):
                        taken.append((a, b))
                        rows.append((doc_id.as_py(), name, coverage, a, b))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(names, row, strict=True)) for row in rows], pa.schema(list(zip(names, kinds_of, strict=True))))

    names = ["doc_id", "license", "coverage", "first_word", "last_word"]
    kinds_of = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, license string, coverage double, first_word long, last_word long")


def common_licenses() -> dict[str, list[str]]:
    """Short notices, file headers and full texts of the common licenses."""
    wordings = {name: list(notices) for name, notices in NOTICES.items()}
    for name, header in HEADERS.items():
        wordings.setdefault(name, []).append(header)
    for file in files("keyflow.llm").joinpath("license_texts").iterdir():
        wordings.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return wordings


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices, headers and texts in the documents table."""
    return scan_licenses(read_documents(spark, tables_dir), common_licenses())
