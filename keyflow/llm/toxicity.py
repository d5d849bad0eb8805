"""Toxicity scores for texts whose offensive words may be disguised.

The disguise is read as a noisy channel: look-alike characters (``1d10t``),
letters set apart (``i d i o t``) and repeated letters (``idiooot``) each open
a lattice of possible originals, and a Viterbi search under a character model
of the corpus picks the likeliest. The restored text is then scored by words
and word beginnings that labelled toxic documents have and others lack.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyflow.llm.characters import SYMBOLS, CharacterModel, count_characters, symbols_of
from keyflow.llm.tables import read_documents, small_batches, written
from keyflow.llm.words import mix, span_hashes, text_slices
from keyflow.session import table_path

# Letters that each look-alike may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_LIKE = "[" + re.escape("".join(LOOK_ALIKES)) + "]"
_LETTER = r"[^\W\d_]"
_ALONE = rf"(?:{_LETTER}|{_LIKE})"
# Whatever is neither letter, digit nor look-alike may set letters apart.
_GAP = rf"(?:(?!{_LIKE})[\W_])"
_SPACED = re.compile(rf"""(?<![^\s("'\[{{“„«])(?:{_ALONE}{_GAP}+){{2,}}{_ALONE}(?![^\s.,;:?!)"'\]}}”“»])""")
_DISGUISED = re.compile(rf"{_LIKE}|({_LETTER})\1\1")
_WORD = re.compile(r"\S+")
_END_MARKS = ".,;:?!"
# log10 cost of a look-alike left as it is, and of one replaced.
_KEPT, _REPLACED = -2.0, -0.3
# Longer words aren't remembered, and paths are written out this many steps at a time.
_LONGEST = 64
_WORD_GAPS, _ANY_GAPS = re.compile(r"[.*_\-]+"), re.compile(f"{_GAP}+")
_PREFIX_BYTES = (4, 5, 6, 1 << 20)

_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class Restorer:
    """Finds disguised words in a text and writes them out plainly."""

    def __init__(self, model: CharacterModel) -> None:
        self._scores = lru_cache(1 << 16)(lambda code: float(model.scores(np.array([code], dtype=np.int32))[0]))
        self._symbol = lru_cache(1 << 12)(lambda char: int(symbols_of(char)[0]))
        self._remembered = lru_cache(1 << 15)(self._restore)

    def forget(self) -> None:
        """Empty the caches."""
        for cache in (self._scores, self._symbol, self._remembered):
            cache.cache_clear()

    def _decode(self, word: str, gaps: re.Pattern[str]) -> str:
        """The likeliest original (Viterbi; a state is the last three symbols); a gap may be a space or nothing."""
        # Digits without any letter are most often a number.
        kept = 0.0 if any(map(str.isdigit, word)) and not any(map(str.isalpha, word)) else _KEPT
        done, at, steps = [], 0, 0
        paths = {0: (0.0, "")}
        while at <= len(word):
            char, end = word[at:at + 1] or " ", at + 1
            while end < len(word) and word[end] == char:
                end += 1
            letters, times = LOOK_ALIKES.get(char, ""), 1
            options = [(letter, _REPLACED) for letter in letters] + [(char, kept if letters else 0.0)]
            if at < len(word) and (gap := gaps.match(word, at)):
                options, end = [("", 0.0), (" ", 0.0)], gap.end()
            elif end - at > 2 and (letters and not char.isdigit() or char.isalpha() or kept):
                options = [(text * n, cost) for text, cost in options for n in (1, 2)]
            else:
                times = end - at
            for _ in range(times):
                paths = self._step(paths, options)
                steps += 1
                if steps % _LONGEST == 0:  # what all paths agree on is settled
                    settled = commonprefix([text for _, text in paths.values()])
                    done.append(settled)
                    paths = {state: (score, text[len(settled):]) for state, (score, text) in paths.items()}
            at = end
        return "".join([*done, max(paths.values())[1]]).strip()

    def _step(self, paths: dict[int, tuple[float, str]], options: list[tuple[str, float]]) -> dict[int, tuple[float, str]]:
        """The best path to every state that one more character can lead to."""
        best: dict[int, tuple[float, str]] = {}
        for state, (score, text) in paths.items():
            for addition, cost in options:
                now, total = state, score + cost
                for char in addition:
                    code = now * SYMBOLS + self._symbol(char)
                    total += self._scores(code)
                    now = code % SYMBOLS ** 3
                if now not in best or total > best[now][0]:
                    best[now] = (total, text + addition)
        return best

    def _restore(self, word: str) -> str:
        plain = word.rstrip(_END_MARKS)
        return self._decode(plain, _WORD_GAPS) + word[len(plain):] if _DISGUISED.search(plain) else word

    def word(self, word: str) -> str:
        """One word as it was meant."""
        return self._remembered(word) if len(word) <= _LONGEST else self._restore(word)

    def text(self, text: str) -> str:
        """The lower-cased text with disguised words restored."""
        text = _SPACED.sub(lambda m: self._decode(m[0], _ANY_GAPS), text.lower())
        out, at = [], 0
        while sign := _DISGUISED.search(text, at):
            before = text[at:sign.start()]
            start = sign.start() - (len(before.rsplit(None, 1)[-1]) if before and not before[-1].isspace() else 0)
            end = _WORD.match(text, start).end()
            out += text[at:start], self.word(text[start:end])
            at = end
        return "".join([*out, text[at:]])


def text_features(texts: pa.Array, restorer: Restorer) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run of texts: their number, and row and hash of every word and word beginning."""
    for first, end, _, _ in text_slices(texts):
        plain = [f"{restorer.text(t)} " if t else "" for t in texts[first:end].to_pylist()]
        for _, _, data, offsets in text_slices(pa.array(plain, pa.large_string())):
            inside = np.concatenate(([False], _IS_LETTER[data], [False]))
            borders = np.flatnonzero(inside[1:] != inside[:-1])
            starts, ends = borders[::2], borders[1::2]
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
            found = []
            for size in _PREFIX_BYTES:
                long = ends - starts >= min(size, 3)
                keys = span_hashes(data, starts[long], np.minimum(ends[long], starts[long] + size))
                found.append((row[long], mix(keys ^ np.uint64(size))))
            yield len(offsets) - 1, *(np.concatenate(x) for x in zip(*found, strict=True))


def once_a_row(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop what a row repeats."""
    _, first = np.unique(mix(keys ^ mix(rows.astype(np.uint64))), return_index=True)
    return rows[first], keys[first]


def _evidence(toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """Log odds that a document with the feature is toxic, against those of any document."""
    return np.log((toxic + 0.3) / (clean + 0.3)) - np.log((totals[0] + 0.3) / (totals[1] + 0.3))


def _summary(rows: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Per text: its strongest evidence and the sum of all."""
    strongest, total = np.zeros(n), np.zeros(n)
    np.maximum.at(strongest, rows, weights)
    np.add.at(total, rows, np.maximum(weights, 0))
    return np.stack([strongest, np.log1p(total)], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights (last: constant) of a logistic regression by Newton steps with a small penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(w)) * 0.1, x.T @ (y - p) - 0.1 * w)
    return w


def toxicity_scorer(docs: DataFrame, labels: DataFrame, sample: int = 20_000, least: int = 3,
                    size: int = 1 << 16) -> Column:
    """Train on ``labels`` (``doc_id``, ``toxic``) and return the score (0 to 1) of column ``text``.

    The character model counts all of ``docs``. The classifier learns from at
    most ``sample`` labelled rows, those with the smallest id hashes; words
    seen in fewer than ``least`` toxic ones are no evidence, and the ``size``
    most telling words are kept. Labels that are null or name no document are
    left out; null and empty texts score as texts without evidence. Without
    toxic examples every score is near 0.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(CharacterModel.fit(count_characters(docs)))
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))
    chosen = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.value)
        for batch in batches:
            toxic, done = batch["toxic"].to_numpy(), 0
            for n, rows, keys in text_features(batch["text"], restorer):
                rows, keys = once_a_row(rows, keys)
                kinds, which = np.unique(keys, return_inverse=True)
                hits = np.bincount(which, weights=toxic[done + rows] > 0, minlength=len(kinds)).astype(np.int64)
                done += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds.view(np.int64)), pa.array(hits), pa.array(np.bincount(which) - hits)],
                    ["key", "toxic", "clean"])
        restorer.forget()

    totals = chosen.selectExpr("count_if(toxic > 0)", "count_if(toxic <= 0)").first()
    lift = (F.col("toxic") / (F.col("clean") + 0.3)) * (totals[1] + 0.3) / (totals[0] + 0.3)
    telling = (chosen.mapInArrow(count, "key long, toxic long, clean long").groupBy("key")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where((F.col("toxic") >= least) & (lift > 2))
               .orderBy((F.col("toxic") * F.log(lift)).desc(), "key").limit(size))
    with small_batches(spark):
        table = telling.toArrow().sort_by("key")
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, hits, misses = keys[order], table["toxic"].to_numpy()[order], table["clean"].to_numpy()[order]
    weights = _evidence(hits, misses, totals)
    # Without the document itself, for fitting on the documents that gave the counts.
    others = np.stack([_evidence(hits, np.maximum(misses - 1, 0), totals), _evidence(hits - 1, misses, totals)])
    lexicon = spark.sparkContext.broadcast((keys, weights, others))

    def found(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows with evidence and its place in the lexicon."""
        known = lexicon.value[0]
        if not len(known):
            return rows[:0], rows[:0]
        at = np.minimum(np.searchsorted(known, features), len(known) - 1)
        hits = known[at] == features
        rows, at = once_a_row(rows[hits], at[hits].astype(np.uint64))
        return rows, at.astype(np.int64)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.value)
        for batch in batches:
            toxic, done = (batch["toxic"].to_numpy() > 0).astype(np.int64), 0
            for n, rows, features in text_features(batch["text"], restorer):
                rows, at = found(rows, features)
                own = toxic[done:done + n]
                x = _summary(rows, lexicon.value[2][own[rows], at], n)
                done += n
                yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), pa.array(own)], ["strongest", "total", "toxic"])
        restorer.forget()

    with small_batches(spark):
        fitted = chosen.mapInArrow(summarise, "strongest double, total double, toxic long").toArrow().to_pandas()
    line = _logistic(fitted[["strongest", "total"]].to_numpy(), fitted["toxic"].to_numpy()) \
        if totals[0] else np.array([0.0, 0.0, -5.0])

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # What the restorer remembers is given up with the task, as later steps use the same Python workers.
        restorer = Restorer(model.value)
        for texts in columns:
            out = [np.empty(0)]
            for n, rows, features in text_features(texts, restorer):
                rows, at = found(rows, features)
                x = _summary(rows, lexicon.value[1][at], n) @ line[:-1] + line[-1]
                out.append(1 / (1 + np.exp(-x)))
            yield pa.array(np.concatenate(out))
        restorer.forget()

    return score("text")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents kept for testing; a null id counts as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that aren't held out."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out(F.col("doc_id")))
    score = toxicity_scorer(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
