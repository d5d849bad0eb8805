"""A log-bilinear language model, trained by noise-contrastive estimation.

The model predicts a word's *unit* from the two units before it. The most
frequent words are units of their own; the others share one unit per kind of
ending. A unit's score is the product of its vector with the sum of the two
context vectors, plus a constant, so one matrix product scores a batch against
all units, and a table of sums over units for each context makes the
probabilities sum to one. Within a shared unit a known word has its share of
the unit's tokens; what singletons suggest is left for unknown words
and spread over all possible spellings.

Counts cover the whole corpus: the few most frequent words go to every task,
all others meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyflow.llm.spelling import Spelling, SpellingCounts
from keyflow.llm.tables import read_documents, written
from keyflow.llm.words import lower_ascii, mix, span_hashes, text_slices, word_spans

UNITS = 1024
ENDINGS = 256
FREQUENT = 1 << 16
SPELLING_STEPS = 1 << 18
_OWN = UNITS - ENDINGS
_END = 0


@dataclass(frozen=True)
class Words:
    """Frequent words with their counts and units, and what the shared units hold."""

    keys: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    texts: int
    tokens: int
    kinds: int
    unit_counts: np.ndarray
    unknown: np.ndarray

    def units_of(self, keys: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit and count of each word; the count is 0 for words that aren't frequent."""
        if not len(self.keys):
            return _OWN + endings, np.zeros(len(keys), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        own = np.where(known, self.units[at], _OWN)
        return np.where(own < _OWN, own, _OWN + endings), np.where(known, self.counts[at], 0)


@dataclass(frozen=True)
class Parameters:
    """Vectors of the units as first and second word before, and as the word to come; its constants."""

    near: np.ndarray
    far: np.ndarray
    target: np.ndarray
    constant: np.ndarray

    @classmethod
    def start(cls, unit_counts: np.ndarray, size: int = 24) -> Parameters:
        """Small random vectors; the constants make the model begin as unit frequencies."""
        random = np.random.default_rng(5)
        vectors = [random.normal(0, 0.15, (UNITS, size)).astype(np.float32) for _ in range(3)]
        share = (unit_counts + 0.5) / (unit_counts + 0.5).sum()
        return cls(*vectors, np.log(share).astype(np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.near, self.far, self.target, self.constant[:, None]]

    def sums(self) -> np.ndarray:
        """Log of the summed unit scores for each context (nearer unit, farther unit)."""
        out = np.empty((UNITS, UNITS), dtype=np.float32)
        for unit in range(UNITS):
            scores = (self.near[unit] + self.far) @ self.target.T + self.constant
            top = scores.max(axis=1, keepdims=True)
            out[unit] = top[:, 0] + np.log(np.exp(scores - top).sum(axis=1))
        return out


def _sequences(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, ...]]]:
    """For each run of texts: first row, word hashes, endings, where each row's words begin, and bytes with the words' spans."""
    for first_row, _, data, offsets in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, first = word_spans(data, offsets)
        tail = np.zeros(len(starts), dtype=np.uint64)
        for back in range(1, 4):
            at = ends - back
            tail = tail * np.uint64(257) + np.where(at >= starts, data[at], 0).astype(np.uint64)
        yield first_row, span_hashes(data, starts, ends), (mix(tail) % np.uint64(ENDINGS)).astype(np.int64), first, (data, starts, ends)


def _contexts(units: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Units with an end after each row, the two units before each, and where rows begin."""
    rows = np.arange(len(first))
    tokens = np.full(len(units) + len(first) - 1, _END, dtype=np.int64)
    tokens[np.arange(len(units)) + np.repeat(rows[:-1], np.diff(first))] = units
    begins = first + rows
    near, far = np.full_like(tokens, _END), np.full_like(tokens, _END)
    near[1:], far[2:] = tokens[:-1], tokens[:-2]
    far[begins[:-1]] = _END
    return tokens, near, far, begins


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` of every different word of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, keys, endings, *_ in _sequences(batch["text"]):
                words, at, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[at].astype(np.int16)),
                                                  pa.array(n)], ["word", "ending", "n"])

    return (docs.select("text").mapInArrow(count, "word long, ending short, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def frequent_words(counts: DataFrame, texts: int) -> Words:
    """Collect the ``FREQUENT`` most frequent words and one row per ending."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    keys, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    endings = top["ending"].to_numpy().astype(np.int64)
    order = np.lexsort((keys, -n))
    units = np.full(len(keys), _OWN)
    own = order[:_OWN - 1]
    units[own] = np.arange(1, len(own) + 1)
    shared = np.zeros((2, ENDINGS))
    total, kinds = 0, int(texts > 0)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"),
                                            F.count_if(F.col("n") == 1).alias("once")).collect():
        shared[:, row.ending] = row.n, row.once
        total, kinds = total + row.n, kinds + row.kinds
    np.subtract.at(shared[0], endings[own], n[own])
    np.subtract.at(shared[1], endings[own], n[own] == 1)
    unit_counts = np.concatenate(([texts], n[own], np.zeros(_OWN - 1 - len(own)), shared[0]))
    unknown = np.where(shared[0] > 0, (shared[1] + 1) / (shared[0] + 2), 1.0)
    order = np.argsort(keys)
    return Words(keys[order], n[order], units[order], texts, total + texts, kinds, unit_counts, unknown)


def learn_spelling(docs: DataFrame, words: Words) -> Spelling:
    """How rare words are spelled: those that aren't frequent or that came once.

    All texts are counted; the model keeps the ``SPELLING_STEPS`` most frequent steps.
    """
    given = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = SpellingCounts()
        for batch in batches:
            for _, keys, endings, _, (data, starts, ends) in _sequences(batch["text"]):
                rare = given.value.units_of(keys, endings)[1] <= 1
                yield from counts.add(data, starts[rare], ends[rare], endings[rare])
        yield from counts.rest()

    steps = (docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "code").limit(SPELLING_STEPS).toArrow())
    return Spelling(steps["code"].to_numpy(), steps["n"].to_numpy())


class Trainer:
    """Ascends the noise-contrastive likelihood; a row's steps shrink with the sum of its squared gradients."""

    def __init__(self, start: Parameters, log_share: np.ndarray, rate: float) -> None:
        self.parameters = Parameters(start.near.copy(), start.far.copy(), start.target.copy(), start.constant.copy())
        self._squares = {id(a): np.full(a.shape, 1e-2, dtype=np.float32) for a in vars(self.parameters).values()}
        self._log_share, self._rate = log_share, rate

    def _add(self, table: np.ndarray, rows: np.ndarray, change: np.ndarray) -> None:
        order = np.argsort(rows, kind="stable")
        cuts = np.flatnonzero(np.concatenate(([True], np.diff(rows[order]) > 0)))
        rows, change = rows[order[cuts]], np.add.reduceat(change[order], cuts, axis=0)
        squares = self._squares[id(table)]
        squares[rows] += change ** 2
        table[rows] += self._rate * change / np.sqrt(squares[rows])

    def step(self, tokens: np.ndarray, near: np.ndarray, far: np.ndarray, noise: np.ndarray) -> None:
        """Raise the true next units' scores above those of the noise units, which the whole batch shares."""
        p, scale = self.parameters, self._log_share + np.float32(np.log(len(noise)))
        context, target, drawn = p.near[near] + p.far[far], p.target[tokens], p.target[noise]
        true = np.einsum("ij,ij->i", context, target) + p.constant[tokens] - scale[tokens]
        false = context @ drawn.T + (p.constant[noise] - scale[noise])
        up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
        down = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
        change = up[:, None] * target + down @ drawn
        both = np.concatenate((tokens, noise))
        self._add(p.target, both, np.concatenate((up[:, None] * context, down.T @ context)))
        self._add(p.constant, both, np.concatenate((up, down.sum(axis=0))))
        self._add(p.near, near, change)
        self._add(p.far, far, change)


def train(docs: DataFrame, words: Words, batch: int = 4096, noise: int = 64, rate: float = 0.1) -> Parameters:
    """One pass over all texts: every task trains a copy on its texts, and the copies are averaged by tokens."""
    start, given = Parameters.start(words.unit_counts), docs.sparkSession.sparkContext.broadcast(words)
    share = (words.unit_counts + 0.5) / (words.unit_counts + 0.5).sum()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, random, seen = Trainer(start, np.log(share).astype(np.float32), rate), None, 0
        running = np.cumsum(share)
        for rows in batches:
            for _, keys, endings, first, _ in _sequences(rows["text"]):
                random = random or np.random.default_rng(int(keys[0]) if len(keys) else 0)
                tokens, near, far, _ = _contexts(given.value.units_of(keys, endings)[0], first)
                for at in range(0, len(tokens), batch):
                    part = slice(at, at + batch)
                    drawn = np.minimum(np.searchsorted(running, random.random(noise)), UNITS - 1)
                    trainer.step(tokens[part], near[part], far[part], drawn)
                seen += len(tokens)
        if seen:
            table = np.concatenate(trainer.parameters.arrays(), axis=1).astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(UNITS), table.shape[1]).astype(np.int32)),
                 pa.array(np.tile(np.arange(table.shape[1]), UNITS).astype(np.int32)), pa.array(table.ravel()),
                 pa.array(np.full(table.size, seen))], ["unit", "place", "value", "seen"])

    means = (docs.select("text").mapInArrow(learn, "unit int, place int, value double, seen long")
             .groupBy("unit", "place").agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow())
    table = np.concatenate(start.arrays(), axis=1)
    table[means["unit"].to_numpy(), means["place"].to_numpy()] = means["value"].to_numpy()
    size = start.near.shape[1]
    return Parameters(table[:, :size], table[:, size:2 * size], table[:, 2 * size:3 * size], table[:, -1])


def _per_row(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(values)))[begins])


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score all.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score,
    score``: both scores are log10 probabilities of the whole text with its
    end, ``base_score`` under add-one word frequencies. ``score`` varies a little
    with how rows fall into partitions, because each task trains its own copy. Null texts count as
    empty; a null ``held_out`` as false; rows equal in id and text are
    reported once. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = docs.where(~F.col("held_out"))
    counts = written(count_words(learnt), "word-counts")
    words = frequent_words(counts, learnt.count())
    model = train(learnt, words)
    given = spark.sparkContext.broadcast((words, model, model.sums(), learn_spelling(learnt, words)))
    space = np.log10(words.tokens + words.kinds + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, p, sums, spelling = given.value
        with np.errstate(divide="ignore"):
            shared = np.log10((1 - known.unknown) / np.maximum(known.unit_counts[_OWN:], 1))
            missed = np.log10(known.unknown) - np.where(known.unknown < 1, shared, 0)
        shared[known.unknown == 1] = 0
        for batch in batches:
            for at, keys, endings, first, spans in _sequences(batch["text"]):
                units, n = known.units_of(keys, endings)
                tokens, near, far, begins = _contexts(units, first)
                context = p.near[near] + p.far[far]
                scores = np.einsum("ij,ij->i", context, p.target[tokens]) + p.constant[tokens] - sums[near, far]
                within = np.where(units >= _OWN, shared[endings] + np.log10(np.maximum(n, 1)), 0)
                ends = np.log10(known.texts + 1) - space
                summary = np.stack([
                    np.diff(begins), _per_row(n > 0, first) + (known.texts > 0),
                    _per_row(np.log10(n + 1) - space, first) + ends,
                    _per_row(scores / np.log(10), begins) + _per_row(within, first)], axis=1)
                rare = np.flatnonzero(n == 0)
                own = at + np.repeat(np.arange(len(first) - 1), np.diff(first))[rare]
                rows = np.concatenate((np.arange(at, at + len(first) - 1), own))
                ids = batch.select(["doc_id", "key"]).take(pa.array(rows))
                # A text's sums travel under the text's own key, so they spread like the words do.
                word = np.concatenate((ids["key"].to_numpy()[:len(summary)], keys[rare].view(np.int64)))
                data, starts, ends = spans
                spelled = missed[endings[rare]] + spelling.log10(data, starts[rare], ends[rare], endings[rare])
                miss = np.concatenate((np.zeros(len(summary)), spelled))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.minimum(np.arange(len(rows) + 1), len(summary)).astype(np.int32) * 4),
                    pa.array(summary.ravel()))
                yield pa.RecordBatch.from_arrays([ids["doc_id"], ids["key"], pa.array(word), pa.array(miss), lists],
                                                 ["doc_id", "key", "word", "miss", "sums"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("key"), "text").mapInArrow(
        score, f"doc_id {kind}, key long, word long, miss double, sums array<double>")
    is_word = F.size("sums") == 0
    found = rows.join(counts.select("word", "n"), "word", "left").select(
        "doc_id", "key", is_word.alias("is_word"), F.when(is_word, F.col("n")).alias("n"), "miss",
        *(F.get("sums", F.lit(i)).alias(f"s{i}") for i in range(4)))
    copies = F.count_if(~F.col("is_word"))
    total = lambda value, i: (F.coalesce(F.sum(F.when(F.col("is_word"), value)), F.lit(0.0)) + F.sum(f"s{i}")) / copies
    n = F.coalesce("n", F.lit(0))
    summed = found.groupBy("doc_id", "key").agg(
        (F.sum("s0") / copies).cast("long").alias("n_tokens"),
        total((n > 0).cast("double"), 1).cast("long").alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        total(F.log10(n + 1), 2).alias("base_score"), total(F.when(n > 0, F.log10(n)).otherwise(F.col("miss")), 3).alias("score"))
    return summed.drop("key")


def held_out_seventh(doc_id: Column) -> Column:
    """The seventh of the documents that no language model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of the documents table."""
    held_out = held_out_seventh(F.col("doc_id"))
    scored = score_texts(read_documents(spark, tables_dir), held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scored.columns[1:])
