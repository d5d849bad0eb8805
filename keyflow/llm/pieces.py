"""Sampled SentencePiece segmentations, reproducible by row, and lossless decoding.

All ways to cut a text into vocabulary pieces form a lattice. Going forward,
every position gets the total weight of the paths that reach it; going back
from the end, pieces are drawn in proportion to the paths they continue
(forward filtering, backward sampling). Each different word's part of the
lattice is built once; all words then draw at the same time, with numbers that
depend on the row's key and the position only.

A space belongs to the word after it. Characters without a piece are written
byte by byte, as are literal ``▁``, so decoding gives back every text exactly.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyflow.llm.tables import read_documents
from keyflow.llm.words import distinct, mix, span_hashes, text_slices, window_hashes

_LONG_WORD = 128
_BYTE_WEIGHT = -16.0
_KNOWN_EDGES = 1 << 20
_OFTEN = 3


# First bytes from which a UTF-8 character has 1, 2, 3 and 4 bytes.
_CHAR_LENGTHS = np.array([0x00, 0xC0, 0xE0, 0xF0], dtype=np.uint8)


class Vocabulary:
    """Pieces as byte strings, with a log weight for each.

    BPE files give ranks instead of probabilities; word pieces follow Zipf's
    law, so a rank's weight is its inverse. ``sharpness`` multiplies the log
    weights: larger values keep closer to the likeliest segmentation.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.bytes_of = [b""] * len(ids)
        self.byte_ids, usable = np.zeros(256, dtype=np.int32), []
        for i in ids:
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                value = int(piece[3:-1], 16)
                self.bytes_of[i], self.byte_ids[value] = bytes([value]), i
            elif not (library.is_control(i) or library.is_unknown(i)) and "▁" not in piece[1:]:
                self.bytes_of[i] = piece.replace("▁", " ").encode()
                usable.append(i)
        scores = np.array([library.get_score(i) for i in usable])
        if scores.min(initial=0) < -1000:
            scores = -np.log(10 - scores)
        data = np.frombuffer(b"".join(self.bytes_of[i] for i in usable), dtype=np.uint8)
        sizes = np.array([len(self.bytes_of[i]) for i in usable])
        ends = np.cumsum(sizes)
        keys = span_hashes(data, ends - sizes, ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usable, dtype=np.int32)[order]
        self.weights, self.lengths = (scores * sharpness)[order], np.unique(sizes).tolist()
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[keys >> np.uint64(44)] = True


class Sampler:
    """Draws segmentations; keeps the lattices of words that come often."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self._words: dict[int, int] = {}
        self._first, self._piece, self._size = (np.empty(0, dtype=np.int32) for _ in range(3))
        self._drawn = np.empty(0)

    def _edges(self, text: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Begin, size, piece and log weight of every piece found in the words."""
        v, place = self.vocabulary, np.arange(len(text))
        begin, size, piece, weight = [], [], [], []
        alone = np.zeros(len(text), dtype=np.int64)
        hashes = window_hashes(text)
        for length in v.lengths:
            place = place[place + length <= word_end[place]]
            keys = hashes(place, length)
            maybe = v.maybe[keys >> np.uint64(44)]
            own, keys = place[maybe], keys[maybe]
            at = np.minimum(np.searchsorted(v.keys, keys), len(v.keys) - 1)
            hit = v.keys[at] == keys
            own = own[hit]
            if length <= 4:
                alone[own[(np.searchsorted(_CHAR_LENGTHS, text[own], side="right") == length)]] = length
            begin.append(own)
            size.append(np.full(len(own), length))
            piece.append(v.ids[at[hit]])
            weight.append(v.weights[at[hit]])
        # Characters that are no piece by themselves can be written in bytes.
        covered = np.zeros(len(text) + 5, dtype=np.int64)
        np.add.at(covered, np.flatnonzero(alone), 1)
        np.add.at(covered, np.flatnonzero(alone) + alone[alone > 0], -1)
        bare = np.flatnonzero(np.cumsum(covered)[:len(text)] == 0)
        return tuple(map(np.concatenate, (
            [bare, *begin], [np.ones(len(bare), dtype=np.int64), *size], [v.byte_ids[text[bare]], *piece],
            [np.full(len(bare), _BYTE_WEIGHT), *weight])))

    def _borders(self, word: np.ndarray) -> np.ndarray:
        """Places in a long word that no piece crosses: cut there, its parts have the same segmentations."""
        begin, size, _, _ = self._edges(word, np.full(len(word), len(word)))
        crossed = np.zeros(len(word) + 1, dtype=np.int64)
        np.add.at(crossed, begin + 1, 1)
        np.add.at(crossed, begin + size, -1)
        return np.flatnonzero(np.cumsum(crossed)[:-1] == 0)

    def _lattices(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build the lattices of new words; returns each word's first node (node k: after k + 1 bytes)."""
        sizes = ends - starts
        base = np.cumsum(sizes) - sizes
        word_begin = np.repeat(base, sizes)
        text = data[np.arange(len(word_begin)) - word_begin + np.repeat(starts, sizes)]
        begin, size, piece, weight = self._edges(text, np.repeat(base + sizes, sizes))
        last = begin + size - 1
        step = last - word_begin[last]
        order = np.argsort((step * len(text) + last) * 64 + size)
        begin, last, size, piece, weight, step = (x[order] for x in (begin, last, size, piece, weight, step))
        opens = np.flatnonzero(np.concatenate(([True], last[1:] != last[:-1])))
        first_step = np.searchsorted(step, np.arange(step[-1] + 2))
        first_open = np.searchsorted(opens, first_step)
        entry, forward, share = begin == word_begin[begin], np.zeros(len(text) + 1), np.empty(len(last))
        for a, b, c, d in zip(first_step[:-1], first_step[1:], first_open[:-1], first_open[1:], strict=True):
            if a == b:
                continue
            total, cuts = weight[a:b] + np.where(entry[a:b], 0.0, forward[begin[a:b] - 1]), opens[c:d] - a
            widths = np.diff(np.append(cuts, b - a))
            top = np.maximum.reduceat(total, cuts)
            part = np.exp(total - np.repeat(top, widths))
            sums = np.add.reduceat(part, cuts)
            forward[last[a:b][cuts]] = top + np.log(sums)
            share[a:b] = part / np.repeat(sums, widths)
        running = np.cumsum(share)
        widths = np.diff(np.append(opens, len(last)))
        drawn = running - np.repeat(running[opens] - share[opens], widths)
        drawn[opens + widths - 1] = 2.0
        first = np.zeros(len(text), dtype=np.int32)
        first[last[opens]] = opens + len(self._piece)
        base = base + len(self._first)
        self._first = np.concatenate((self._first, first))
        self._drawn = np.concatenate((self._drawn, drawn))
        self._piece = np.concatenate((self._piece, piece))
        self._size = np.concatenate((self._size, size.astype(np.int32)))
        return base

    def sample(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all rows in order, and where each row's begin."""
        if not len(data):
            return np.empty(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        cut = data == 32
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(np.append(starts, len(data)))
        inner = [self._borders(data[s:s + n]) + s
                 for s, n in zip(starts[sizes > _LONG_WORD].tolist(), sizes[sizes > _LONG_WORD].tolist(), strict=True)]
        if inner:
            starts = distinct(np.concatenate((starts, *inner)))
        ends = np.append(starts[1:], len(data))
        keys, first, which, copies = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True,
                                               return_counts=True)
        if len(self._piece) > _KNOWN_EDGES:
            self._forget()
        names = keys.tolist()
        places = np.array([self._words.get(name, -1) for name in names], dtype=np.int64)
        often = np.flatnonzero((places < 0) & (copies >= _OFTEN))
        if len(often):
            places[often] = self._lattices(data, starts[first[often]], ends[first[often]])
            self._words.update(zip(keys[often].tolist(), places[often].tolist(), strict=True))
        kept = len(self._first), len(self._piece)
        seldom = np.flatnonzero(places < 0)
        if len(seldom):
            places[seldom] = self._lattices(data, starts[first[seldom]], ends[first[seldom]])
        origin = places[which] - starts
        row = np.searchsorted(offsets, starts, side="right") - 1
        seed, shift = seeds[row], offsets[row]
        out, at = np.full(len(data), -1, dtype=np.int32), ends - 1
        while len(at):
            chance = mix(seed + (at - shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(12)
            chance = chance / float(1 << 52)
            edge = self._first[origin + at]
            past = np.flatnonzero(chance >= self._drawn[edge])
            while len(past):
                edge[past] += 1
                past = past[chance[past] >= self._drawn[edge[past]]]
            at = at - self._size[edge]
            out[at + 1] = self._piece[edge]
            more = at >= starts
            at, starts, origin, seed, shift = (x[more] for x in (at, starts, origin, seed, shift))
        self._first = self._first[:kept[0]]
        self._piece, self._size, self._drawn = (x[:kept[1]] for x in (self._piece, self._size, self._drawn))
        chosen = out >= 0
        return out[chosen], np.concatenate(([0], np.cumsum(chosen)))[offsets]


_samplers: dict[str, Sampler] = {}


def _sampler(model: bytes, sharpness: float) -> Sampler:
    """The worker's sampler for a model; it keeps one, so that batches and tasks need not read the model again."""
    name = f"{hashlib.sha256(model).hexdigest()} {sharpness}"
    if name not in _samplers:
        _samplers.clear()
        _samplers[name] = Sampler(Vocabulary(model, sharpness))
    return _samplers[name]


def _read_model(spark: SparkSession, model_file: str) -> Broadcast:
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _sampled(sampler: Sampler, seeds: pa.Array, texts: pa.Array) -> pa.ListArray:
    ids, ends, done = [np.empty(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)], 0
    numbers = mix(seeds.to_numpy(zero_copy_only=False).view(np.uint64))
    for first, end, data, offsets in text_slices(texts):
        found, begins = sampler.sample(data, offsets, numbers[first:end])
        ids.append(found)
        ends.append(begins[1:] + done)
        done += len(found)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(ids)))


def sampled_pieces(spark: SparkSession, model_file: str, key: Column, text: Column, seed: int = 0,
                   sharpness: float = 1.0) -> Column:
    """Piece ids of one sampled segmentation of ``text``.

    The same key, text and ``seed`` always give the same pieces; null and
    empty texts give none.
    """
    model = _read_model(spark, model_file)

    @F.arrow_udf("array<int>")
    def encode(seeds: pa.Array, texts: pa.Array) -> pa.Array:
        return _sampled(_sampler(model.value, sharpness), seeds, texts)

    return encode(F.xxhash64(F.lit(seed), key), text)


def decode_pieces(lists: pa.Array, pieces: list[bytes]) -> pa.Array:
    """Join the pieces of each list to a text."""
    table, sizes = np.frombuffer(b"".join(pieces), dtype=np.uint8), np.array([len(p) for p in pieces], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    ids = lists.flatten().to_numpy()
    ends = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))
    width = sizes[ids]
    stops = np.concatenate(([0], np.cumsum(width)))
    data = table[np.arange(stops[-1]) + np.repeat(begins[ids] - stops[:-1], width)]
    valid = pa.array(lists.is_valid().to_numpy(zero_copy_only=False))
    texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(stops[ends]), pa.py_buffer(data))
    return pc.if_else(valid, texts, None).cast(pa.string())


def decoded_text(spark: SparkSession, model_file: str, pieces: Column) -> Column:
    """The text that pieces stand for; null gives null."""
    model = _read_model(spark, model_file)

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = Vocabulary(model.value).bytes_of
        for lists in columns:
            yield decode_pieces(lists, table)

    return decode(pieces)


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """One sampled segmentation of every document, and whether decoding it gives the text back."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segment_documents(read_documents(spark, tables_dir), model_file)


def segment_documents(docs: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """``doc_id, pieces, n_pieces, lossless`` of each row; equal rows get equal pieces, null texts none.

    One step samples the pieces and decodes them again to see that nothing was
    lost. Other columns are ignored; an empty table gives an empty result.
    """
    model = _read_model(docs.sparkSession, model_file)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model.value, 1.0)
        for batch in batches:
            for first, end, _, _ in text_slices(batch["text"]):
                part = batch.slice(first, end - first)
                pieces = _sampled(sampler, part["seed"], part["text"])
                lossless = pc.equal(decode_pieces(pieces, sampler.vocabulary.bytes_of), part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pieces, pieces.value_lengths().cast(pa.int64()), lossless],
                    ["doc_id", "pieces", "n_pieces", "lossless"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(F.lit(seed), "doc_id").alias("seed")
                       ).mapInArrow(segment, f"doc_id {kind}, pieces array<int>, n_pieces long, lossless boolean")
