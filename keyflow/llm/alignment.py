"""Aligning the tokens of two tokenizers that cut the same text differently.

Both tokenizers encode the whole text. Where a token of each ends at the same
byte, what lies between two such ends is a *group*: the smallest stretch that
both cut at its borders. The tokens of a group are linked with each other, and
how many documents hold a link tells which tokens stand for the same thing.

Shared ends before tokens that begin with a space split a text into windows,
about one for each word. Words come again and again, so each different window
(the ids of both tokenizers in it) is aligned once and remembered.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm.tables import read_documents, small, written
from keyflow.llm.words import mix, span_hashes, text_slices

_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts may hold runs of white space that the faster library can't split.
_LONG_TEXT = 1 << 19
_KNOWN_WINDOWS = 1 << 17
# Larger groups count their tokens before linking them, so that repeated tokens need no room.
_FEW_LINKS = 64


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible Latin-1 characters themselves,
    the others in order from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level BPE tokenizer file; special tokens' strings are ordinary text."""

    def __init__(self, content: bytes) -> None:
        spec, letters = json.loads(content), byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._content, self._exact = content, None
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for word, i in ranks.items():
            self.bytes_of[i] = word

    def encode(self, text: str) -> list[int]:
        if len(text) < _LONG_TEXT:
            return self._fast.encode_ordinary(text)
        if self._exact is None:
            self._exact = tokenizers.Tokenizer.from_str(self._content.decode())
            self._exact.encode_special_tokens = True
            self._exact.no_truncation()
        return self._exact.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A SentencePiece model file."""

    def __init__(self, content: bytes) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.bytes_of = [bytes([int(piece[3:-1], 16)]) if self._library.is_byte(i) else piece.replace("▁", " ").encode()
                         for i in range(self._library.get_piece_size()) for piece in [self._library.id_to_piece(i)]]

    def encode(self, text: str) -> list[int]:
        return self._library.encode(text)


class TokenBytes:
    """The bytes of a vocabulary's tokens, for many ids at once."""

    def __init__(self, bytes_of: list[bytes]) -> None:
        self._table = np.frombuffer(b"".join(bytes_of), dtype=np.uint8)
        self.sizes = np.array([len(b) for b in bytes_of], dtype=np.int64)
        self._begins = np.cumsum(self.sizes) - self.sizes
        self.spaced = np.array([b[:1] == b" " for b in bytes_of])

    def joined(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        shift = self._begins[ids] - (np.cumsum(sizes) - sizes)
        return self._table[np.arange(sizes.sum()) + np.repeat(shift, sizes)].tobytes()


class Aligner:
    """Aligns texts slice by slice; remembers a bounded number of windows."""

    def __init__(self, byte_content: bytes, piece_content: bytes) -> None:
        self._encoders = ByteTokenizer(byte_content), PieceTokenizer(piece_content)
        self._bytes = tuple(TokenBytes(e.bytes_of) for e in self._encoders)
        self._sizes = tuple(b.sizes.tolist() for b in self._bytes)
        self.width = len(self._encoders[1].bytes_of)
        self._forget()

    def _forget(self) -> None:
        self._windows: dict[tuple[bytes, bytes], int] = {}
        self._texts: list[str] = []
        self._groups, self._ends = array("q"), array("q", [0])
        self._links, self._times = array("q"), array("q")

    def _encoded(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids under both tokenizers, end to end, and their number in each text; none where they don't give the text back."""
        given = [b" " + text.encode() if text else b"" for text in texts]
        ids, counts, good = [], [], np.array([bool(text) for text in texts], dtype=bool)
        for side, encoder in enumerate(self._encoders):  # a space goes before the text in A only
            found = [encoder.encode(text if side else " " + text) if text else [] for text in texts]
            counts.append(np.array([len(f) for f in found], dtype=np.int64))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, counts[side].sum()))
            joined, at = self._bytes[side].joined(ids[side]), 0
            ends = np.concatenate(([0], np.cumsum(self._bytes[side].sizes[ids[side]])))[np.cumsum(counts[side])].tolist()
            for row, end in enumerate(ends):
                good[row] &= joined[at:end] == given[row]
                at = end
        if good.all():
            return ids, counts
        return [i[np.repeat(good, n)] for i, n in zip(ids, counts, strict=True)], [n * good for n in counts]

    def _align(self, a: list[int], b: list[int]) -> int:
        """Cut a window into groups and note the links in each."""
        (sizes_a, sizes_b), width, links, texts = self._sizes, self.width, [], []
        from_a = from_b = to_b = ahead = 0
        for to_a, token in enumerate(a, 1):
            ahead -= sizes_a[token]
            while ahead < 0:
                ahead += sizes_b[b[to_b]]
                to_b += 1
            if ahead:
                continue
            if to_a - from_a == to_b - from_b == 1:
                links.append(token * width + b[from_b])
                texts.append(f"{token}|{b[from_b]}")
            else:
                own, other = a[from_a:to_a], b[from_b:to_b]
                texts.append(",".join(map(str, own)) + "|" + ",".join(map(str, other)))
                if len(own) * len(other) <= _FEW_LINKS:
                    links += [token * width + match for token in own for match in other]
                else:
                    other = Counter(other).items()
                    counts = {token * width + match: n * m for token, n in Counter(own).items() for match, m in other}
                    self._links.extend(counts)
                    self._times.extend(counts.values())
            from_a, from_b = to_a, to_b
        self._links.extend(links)
        self._times.extend([1] * len(links))
        self._ends.append(len(self._links))
        self._texts.append(";".join(texts))
        self._groups.append(len(texts))
        return len(self._groups) - 1

    def _windows_of(self, ids: list[np.ndarray], text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The window at each place, and how many of them each text has; ``text_ends`` count bytes."""
        ends = [np.cumsum(b.sizes[i]) for b, i in zip(self._bytes, ids, strict=True)]
        shared = np.intersect1d(*ends, assume_unique=True)
        after = [np.searchsorted(e, shared, side="right") for e in ends]
        last = len(shared) - 1
        spaced = np.ones(len(shared), dtype=bool)
        for b, i, at in zip(self._bytes, ids, after, strict=True):
            spaced[:last] &= b.spaced[i[at[:last]]]
        spaced |= np.isin(shared, text_ends)
        stops = [a[spaced] for a in after]
        starts = [np.concatenate(([0], stop[:-1])) for stop in stops]
        # Equal windows of a slice have equal hashes, so that each is looked up once.
        hashes = [span_hashes(i.view(np.uint8), 4 * start, 4 * stop) for i, start, stop in zip(ids, starts, stops, strict=True)]
        _, first, which = np.unique(mix(hashes[0]) + hashes[1], return_index=True, return_inverse=True)
        (raw_a, raw_b), (ids_a, ids_b) = (i.tobytes() for i in ids), (i.tolist() for i in ids)
        known, found = self._windows, []
        for a, next_a, b, next_b in zip(*(place[first].tolist() for pair in zip(starts, stops, strict=True) for place in pair),
                                        strict=True):
            key = raw_a[4 * a:4 * next_a], raw_b[4 * b:4 * next_b]
            at = known.get(key)
            if at is None:
                at = known[key] = self._align(ids_a[a:next_a], ids_b[b:next_b])
            found.append(at)
        return np.array(found)[which], np.searchsorted(shared[spaced], text_ends, side="right")

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Columns of ``aligned_tokens`` but the id, the lists end to end with the place where each text's end."""
        if len(self._windows) > _KNOWN_WINDOWS:
            self._forget()
        ids, counts = self._encoded(texts)
        if not len(ids[0]):
            none = np.zeros(len(texts), dtype=np.int64)
            return {"n_a": none, "n_b": none, "n_groups": none, "groups": [""] * len(texts),
                    "link_ends": none, "links": none[:0], "times": none[:0]}
        sizes = np.concatenate(([0], np.cumsum(self._bytes[0].sizes[ids[0]])))
        which, ends = self._windows_of(ids, sizes[np.cumsum(counts[0])])
        begins = np.concatenate(([0], ends[:-1]))
        windows, groups = which.tolist(), np.concatenate(([0], np.cumsum(np.array(self._groups)[which])))
        strings, places = self._texts, np.array(self._ends)
        # The same pair in several windows of a text becomes one row with the sum of its links.
        kinds, copies = np.unique(np.repeat(np.arange(len(texts)), ends - begins) * len(self._texts) + which,
                                  return_counts=True)
        row, kind = np.divmod(kinds, len(self._texts))
        lengths = (places[1:] - places[:-1])[kind]
        place = np.arange(lengths.sum()) + np.repeat(places[kind] - (np.cumsum(lengths) - lengths), lengths)
        row, links = np.repeat(row, lengths), np.array(self._links)[place]
        times = np.array(self._times)[place] * np.repeat(copies, lengths)
        order = np.lexsort((links, row))
        row, links, times = row[order], links[order], times[order]
        first = np.flatnonzero(np.concatenate(([True], (links[1:] != links[:-1]) | (row[1:] != row[:-1]))))
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": groups[ends] - groups[begins],
                "groups": [";".join([strings[w] for w in windows[a:b]]) for a, b in zip(begins.tolist(), ends.tolist())],
                "link_ends": np.searchsorted(row[first], np.arange(len(texts)), side="right"),
                "links": links[first], "times": np.add.reduceat(times, first)}


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) with those of a SentencePiece model (B) in every text.

    A encodes a space and the text, B the text, before which it puts a space
    itself. Returns one row for each of ``docs``: ``doc_id``, ``n_a``,
    ``n_b``, ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``), ``links``
    (different pairs of ids in a group, as A id times ``link_width`` plus B
    id) and ``times`` (how often each occurs). Texts that are null or empty or
    that either tokenizer doesn't give back byte for byte have no tokens.
    Other columns are ignored; an empty table gives an empty result.
    """
    contents = []
    for name in (byte_file, piece_file):
        with open(name, "rb") as file:
            contents.append(file.read())
    given = docs.sparkSession.sparkContext.broadcast(contents)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*given.value)
        for batch in batches:
            for first, end, _, _ in text_slices(batch["text"]):
                found = aligner.align(batch["text"][first:end].to_pylist())
                ends = pa.array(np.concatenate(([0], found["link_ends"])), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(found[name], pa.int64())) for name in ("links", "times")]
                counts = [pa.array(found[name], pa.int64()) for name in ("n_a", "n_b", "n_groups")]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:end], *counts, pa.array(found["groups"], pa.string()), *lists],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>")


def link_width(piece_file: str) -> int:
    """Number of ids in a SentencePiece model, by which ``links`` are divided into A and B ids."""
    return sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()


def link_counts(aligned: DataFrame, width: int) -> DataFrame:
    """How many rows hold each ``link`` (``count``), and whether its A id has none that more rows hold (``best``).

    There are at most as many links as pairs of ids, whatever the size of the corpus.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count"))
    counts = written(counts.withColumn("a", F.expr(f"link div {width}")), "link-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(small(highest), "a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def alignment_report(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How well each text's links agree with those of the whole corpus.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (pairs of
    token occurrences that share a group), ``n_best`` (those whose pair is
    the A id's most widespread, ties included), ``count_sum`` (documents that
    hold the pair, summed over links) and ``groups_sha256`` (empty for texts
    without tokens). Rows that repeat an id each count and are each reported.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = aligned_tokens(docs, byte_file, piece_file).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"),
        "links", "times")
    rows = written(rows, "aligned-tokens")
    counts = small(written(link_counts(rows, link_width(piece_file)), "links"))
    single = rows.select("row", F.explode(F.arrays_zip("links", "times")).alias("found")).select(
        "row", F.col("found.links").alias("link"), F.col("found.times").alias("times"))
    sums = single.join(counts, "link").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")),
        "groups_sha256")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Agreement of the 50k byte-level and the 32k piece vocabulary on the documents table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment_report(read_documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
