"""Phrases whose words come together more often than apart, per language.

A *stripe* is a counter of what follows a prefix. Stripes of the empty prefix
count words, those of a word count pairs, those of a pair count triples. Each
task fills stripes from its texts, and stripes of the same prefix are merged
entry by entry. One structure so gives a phrase's own count (its entry), its
parts' counts (entries of the level before) and the most frequent phrase around
it (the largest entry of a stripe).

A phrase is never more frequent than its parts. Each level therefore counts
only what the level before found often enough. A bitmap tells the tasks what
that was; what it lets through by chance is dropped with the rare phrases.

Only the best phrases of a language are wanted, and the scores of all pairs are
known before triples are counted. The score of a pair well below the last place
serves as the language's *floor*: triples are counted only where they can reach
it or can stand for a pair that does. Phrases from the floor upwards are then
exact. Should they be too few, their language is counted again without a floor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keyflow.llm import tables
from keyflow.llm.tables import written
from keyflow.llm.words import lower_ascii, mix, shingle_hashes, span_hashes, text_slices, word_spans
from keyflow.session import table_path

# Entries that a task holds before it sends them on or finishes them.
_HELD_ENTRIES = 1 << 20
_MOST_BITS = 1 << 28
# A prefix with more than this part of all entries is split by what follows it.
_HOT_SHARE = 1000
_SPLITS = 64
# Stripes travel in this many packets (a power of two), as a row for each would take several times the room of its entries.
_PACKET_BITS = 13
_RANKED_AT_ONCE = 1 << 17

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_OUTSIDE = _ENDS_PIECE.copy()
_OUTSIDE[[0x20, 0x09]] = True


class Bitmap:
    """A set of 64-bit hashes that may hold a few more than it was given; two bits, from different parts of a hash, stand for it."""

    _SHIFTS = (0, 32)

    def __init__(self, ids: DataFrame, name: str) -> None:
        size = 1 << 20
        while size < min(16 * ids.count(), _MOST_BITS):
            size *= 2
        bits = ids.select(F.explode(F.array(*[F.shiftright(name, by).bitwiseAND(F.lit(size - 1)) for by in self._SHIFTS])).alias("bit"))
        words = (bits.select(F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("bit"))
                 .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
        self._bits = np.zeros(size // 64, dtype=np.uint64)
        self._bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def has(self, ids: np.ndarray) -> np.ndarray:
        found = np.uint64(1)
        for by in self._SHIFTS:
            bit = ids >> np.uint64(by) & np.uint64(len(self._bits) * 64 - 1)
            found = found & self._bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))
        return found == 1


def _pair(prefix: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Hash of a phrase from the hashes of its two parts, the same as ``shingle_hashes`` of two words."""
    return mix(prefix * np.uint64(0xD6E8FEB86659FD93) + after)


def _openings(*columns: np.ndarray) -> np.ndarray:
    """Rows at which one of the columns has another value than in the row before."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


class Entries:
    """Stripe entries: what follows a prefix, and how often; equal ones are summed up."""

    def __init__(self) -> None:
        self.columns = [np.empty(0, dtype=np.uint64) for _ in range(3)]

    def __len__(self) -> int:
        return len(self.columns[0])

    def add(self, prefix: np.ndarray, after: np.ndarray, count: np.ndarray) -> None:
        self.columns = [np.concatenate(pair) for pair in zip(self.columns, (prefix, after, count), strict=True)]

    def merge(self) -> None:
        """Sum up equal entries and bring those of a prefix together."""
        prefix, after, count = self.columns
        order = np.lexsort((after, prefix))
        prefix, after = prefix[order], after[order]
        first = _openings(prefix, after)
        self.columns = [prefix[first], after[first], np.add.reduceat(count[order], first) if len(first) else count]

    def take(self) -> list[np.ndarray]:
        """Hand over all entries and begin anew."""
        out, self.columns = self.columns, Entries().columns
        return out


def packed(part: np.ndarray, prefix: np.ndarray, after: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """One row for each packet of stripes: their prefixes and lengths, and the entries of all of them.

    The first bits of ``part`` (a hash) name the packet of an entry.
    """
    packet = part >> np.uint64(64 - _PACKET_BITS)
    order = np.lexsort((prefix, packet))
    packet, prefix, after, count = (x[order] for x in (packet, prefix, after, count))
    first = _openings(packet, prefix)
    opens = _openings(packet[first])
    stripes = pa.array(np.append(opens, len(first)), pa.int32())
    entries = pa.array(np.append(first[opens], len(packet)), pa.int32())
    lengths = np.diff(np.append(first, len(packet))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(packet[first[opens]].view(np.int64)),
         pa.ListArray.from_arrays(stripes, pa.array(prefix[first].view(np.int64))), pa.ListArray.from_arrays(stripes, pa.array(lengths)),
         pa.ListArray.from_arrays(entries, pa.array(after.view(np.int64))),
         pa.ListArray.from_arrays(entries, pa.array(count.view(np.int64)))], ["packet", "prefix", "length", "after", "n"])


def unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Prefix, what follows, and count of all entries in a batch of packets."""
    prefix, length, after, count = (batch[name].flatten().to_numpy() for name in ("prefix", "length", "after", "n"))
    return [x.view(np.uint64) for x in (np.repeat(prefix, length), after, count)]


def text_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, tuple]]:
    """For each run of texts: word hashes, whether the next word is in the same piece, language hashes, and the spans.

    The same word in another language has another hash.
    """
    languages = batch["language"].to_numpy().view(np.uint64)
    for first_row, end_row, data, offsets in text_slices(batch["text"]):
        data = lower_ascii(data)
        starts, ends, first = word_spans(data, offsets, _OUTSIDE)
        language = np.repeat(languages[first_row:end_row], np.diff(first))
        piece = np.cumsum(_ENDS_PIECE[data])[starts]
        follows = np.zeros(len(starts), dtype=bool)
        follows[:-1] = piece[1:] == piece[:-1]
        follows[(first[1:] - 1)[np.diff(first) > 0]] = False
        yield mix(span_hashes(data, starts, ends) + language), follows, language, (data, starts, ends)


def phrase_counts(docs: DataFrame, level: int, least: int, opens: DataFrame | None = None, closes: DataFrame | None = None,
                  either: DataFrame | None = None) -> DataFrame:
    """``prefix``, ``after``, ``phrase`` (hashes) and ``n`` of phrases with ``level`` + 1 words that occur ``least`` times.

    ``docs`` has ``text`` and ``language`` (a hash). A phrase is counted if it
    begins with one of ``opens`` and ends with one of ``closes`` (if left out,
    the same), which are phrases of the level before, or if it begins or ends
    with one of ``either``. Level 0 has the language for prefix and adds a row
    for each part of its total, in which ``after`` is 0.
    """
    spark = docs.sparkSession
    bitmaps, hot = [], np.empty(0, dtype=np.int64)
    if opens is not None:
        bitmaps = [Bitmap(known, "phrase") for known in (opens, closes, either) if known is not None]
        limit = (opens.agg(F.sum("n")).first()[0] or 0) // _HOT_SHARE
        hot = opens.where(F.col("n") > limit).select("phrase").toArrow()["phrase"].to_numpy()
    given = spark.sparkContext.broadcast((bitmaps, np.sort(hot.view(np.uint64))))

    def stripes(entries: Entries) -> pa.RecordBatch:
        """Packets of stripes; those of hot prefixes are split by what follows."""
        prefix, after, count = entries.take()
        split = np.isin(prefix, given.value[1]) if level else np.ones(len(prefix), dtype=bool)
        part = np.where(split, mix(prefix + mix(after) % np.uint64(_SPLITS) + np.uint64(1)), prefix)
        return packed(part, prefix, after, count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = Entries()
        for batch in batches:
            for words, follows, language, _ in text_words(batch):
                if level == 0:
                    prefix, after = language, words
                else:
                    units = words if level == 1 else np.append(shingle_hashes(words, level), words[:level - 1])
                    has = [bitmap.has(units) for bitmap in given.value[0]]
                    counted = has[0][:-1] & has[min(1, len(has) - 1)][1:]
                    if len(has) == 3:
                        counted |= has[2][:-1] | has[2][1:]
                    if level == 2:
                        counted &= follows[1:]
                    at = np.flatnonzero(counted & follows[:-1])
                    prefix, after = units[at], units[at + 1]
                entries.add(prefix, after, np.ones(len(prefix), dtype=np.uint64))
                if len(entries) > _HELD_ENTRIES:
                    entries.merge()
                    if len(entries) > _HELD_ENTRIES // 2:
                        yield stripes(entries)
        entries.merge()
        yield stripes(entries)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge stripes, which come in the order of their packets."""
        entries, last = Entries(), None

        def finished() -> pa.RecordBatch:
            entries.merge()
            prefix, after, count = entries.take()
            often = count >= least
            rows = [prefix[often], after[often], count[often]]
            if level == 0 and len(prefix):
                first = _openings(prefix)
                totals = prefix[first], np.zeros(len(first), dtype=np.uint64), np.add.reduceat(count, first)
                rows = [np.concatenate(pair) for pair in zip(rows, totals, strict=True)]
            phrase = _pair(rows[0], rows[1]) if level else rows[1]
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (rows[0], rows[1], phrase, rows[2])],
                                              ["prefix", "after", "phrase", "n"])

        for batch in batches:
            packet = batch["packet"].to_numpy()
            sizes, columns = batch["n"].value_lengths().to_numpy(), unpacked(batch)
            # What was read before the last packet of this batch is complete.
            open_row = int(np.searchsorted(packet, packet[-1])) if len(packet) else 0
            cut = int(sizes[:open_row].sum())
            if len(packet) and (packet[0] != last or open_row) and len(entries) + cut > _HELD_ENTRIES:
                entries.add(*(c[:cut] for c in columns))
                yield finished()
                columns = [c[cut:] for c in columns]
            entries.add(*columns)
            if len(entries) > 2 * _HELD_ENTRIES:
                entries.merge()
            last = packet[-1] if len(packet) else last
        yield finished()

    parts = docs.select("text", "language").mapInArrow(
        count, "packet long, prefix array<long>, length array<int>, after array<long>, n array<long>")
    return parts.repartition("packet").sortWithinPartitions("packet").mapInArrow(
        merge, "prefix long, after long, phrase long, n long")


def word_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``word`` (hash), ``lang`` and ``text`` of the words in ``wanted``, and of a few others."""
    given = docs.sparkSession.sparkContext.broadcast(Bitmap(wanted, "word"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, dtype=np.uint64)
        for batch in batches:
            languages = dict(zip(batch["language"].to_pylist(), batch["lang"].to_pylist(), strict=True))
            for words, _, language, (data, starts, ends) in text_words(batch):
                at = np.flatnonzero(given.value.has(words))
                ids, first = np.unique(words[at], return_index=True)
                new = ~np.isin(ids, seen, assume_unique=True)
                ids, at = ids[new], at[first[new]]
                seen, raw = np.concatenate((seen if len(seen) < _HELD_ENTRIES else seen[:0], ids)), data.tobytes()
                texts = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.view(np.int64)), pa.array([languages[i] for i in language[at].view(np.int64).tolist()], pa.string()),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["word", "lang", "text"])

    found = docs.select("text", "language", "lang").mapInArrow(read, "word long, lang string, text string")
    return found.groupBy("word").agg(F.min("lang").alias("lang"), F.min("text").alias("text"))


def _scored(l: str, r: str) -> str:
    """SQL for 1,000,000 a^2 / (l r), rounded down; decimals hold the products exactly."""
    wide = "cast({} as decimal(14,0))".format
    return f"{wide('a')} * {wide('a')} * 1000000 div ({wide(l)} * {wide(r)})"


def best_per_language(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their ``rank``; parts of a language are ranked before the whole."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = 1 + phrases.count() // _RANKED_AT_ONCE
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    first = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def floors_at(pairs: DataFrame, place: int) -> DataFrame:
    """``language`` and ``floor``, the score of the pair at that place; languages with fewer pairs are left out."""
    parts = 1 + pairs.count() // _RANKED_AT_ONCE
    ranked = pairs.select("language", "score", F.pmod("phrase", F.lit(parts)).alias("part"))
    for keys in (["language", "part"], ["language"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("score"))
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= place)
    return ranked.where(F.col("rank") == place).select("language", F.col("score").alias("floor"))


def scored_phrases(docs: DataFrame, pairs: DataFrame, floors: DataFrame, least: int, share: int) -> DataFrame:
    """Pairs and triples with their scores; in a language with a floor, those that reach it."""
    pairs = pairs.join(F.broadcast(floors), "language", "left")
    reaches = "floor is null or score >= floor"
    # A triple's score is at most its count, hence a pair's, over that of its first or last word. One less, as doubles are rounded.
    able = lambda word: pairs.where(f"floor is null or 1000000D * a / {word} >= floor - 1").withColumnRenamed("a", "n")
    triples = written(phrase_counts(docs, 2, least, able("l"), able("r"), pairs.where("score >= floor")), "phrase-triples")

    # Broadcast rows take about 200 bytes each while the driver builds their table.
    small = lambda df: tables.small(df, 200)
    around = triples.select(F.explode(F.array("prefix", "after")).alias("phrase"), F.col("n").alias("longest"))
    around = small(written(around.groupBy("phrase").agg(F.max("longest").alias("longest")), "phrase-parts"))
    two = pairs.where(reaches).join(around, "phrase", "left").where(f"longest is null or 100 * longest < {share} * a")
    parts = small(written(pairs.join(around, "phrase"), "counted-parts"))
    three = (triples.select(F.col("prefix").alias("first"), F.col("after").alias("last"), F.col("n").alias("a"))
             .join(parts.select(F.col("phrase").alias("first"), "language", "floor", "one", "two", F.col("a").alias("n12"), F.col("l").alias("n1")),
                   "first")
             .join(parts.select(F.col("phrase").alias("last"), F.col("two").alias("three"), F.col("a").alias("n23"), F.col("r").alias("n3")), "last")
             .select("*", F.expr(_scored("n1", "n23")).alias("early"), F.expr(_scored("n12", "n3")).alias("late"))
             .select("*", F.expr("if(early <= late, n1, n12)").alias("l"), F.expr("if(early <= late, n23, n3)").alias("r"),
                     F.least("early", "late").alias("score")).where(reaches))
    columns = ["language", "floor", "one", "two", "three", "a", "l", "r", "score"]
    return two.withColumn("three", F.lit(None).cast("long")).select(*columns).unionByName(three.select(*columns))


def collocations(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """Phrases of two and three words that occur ``least`` times, best first.

    Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` counts the phrase,
    ``l`` and ``r`` its two parts at the cut with the lowest score, ``n`` all
    words of the language; ``score`` is 1,000,000 a^2 / (l r), rounded down. A
    pair is left out where a triple around it occurs at least ``share`` percent
    as often. Words end at blanks and tabs, phrases also at line ends and
    ``.,;:!?``; only A-Z are lower-cased. A null ``lang`` is reported as
    ``und``; null texts count as empty; repeated rows count each time; an empty
    table gives an empty result. Phrases are told apart by 64-bit hashes.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"))
    level = written(phrase_counts(docs, 0, least), "phrase-words")
    totals = level.where("after = 0").groupBy("prefix").agg(F.sum("n").alias("n")).withColumnRenamed("prefix", "language")
    words = level.where("after != 0").select("prefix", "phrase", "n")

    # Broadcast rows take about 200 bytes each while the driver builds their table.
    small = lambda df: tables.small(df, 200)
    first = small(words).select(F.col("phrase").alias("one"), F.col("prefix").alias("language"), F.col("n").alias("l"))
    second = small(words).select(F.col("phrase").alias("two"), F.col("n").alias("r"))
    pairs = phrase_counts(docs, 1, least, words).select(F.col("prefix").alias("one"), F.col("after").alias("two"), "phrase", F.col("n").alias("a"))
    pairs = written(pairs.join(first, "one").join(second, "two").withColumn("score", F.expr(_scored("l", "r"))), "phrase-pairs")

    # Twice as many places leave room for pairs that triples stand for.
    floors = written(floors_at(pairs, 2 * top), "phrase-floors")
    while True:
        found = written(scored_phrases(docs, pairs, floors, least, share), "phrases")
        enough = found.where("floor is not null").groupBy("language").count().where(F.col("count") >= top)
        kept = written(floors.join(enough, "language", "left_semi"), "phrase-floors")
        if kept.count() == floors.count():
            break
        floors = kept
    texts = word_texts(docs, found.select(F.explode(F.array("one", "two", "three")).alias("word")).where("word is not null").distinct())
    texts = small(written(texts, "phrase-texts"))
    named = found.join(texts.select(F.col("word").alias("one"), "lang", F.col("text").alias("text1")), "one")
    for place, name in enumerate(("two", "three"), 2):
        named = named.join(texts.select(F.col("word").alias(name), F.col("text").alias(f"text{place}")), name,
                           "left" if place == 3 else "inner")
    named = named.select("lang", F.concat_ws(" ", "text1", "text2", "text3").alias("phrase"), "a", "l", "r", "score")
    best = best_per_language(written(named, "named-phrases"), top)
    return (best.withColumn("language", F.xxhash64("lang")).join(F.broadcast(totals), "language")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of the documents table."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")).select("text", "lang"))
