"""Quality rules: simple counts and language-specific perplexity bands."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyflow.llm.perplexity import LetterModels, count_letters, language_number, letter_grams
from keyflow.llm.tables import small, written
from keyflow.llm.words import distinct, mix, shingle_hashes, span_hashes, text_slices, word_spans
from keyflow.session import table_path

_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "log_perplexity double")
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def _per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, whose values begin at ``first``."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[first])


def _repeated_words(words: np.ndarray, row: np.ndarray, width: int = 3) -> np.ndarray:
    """Which words lie in a run of ``width`` words that its row has at least twice."""
    covered = np.zeros(len(words), dtype=bool)
    if len(words) < width:
        return covered
    whole = np.flatnonzero(row[width - 1:] == row[:len(row) - width + 1])
    runs = mix(shingle_hashes(words, width)[whole] ^ mix(row[whole].astype(np.uint64)))
    _, kind, copies = np.unique(runs, return_inverse=True, return_counts=True)
    again = whole[copies[kind] > 1]
    for i in range(width):
        covered[again + i] = True
    return covered


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of lines of each row that have a word and equal an earlier line of the row."""
    begins = distinct(np.concatenate((offsets[:-1], np.flatnonzero(data == 10) + 1)))
    ends = np.append(begins[1:], len(data))
    ends = np.where((ends > begins) & (data[np.maximum(ends, 1) - 1] == 10) if len(data) else False, ends - 1, ends)
    with_word = np.searchsorted(starts, ends) > np.searchsorted(starts, begins)
    begins, ends = begins[with_word], ends[with_word]
    row = np.searchsorted(offsets, begins, side="right") - 1
    _, first = np.unique(mix(span_hashes(data, begins, ends) ^ mix(row.astype(np.uint64))), return_index=True)
    again = np.ones(len(row), dtype=bool)
    again[first] = False
    return np.bincount(row[again], minlength=len(offsets) - 1)


def measure(texts: pa.Array, languages: pa.Array, models: LetterModels) -> pa.Array:
    """The counts and the mean negative log10 probability of a character in the text's language, for each text."""
    languages = languages.to_numpy()
    parts: list[list[np.ndarray]] = [[] for _ in range(6)]
    for begin, end, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets)
        words, row = span_hashes(data, starts, ends), np.repeat(np.arange(len(first) - 1), np.diff(first))
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        scores = models.scores(letter_grams(data, offsets, languages[begin:end])).astype(np.float64)
        values = (np.diff(first), _per_row(chars[ends] - chars[starts], first), _per_row(_IS_SYMBOL[data], offsets),
                  _repeated_lines(data, offsets, starts), _per_row(_repeated_words(words, row), first),
                  -_per_row(scores, offsets) / np.maximum(np.diff(chars[offsets]), 1))
        for part, value in zip(parts, values, strict=True):
            part.append(value)
    names = [f.split()[0] for f in _MEASURES.split(", ")]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.empty(0), *p]), pa.float64() if i == 5 else pa.int64(), safe=False)
         for i, p in enumerate(parts)], names)


def base_failed(quality: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word runs."""
    return (quality["n_words"] < 50) | (100 * quality["n_repeat_words"] > 50 * quality["n_words"])


def with_quality(docs: DataFrame, keep_row: Column, spread: float = 4.0) -> DataFrame:
    """Judge every document: columns ``row`` (= ``keep_row``) and the struct ``quality``.

    ``quality`` has the counts, ``log_perplexity``, ``base_failed`` and
    ``kept``. Each language has a letter model of its own, learnt from all its
    texts, and a band of perplexity. The band reaches ``spread`` times the distance
    from its median to its quartiles, on either side; documents that fail the
    base rules don't shape it. Texts are measured twice, for the bands and for
    the verdicts, as storing them in between would take more room. Null texts count as empty, a null language as a
    language of its own; repeated rows are each judged. Only ``text`` and
    ``lang`` are read besides ``keep_row``.
    """
    spark = docs.sparkSession
    language = F.coalesce("lang", F.lit(""))
    models = LetterModels.fit(*count_letters(docs.select("text", language_number(language).alias("language"))))
    models = spark.sparkContext.broadcast(models)

    @F.arrow_udf(f"struct<{_MEASURES.replace(' ', ':').replace(',:', ',')}>")
    def quality(texts: pa.Array, languages: pa.Array) -> pa.Array:
        return measure(texts, languages, models.value)

    measured = docs.select(keep_row.alias("row"), language.alias("language"),
                           quality("text", language_number(language)).alias("quality"))
    value, failed = F.col("quality.log_perplexity"), base_failed(F.col("quality"))
    # A filter on the counts would be moved below the measuring and measure every text once more, in a second Python worker.
    bands = measured.groupBy("language").agg(
        F.percentile_approx(F.when(~failed, value), F.array(*map(F.lit, (0.25, 0.5, 0.75))), 1000).alias("q"))
    low, middle, high = (F.col("q")[i] for i in range(3))
    bands = bands.select("language", (middle - spread * (middle - low) - 0.02).alias("low"),
                         (middle + spread * (high - middle) + 0.02).alias("high"))
    bands = small(written(bands, "perplexity-bands"))
    return (measured.join(bands, "language", "left")
            .select("row", F.col("quality").withField("base_failed", failed)
                    .withField("kept", ~failed & F.coalesce(value.between(F.col("low"), F.col("high")), F.lit(True))).alias("quality")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, perplexity and verdict for every document of the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    judged = with_quality(docs, F.col("doc_id"))
    return judged.select(F.col("row").alias("doc_id"), "quality.*")
