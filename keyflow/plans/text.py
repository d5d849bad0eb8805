"""Text-line jobs: pass-through log, upper-casing, tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.operators import aggregates, records
from keyflow.sources.topics import read_records, read_topic

TOPIC = "text_lines"


def stream_listener_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record as stored (duplicates included), key and value unchanged."""
    return read_topic(spark, tables_dir, TOPIC, ["msg_offset", "msg_partition", "msg_key", "value"])


STREAM_LISTENER_LOG_SQL = "SELECT msg_offset, msg_partition, msg_key, value FROM text_lines"


def uppercase_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value in full Unicode upper case, key kept."""
    lines = read_records(spark, tables_dir, TOPIC, ["msg_key", "value"])
    return records.uppercase_values(lines).select("msg_offset", "msg_key", "value_upper")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case tokens of each line (split on single spaces) with positions."""
    lines = read_records(spark, tables_dir, TOPIC, ["value"]).where(F.col("value").isNotNull())
    return records.tokenize(lines, with_position=True).select("msg_offset", "position", "word")


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_records(spark, tables_dir, TOPIC, ["value"]).where(F.col("value").isNotNull())
    return records.tokenize(lines.select("value"))


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return aggregates.word_counts(_tokens(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty words with their counts.

    Counts are exact (a partial-aggregated count per word), which is within
    any approximation allowance; the top-k keeps ``k`` rows per partition
    before one final merge.
    """
    counts = aggregates.word_counts(_tokens(spark, tables_dir).where(F.col("word") != ""))
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
