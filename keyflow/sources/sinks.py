"""Keyed sinks: records published as (key, value) to a folder or topic,
JSON without null fields, and observation taps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, functions as F


def keyed_records(df: DataFrame, key: Column | str, value_cols: list[str] | None = None,
                  as_json: bool = True) -> DataFrame:
    """``key, value`` rows: the value is a JSON object of ``value_cols`` (all
    other columns by default). ``to_json`` leaves out null fields."""
    key_col = F.col(key) if isinstance(key, str) else key
    cols = value_cols or [c for c in df.columns if not (isinstance(key, str) and c == key)]
    value = F.to_json(F.struct(*cols)) if as_json else F.struct(*cols)
    return df.select(key_col.cast("string").alias("key"), value.alias("value"))


def json_without_nulls(cols: list[str]) -> Column:
    """A JSON object of the non-null ``cols`` (null fields are absent)."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})


def publish(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
            trigger_once: bool = True, partition_by: list[str] | None = None):
    """Write a streaming ``df`` to ``path`` with a restart checkpoint.

    The file sink records each committed batch in its log under ``path``;
    readers that open ``path`` see committed files only, and a restarted
    query resumes from the checkpoint without repeating a batch. For a topic,
    swap ``fmt`` for the topic connector with the same columns.
    """
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start(path)


def tap(df: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Observe metrics of ``df`` as it is computed, rows unchanged.

    Returns the tapped DataFrame and the ``Observation`` whose ``get`` gives
    the metrics once an action (or, for a stream, a batch) has run.
    """
    obs = Observation(name)
    return df.observe(obs, *[c.alias(k) for k, c in metrics.items()]), obs


def write_grouped_by_key(df: DataFrame, path: str, num_partitions: int, key: str = "msg_key",
                         fmt: str = "parquet") -> None:
    """Write ``df`` so that all rows of one key (nulls as one group) sit in
    the same output file: hash-placed into ``num_partitions`` partitions, each
    written as one file, ready for keyed work downstream."""
    df.repartition(num_partitions, F.col(key)).write.format(fmt).save(path)


def write_by_key(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` with a folder for each value of ``key``, which also stays a column of the files.

    Rows are brought together by key first, so that a key has few files; a
    key with very many rows is written by several tasks.
    """
    df.withColumn("key", F.col(key)).hint("rebalance", F.col("key")).write.partitionBy("key").parquet(path)
