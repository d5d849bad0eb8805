"""Changelog tables: latest value per key, deletes, history and signed changes.

A changelog is a keyed stream where the record with the largest offset per
key is the key's current value and a null value (tombstone) deletes the key.
Order is always the explicit ``msg_offset``, never payload times. Latest per
key is ``max_by`` over a struct - a partial aggregate, so hot keys shrink
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from keyflow.functions.times import truncate_millis, timestamp_to_millis, millis_to_timestamp
from keyflow.operators.scans import DEFAULT_BLOCK_WIDTH, running_aggregate


def latest_per_key(df: DataFrame, key: Column | str = "msg_key",
                   order_col: str = "msg_offset", keep_deletes: bool = False,
                   value_col: str = "value", key_name: str = "msg_key") -> DataFrame:
    """Current table of a changelog: one row per non-null key.

    Returns ``key_name``, ``order_col`` and every other column of the winning
    record. Unless ``keep_deletes``, keys whose latest record has a null
    ``value_col`` are removed (the filter runs *after* picking the latest
    record, so an older row can never revive a deleted key).
    """
    key_col = F.col(key) if isinstance(key, str) else key
    keyed = df.withColumn("_key", key_col).where(F.col("_key").isNotNull())
    payload = [c for c in keyed.columns if c not in ("_key",)]
    latest = (keyed.groupBy("_key")
                   .agg(F.max_by(F.struct(*payload), F.col(order_col)).alias("_row"))
                   .select(F.col("_key"), "_row.*"))
    if not keep_deletes:
        latest = latest.where(F.col(value_col).isNotNull())
    drop = [c for c in (key_name,) if c in latest.columns and c != "_key"]
    return latest.drop(*drop).withColumnRenamed("_key", key_name)


def snapshot_as_of(df: DataFrame, at: int | None, **kwargs) -> DataFrame:
    """The current table as it stood once offset ``at`` was applied."""
    if at is not None:
        df = df.where(F.col("msg_offset") <= F.lit(at))
    return latest_per_key(df, **kwargs)


def signed_changes(df: DataFrame, value_cols: list[str], key: str = "msg_key",
                   block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Table changes as signed rows: -1 for the retracted old value, +1 new.

    ``df`` holds distinct records with ``key``, ``msg_offset`` and a nullable
    struct ``value``. For each record, the key's previous record (found by a
    hot-key-safe scan) yields a -1 row when its value was live; a non-null
    value yields a +1 row. Summing ``sign`` per key gives 1 for live keys.
    """
    keyed = df.where(F.col(key).isNotNull())
    prev = running_aggregate(keyed, [key], "msg_offset",
                             F.struct(F.col("msg_offset").alias("o"), F.col("value").alias("v")),
                             "_prev", agg="max", inclusive=False, block_width=block_width)
    old = (prev.where(F.col("_prev.v").isNotNull())
               .select("msg_offset", key, F.lit(-1).alias("sign"),
                       *[F.col(f"_prev.v.{c}").alias(c) for c in value_cols]))
    new = (keyed.where(F.col("value").isNotNull())
                .select("msg_offset", key, F.lit(1).alias("sign"),
                        *[F.col(f"value.{c}").alias(c) for c in value_cols]))
    return old.unionByName(new)


def version_history(df: DataFrame, value_cols: list[str], key: str = "msg_key",
                    block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Validity intervals: each live record is valid until the key's next record.

    ``valid_to`` is the ``msg_time`` of the next record of the key (any kind,
    a delete included) and null for the current version.
    """
    keyed = df.where(F.col(key).isNotNull())
    nxt = running_aggregate(keyed, [key], "msg_offset",
                            F.struct(F.col("msg_offset").alias("o"), F.col("msg_time").alias("t")),
                            "_next", agg="min", inclusive=False, reverse=True,
                            block_width=block_width)
    return (nxt.where(F.col("value").isNotNull())
               .select(key, "msg_offset", *[F.col(f"value.{c}").alias(c) for c in value_cols],
                       F.col("msg_time").alias("valid_from"),
                       F.col("_next.t").alias("valid_to"))
               .withColumn("current", F.col("valid_to").isNull()))


def coalesce_per_interval(df: DataFrame, interval_ms: int = 10_000,
                          key: str = "msg_key") -> DataFrame:
    """Only the last update per key in each arrival interval (commit batching).

    Intervals are epoch-aligned windows of ``msg_time``; the winner is the
    record with the largest offset. ``deleted`` marks tombstones.
    """
    start = truncate_millis(timestamp_to_millis(F.col("msg_time")), interval_ms)
    return (df.where(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_key"), start.alias("_start"))
              .agg(F.max_by(F.struct("msg_offset", "value"), F.col("msg_offset")).alias("_r"))
              .select(F.col("_key").alias(key),
                      millis_to_timestamp(F.col("_start")).alias("interval_start"),
                      F.col("_r.msg_offset").alias("msg_offset"),
                      F.col("_r.value").alias("value"),
                      F.col("_r.value").isNull().alias("deleted")))
