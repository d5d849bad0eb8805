"""Joins of streams and tables: windowed interval join, table-table joins,
replicated lookups and the as-of (point-in-time) join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Lookup tables replicated to every task must stay under this many rows;
# larger ones fall back to a shuffled join.
BROADCAST_ROW_LIMIT = 2_000_000


def replicate_if_small(table: DataFrame, bound_source: DataFrame | None = None,
                       row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``table`` for broadcast when its size is proven small.

    The proof is a row count of ``bound_source`` (an upper bound such as the
    changelog the table was built from, whose Parquet row count is read from
    file footers) or of the table itself. Beyond the limit the table is
    returned unmarked and the planner chooses a shuffled join.
    """
    probe = bound_source if bound_source is not None else table
    return F.broadcast(table) if probe.count() <= row_limit else table


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str,
                  right_time: str, before_ms: int, after_ms: int) -> DataFrame:
    """Inner join on ``key`` where ``left_time - before_ms <= right_time <=
    left_time + after_ms`` (both bounds inclusive); every pair is emitted.

    The equality is extended with a time bucket of the window's width: the
    right side is placed in its bucket, the left side in the (few) buckets its
    window touches. A key with a huge share of the rows is thereby spread
    over its time buckets, and each task only pairs rows that are close in
    time. Null keys never match.
    """
    width = max(before_ms + after_ms, 1)
    lt, rt = F.col(left_time), F.col(right_time)
    lo = F.floor((lt - F.lit(before_ms)) / F.lit(width))
    hi = F.floor((lt + F.lit(after_ms)) / F.lit(width))
    lb = left.where(F.col(key).isNotNull() & lt.isNotNull()) \
             .withColumn("_bucket", F.explode(F.sequence(lo, hi)))
    rb = right.where(F.col(key).isNotNull() & rt.isNotNull()) \
              .withColumn("_bucket", F.floor(rt / F.lit(width)))
    cond = [lb[key] == rb[key], lb["_bucket"] == rb["_bucket"],
            rb[right_time] >= lb[left_time] - F.lit(before_ms),
            rb[right_time] <= lb[left_time] + F.lit(after_ms)]
    return lb.join(rb, cond, "inner").drop(lb["_bucket"]).drop(rb["_bucket"])


def asof_lookup(events: DataFrame, changelog: DataFrame, event_key: str, event_time: str,
                table_key: str = "msg_key", table_time: str = "msg_time",
                how: str = "left", replicate: bool = True) -> DataFrame:
    """Attach to each event the table record current at the event's time.

    The table record in force is the one with the largest ``table_time`` not
    after the event's time (ties: largest offset); a change at the same
    instant as the event applies first. The changelog is first turned into
    validity intervals ``[from, to)`` per key (a window over the small
    table), then each event finds its one interval by key equality plus a
    range test. With a replicated table the events are never shuffled, so a
    hot key costs nothing extra.

    Adds ``_asof`` (the winning changelog ``value``, null for a delete or
    when nothing was in force). ``how='inner'`` keeps only events that found a
    live value.
    """
    w = Window.partitionBy(table_key).orderBy(table_time, "msg_offset")
    versions = (changelog.where(F.col(table_key).isNotNull())
                .select(F.col(table_key).alias("_tk"), F.col(table_time).alias("_from"),
                        F.col("value").alias("_asof"),
                        F.lead(table_time).over(w).alias("_to")))
    if replicate:
        versions = replicate_if_small(versions, changelog)
    cond = [F.col(event_key) == F.col("_tk"), F.col("_from") <= F.col(event_time),
            F.col("_to").isNull() | (F.col(event_time) < F.col("_to"))]
    joined = events.join(versions, cond, "left").drop("_tk", "_from", "_to")
    if how == "inner":
        return joined.where(F.col("_asof").isNotNull())
    if how != "left":
        raise ValueError("as-of join supports how='left' or 'inner'")
    return joined


def table_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join two current tables (one row per key each) on their key, adding
    ``has_left`` / ``has_right`` flags for outer forms."""
    lt = left.withColumn("_has_left", F.lit(True))
    rt = right.withColumn("_has_right", F.lit(True))
    out = lt.join(rt, key, how)
    return (out.withColumn("has_left", F.coalesce(F.col("_has_left"), F.lit(False)))
               .withColumn("has_right", F.coalesce(F.col("_has_right"), F.lit(False)))
               .drop("_has_left", "_has_right"))


def lookup_join(stream: DataFrame, table: DataFrame, stream_key: Column, table_key: str,
                how: str = "inner", bound_source: DataFrame | None = None) -> DataFrame:
    """Look each stream record's key up in a current table replicated to
    every task (when its size allows); misses drop out for ``inner`` and get
    nulls for ``left``.

    For ``left``, records with a null key cannot match and bypass the join:
    in a shuffled join they would all hash to one partition.
    """
    dim = replicate_if_small(table, bound_source)
    if how != "left":
        return stream.join(dim, stream_key == dim[table_key], how)
    keyed = stream.where(stream_key.isNotNull()).join(dim, stream_key == dim[table_key], "left")
    nulls = stream.where(stream_key.isNull()).select(
        *stream.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields])
    return keyed.unionByName(nulls)


def anti_join_on_key(left: DataFrame, right_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` is null or absent from ``right_keys``.

    Null keys never match, so those rows bypass the join (a shuffled join
    would hash them all to one partition); the right side is reduced to its
    distinct keys first (a partial aggregate).
    """
    keys = right_keys.select(key).where(F.col(key).isNotNull()).distinct()
    matched_side = left.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    return matched_side.unionByName(left.where(F.col(key).isNull()))
