"""Ordered per-key scans (running max / min / sum) that tolerate hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in
one task; with a key holding a third of the data that task holds a third of
the data. These scans bound the task size instead:

1. rows are cut into blocks of ``block_width`` consecutive order values;
2. each ``(key, block)`` is reduced to one summary value (a partial
   aggregate, so the shuffle carries one row per block and key);
3. a window over the small summary table gives, per block, the aggregate of
   all earlier blocks of the key (the carry);
4. a window over ``(key, block)`` - never larger than a block - gives the
   running value inside the block, which is combined with the carry.

The result equals the single-window scan exactly for associative,
commutative aggregates (max, min, sum) and any orderable value, including
structs (used for "latest earlier record" and "next record" lookups).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_BLOCK_WIDTH = 1 << 16

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(agg: str, a: Column, b: Column) -> Column:
    if agg == "sum":
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
    pick = F.greatest if agg == "max" else F.least
    return pick(a, b)  # greatest / least skip nulls


def running_aggregate(df: DataFrame, keys: list[str], order_col: str, value: Column,
                      out_col: str, agg: str = "max", inclusive: bool = True,
                      reverse: bool = False,
                      block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Add ``out_col`` = ``agg`` of ``value`` over the key's earlier rows.

    ``order_col`` must be a non-null integral column unique within a key.
    With ``inclusive`` the current row takes part; with ``reverse`` the scan
    runs over later rows instead of earlier ones. Nulls are ignored as in
    SQL aggregates (the result is null when nothing was seen).
    """
    if agg not in _AGGS:
        raise ValueError(f"unsupported aggregate {agg!r}")
    fn = _AGGS[agg]
    blk, val, carry, inner = "_scan_block", "_scan_value", "_scan_carry", "_scan_inner"
    base = (df.withColumn(val, value)
              .withColumn(blk, F.floor(F.col(order_col) / F.lit(block_width)).cast("long")))

    summary = base.groupBy(*keys, blk).agg(fn(val).alias(val))
    block_order = F.col(blk).desc() if reverse else F.col(blk).asc()
    earlier_blocks = (Window.partitionBy(*keys).orderBy(block_order)
                      .rowsBetween(Window.unboundedPreceding, -1))
    carries = summary.select(*keys, blk, fn(val).over(earlier_blocks).alias(carry))

    row_order = F.col(order_col).desc() if reverse else F.col(order_col).asc()
    upper = Window.currentRow if inclusive else -1
    in_block = (Window.partitionBy(*keys, blk).orderBy(row_order)
                .rowsBetween(Window.unboundedPreceding, upper))
    joined = base.join(carries, on=[*keys, blk], how="left")
    return (joined.withColumn(inner, fn(val).over(in_block))
                  .withColumn(out_col, _combine(agg, F.col(carry), F.col(inner)))
                  .drop(blk, val, carry, inner))


def running_sums(df: DataFrame, keys: list[str], order_col: str, values: dict[str, Column],
                 before: DataFrame | None = None, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Add, for each entry of ``values``, its sum over the key's rows up to and including this one.

    One scan serves all sums. Nulls add nothing. ``before`` holds sums to
    start from, one row per key with a column for each entry; keys without a
    row start from 0. Keys must not be null.
    """
    blk = "_scan_block"
    base = df.select("*", F.floor(F.col(order_col) / F.lit(block_width)).cast("long").alias(blk),
                     *(F.coalesce(value, F.lit(0)).alias(name) for name, value in values.items()))
    blocks = base.groupBy(*keys, blk).agg(*(F.sum(name).alias(name) for name in values))
    if before is not None:
        blocks = blocks.unionByName(before.select(*keys, F.lit(-1 << 62).alias(blk), *values))
    earlier_blocks = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carries = blocks.select(*keys, blk, *(F.coalesce(F.sum(name).over(earlier_blocks), F.lit(0)).alias(f"_carry_{name}")
                                          for name in values))
    in_block = Window.partitionBy(*keys, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (base.join(carries, on=[*keys, blk])
                .withColumns({name: F.col(f"_carry_{name}") + F.sum(name).over(in_block) for name in values})
                .drop(blk, *(f"_carry_{name}" for name in values)))
