"""Frequent item pairs in baskets (A-priori, pairs only).

Items below the support threshold cannot be in a frequent pair, so they are
removed from every basket first (one partial-aggregated count per item and a
semi join). Pairs are then formed inside each pruned basket with array
functions - no self join, no shuffle of baskets - and counted with a
partial-aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from keyflow.operators.joins import replicate_if_small
from keyflow.session import checkpoint_dir


def frequent_pairs(baskets: DataFrame, basket: str, item: str, min_support: int) -> DataFrame:
    """``item_a < item_b`` pairs contained in at least ``min_support`` baskets,
    with ``support`` and ``confidence`` = support / baskets holding item_a.

    ``baskets`` has one row per (basket, item) occurrence; repeats of an item
    in a basket count once. The items' counts are checkpointed, as three steps
    need them; baskets drop their repeats while they are put together.
    """
    checkpoint_dir(baskets.sparkSession)
    occ = baskets.where(F.col(item).isNotNull()).select(basket, item)
    item_support = occ.distinct().groupBy(item).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    frequent = item_support.where(F.col("_n") >= min_support)
    # At most (item occurrences / min_support) items can be frequent; the
    # set is replicated to the tasks when its counted size allows.
    kept = occ.join(replicate_if_small(frequent.select(item)), item, "left_semi")
    per_basket = kept.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("_items"))
    n = F.size("_items")
    idx = F.sequence(F.lit(0), n - 1)
    pairs_expr = F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(F.col("_items"), i + 2, n), lambda b: F.struct(F.element_at("_items", i + 1).alias("a"),
                                                               b.alias("b")))))
    pairs = (per_basket.where(n >= 2)
             .select(F.explode(pairs_expr).alias("_p"))
             .groupBy(F.col("_p.a").alias("item_a"), F.col("_p.b").alias("item_b"))
             .agg(F.count(F.lit(1)).alias("support"))
             .where(F.col("support") >= min_support))
    return (pairs.join(item_support.select(F.col(item).alias("item_a"), "_n"), "item_a")
                 .select("item_a", "item_b", "support",
                         (F.col("support") / F.col("_n")).alias("confidence")))
