"""Mixing sources to target weights by pivotal dependent rounding.

A source's target over its size is the copy rate of its documents: every
document is taken that many times, rounded down, and the remaining fraction
decides on one more copy. Rounding pairs two fractions at a time and moves
words from one to the other, in a random direction that keeps both expected
values, until one of them is whole. The words taken so far never change, so a
source misses its target by less than one document.

The pairing runs as a reduction tree: groups of a few hundred documents are
rounded side by side, each leaving one fraction, and the left-over fractions
are grouped again until one is left for a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keyflow.llm.tables import small, written
from keyflow.session import table_path

GROUP = 256
# An extra copy is drawn as surely as a fraction this close to 0 or 1 allows.
_WHOLE = 1e-12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``target`` of each source (``source``, ``source_size``), one row each, null last.

    Weights repeat over the sources in code-point order. All sizes are shared
    out by weight; no target exceeds ``most`` times its source's size, and what
    a source can't take goes to the others by weight. With sources ordered by
    the level at which they are full, the common level follows from sums over
    the full ones. The table has one row per source name.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    full = F.col("source_size") * most
    by_level = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    levels = sizes.withColumn("weight", weight).withColumn("level", level)
    common = F.max(F.when(full / F.col("weight") >= F.col("level") * (1 - 1e-12), F.col("level")))
    return (levels.withColumn("common", common.over(every))
            .select("source", "source_size", F.least(full, F.col("common") * F.col("weight")).alias("target")))


def _random(*parts: Column | str) -> Column:
    """A number from 0 up to 1 that depends on nothing but the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _pair(state: Column, item: Column, seed: int) -> Column:
    """Move words between the open fraction of ``state`` and ``item`` until one is whole."""
    a, b = state["open"], item
    ratio = a["size"] / b["size"]
    up = F.least(1 - a["part"], b["part"] / ratio)
    down = F.least(a["part"], (1 - b["part"]) / ratio)
    rise = _random(F.lit(seed), a["key"], b["key"]) * (up + down) < down
    change = F.when(rise, up).otherwise(-down)
    a_done = F.when(rise, 1 - a["part"] <= b["part"] / ratio).otherwise(a["part"] <= (1 - b["part"]) / ratio)
    a_part, b_part = a["part"] + change, b["part"] - change * ratio
    whole = F.when(a_done, rise.cast("double")).otherwise((~rise).cast("double"))
    kept = F.when(a_done, b.withField("part", b_part)).otherwise(a.withField("part", a_part))
    done = F.when(a_done, a).otherwise(b).withField("part", whole)
    started = F.struct(kept.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))
    return F.when(a.isNull(), F.struct(item.alias("open"), state["done"].alias("done"))).otherwise(started)


def round_fractions(parts: DataFrame, seed: int) -> DataFrame:
    """Round ``part`` (between 0 and 1) of each ``key`` to 0 or 1, keeping each source's sum of ``size * part``.

    Rows have ``source``, ``key`` (unique), ``size`` (above 0) and ``part``.
    The sum is kept but for the last fraction of a source, which is drawn.
    Long documents are paired first, so that the last one is mostly short.
    """
    item = "struct<size:double,key:bigint,part:double>"
    left, level, results = parts.select("source", F.struct("size", "key", "part").cast(item).alias("item")), 0, []
    while True:
        counts = left.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
        last = (counts.agg(F.max("groups")).first()[0] or 1) == 1
        grouped = (left.join(counts, left["source"].eqNullSafe(counts["source"])).drop(counts["source"])
                   .groupBy("source", F.pmod(F.xxhash64(F.lit(seed + level), "item.key"), "groups").alias("group"))
                   .agg(F.reverse(F.array_sort(F.collect_list("item"))).alias("items")))
        start = F.struct(F.lit(None).cast(item).alias("open"), F.array().cast(f"array<{item}>").alias("done"))
        folded = written(grouped.select("source", F.aggregate(
            "items", start, lambda state, x: _pair(state, x, seed)).alias("state")), "mix-fractions")
        results.append(folded.select(F.explode("state.done").alias("item")))
        left = folded.select("source", F.col("state.open").alias("item"))
        if last:
            break
        level += 1
    drawn = (_random(F.lit(seed), "item.key") < F.col("item.part")).cast("double")
    out = left.select(F.col("item").withField("part", drawn).alias("item"))
    for result in results:
        out = out.unionByName(result)
    return out.select("item.key", F.col("item.part").cast("int").alias("extra"))


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """How many copies of each document a mix takes.

    Returns ``key, doc_id, size, source_size, target, copies, taken``, where
    ``size`` counts words and ``key`` is a hash of id, source and size. Null
    texts have no words and are never taken; a null source is a source of its
    own. Rows with the same key share one drawing. The result depends on the
    rows and ``seed`` only, not on their order or partitions; an empty table
    gives an empty result.
    """
    sized = written(docs.select("doc_id", "source", _size().alias("size")), "mix-sizes")
    totals = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part = rate - F.floor(rate)
    part = F.when((part < _WHOLE) | (part > 1 - _WHOLE), 0.0).otherwise(part)
    totals = totals.select(F.col("source").alias("of"), "source_size", "target", part.alias("part"),
                           F.round(rate - part).cast("int").alias("whole"))
    rows = (sized.join(small(written(totals, "mix-targets")), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("key", F.xxhash64("doc_id", "source", "size")))
    parts = rows.where("size > 0 and part > 0").groupBy("source", "key").agg(
        F.sum("size").cast("double").alias("size"), F.first("part").alias("part"))
    extra = round_fractions(parts, seed)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0)
    return (rows.join(extra, "key", "left").withColumn("copies", copies)
            .select("key", "doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixture(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns."""
    copies = mix_sources(docs, seed).where("copies > 0").groupBy("key").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "source", _size()).alias("key"))
    return (rows.join(small(written(copies, "mix-copies")), "key")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document of the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "source")
    return mix_sources(docs).drop("key")
