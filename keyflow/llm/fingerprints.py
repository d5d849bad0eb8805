"""SimHash fingerprints, their likeness, and search within a Hamming radius.

Every different word of a text votes on 128 bits; the weight of its votes
grows with its length, as long words tell texts apart and short ones are
mostly grammar. A fingerprint holds the signs of the sums, so the share of
equal bits follows the angle between two texts' weighted word sets.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keyflow.llm.tables import read_documents, small, written

# Four sums of 16 bits share a number; 1,024 words of weight 36 at most fit in.
_LANES = 0x0001000100010001
_PAIRS = 0x0000FFFF0000FFFF
_RUN_BITS = 10
_HEAVIEST = 6
_DOCUMENTS_A_BLOCK = 1024


def _vote(word: Column, half: int, step: int) -> Column:
    return F.shiftrightunsigned(word, step).bitwiseAND(F.lit(_LANES)) * F.col("weight")


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and the fingerprint's two halves ``high`` and ``low`` for each distinct ``keys``.

    White space splits words and case doesn't count. A text without words has
    no votes, and its fingerprint is all zeros.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"))
    length = F.least(F.length("word"), F.lit(_HEAVIEST)).cast("long")
    terms = (texts.select(*keys, F.posexplode(words).alias("at", "word"))
             .select(*keys, F.shiftright("at", _RUN_BITS).alias("run"), (length * length).alias("weight"),
                     F.xxhash64("word").alias("h0"), F.xxhash64("word", F.lit(1)).alias("h1")))
    slots = [(half, step) for half in (0, 1) for step in range(16)]
    runs = terms.groupBy(*keys, "run").agg(F.sum("weight").alias("total"), *(
        F.sum(_vote(F.col(f"h{half}"), half, step)).alias(f"v{half}_{step}") for half, step in slots))
    sums = runs.groupBy(*keys).agg(F.sum("total").alias("total"), *(
        F.sum(F.shiftrightunsigned(f"v{half}_{step}", 16 * odd).bitwiseAND(F.lit(_PAIRS))).alias(f"s{half}_{step}_{odd}")
        for half, step in slots for odd in (0, 1)))

    def bits(half: int) -> Column:
        votes = ((step + 16 * lane, F.shiftrightunsigned(f"s{half}_{step}_{lane % 2}", 32 * (lane // 2))
                  .bitwiseAND(F.lit(0xFFFFFFFF))) for step in range(16) for lane in range(4))
        signs = (F.when(2 * count > F.col("total"), F.lit((1 << bit) - (1 << 64) * (bit == 63))).otherwise(F.lit(0))
                 for bit, count in votes)
        return reduce(Column.bitwiseOR, signs)

    return sums.select(*keys, bits(0).alias("high"), bits(1).alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def within_radius(prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints (``high``, ``low``) that differ in at most ``radius`` bits.

    The 128 bits are cut into ``radius + 1`` blocks at bit borders, of which near
    fingerprints have at least one in common; one table per block brings it to
    the front as the join key. Equal fingerprints count as one. Returns
    ``high, low, other_high, other_low``, each pair once, smaller first.
    """
    one = prints.select("high", "low").where("high is not null").distinct()
    if radius > 31:
        raise ValueError("the radius must be below 32")
    borders = [at * 128 // (radius + 1) for at in range(radius + 2)]
    signed = lambda bits: F.lit(bits - (1 << 64) * (bits >> 63))
    masks = [(1 << end) - (1 << start) for start, end in zip(borders, borders[1:])]
    tables = one.select("high", "low", F.posexplode(F.array(*(
        F.struct(F.col("high").bitwiseAND(signed(mask >> 64)).alias("high_bits"),
                 F.col("low").bitwiseAND(signed(mask & (1 << 64) - 1)).alias("low_bits"))
        for mask in masks))).alias("table", "block"))
    others = tables.withColumnsRenamed({"high": "other_high", "low": "other_low"})
    near = distance((F.col("high"), F.col("low")), (F.col("other_high"), F.col("other_low"))) <= radius
    smaller = F.struct("high", "low") < F.struct("other_high", "other_low")
    return (tables.join(others, ["table", "block"]).where(smaller & near)
            .select("high", "low", "other_high", "other_low").distinct())


def _with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_key`` of the next row in descending ``doc_id`` (after the last: the first).

    Rows are cut into blocks of neighbouring ids. A block gets a copy of the
    row that follows it, so each looks up its neighbours alone and no text
    moves twice.
    """
    low, high, n = docs.selectExpr("min(doc_id)", "max(doc_id)", "count(*)").first()
    width = max(1, ((high or 0) - (low or 0) + 1) * _DOCUMENTS_A_BLOCK // max(n, 1))
    block = F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / width), F.lit(-1)).cast("long")
    rows = docs.select(block.alias("block"), F.lit(1).alias("own"), "doc_id", "key", "text")
    order = Window.orderBy("block")
    lasts = rows.groupBy("block").agg(F.max(F.struct("doc_id", "key")).alias("last"))
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lasts = lasts.select(F.col("block").alias("for_block"),
                         F.coalesce(F.lag("last").over(order), F.last("last").over(every))["key"].alias("key"))
    lasts = small(written(lasts, "block-borders"))
    borders = (rows.select("doc_id", "key", "text").join(lasts, "key").dropDuplicates(["for_block"])
               .select(F.col("for_block").alias("block"), F.lit(0).alias("own"), "doc_id", "key", "text"))
    within = Window.partitionBy("block").orderBy("own", "doc_id", "key")
    return (rows.unionByName(borders)
            .withColumns({"next_text": F.lag("text").over(within), "next_key": F.lag("key").over(within)})
            .where("own = 1").select("doc_id", "key", "text", "next_text", "next_key"))


def fingerprint_report(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Fingerprint each text and a copy whose second half comes from the next text.

    Likeness is the share of equal bits. ``n_near`` is the number of other
    fingerprints within ``radius`` bits. Null texts count as empty. Rows equal
    in id and text are reported once; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    n_chars = F.length("text").cast("long")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    both = (_with_next(texts).select("doc_id", "key", "next_key", n_chars.alias("n_chars"), "text", edited.alias("edited"))
            .select("doc_id", "key", "next_key", "n_chars", F.unhex(F.sha2(F.col("edited").cast("binary"), 256)).alias("edited_sha256"),
                    F.posexplode(F.array("text", "edited")).alias("version", "text")))
    keys = ["doc_id", "key", "next_key", "n_chars", "edited_sha256"]
    prints = fingerprints(both, [*keys, "version"], "text")
    prints = written(prints.groupBy(*keys).agg(*(
        F.max(F.when(F.col("version") == version, F.col(part))).alias(name)
        for version, part, name in ((0, "high", "high"), (0, "low", "low"), (1, "high", "edited_high"),
                                    (1, "low", "edited_low")))), "fingerprints")
    pairs = within_radius(prints, radius)
    near = (pairs.select("high", "low").unionByName(pairs.select(F.col("other_high").alias("high"),
                                                                 F.col("other_low").alias("low")))
            .groupBy("high", "low").agg(F.count("*").alias("n_near")))
    following = prints.select(F.col("key").alias("next_key"), F.col("high").alias("next_high"),
                              F.col("low").alias("next_low")).dropDuplicates(["next_key"])
    own = (F.col("high"), F.col("low"))
    likeness = lambda kind: 1 - distance(own, (F.col(f"{kind}_high"), F.col(f"{kind}_low"))) / 128
    return (prints.join(following, "next_key").join(near, ["high", "low"], "left")
            .select("doc_id", "n_chars", F.lower(F.hex("edited_sha256")).alias("edited_sha256"), as_text(*own).alias("fingerprint"),
                    as_text(F.col("edited_high"), F.col("edited_low")).alias("edited_fingerprint"),
                    likeness("edited").alias("near_edited"), likeness("next").alias("near_next"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the documents table."""
    return fingerprint_report(read_documents(spark, tables_dir))
