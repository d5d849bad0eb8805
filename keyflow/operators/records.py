"""Record-level stream operators: re-keying, one-to-many, merging,
text mapping and placement by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from keyflow.functions.text import java_space_split


def rekey(df: DataFrame, new_key: Column, old_key: str = "msg_key") -> DataFrame:
    """Replace the record key; the old key is kept as ``old_key``."""
    return df.withColumn("old_key", F.col(old_key)).withColumn("new_key", new_key)


def flat_map_rekey(df: DataFrame, items: str, key_field: str, fields: list[str]) -> DataFrame:
    """One record per element of the array column ``items``, keyed by the
    element's ``key_field``, with a 1-based ``position``. Empty arrays give
    no records."""
    base = [c for c in df.columns if c != items]
    exploded = df.select(*base, F.posexplode(items).alias("_pos", "_el"))
    return exploded.select(*base, (F.col("_pos") + 1).cast("int").alias("position"),
                           F.col(f"_el.{key_field}").alias("out_key"),
                           *[F.col(f"_el.{f}").alias(f) for f in fields])


def merge_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams by column name, tagging each row with its
    ``source`` name; duplicates across streams are kept."""
    tagged = [df.withColumn("source", F.lit(name)) for name, df in streams.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def uppercase_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Full Unicode upper case of the value (``'ß'`` becomes ``'SS'``)."""
    return df.withColumn("value_upper", F.upper(F.col(value)))


def tokenize(df: DataFrame, value: str = "value", with_position: bool = False) -> DataFrame:
    """Lower-case each line and split it on single spaces (Java semantics);
    one row per token, punctuation kept."""
    tokens = java_space_split(F.lower(F.col(value)))
    keep = [c for c in df.columns if c != value]
    if with_position:
        return df.select(*keep, F.posexplode(tokens).alias("_pos", "word")) \
                 .withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")
    return df.select(*keep, F.explode(tokens).alias("word"))


def repartition_by_key(df: DataFrame, num_partitions: int, key: str = "msg_key") -> DataFrame:
    """Hash-place records so that all rows of a key (nulls as one group) share
    a partition; a following write keeps one key per output file group."""
    return df.repartition(num_partitions, F.col(key))
