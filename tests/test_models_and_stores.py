"""Models on built data with a known answer, keyed-store commits, and the
replicated-lookup fallback."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from keyflow.operators import joins
from keyflow.streaming.store import KeyedStore

HOUR = 3_600_000


def test_keyed_store_ignores_uncommitted_versions(spark):
    path = tempfile.mkdtemp(prefix="keyflow-store-")
    store = KeyedStore(spark, path, "k", "o")
    batch = spark.createDataFrame([("a", 1, "x", False), ("b", 2, "y", False)], "k string, o long, v string, _deleted boolean")
    assert store.apply(batch, 0)
    # A version folder whose commit marker was never written (a crash mid-batch).
    spark.createDataFrame([("a", 9, "z", False)], "k string, o long, v string, _deleted boolean") \
        .write.parquet(os.path.join(path, "v=1"))
    assert {r["k"]: r["v"] for r in store.read().collect()} == {"a": "x", "b": "y"}
    stale = spark.createDataFrame([("b", 1, "old", False), ("a", 3, None, True)], "k string, o long, v string, _deleted boolean")
    assert store.apply(stale, 2)
    assert not store.apply(stale, 2)
    assert {r["k"]: r["v"] for r in store.read().collect()} == {"b": "y"}


def test_lookup_join_without_replication_gives_same_rows(spark):
    stream = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 4)], "k string, n int")
    table = spark.createDataFrame([("a", "A"), ("c", "C")], "id string, name string")
    small = joins.lookup_join(stream, table, F.col("k"), "id", "left")
    forced = stream.join(joins.replicate_if_small(table, row_limit=0), F.col("k") == F.col("id"), "left")
    assert sorted(map(tuple, small.select("n", "name").collect()), key=str) == \
        sorted(map(tuple, forced.select("n", "name").collect()), key=str)


def test_checkpoint_folder_comes_from_the_session(spark):
    from keyflow.session import checkpoint_dir, scratch_path
    base = checkpoint_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir")
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second and first.startswith(base.rstrip("/"))
