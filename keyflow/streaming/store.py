"""A keyed table persisted under a name, updated batch by batch.

Each applied batch writes a complete new version folder ``v=<batch id>``
and then a commit marker; readers open the newest committed version only,
so they always see a consistent snapshot. A batch whose id is not newer than
the last commit is skipped, which makes ``foreachBatch`` replays after a
restart harmless. Deleted keys are kept as tombstones (with their order
value) so that a stale record arriving later cannot bring a key back.

This is the plain-Parquet stand-in for a table format with MERGE; each
version rewrites the table, which is the price of not having one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


class KeyedStore:
    """Latest-per-key table under ``path`` (a folder on shared storage).

    ``key`` is one column name or a list of them (a composite key).
    """

    def __init__(self, spark: SparkSession, path: str, key, order_col: str,
                 deleted_col: str = "_deleted"):
        self.spark, self.path, self.order_col = spark, path.rstrip("/"), order_col
        self.keys = [key] if isinstance(key, str) else list(key)
        self.deleted_col = deleted_col

    # -- commit bookkeeping (marker files through the Hadoop file system) --
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), jvm

    def committed_versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path + "/_commits")
        if not fs.exists(root):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(root))

    def last_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def _commit(self, version: int) -> None:
        fs, jvm = self._fs()
        marker = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_commits/{version}")
        fs.create(marker, True).close()

    # -- reading and writing --
    def read_all(self) -> DataFrame | None:
        v = self.last_version()
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def read(self) -> DataFrame | None:
        """The current live rows (tombstones removed)."""
        df = self.read_all()
        return None if df is None else df.where(~F.col(self.deleted_col)).drop(self.deleted_col)

    def apply(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge ``batch`` (rows with ``key``, ``order_col`` and
        ``deleted_col``) as version ``batch_id``; False if already applied."""
        last = self.last_version()
        if last is not None and batch_id <= last:
            return False
        current = self.read_all()
        merged = batch if current is None else current.unionByName(batch)
        latest = (merged.groupBy(*self.keys)
                        .agg(F.max_by(F.struct(*[c for c in merged.columns if c not in self.keys]),
                                      F.col(self.order_col)).alias("_r"))
                        .select(*self.keys, "_r.*"))
        latest.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
        self._commit(batch_id)
        return True


def changelog_batch(df: DataFrame, key: str = "msg_key", value_cols: list[str] | None = None,
                    value: str = "value") -> DataFrame:
    """A changelog micro-batch as store rows: latest record per key within
    the batch, with ``_deleted`` for tombstones and flattened value fields."""
    keyed = df.where(F.col(key).isNotNull())
    latest = (keyed.groupBy(key)
                   .agg(F.max_by(F.struct("msg_offset", value), F.col("msg_offset")).alias("_r")))
    if value_cols is None:
        vals = [F.col(f"_r.{value}").alias(value)]
    else:
        vals = [F.col(f"_r.{value}.{c}").alias(c) for c in value_cols]
    return latest.select(key, F.col("_r.msg_offset").alias("msg_offset"), *vals,
                         F.col(f"_r.{value}").isNull().alias("_deleted"))
