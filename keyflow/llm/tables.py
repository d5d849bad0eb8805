"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.session import scratch_path, table_path

BROADCAST_BYTES = 64 << 20
PYTHON_BYTES = 4 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents table."""
    return spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """While this holds, actions send about ``PYTHON_BYTES`` at once to Python, however long the rows are."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(PYTHON_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps start from the stored rows, so a lost executor costs one task,
    not the steps before, and Python steps run once.
    """
    path = scratch_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    # Spark deletes the shuffle files of earlier steps once the driver's collector has found their plans unused.
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Mark a stored table for broadcast if its rows are few enough; else the join shuffles."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
