"""Reading topic dumps as keyed records, in batch or as a file stream.

A topic dump is a Parquet table whose rows are messages: ``msg_offset``
(arrival order; redelivered copies repeat it with identical rows),
``msg_partition``, ``msg_key`` (nullable), ``msg_time`` (broker time) and a
payload. Column selection happens before anything else so that Catalyst
prunes the Parquet scan (nested fields included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from keyflow.functions.times import utc_message_time
from keyflow.session import table_path


def _normalise_time(df: DataFrame) -> DataFrame:
    if "msg_time" in df.columns and dict(df.dtypes)["msg_time"] == "timestamp_ntz":
        df = df.withColumn("msg_time", utc_message_time(df["msg_time"]))
    return df


def read_topic(spark: SparkSession, tables_dir: str, name: str,
               columns: list | None = None) -> DataFrame:
    """Read one topic dump, keeping duplicates (every message as stored).

    ``columns`` (names or Column expressions) restricts the read; nested
    fields referenced by the expressions are all the scan reads.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns:
        df = df.select(*columns)
    return _normalise_time(df)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``msg_offset``: redelivered copies are identical, keep one.

    Because copies repeat the whole row, removing duplicate rows is the same
    as keeping one row per offset. ``distinct`` plans as a hash aggregate with
    no aggregation buffer (``dropDuplicates`` on one column needs a
    sort-based aggregate to carry the other columns), and its map-side
    partial step shrinks even a message redelivered millions of times to one
    row per map task before the shuffle.
    """
    if any(isinstance(f.dataType, T.MapType) for f in df.schema.fields):
        return df.dropDuplicates(["msg_offset"])
    return df.distinct()


def read_records(spark: SparkSession, tables_dir: str, name: str,
                 columns: list | None = None) -> DataFrame:
    """Read a topic dump with redelivered copies removed.

    Project before deduplicating: only the listed columns (names or Column
    expressions) are read and shuffled.
    """
    cols = None
    if columns is not None:
        cols = ["msg_offset"] + [c for c in columns if not (isinstance(c, str) and c == "msg_offset")]
    return distinct_records(read_topic(spark, tables_dir, name, cols))


def read_topic_stream(spark: SparkSession, folder: str, name: str | None = None,
                      max_files_per_trigger: int | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder of topic dump files as a stream with a declared schema.

    ``name`` selects the topic inside ``folder``: the file ``<name>.parquet``
    or the files in a folder of that name, and files ``<name>-<part>.parquet``
    that arrive one by one. A streaming source needs its schema up front: pass
    ``schema`` (required while the folder is still empty), or it is taken
    from the files already present.
    """
    path = f"{folder.rstrip('/')}/{name}{{.parquet,-*.parquet}}" if name else folder
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _normalise_time(reader.parquet(path))
