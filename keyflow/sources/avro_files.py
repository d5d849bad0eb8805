"""Avro files through Spark's built-in Avro file format.

The short name ``avro`` needs the separately packaged Avro data source to be
registered; the format class itself ships with Spark and is addressed by its
full name, which works for batch and streaming reads and writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from keyflow.schemas import POS_INVOICE

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro files (nested structs and arrays included)."""
    df.write.format(AVRO_FORMAT).mode(mode).save(path)


def read_avro(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read Avro files; with ``schema`` fields are matched by name."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Invoices with their ``msg_offset`` from Avro files, typed by the declared schema, whatever the order of their fields."""
    return read_avro(spark, path, T.StructType([T.StructField("msg_offset", T.LongType()), *POS_INVOICE.fields]))
