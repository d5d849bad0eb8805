"""File formats: Avro round trips matched by field name, catalog files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from keyflow.schemas import POS_INVOICE
from keyflow.sources.avro_files import read_avro, write_avro
from keyflow.sources.topics import read_records


def test_avro_invoices_round_trip_by_field_name(spark, sf001):
    inv = read_records(spark, sf001, "pos_invoices", [f.name for f in POS_INVOICE.fields])
    # Written with the fields in reverse order, read back by name in the declared order.
    path = os.path.join(tempfile.mkdtemp(prefix="keyflow-avro-"), "invoices")
    write_avro(inv.select(*reversed(inv.columns)), path)
    back = read_avro(spark, path).select(*inv.columns)
    assert back.schema.simpleString() == inv.schema.simpleString()
    assert back.subtract(inv).count() == 0 and inv.subtract(back).count() == 0


def test_rows_of_a_key_share_one_output_file(spark, sf001):
    from keyflow.plans import retail
    from keyflow.sources.sinks import write_grouped_by_key
    rows = retail.repartition_by_key(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="keyflow-bykey-"), "invoices")
    write_grouped_by_key(rows, path, 8)
    back = spark.read.parquet(path).withColumn("file", F.input_file_name())
    files_per_key = back.groupBy("msg_key").agg(F.countDistinct("file").alias("n"))
    assert files_per_key.where(F.col("n") > 1).count() == 0
    assert back.count() == rows.count() == spark.read.parquet(os.path.join(sf001, "pos_invoices.parquet")).count()
