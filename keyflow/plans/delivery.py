"""Delivery jobs: exactly-once fan-out, keyed sinks, Avro and JSON exports,
taps, and merging changelog batches into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.operators import invoices
from keyflow.plans.feeds import json_shipments
from keyflow.session import scratch_path
from keyflow.sources import avro_files, sinks
from keyflow.sources.topics import read_records, read_topic, read_topic_stream
from keyflow.streaming.jobs import dedup_stream, fanout_rows
from keyflow.streaming.store import KeyedStore, changelog_batch

INVOICES = "pos_invoices"


def exactly_once_invoice_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty and per-item routes from one read of the invoices (the rows
    the exactly-once streaming runner commits together)."""
    inv = read_records(spark, tables_dir, INVOICES,
                       ["StoreID", "InvoiceNumber", "CustomerType", "CustomerCardNo", "TotalAmount",
                        invoices.item_fields("ItemCode", "ItemQty", "TotalValue")])
    return fanout_rows(inv)


def avro_to_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prime-invoice loyalty notifications as JSON text without null fields,
    keyed by card."""
    inv = read_records(spark, tables_dir, INVOICES,
                       ["InvoiceNumber", "CustomerType", "CustomerCardNo", "TotalAmount"])
    notes = invoices.loyalty_notifications(inv)
    return notes.select("msg_offset", F.col("CustomerCardNo").alias("out_key"),
                        sinks.json_without_nulls(["InvoiceNumber", "CustomerCardNo", "TotalAmount",
                                                  "EarnedLoyaltyPoints"]).alias("json"))


def json_to_avro_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment records from the JSON feed written as Avro files and read
    back (the round trip must return the rows unchanged)."""
    rows = json_shipments(spark, tables_dir).select(
        "msg_offset", "InvoiceNumber", "StoreID", "TotalAmount", "DeliveryType",
        "AvroDeliveryAddress", "AvroInvoiceLineItems")
    path = scratch_path(spark, "shipments-avro")
    avro_files.write_avro(rows, path)
    return avro_files.read_avro(spark, path, rows.schema)


def keyed_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty notifications published as (key, value) records to a folder by
    a checkpointed stream, then read back from the committed output."""
    out, ckpt = scratch_path(spark, "loyalty-topic"), scratch_path(spark, "loyalty-topic-ckpt")
    stream = dedup_stream(read_topic_stream(spark, tables_dir, INVOICES))
    notes = invoices.loyalty_notifications(stream)
    records = sinks.keyed_records(notes, "CustomerCardNo",
                                  ["msg_offset", "InvoiceNumber", "CustomerCardNo", "TotalAmount",
                                   "EarnedLoyaltyPoints"])
    sinks.publish(records, out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def stream_tap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice records passed through unchanged while counting records and
    summing amounts on the way (metrics read from the observation)."""
    inv = read_topic(spark, tables_dir, INVOICES, ["msg_offset", "msg_key", "InvoiceNumber", "TotalAmount"])
    tapped, _ = sinks.tap(inv, "invoice_tap", {"records": F.count(F.lit(1)),
                                              "amount": F.sum("TotalAmount")})
    return tapped


def changelog_upsert_merge(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Replay the employee changelog in ``batches`` offset ranges, merging
    each into a stored current table; returns the stored table's live rows."""
    log = read_topic(spark, tables_dir, "employee_changes", ["msg_offset", "msg_key", "value"])
    bounds = log.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    store = KeyedStore(spark, scratch_path(spark, "employees-table"), "msg_key", "msg_offset")
    if bounds[0] is not None:
        lo, hi = int(bounds[0]), int(bounds[1])
        step = max(1, -(-(hi - lo + 1) // batches))
        for i, start in enumerate(range(lo, hi + 1, step)):
            part = log.where((F.col("msg_offset") >= start) & (F.col("msg_offset") < start + step))
            store.apply(changelog_batch(part, value_cols=["id", "name", "department", "salary"]), i)
    current = store.read()
    if current is None:
        return spark.createDataFrame([], "msg_key string, msg_offset bigint, id string, name string, "
                                         "department string, salary int")
    return current.select("msg_key", "msg_offset", "id", "name", "department", "salary")
