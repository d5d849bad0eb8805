"""Jobs over the raw JSON invoice feed and the raw XML order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.operators import invoices, records
from keyflow.schemas import INVOICE_FIELDS
from keyflow.sources import xml_feed
from keyflow.sources.json_feed import parse_invoice_json
from keyflow.sources.topics import read_records

JSON_TOPIC = "invoice_json_feed"
XML_TOPIC = "xml_order_feed"


def parsed_json_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON feed, one row per offset, with ``status`` and typed fields."""
    feed = read_records(spark, tables_dir, JSON_TOPIC, ["msg_key", "value"])
    return parse_invoice_json(feed)


def json_invoice_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed nested invoices from the raw JSON feed with a status per record."""
    parsed = parsed_json_invoices(spark, tables_dir)
    return parsed.select("msg_offset", "status", "InvoiceNumber", "CreatedTime", "StoreID",
                         "CustomerType", "CustomerCardNo", "TotalAmount", "NumberOfItems",
                         "PaymentMethod", "DeliveryType", "DeliveryAddress", "InvoiceLineItems")


def json_invoice_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole JSON invoice job; returns the masked per-item records of every
    parsed invoice (shipments, notifications and the quarantine are written
    by the streaming runner)."""
    # Invalid records carry null item lists, so flattening alone drops them;
    # no status filter is needed (it would be pushed below the deduplication
    # and parse every document again).
    parsed = parsed_json_invoices(spark, tables_dir)
    return invoices.flatten_line_items(invoices.mask_invoice_pii(parsed))


def merge_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoices and parsed JSON invoices as one stream, duplicates kept."""
    cols = ["InvoiceNumber", "StoreID", "CreatedTime", "TotalAmount"]
    typed = read_records(spark, tables_dir, "pos_invoices", cols)
    parsed = parsed_json_invoices(spark, tables_dir).where(F.col("status") == "ok") \
        .select("msg_offset", *cols)
    return records.merge_streams(typed=typed, json=parsed).select("source", "msg_offset", *cols)


def json_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment records computed from the parsed JSON feed."""
    parsed = parsed_json_invoices(spark, tables_dir).where(F.col("status") == "ok")
    return invoices.shipment_records(parsed.select("msg_offset", *INVOICE_FIELDS))


def parsed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The XML feed, one row per offset, parsed, tagged and routed."""
    feed = read_records(spark, tables_dir, XML_TOPIC, ["msg_key", "value"])
    return xml_feed.route_orders(xml_feed.order_tag(xml_feed.parse_orders(feed)))


def xml_order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders (id, ordering party, ship-to, items) from raw XML."""
    feed = read_records(spark, tables_dir, XML_TOPIC, ["value"])
    return xml_feed.parse_orders(feed).select("msg_offset", "parsed", "orderId", "orderBy", "shipTo",
                                              F.col("item"))


def order_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw order wrapped in an envelope with raw key, raw text and tag."""
    o = parsed_orders(spark, tables_dir)
    return o.select("msg_offset", F.col("msg_key").alias("xmlOrderKey"),
                    F.col("value").alias("xmlOrderValue"), "orderTag",
                    F.when(F.col("orderTag") != xml_feed.PARSE_ERROR, F.col("orderId")).alias("orderId"))


def dead_letter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid order envelopes keyed by their tag, raw text kept."""
    o = order_validation(spark, tables_dir)
    return o.where(F.col("orderTag") != xml_feed.VALID_ORDER).select(
        "msg_offset", F.col("orderTag").alias("out_key"), "xmlOrderValue", "orderId")


def xml_order_router(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order routed to exactly one output: india, abroad or error."""
    o = parsed_orders(spark, tables_dir)
    return o.select("msg_offset", "route", "out_key", "orderTag")


def order_sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and amount per ship-to country (ignoring case) and item title, over valid orders.

    An order that is sent again counts once, as it first came. Orders without
    an id and items without title, quantity or price are left out.
    """
    valid = parsed_orders(spark, tables_dir).where((F.col("orderTag") == xml_feed.VALID_ORDER) & F.col("orderId").isNotNull())
    first = valid.groupBy("orderId").agg(
        F.min_by(F.struct(F.lower("shipTo.country").alias("country"), "item"), "msg_offset").alias("first"))
    items = (first.select("orderId", "first.country", F.inline("first.item"))
             .where(F.col("title").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()))
    per_order = items.groupBy("country", "title", "orderId").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price").cast("double")).alias("amount"))
    return per_order.groupBy("country", "title").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("amount").alias("amount"))
