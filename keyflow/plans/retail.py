"""Retail invoice jobs over the decoded point-of-sale invoice topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.operators import aggregates, invoices, records
from keyflow.schemas import INVOICE_FIELDS
from keyflow.functions.times import epoch_day, millis_to_timestamp, positive_millis
from keyflow.session import scratch_path
from keyflow.sources.sinks import write_grouped_by_key
from keyflow.sources.topics import read_records, read_topic

TOPIC = "pos_invoices"

# Shared DuckDB fragment: one row per offset (redelivered copies removed).
_DISTINCT = "(SELECT DISTINCT ON (msg_offset) * FROM pos_invoices)"


def loyalty_points_reducer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running loyalty total per prime card: the latest invoice's notification
    with points summed over all of the card's invoices."""
    inv = read_records(spark, tables_dir, TOPIC,
                       ["InvoiceNumber", "CustomerType", "CustomerCardNo", "TotalAmount"])
    notes = invoices.loyalty_notifications(inv)
    return aggregates.loyalty_running_total(notes)


LOYALTY_POINTS_REDUCER_SQL = f"""
SELECT CustomerCardNo, InvoiceNumber, TotalAmount, TotalAmount * 0.02 AS EarnedLoyaltyPoints,
       total AS TotalLoyaltyPoints
FROM (SELECT *, sum(TotalAmount * 0.02) OVER (PARTITION BY CustomerCardNo) AS total,
             row_number() OVER (PARTITION BY CustomerCardNo ORDER BY msg_offset DESC) AS rn
      FROM {_DISTINCT} WHERE lower(CustomerType) = 'prime' AND CustomerCardNo IS NOT NULL)
WHERE rn = 1
"""


def invoice_filter(spark: SparkSession, tables_dir: str, mode: str = "prime") -> DataFrame:
    """Prime-customer invoices (or home deliveries with ``mode='home'``)."""
    inv = read_records(spark, tables_dir, TOPIC, ["InvoiceNumber", "CustomerType", "DeliveryType"])
    return invoices.invoice_filter(inv, mode).select(
        "msg_offset", "InvoiceNumber", "CustomerType", "DeliveryType")


INVOICE_FILTER_SQL = f"""
SELECT msg_offset, InvoiceNumber, CustomerType, DeliveryType FROM {_DISTINCT}
WHERE lower(CustomerType) = 'prime'
"""


def loyalty_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One loyalty notification per prime invoice (2 % of the amount)."""
    inv = read_records(spark, tables_dir, TOPIC,
                       ["InvoiceNumber", "CustomerType", "CustomerCardNo", "TotalAmount"])
    return invoices.loyalty_notifications(inv)


LOYALTY_NOTIFICATIONS_SQL = f"""
SELECT msg_offset, InvoiceNumber, CustomerCardNo, TotalAmount, TotalAmount * 0.02 AS EarnedLoyaltyPoints
FROM {_DISTINCT} WHERE lower(CustomerType) = 'prime'
"""


def mask_invoice_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices without personal data (card always; address line and phone of
    home deliveries)."""
    inv = read_records(spark, tables_dir, TOPIC,
                       ["InvoiceNumber", "CustomerCardNo", "DeliveryType", "DeliveryAddress"])
    return invoices.mask_invoice_pii(inv).select(
        "msg_offset", "InvoiceNumber", "CustomerCardNo", "DeliveryType", "DeliveryAddress")


def shipment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-delivery invoices reshaped into shipment records, unmasked."""
    inv = read_records(spark, tables_dir, TOPIC, INVOICE_FIELDS)
    return invoices.shipment_records(inv).select(
        "msg_offset", "InvoiceNumber", "CreatedTime", "StoreID", "CustomerCardNo", "TotalAmount",
        "NumberOfItems", "DeliveryType", "AvroDeliveryAddress", "AvroInvoiceLineItems")


def flatten_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One masked record per invoice line item."""
    inv = read_records(spark, tables_dir, TOPIC, invoices.FLAT_ITEM_COLUMNS[:7]
                       + ["DeliveryAddress", "InvoiceLineItems"])
    return invoices.flatten_line_items(inv)


FLATTEN_LINE_ITEMS_SQL = f"""
SELECT msg_offset, InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType,
       CASE WHEN lower(DeliveryType) = 'home-delivery' THEN DeliveryAddress.City END AS City,
       CASE WHEN lower(DeliveryType) = 'home-delivery' THEN DeliveryAddress.State END AS State,
       CASE WHEN lower(DeliveryType) = 'home-delivery' THEN DeliveryAddress.PinCode END AS PinCode,
       it.ItemCode, it.ItemDescription, it.ItemPrice, it.ItemQty, it.TotalValue
FROM (SELECT *, unnest(InvoiceLineItems) AS it FROM {_DISTINCT})
"""


def filter_not(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All invoices except take-away ones (null delivery types stay)."""
    inv = read_records(spark, tables_dir, TOPIC, ["InvoiceNumber", "DeliveryType"])
    return invoices.filter_not(inv).select("msg_offset", "InvoiceNumber", "DeliveryType")


FILTER_NOT_SQL = f"""
SELECT msg_offset, InvoiceNumber, DeliveryType FROM {_DISTINCT}
WHERE NOT coalesce(lower(DeliveryType) = 'takeaway', false)
"""


def flat_map_rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per line item keyed by its item code."""
    inv = read_records(spark, tables_dir, TOPIC,
                       ["InvoiceNumber", "StoreID", invoices.item_fields("ItemCode", "ItemQty", "TotalValue")])
    return records.flat_map_rekey(inv, "InvoiceLineItems", "ItemCode", ["ItemQty", "TotalValue"]) \
        .select("msg_offset", "position", "out_key", "InvoiceNumber", "StoreID", "ItemQty", "TotalValue")


FLAT_MAP_REKEY_SQL = f"""
SELECT msg_offset, CAST(pos AS INTEGER) AS position, InvoiceLineItems[pos].ItemCode AS out_key,
       InvoiceNumber, StoreID, InvoiceLineItems[pos].ItemQty AS ItemQty,
       InvoiceLineItems[pos].TotalValue AS TotalValue
FROM (SELECT *, unnest(range(1, len(InvoiceLineItems) + 1)) AS pos FROM {_DISTINCT})
"""


def repartition_by_key(spark: SparkSession, tables_dir: str, num_partitions: int = 16) -> DataFrame:
    """Every invoice record (copies included), written so that all records of one key share a file, and read back."""
    inv = read_topic(spark, tables_dir, TOPIC, ["msg_offset", "msg_key", "InvoiceNumber"])
    path = scratch_path(spark, "invoices-by-key")
    write_grouped_by_key(inv, path, num_partitions)
    return spark.read.schema(inv.schema).parquet(path)


REPARTITION_BY_KEY_SQL = "SELECT msg_offset, msg_key, InvoiceNumber FROM pos_invoices"


def assemble_invoices_from(headers: DataFrame, lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Nested invoices with computed item values, totals and taxes."""
    return invoices.assemble_invoices(headers, lines, addresses)


def invoice_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice's stated counts, totals and taxes checked against its items."""
    inv = read_records(spark, tables_dir, TOPIC,
                       ["InvoiceNumber", "NumberOfItems", "TotalAmount", "TaxableAmount",
                        "CGST", "SGST", "CESS", invoices.item_fields("TotalValue")])
    return invoices.consistency_check(inv).select("msg_offset", "InvoiceNumber", "valid", "reasons")


INVOICE_CONSISTENCY_CHECK_SQL = f"""
WITH s AS (SELECT *, list_reduce(list_prepend(0.0::DOUBLE, list_transform(InvoiceLineItems, lambda x: x.TotalValue)),
                                 lambda a, b: a + b) AS item_sum FROM {_DISTINCT}),
r AS (SELECT msg_offset, InvoiceNumber, concat_ws(',',
        CASE WHEN coalesce(NumberOfItems <> len(InvoiceLineItems), true) THEN 'count' END,
        CASE WHEN coalesce(abs(TotalAmount - item_sum) > 0.01, true) THEN 'total' END,
        CASE WHEN coalesce(abs(TaxableAmount - TotalAmount) > 0.01, true) THEN 'taxable' END,
        CASE WHEN coalesce(abs(CGST - TotalAmount * 0.025) > 0.01, true)
               OR coalesce(abs(SGST - TotalAmount * 0.025) > 0.01, true)
               OR coalesce(abs(CESS - TotalAmount * 0.00125) > 0.01, true) THEN 'tax' END) AS reasons
      FROM s)
SELECT msg_offset, InvoiceNumber, reasons = '' AS valid, reasons FROM r
"""


def invoice_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival per invoice number, with the number of copies seen."""
    inv = read_topic(spark, tables_dir, TOPIC, ["msg_offset", "InvoiceNumber", "StoreID", "TotalAmount"])
    return invoices.first_arrivals(inv, ["msg_offset", "StoreID", "TotalAmount"]) \
        .select("InvoiceNumber", "msg_offset", "StoreID", "TotalAmount", "copies")


INVOICE_DEDUP_SQL = """
SELECT InvoiceNumber, msg_offset, StoreID, TotalAmount, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY InvoiceNumber ORDER BY msg_offset) AS rn,
         count(DISTINCT msg_offset) OVER (PARTITION BY InvoiceNumber) AS copies
  FROM pos_invoices WHERE InvoiceNumber IS NOT NULL) WHERE rn = 1
"""


def _first_arrivals(spark: SparkSession, tables_dir: str, columns: list[str],
                    with_items_sold: bool = False) -> DataFrame:
    """First arrival per invoice number with the given columns; with
    ``with_items_sold`` also ``items_sold`` (sum of item quantities), derived
    per row before the aggregation so only quantities are read and shuffled."""
    inv = read_topic(spark, tables_dir, TOPIC,
                     ["msg_offset", "InvoiceNumber", *columns, *(["InvoiceLineItems"] if with_items_sold else [])])
    cols = ["msg_offset", *columns]
    if with_items_sold:
        inv = inv.withColumn("items_sold", invoices.item_quantity(F.col("InvoiceLineItems"))).drop("InvoiceLineItems")
        cols.append("items_sold")
    return invoices.first_arrivals(inv, cols)


def store_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices, revenue and items per store and UTC day, duplicates removed."""
    first = _first_arrivals(spark, tables_dir, ["StoreID", "CreatedTime", "TotalAmount"], with_items_sold=True)
    return (first.where((F.col("CreatedTime") > 0) & F.col("StoreID").isNotNull())
            .groupBy("StoreID", epoch_day(F.col("CreatedTime")).alias("day"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.coalesce(F.sum("TotalAmount"), F.lit(0.0)).alias("revenue"),
                 F.sum("items_sold").alias("items")))


_FIRST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY InvoiceNumber ORDER BY msg_offset) AS rn
            FROM pos_invoices WHERE InvoiceNumber IS NOT NULL) WHERE rn = 1)"""
_ITEM_QTY = "coalesce(list_sum(list_transform(InvoiceLineItems, lambda x: coalesce(x.ItemQty, 0)::BIGINT)), 0)"

STORE_DAILY_REVENUE_SQL = f"""
SELECT StoreID, CAST(epoch_ms(CreatedTime) AS DATE) AS day, count(*) AS invoices,
       coalesce(sum(TotalAmount), 0) AS revenue, sum({_ITEM_QTY}) AS items
FROM {_FIRST} WHERE CreatedTime > 0 AND StoreID IS NOT NULL GROUP BY ALL
"""


def top_products_per_store(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products per store by quantity."""
    inv = read_records(spark, tables_dir, TOPIC, ["StoreID", invoices.item_fields("ItemCode", "ItemQty")])
    items = (inv.where(F.col("StoreID").isNotNull())
             .select("StoreID", F.explode("InvoiceLineItems").alias("it"))
             .where(F.col("it.ItemCode").isNotNull())
             .groupBy("StoreID", F.col("it.ItemCode").alias("ItemCode"))
             .agg(F.coalesce(F.sum(F.col("it.ItemQty").cast("long")), F.lit(0).cast("long")).alias("qty")))
    ranked = aggregates.top_k_per_group(items, ["StoreID"], k, [F.col("qty").desc(), F.col("ItemCode").asc()])
    return ranked.select("StoreID", "rank", "ItemCode", "qty")


TOP_PRODUCTS_PER_STORE_SQL = f"""
SELECT StoreID, CAST(rank AS INTEGER) AS rank, ItemCode, qty FROM (
  SELECT StoreID, ItemCode, qty, row_number() OVER (PARTITION BY StoreID ORDER BY qty DESC, ItemCode) AS rank
  FROM (SELECT StoreID, it.ItemCode AS ItemCode, coalesce(sum(it.ItemQty), 0) AS qty
        FROM (SELECT StoreID, unnest(InvoiceLineItems) AS it FROM {_DISTINCT} WHERE StoreID IS NOT NULL)
        WHERE it.ItemCode IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: invoices, spend, first and last purchase, home-delivery share."""
    first = _first_arrivals(spark, tables_dir, ["CustomerCardNo", "TotalAmount", "CreatedTime", "DeliveryType"])
    t = positive_millis(F.col("CreatedTime"))
    return (first.where(F.col("CustomerCardNo").isNotNull())
            .groupBy("CustomerCardNo")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.coalesce(F.sum("TotalAmount"), F.lit(0.0)).alias("spend"),
                 millis_to_timestamp(F.min(t)).alias("first_time"),
                 millis_to_timestamp(F.max(t)).alias("last_time"),
                 F.avg(invoices.is_home_delivery().cast("double")).alias("home_share")))


CUSTOMER_SPEND_SUMMARY_SQL = f"""
SELECT CustomerCardNo, count(*) AS invoices, coalesce(sum(TotalAmount), 0) AS spend,
       epoch_ms(min(CASE WHEN CreatedTime > 0 THEN CreatedTime END)) AS first_time,
       epoch_ms(max(CASE WHEN CreatedTime > 0 THEN CreatedTime END)) AS last_time,
       avg(CASE WHEN coalesce(lower(DeliveryType) = 'home-delivery', false) THEN 1.0 ELSE 0.0 END) AS home_share
FROM {_FIRST} WHERE CustomerCardNo IS NOT NULL GROUP BY ALL
"""


def delivery_state_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-delivery invoices and items per state and city, as sent."""
    first = _first_arrivals(spark, tables_dir, ["DeliveryType", "DeliveryAddress"], with_items_sold=True)
    return (first.where(invoices.is_home_delivery() & F.col("DeliveryAddress").isNotNull())
            .groupBy(F.col("DeliveryAddress.State").alias("State"), F.col("DeliveryAddress.City").alias("City"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("items_sold").alias("items")))


DELIVERY_STATE_DEMAND_SQL = f"""
SELECT DeliveryAddress.State AS State, DeliveryAddress.City AS City, count(*) AS invoices,
       sum({_ITEM_QTY}) AS items
FROM {_FIRST} WHERE lower(DeliveryType) = 'home-delivery' AND DeliveryAddress IS NOT NULL GROUP BY ALL
"""


MASK_INVOICE_PII_SQL = f"""
SELECT msg_offset, InvoiceNumber, NULL::VARCHAR AS CustomerCardNo, DeliveryType,
       CASE WHEN lower(DeliveryType) = 'home-delivery' AND DeliveryAddress IS NOT NULL
            THEN struct_pack(AddressLine := NULL::VARCHAR, City := DeliveryAddress.City,
                             State := DeliveryAddress.State, PinCode := DeliveryAddress.PinCode,
                             ContactNumber := NULL::VARCHAR)
            ELSE DeliveryAddress END AS DeliveryAddress
FROM {_DISTINCT}
"""

SHIPMENT_RECORDS_SQL = f"""
SELECT msg_offset, InvoiceNumber, CreatedTime, StoreID, CustomerCardNo, TotalAmount, NumberOfItems, DeliveryType,
       DeliveryAddress AS AvroDeliveryAddress, InvoiceLineItems AS AvroInvoiceLineItems
FROM {_DISTINCT} WHERE lower(DeliveryType) = 'home-delivery'
"""

EXACTLY_ONCE_INVOICE_FANOUT_SQL = f"""
SELECT 'loyalty' AS route, msg_offset, CustomerCardNo AS out_key, InvoiceNumber, NULL::VARCHAR AS ItemCode,
       NULL::INTEGER AS ItemQty, NULL::DOUBLE AS TotalValue, TotalAmount * 0.02 AS EarnedLoyaltyPoints
FROM {_DISTINCT} WHERE lower(CustomerType) = 'prime'
UNION ALL
SELECT 'items', msg_offset, StoreID, InvoiceNumber, it.ItemCode, it.ItemQty, it.TotalValue, NULL
FROM (SELECT *, unnest(InvoiceLineItems) AS it FROM {_DISTINCT})
"""

STREAM_TAP_SQL = "SELECT msg_offset, msg_key, InvoiceNumber, TotalAmount FROM pos_invoices"
