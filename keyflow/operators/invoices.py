"""Point-of-sale invoice operators: filters, notifications, masking,
shipments, per-item records, assembly, validation and deduplication.

Every operator is a narrow (row-local) transformation unless stated, so a
chain of them compiles to one whole-stage-codegen span after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from keyflow.functions.labels import matches_label
from keyflow.schemas import INVOICE_FIELDS

# Label values and rates fixed by the invoice format.
PRIME = "prime"
HOME_DELIVERY = "home-delivery"
TAKEAWAY = "takeaway"
LOYALTY_RATE = 0.02
CGST_RATE = 0.025
SGST_RATE = 0.025
CESS_RATE = 0.00125

ITEM_FIELDS = ["ItemCode", "ItemDescription", "ItemPrice", "ItemQty", "TotalValue"]
FLAT_ITEM_COLUMNS = [
    "InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType", "PaymentMethod",
    "DeliveryType", "City", "State", "PinCode", "ItemCode", "ItemDescription", "ItemPrice",
    "ItemQty", "TotalValue",
]


def item_fields(*fields: str) -> Column:
    """``InvoiceLineItems`` narrowed to ``fields`` (in that order).

    Built with ``arrays_zip`` over the nested field arrays, which Catalyst
    prunes down to the Parquet scan: the long item descriptions are neither
    read nor shuffled unless asked for.
    """
    return F.arrays_zip(*[F.col(f"InvoiceLineItems.{f}") for f in fields]).alias("InvoiceLineItems")


def is_prime(col: Column | None = None) -> Column:
    """CustomerType is 'prime' ignoring case (null is not prime)."""
    return matches_label(F.col("CustomerType") if col is None else col, PRIME)


def is_home_delivery(col: Column | None = None) -> Column:
    """DeliveryType is 'home-delivery' ignoring case (null is not)."""
    return matches_label(F.col("DeliveryType") if col is None else col, HOME_DELIVERY)


def invoice_filter(df: DataFrame, mode: str = "prime") -> DataFrame:
    """Keep prime-customer invoices (``mode='prime'``) or home deliveries
    (``mode='home'``), comparing labels ignoring case; null never matches."""
    if mode == "prime":
        return df.where(is_prime())
    if mode == "home":
        return df.where(is_home_delivery())
    raise ValueError(f"unknown invoice filter mode {mode!r}")


def filter_not(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Drop records matching ``predicate`` (default: take-away invoices).

    A predicate that evaluates to null does not match, so the row stays.
    """
    if predicate is None:
        predicate = matches_label(F.col("DeliveryType"), TAKEAWAY)
    return df.where(~F.coalesce(predicate, F.lit(False)))


def earned_points(amount: Column, rate: float = LOYALTY_RATE) -> Column:
    """Loyalty points earned on an amount, unrounded (null stays null)."""
    return amount * F.lit(rate)


def loyalty_notifications(df: DataFrame, rate: float = LOYALTY_RATE) -> DataFrame:
    """One notification per prime invoice: number, card, amount, points."""
    return (invoice_filter(df, "prime")
            .select(*[c for c in ("msg_offset", "msg_key") if c in df.columns],
                    "InvoiceNumber", "CustomerCardNo", "TotalAmount",
                    earned_points(F.col("TotalAmount"), rate).alias("EarnedLoyaltyPoints")))


def mask_invoice_pii(df: DataFrame) -> DataFrame:
    """Remove personal data: the card number always; the address line and
    phone of home deliveries (city, state and PIN stay). Other invoices keep
    their address."""
    addr = F.col("DeliveryAddress")
    masked = addr.withField("AddressLine", F.lit(None).cast("string")) \
                 .withField("ContactNumber", F.lit(None).cast("string"))
    return (df.withColumn("CustomerCardNo", F.lit(None).cast("string"))
              .withColumn("DeliveryAddress",
                          F.when(is_home_delivery() & addr.isNotNull(), masked).otherwise(addr)))


def shipment_records(df: DataFrame, value_from_price: bool = False) -> DataFrame:
    """Home-delivery invoices as shipment records: all fields, unmasked, with
    the nested fields named ``AvroDeliveryAddress`` and
    ``AvroInvoiceLineItems``. Item values are kept as sent; with
    ``value_from_price`` each item's TotalValue is set to its ItemPrice
    instead (the behaviour of older shipment producers, kept for
    compatibility)."""
    keep = [c for c in ("msg_offset", "msg_key") if c in df.columns]
    items = F.col("InvoiceLineItems")
    if value_from_price:
        items = F.transform(items, lambda x: x.withField("TotalValue", x["ItemPrice"]))
    return (invoice_filter(df, "home")
            .select(*keep, *[F.col(c) for c in INVOICE_FIELDS
                             if c not in ("DeliveryAddress", "InvoiceLineItems")],
                    F.col("DeliveryAddress").alias("AvroDeliveryAddress"),
                    items.alias("AvroInvoiceLineItems")))


def flatten_line_items(df: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per line item of a masked invoice (no items, no rows).

    City, State and PinCode come from the address only for home deliveries;
    the card number and address line never appear.
    """
    home = is_home_delivery()
    keep = [c for c in ("msg_offset",) if c in df.columns]
    exploded = df.select(*keep, *[c for c in FLAT_ITEM_COLUMNS[:7]],
                         F.when(home, F.col("DeliveryAddress.City")).alias("City"),
                         F.when(home, F.col("DeliveryAddress.State")).alias("State"),
                         F.when(home, F.col("DeliveryAddress.PinCode")).alias("PinCode"),
                         F.posexplode("InvoiceLineItems").alias("_pos", "_item"))
    cols = [*keep, *FLAT_ITEM_COLUMNS[:10], *[F.col(f"_item.{c}").alias(c) for c in ITEM_FIELDS]]
    if with_position:
        cols.append((F.col("_pos") + 1).alias("position"))
    return exploded.select(*cols)


def assemble_invoices(headers: DataFrame, lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build nested invoices from header, line and address tables.

    ``headers`` has one row per invoice id (``msg_offset``) with
    ``InvoiceNumber`` and ``DeliveryType``; ``lines`` has the id and
    ``ItemCode, ItemDescription, ItemPrice, ItemQty``; ``addresses`` the id
    and a ``DeliveryAddress`` struct. Each item's value is price x quantity;
    items are sorted by the whole item struct so the result is independent of
    input order; the total (= taxable amount, tax excluded) is summed in that
    order. Taxes: CGST = SGST = 2.5 %, CESS = 0.125 % of the taxable amount.
    The address is attached to home deliveries only.

    Lines are grouped per invoice (one bounded basket per group) and the
    three tables are joined on the invoice id; the grouped lines are already
    hash-partitioned by the id, so the joins reuse that partitioning.
    """
    item = F.struct(F.col("ItemCode"), F.col("ItemDescription"), F.col("ItemPrice"),
                    F.col("ItemQty"),
                    (F.col("ItemPrice") * F.col("ItemQty")).alias("TotalValue"))
    grouped = (lines.groupBy("msg_offset")
                    .agg(F.sort_array(F.collect_list(item)).alias("InvoiceLineItems")))
    items = F.coalesce(F.col("InvoiceLineItems"),
                       F.array().cast("array<struct<ItemCode:string,ItemDescription:string,"
                                      "ItemPrice:double,ItemQty:int,TotalValue:double>>"))
    total = F.aggregate(items, F.lit(0.0),
                        lambda acc, x: acc + F.coalesce(x["TotalValue"], F.lit(0.0)))
    out = (headers.join(grouped, "msg_offset", "left")
                  .join(addresses.select("msg_offset", F.col("DeliveryAddress").alias("_addr")),
                        "msg_offset", "left")
                  .withColumn("InvoiceLineItems", items)
                  .withColumn("TotalAmount", total))
    return out.select(
        "msg_offset", "InvoiceNumber", "TotalAmount",
        F.col("TotalAmount").alias("TaxableAmount"),
        F.size("InvoiceLineItems").cast("int").alias("NumberOfItems"),
        (F.col("TotalAmount") * F.lit(CGST_RATE)).alias("CGST"),
        (F.col("TotalAmount") * F.lit(SGST_RATE)).alias("SGST"),
        (F.col("TotalAmount") * F.lit(CESS_RATE)).alias("CESS"),
        F.when(is_home_delivery(), F.col("_addr")).alias("DeliveryAddress"),
        "InvoiceLineItems")


def consistency_reasons(tolerance: float = 0.01) -> Column:
    """Comma-joined reasons an invoice's stated figures disagree with its items.

    ``count``: NumberOfItems differs from the list size; ``total``: the
    amount or the item sum (null when any item value is null) is missing or
    off by more than ``tolerance``; ``taxable``: taxable amount differs from
    the total; ``tax``: a tax is missing or not its rate of the total.
    """
    items = F.col("InvoiceLineItems")
    item_sum = F.aggregate(items, F.lit(0.0), lambda acc, x: acc + x["TotalValue"])
    total = F.col("TotalAmount")
    tol = F.lit(tolerance)

    def off(a: Column, b: Column) -> Column:
        return F.coalesce(F.abs(a - b) > tol, F.lit(True))

    count_bad = F.coalesce(F.col("NumberOfItems") != F.size(items), F.lit(True))
    total_bad = off(total, item_sum)
    taxable_bad = off(F.col("TaxableAmount"), total)
    tax_bad = (off(F.col("CGST"), total * F.lit(CGST_RATE))
               | off(F.col("SGST"), total * F.lit(SGST_RATE))
               | off(F.col("CESS"), total * F.lit(CESS_RATE)))
    return F.concat_ws(",",
                       F.when(count_bad, F.lit("count")),
                       F.when(total_bad, F.lit("total")),
                       F.when(taxable_bad, F.lit("taxable")),
                       F.when(tax_bad, F.lit("tax")))


def consistency_check(df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Every invoice with ``valid`` and its ``reasons`` ('' when valid)."""
    return (df.withColumn("reasons", consistency_reasons(tolerance))
              .withColumn("valid", F.col("reasons") == F.lit("")))


def first_arrivals(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-null InvoiceNumber: its first arrival (smallest offset)
    plus ``copies`` = distinct offsets carrying the number.

    Planned as one aggregation with a single distinct: a partial aggregate on
    (InvoiceNumber, msg_offset) collapses redelivered copies map-side, then
    one exchange on InvoiceNumber.
    """
    payload = [c for c in columns if c not in ("InvoiceNumber",)]
    return (df.where(F.col("InvoiceNumber").isNotNull())
              .groupBy("InvoiceNumber")
              .agg(F.min_by(F.struct(*payload), F.col("msg_offset")).alias("_first"),
                   F.count_distinct("msg_offset").alias("copies"))
              .select("InvoiceNumber", "_first.*", "copies"))


def item_quantity(items: Column) -> Column:
    """Sum of ItemQty over an item list, nulls skipped (0 for none)."""
    return F.aggregate(items, F.lit(0).cast("long"),
                       lambda acc, x: acc + F.coalesce(x["ItemQty"].cast("long"), F.lit(0).cast("long")))
