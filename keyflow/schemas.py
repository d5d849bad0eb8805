"""Declared record schemas.

Schemas are fixed, never inferred. JSON and Avro invoices carry the same
seventeen fields (matched by name); shipments rename the two nested fields.
"""

from pyspark.sql import types as T

DELIVERY_ADDRESS = T.StructType([
    T.StructField("AddressLine", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("PinCode", T.StringType()),
    T.StructField("ContactNumber", T.StringType()),
])

LINE_ITEM = T.StructType([
    T.StructField("ItemCode", T.StringType()),
    T.StructField("ItemDescription", T.StringType()),
    T.StructField("ItemPrice", T.DoubleType()),
    T.StructField("ItemQty", T.IntegerType()),
    T.StructField("TotalValue", T.DoubleType()),
])

POS_INVOICE = T.StructType([
    T.StructField("InvoiceNumber", T.StringType()),
    T.StructField("CreatedTime", T.LongType()),
    T.StructField("StoreID", T.StringType()),
    T.StructField("PosID", T.StringType()),
    T.StructField("CashierID", T.StringType()),
    T.StructField("CustomerType", T.StringType()),
    T.StructField("CustomerCardNo", T.StringType()),
    T.StructField("TotalAmount", T.DoubleType()),
    T.StructField("NumberOfItems", T.IntegerType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("TaxableAmount", T.DoubleType()),
    T.StructField("CGST", T.DoubleType()),
    T.StructField("SGST", T.DoubleType()),
    T.StructField("CESS", T.DoubleType()),
    T.StructField("DeliveryType", T.StringType()),
    T.StructField("DeliveryAddress", DELIVERY_ADDRESS),
    T.StructField("InvoiceLineItems", T.ArrayType(LINE_ITEM)),
])

INVOICE_FIELDS = [f.name for f in POS_INVOICE.fields]

# Message columns every topic dump starts with.
MESSAGE_FIELDS = ["msg_offset", "msg_partition", "msg_key", "msg_time"]

NOTIFICATION = T.StructType([
    T.StructField("InvoiceNumber", T.StringType()),
    T.StructField("CustomerCardNo", T.StringType()),
    T.StructField("TotalAmount", T.DoubleType()),
    T.StructField("EarnedLoyaltyPoints", T.DoubleType()),
])

EMPLOYEE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("salary", T.IntegerType()),
])

# XML order as read by from_xml: the attribute and hyphenated element names
# are the document's; numbers are read as text and typed afterwards.
XML_ORDER_RAW = (
    "`_order-id` STRING, `order-by` STRING, "
    "`ship-to` STRUCT<name: STRING, address: STRING, city: STRING, country: STRING>, "
    "item ARRAY<STRUCT<title: STRING, note: STRING, quantity: STRING, price: STRING>>, "
    "_corrupt_record STRING"
)

ORDER_ITEM = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DecimalType(38, 10)),
])

SHIP_TO = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
])

PRODUCT = T.StructType([
    T.StructField("ItemCode", T.StringType()),
    T.StructField("ItemDescription", T.StringType()),
    T.StructField("ItemPrice", T.DoubleType()),
])

ADDRESS = T.StructType([
    T.StructField("AddressLine", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("PinCode", T.StringType()),
    T.StructField("ContactNumber", T.StringType()),
])


def as_text_leaves(schema: T.DataType) -> T.DataType:
    """The same shape with every leaf read as text (to coerce afterwards)."""
    if isinstance(schema, T.StructType):
        return T.StructType([T.StructField(f.name, as_text_leaves(f.dataType))
                             for f in schema.fields])
    if isinstance(schema, T.ArrayType):
        return T.ArrayType(as_text_leaves(schema.elementType))
    return T.StringType()
