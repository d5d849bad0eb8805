"""Raw XML orders -> typed orders, validation tags and routes.

``from_xml`` (JVM-side, schema-driven) parses the documents. It accepts a
wrong root element and text after the root, which are not well-formed
orders, so those are caught with a pattern check on the raw text. Element
text is taken as is (no trimming): an empty element gives ``''``, an absent
one null. Numbers are read as text and typed with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from keyflow.functions.labels import matches_label
from keyflow.schemas import XML_ORDER_RAW

VALID_ORDER = "ValidOrder"
PARSE_ERROR = "ParseError"
ADDRESS_ERROR = "AddressError"

# Comments, character data and processing instructions: their text is no markup.
_NO_MARKUP = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
# One root element named "order" with nothing but white space and a document
# type around it. No group repeats, so long texts can't exhaust the stack.
_ORDER_DOCUMENT = (r"(?s)^\s*+(?:<!DOCTYPE[^>\[]*+(?:\[[^\]]*+\]\s*+)?+>\s*+)?+<order(?:[\s/][^>]*+)?+"
                   r"(?:(?<=/)>|(?<!/)>.*</order\s*+>)\s*+\z")
# Tags of "order" elements, which may also stand inside the root.
_ORDER_TAG = r"</?order(?:[\s/][^>]*+)?+>"


def _closes_last(doc: Column) -> Column:
    """Whether the first "order" element ends with the last "order" tag, so that it holds all others."""
    tags = F.regexp_extract_all(doc, F.lit(_ORDER_TAG), F.lit(0))
    step = lambda tag: F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
    state = F.aggregate(tags, F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed")),
                        lambda s, tag: F.struct((s["depth"] + step(tag)).alias("depth"),
                                                (s["closed"] + (s["depth"] + step(tag) <= 0).cast("int")).alias("closed")))
    return (state["depth"] == 0) & (state["closed"] == 1)


def parse_orders(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``parsed`` and the typed order fields ``orderId``, ``orderBy``,
    ``shipTo`` and ``item`` (null unless parsed)."""
    raw = F.from_xml(F.col(value), XML_ORDER_RAW,
                     {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                      "ignoreSurroundingSpaces": "false", "rowTag": "order"})
    doc = F.regexp_replace(F.col(value), _NO_MARKUP, "")
    shaped = doc.rlike(_ORDER_DOCUMENT) & _closes_last(doc)
    parsed = F.coalesce(F.col("_x").isNotNull() & F.col("_x._corrupt_record").isNull() & shaped,
                        F.lit(False))
    item = F.transform(F.col("_x.item"), lambda i: F.struct(
        i["title"].alias("title"), i["note"].alias("note"),
        i["quantity"].try_cast("bigint").alias("quantity"),
        i["price"].try_cast("decimal(38,10)").alias("price")))
    return (df.withColumn("_x", raw)
              .withColumn("parsed", parsed)
              .select(*df.columns, "parsed",
                      F.when(F.col("parsed"), F.col("_x.`_order-id`")).alias("orderId"),
                      F.when(F.col("parsed"), F.col("_x.`order-by`")).alias("orderBy"),
                      F.when(F.col("parsed"), F.col("_x.`ship-to`")).alias("shipTo"),
                      F.when(F.col("parsed"), item).alias("item")))


def order_tag(parsed_orders: DataFrame) -> DataFrame:
    """Add ``orderTag``: ParseError when the document did not parse; else
    AddressError when ship-to, its city or its country is missing or the city
    is exactly empty (one space is not empty); else ValidOrder."""
    ship = F.col("shipTo")
    bad_address = (ship.isNull() | ship["city"].isNull() | ship["country"].isNull()
                   | (ship["city"] == F.lit("")))
    return parsed_orders.withColumn(
        "orderTag",
        F.when(~F.col("parsed"), F.lit(PARSE_ERROR))
         .when(bad_address, F.lit(ADDRESS_ERROR))
         .otherwise(F.lit(VALID_ORDER)))


def route_orders(tagged: DataFrame, home_country: str = "india") -> DataFrame:
    """Add ``route`` ('error', home country or 'abroad'; first match wins) and
    ``out_key`` (order id for valid orders, else the tag)."""
    valid = F.col("orderTag") == F.lit(VALID_ORDER)
    return (tagged
            .withColumn("route", F.when(~valid, F.lit("error"))
                        .when(matches_label(F.col("shipTo.country"), home_country), F.lit(home_country))
                        .otherwise(F.lit("abroad")))
            .withColumn("out_key", F.when(valid, F.col("orderId")).otherwise(F.col("orderTag"))))
