"""Operators on small hand-built rows, including odd rows (nulls, ties,
bounds, hot keys)."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window, functions as F

from keyflow.functions.text import java_space_split
from keyflow.operators import baskets, changelog, joins
from keyflow.operators.scans import running_aggregate
from keyflow.sources.xml_feed import order_tag, parse_orders, route_orders


@pytest.mark.parametrize("agg", ["max", "min", "sum"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("reverse", [False, True])
def test_blocked_scan_equals_single_window(spark, agg, inclusive, reverse):
    rng = random.Random(11)
    # One hot key with most rows, a few light keys, null values sprinkled in.
    data = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 4)}", off,
             None if rng.random() < 0.15 else rng.randint(-50, 50)) for off in range(400)]
    df = spark.createDataFrame(data, "k string, o long, v long")
    got = running_aggregate(df, ["k"], "o", F.col("v"), "r", agg=agg, inclusive=inclusive,
                            reverse=reverse, block_width=7)
    order = F.col("o").desc() if reverse else F.col("o").asc()
    frame = (Window.partitionBy("k").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    fn = {"max": F.max, "min": F.min, "sum": F.sum}[agg]
    expected = df.withColumn("r", fn("v").over(frame))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_global_scan_without_keys(spark):
    df = spark.createDataFrame([(o, (o * 37) % 101) for o in range(300)], "o long, v long")
    got = running_aggregate(df, [], "o", F.col("v"), "r", inclusive=False, block_width=16)
    best, expect = None, {}
    for o in range(300):
        expect[o] = best
        v = (o * 37) % 101
        best = v if best is None else max(best, v)
    assert {r["o"]: r["r"] for r in got.collect()} == expect


def test_java_space_split(spark):
    # Java's String.split(" "): trailing empties dropped, only-spaces gives none.
    cases = {" a  b  ": ["", "a", "", "b"], "  ": [], "": [""], "x\ty \n": ["x\ty", "\n"], "a": ["a"]}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r["v"]: r["s"] for r in df.select("v", java_space_split(F.col("v")).alias("s")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_interval_join_bounds(spark):
    req = spark.createDataFrame([("T", 1_000_000, 1), ("U", 1_000_000, 2), (None, 1_000_000, 3)],
                                "k string, rt long, r long")
    conf = spark.createDataFrame([("T", 1_300_000, 10), ("T", 700_000, 11), ("T", 1_300_001, 12),
                                  ("T", 699_999, 13), ("U", 1_000_000, 14), (None, 1_000_000, 15)],
                                 "k string, ct long, c long")
    got = sorted((r["r"], r["c"]) for r in joins.interval_join(req, conf, "k", "rt", "ct", 300_000, 300_000)
                 .select("r", "c").collect())
    assert got == [(1, 10), (1, 11), (2, 14)]


def test_asof_lookup_ties_and_deletes(spark):
    log = spark.createDataFrame(
        [("S", 1, 100, ("S", "News")), ("S", 2, 200, ("S", "Sports")), ("S", 3, 200, ("S", "Tech")),
         ("S", 4, 300, None)],
        "msg_key string, msg_offset long, msg_time long, value struct<InventoryID:string,NewsType:string>")
    clicks = spark.createDataFrame([(1, "S", 50), (2, "S", 100), (3, "S", 200), (4, "S", 250), (5, "S", 300),
                                    (6, "X", 300)], "c long, k string, t long")
    got = {r["c"]: r["n"] for r in joins.asof_lookup(clicks, log, "k", "t", table_time="msg_time")
           .select("c", F.col("_asof.NewsType").alias("n")).collect()}
    assert got == {1: None, 2: "News", 3: "Tech", 4: "Tech", 5: None, 6: None}


def test_latest_per_key_delete_and_revival(spark):
    log = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), ("b", 3, "y"), ("b", 4, None), ("b", 5, "z"), (None, 6, "n")],
        "msg_key string, msg_offset long, value string")
    got = {r["msg_key"]: r["value"] for r in changelog.latest_per_key(log).collect()}
    assert got == {"b": "z"}
    signed = changelog.signed_changes(
        log.withColumn("value", F.struct(F.col("value").alias("department"), F.lit(1).alias("salary"))
                       ).withColumn("value", F.when(F.col("value.department").isNotNull(), F.col("value"))),
        ["department", "salary"], block_width=2)
    per_key = {r["msg_key"]: r["s"] for r in signed.groupBy("msg_key").agg(F.sum("sign").alias("s")).collect()}
    assert per_key == {"a": 0, "b": 1}


# Made-up XML documents covering each validation outcome.
XML_CASES = [
    ('<order order-id="1"><order-by>A</order-by><ship-to><name>n</name><city>Pune</city>'
     '<country>India</country></ship-to><item><title>t</title><quantity>2</quantity><price>1.5</price></item></order>',
     "ValidOrder", "india"),
    ('<order order-id="2"><order-by>A</order-by><ship-to><city></city><country>UK</country></ship-to></order>',
     "AddressError", "error"),
    ('<order order-id="3"><order-by>A</order-by><ship-to><city/><country>UK</country></ship-to></order>',
     "AddressError", "error"),
    ('<order order-id="4"><order-by>A</order-by><ship-to><city> </city><country> India</country></ship-to></order>',
     "ValidOrder", "abroad"),
    ('<order order-id="5"><order-by>A</order-by><ship-to><country>UK</country></ship-to></order>',
     "AddressError", "error"),
    ('<order order-id="6"><order-by>A</order-by></order>', "AddressError", "error"),
    ('<order order-id="7"><order-by>A', "ParseError", "error"),
    ("plain text", "ParseError", "error"),
    ("", "ParseError", "error"),
    (None, "ParseError", "error"),
    ('<orders order-id="8"><ship-to><city>c</city><country>UK</country></ship-to></orders>', "ParseError", "error"),
    ('<order order-id="9"><ship-to><city>c</city><country>UK</country></ship-to></order>junk', "ParseError", "error"),
    ('<?xml version="1.0"?>\n<order order-id="10">\n  <ship-to>\n    <city>c</city>\n    <country>INDIA</country>\n'
     '  </ship-to>\n  <item><title>t</title><quantity>x</quantity><price>2</price></item>\n</order>\n',
     "ValidOrder", "india"),
    ('<!-- exported --><order order-id="11"><ship-to><city>c</city><country>UK</country></ship-to></order>\n'
     '<!-- end -->', "ValidOrder", "abroad"),
    ('<order order-id="12"><ship-to><city>c</city><country>UK</country></ship-to></order><!-- x -->tail',
     "ParseError", "error"),
]


def test_xml_order_tags_and_routes(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(XML_CASES)], "msg_offset long, value string")
    got = {r["msg_offset"]: (r["orderTag"], r["route"], r["item"])
           for r in route_orders(order_tag(parse_orders(df))).collect()}
    for i, (_, tag, route) in enumerate(XML_CASES):
        assert got[i][:2] == (tag, route), (i, got[i])
    assert got[0][2][0]["quantity"] == 2 and float(got[0][2][0]["price"]) == 1.5
    assert got[12][2][0]["quantity"] is None


def test_shipment_item_values(spark):
    from keyflow.operators.invoices import shipment_records
    from keyflow.schemas import POS_INVOICE
    row = {f.name: None for f in POS_INVOICE.fields}
    row.update(InvoiceNumber="1", DeliveryType="Home-Delivery",
               InvoiceLineItems=[{"ItemCode": "A", "ItemDescription": "d", "ItemPrice": 2.5, "ItemQty": 2,
                                  "TotalValue": 5.0}])
    take_away = dict(row, InvoiceNumber="2", DeliveryType="TAKEAWAY")
    df = spark.createDataFrame([row, take_away], POS_INVOICE)
    kept = shipment_records(df).collect()
    assert [r["InvoiceNumber"] for r in kept] == ["1"]
    assert kept[0]["AvroInvoiceLineItems"][0]["TotalValue"] == 5.0
    assert shipment_records(df, value_from_price=True).first()["AvroInvoiceLineItems"][0]["TotalValue"] == 2.5


@pytest.mark.parametrize("broadcast", [True, False])
def test_frequent_pairs_deal_the_occurrences_once(spark, monkeypatch, broadcast):
    """Repeats, null items, a null basket and one large basket; with items beyond a broadcast, results are the same."""
    if not broadcast:
        monkeypatch.setattr(baskets, "replicate_if_small", lambda table: table)
    draw = random.Random(4)
    rows = [(draw.choice([None, "b0", "b0", *(f"b{i}" for i in range(40))]), draw.choice([None, *"abcdefgh", f"rare{i}"])) for i in range(600)]
    rows += rows[:50]
    got = baskets.frequent_pairs(spark.createDataFrame(rows, "basket string, item string"), "basket", "item", 5)
    if broadcast:
        assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(basket") == 1
    held = {}
    for basket, item in rows:
        held.setdefault(basket, set()).update({item} - {None})
    single = Counter(i for items in held.values() for i in items)
    pairs = Counter(p for items in held.values() for p in itertools.combinations(sorted(items), 2))
    assert sorted(tuple(r) for r in got.collect()) == sorted((a, b, n, n / single[a]) for (a, b), n in pairs.items() if n >= 5)


def test_frequent_pairs_of_nothing(spark):
    assert baskets.frequent_pairs(spark.createDataFrame([], "basket string, item string"), "basket", "item", 2).count() == 0
