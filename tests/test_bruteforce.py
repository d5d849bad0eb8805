"""Jobs without a plain SQL statement, checked against straightforward Python
recomputations over the same tables (whole tables, every row)."""

from __future__ import annotations

import itertools
import json
import math
import os
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from keyflow.plans import feeds, text


def rows(tables_dir: str, name: str) -> list[dict]:
    recs = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
    seen, out = set(), []
    for r in recs:
        if r["msg_offset"] not in seen:
            seen.add(r["msg_offset"])
            out.append(r)
    return out


def java_split(v: str) -> list[str]:
    if v == "":
        return [""]
    parts = v.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_tokenize_lines(spark, tables_dir):
    expected = {(r["msg_offset"], i + 1, w) for r in rows(tables_dir, "text_lines") if r["value"] is not None
                for i, w in enumerate(java_split(r["value"].lower()))}
    got = {tuple(r) for r in text.tokenize_lines(spark, tables_dir).collect()}
    assert got == expected


def test_word_counts_and_top_words(spark, tables_dir):
    counts = Counter(w for r in rows(tables_dir, "text_lines") if r["value"] is not None
                     for w in java_split(r["value"].lower()))
    got = {r["word"]: r["count"] for r in text.streaming_word_count(spark, tables_dir).collect()}
    assert got == dict(counts)
    top = text.approx_top_words(spark, tables_dir).collect()
    nonempty = sorted(((c, w) for w, c in counts.items() if w != ""), key=lambda t: (-t[0], t[1]))
    assert [(r["word"], r["count"]) for r in top] == [(w, c) for c, w in nonempty[:100]]


def test_uppercase_values(spark, tables_dir):
    expected = {r["msg_offset"]: (r["msg_key"], None if r["value"] is None else r["value"].upper())
                for r in rows(tables_dir, "text_lines")}
    got = {r["msg_offset"]: (r["msg_key"], r["value_upper"])
           for r in text.uppercase_values(spark, tables_dir).collect()}
    assert got == expected


def _coerce(value, kind):
    if value is None:
        return None
    if kind == "str":
        if isinstance(value, str):
            return value
        return json.dumps(value) if isinstance(value, (dict, list)) else (
            str(value).lower() if isinstance(value, bool) else str(value))
    try:
        if kind == "int":
            if isinstance(value, bool) or isinstance(value, float):
                return None
            out = int(str(value).strip())
            return out
        if isinstance(value, bool):
            return None
        return float(str(value).strip())
    except ValueError:
        return None


INVOICE_KINDS = {"InvoiceNumber": "str", "CreatedTime": "int", "StoreID": "str", "CustomerType": "str",
                 "CustomerCardNo": "str", "TotalAmount": "float", "NumberOfItems": "int",
                 "PaymentMethod": "str", "DeliveryType": "str"}


def test_json_invoice_ingest(spark, tables_dir):
    expected = {}
    for r in rows(tables_dir, "invoice_json_feed"):
        try:
            doc = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            expected[r["msg_offset"]] = ("invalid", None, None, None, None)
            continue
        items = doc.get("InvoiceLineItems")
        n_items = None if not isinstance(items, list) else len(items)
        expected[r["msg_offset"]] = ("ok", _coerce(doc.get("InvoiceNumber"), "str"),
                                     _coerce(doc.get("CreatedTime"), "int"),
                                     _coerce(doc.get("TotalAmount"), "float"), n_items)
    got = {r["msg_offset"]: (r["status"], r["InvoiceNumber"], r["CreatedTime"], r["TotalAmount"],
                             None if r["InvoiceLineItems"] is None else len(r["InvoiceLineItems"]))
           for r in feeds.json_invoice_ingest(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    bad = {k: (got[k], expected[k]) for k in got if got[k] != expected[k]}
    assert not bad, list(bad.items())[:5]


def _xml_expected(value):
    if value is None:
        return "ParseError", None, None
    try:
        root = ET.fromstring(value)
    except ET.ParseError:
        return "ParseError", None, None
    if root.tag != "order":
        return "ParseError", None, None
    ship = root.find("ship-to")

    def text_of(el, name):
        child = None if el is None else el.find(name)
        return None if child is None else (child.text or "")
    city, country = text_of(ship, "city"), text_of(ship, "country")
    oid = root.get("order-id")
    if ship is None or city is None or country is None or city == "":
        return "AddressError", oid, None
    route = "india" if country.lower() == "india" else "abroad"
    return "ValidOrder", oid, route


def test_xml_order_router(spark, tables_dir):
    expected = {}
    for r in rows(tables_dir, "xml_order_feed"):
        tag, oid, route = _xml_expected(r["value"])
        expected[r["msg_offset"]] = (route or "error", oid if tag == "ValidOrder" else tag, tag)
    got = {r["msg_offset"]: (r["route"], r["out_key"], r["orderTag"])
           for r in feeds.xml_order_router(spark, tables_dir).collect()}
    bad = {k: (got.get(k), expected[k]) for k in expected if got.get(k) != expected[k]}
    assert not bad, list(bad.items())[:5]
    assert got.keys() == expected.keys()


def _xml_fields(value):
    from decimal import Decimal, InvalidOperation
    if value is None:
        return (False, None, None, None, None)
    try:
        root = ET.fromstring(value)
    except ET.ParseError:
        return (False, None, None, None, None)
    if root.tag != "order":
        return (False, None, None, None, None)

    def text_of(el, name):
        child = None if el is None else el.find(name)
        return None if child is None else (child.text or "")
    ship = root.find("ship-to")
    ship_row = None if ship is None else tuple(text_of(ship, f) for f in ("name", "address", "city", "country"))
    items = []
    for it in root.findall("item"):
        q = text_of(it, "quantity")
        try:
            qty = int(q.strip()) if q is not None and q.strip().lstrip("+-").isdigit() else None
        except ValueError:
            qty = None
        p = text_of(it, "price")
        try:
            price = None if p is None else float(Decimal(p.strip()))
        except InvalidOperation:
            price = None
        items.append((text_of(it, "title"), text_of(it, "note"), qty, price))
    return (True, root.get("order-id"), text_of(root, "order-by"), ship_row, items or None)


def test_xml_order_ingest_fields(spark, tables_dir):
    expected = {r["msg_offset"]: _xml_fields(r["value"]) for r in rows(tables_dir, "xml_order_feed")}
    got = {}
    for r in feeds.xml_order_ingest(spark, tables_dir).collect():
        ship = None if r["shipTo"] is None else tuple(r["shipTo"])
        items = None if r["item"] is None else [
            (i["title"], i["note"], i["quantity"], None if i["price"] is None else float(i["price"])) for i in r["item"]]
        got[r["msg_offset"]] = (r["parsed"], r["orderId"], r["orderBy"], ship, items)
    assert got.keys() == expected.keys()
    bad = {k: (got[k], expected[k]) for k in got if got[k] != expected[k]}
    assert not bad, list(bad.items())[:3]


def test_order_sales_by_country(spark, tables_dir):
    orders = {}
    for r in sorted(rows(tables_dir, "xml_order_feed"), key=lambda r: r["msg_offset"]):
        tag, oid, _ = _xml_expected(r["value"])
        if tag == "ValidOrder" and oid is not None:
            orders.setdefault(oid, _xml_fields(r["value"]))
    expected = defaultdict(lambda: [set(), 0, 0.0])
    for oid, (_, _, _, ship, items) in orders.items():
        for title, _, quantity, price in items or []:
            if None not in (title, quantity, price):
                group = expected[ship[-1].lower(), title]
                group[0].add(oid)
                group[1] += quantity
                group[2] += quantity * float(price)
    got = {(r.country, r.title): (r.orders, r.units, r.amount) for r in feeds.order_sales_by_country(spark, tables_dir).collect()}
    assert got == {key: (len(ids), units, pytest.approx(amount)) for key, (ids, units, amount) in expected.items()} and got
