"""Feed values that nearly pass for an order or an invoice; all are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.sources import xml_feed

BODY = "<order-by>Jo</order-by><item><title>x</title><quantity>2</quantity><price>1.5</price></item>"


@pytest.mark.parametrize(("text", "parsed", "by"), [
    (f'<!DOCTYPE order [<!ELEMENT order (#PCDATA)>]><order order-id="1">{BODY}</order>', True, "Jo"),
    (f'<!DOCTYPE order><order order-id="1">{BODY}</order>', True, "Jo"),
    (f'<order order-id="1"><note><order>inner</order></note>{BODY}</order>', True, "Jo"),
    (f'<order order-id="1">{BODY}<order/></order>', True, "Jo"),
    ('<order order-id="1"/>', True, None),
    ('<order order-id="1"/>junk</order>', False, None),
    (f'<order order-id="1">{BODY}</order><order>{BODY}</order>', False, None),
    (f'<order order-id="1">{BODY}</order>junk', False, None),
    (f'<orders order-id="1">{BODY}</orders>', False, None),
    ("", False, None), (None, False, None),
])
def test_order_documents(spark, text, parsed, by):
    row = xml_feed.parse_orders(spark.createDataFrame([(text,)], "value string")).first()
    assert (row.parsed, row.orderBy) == (parsed, by)
