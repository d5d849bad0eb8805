"""Small worked examples: tiny topic dumps built here, run through the jobs,
with outputs worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyflow.plans import clicks, tables, text

UTC = dt.timezone.utc


def write_topic(folder: str, name: str, records: list[dict], payload: pa.Schema) -> None:
    """Write records as a topic dump: offsets in list order, one partition."""
    base = [pa.field("msg_offset", pa.int64()), pa.field("msg_partition", pa.int32()),
            pa.field("msg_key", pa.string()), pa.field("msg_time", pa.timestamp("us"))]
    schema = pa.schema(base + list(payload))
    start = dt.datetime(2019, 2, 5, 10, 0)
    rows = [{"msg_offset": i, "msg_partition": 0, "msg_time": start + dt.timedelta(seconds=i), **r}
            for i, r in enumerate(records)]
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def folder():
    d = tempfile.mkdtemp(prefix="keyflow-goldens-")
    write_topic(d, "text_lines", [{"msg_key": None, "value": v} for v in
                                  ["tide1", "tide2", "Hello Harbour", "Where are the boats, harbour",
                                   "Where are tides lower?"]],
                pa.schema([("value", pa.string())]))
    write_topic(d, "price_ticks", [{"msg_key": k, "value": v} for k, v in
                                   [("BREADKNIFE", "310"), ("BREADKNIFE", "325"), ("BREADKNIFE", "340"),
                                    ("OAKTABLE", "2100")]],
                pa.schema([("value", pa.string())]))
    emp = pa.struct([("id", pa.string()), ("name", pa.string()), ("department", pa.string()), ("salary", pa.int32())])
    people = [("E7", "Ines", "workshop", 410), ("E8", "Tomas", "office", 520),
              ("E9", "Wren", "workshop", 250), ("E10", "Kaja", "yard", 330),
              ("E11", "Odo", "yard", 290), ("E7", "Ines", "yard", 410),
              ("E10", "Kaja", "workshop", 330)]
    write_topic(d, "employee_changes", [{"msg_key": None, "value": dict(zip(["id", "name", "department", "salary"], p))}
                                        for p in people], pa.schema([("value", emp)]))
    invoices = [("STR21", 1549360860000), ("STR22", 1549360900000), ("STR21", 1549360999000),
                ("STR23", 1549361160000), ("STR21", 1549361270000), ("STR23", 1549361370000)]
    write_topic(d, "pos_invoices", [{"msg_key": s, "CreatedTime": t, "StoreID": s} for s, t in invoices],
                pa.schema([("CreatedTime", pa.int64()), ("StoreID", pa.string())]))
    req_schema = pa.schema([("TransactionID", pa.string()), ("CreatedTime", pa.int64()),
                            ("SourceAccountID", pa.string()), ("TargetAccountID", pa.string()),
                            ("Amount", pa.float64()), ("OTP", pa.string())])
    reqs = [("P1", 1550149860000, "A1", 3000.0, "11"), ("P2", 1550149920000, "A2", 2000.0, "22"),
            ("P3", 1550149980000, "A3", 5000.0, "33"), ("P4", 1550150100000, "A4", 1000.0, "44")]
    write_topic(d, "payment_requests", [{"msg_key": t, "TransactionID": t, "CreatedTime": c, "SourceAccountID": s,
                                         "TargetAccountID": "B1", "Amount": a, "OTP": o} for t, c, s, a, o in reqs],
                req_schema)
    confs = [("P1", 1550150100000, "11"), ("P2", 1550150280000, "22"),
             ("P4", 1550150040000, "45")]
    write_topic(d, "payment_confirmations", [{"msg_key": t, "TransactionID": t, "CreatedTime": c, "OTP": o}
                                             for t, c, o in confs],
                pa.schema([("TransactionID", pa.string()), ("CreatedTime", pa.int64()), ("OTP", pa.string())]))
    user = pa.struct([("UserName", pa.string()), ("LoginID", pa.string()), ("LastLogin", pa.int64())])
    write_topic(d, "user_profiles", [{"msg_key": i, "value": {"UserName": n, "LoginID": i, "LastLogin": t}} for n, i, t in
                                     [("Ines", "P1", 1550150109302), ("Pia", "U9", 1550150280409),
                                      ("Wren", "U87", 1550150290305)]], pa.schema([("value", user)]))
    login = pa.struct([("LoginID", pa.string()), ("CreatedTime", pa.int64())])
    write_topic(d, "user_logins", [{"msg_key": i, "value": {"LoginID": i, "CreatedTime": t}} for i, t in
                                   [("P1", 1550150291000), ("U87", 1550150580000)]], pa.schema([("value", login)]))
    kinds = ["Sports", "Politics", "LocalNews", "WorldNews", "Health", "Lifestyle", "Literature", "Education",
             "Social", "Business"]
    inv = pa.struct([("InventoryID", pa.string()), ("NewsType", pa.string())])
    write_topic(d, "ad_inventory", [{"msg_key": str(1001 + i), "value": {"InventoryID": str(1001 + i), "NewsType": k}}
                                    for i, k in enumerate(kinds)], pa.schema([("value", inv)]))
    keys = [1001, 1002, 1003, 1004, 1004, 1005, 1006, 1007, 1008, 1009, 1010]
    write_topic(d, "ad_clicks", [{"msg_key": str(k), "value": {"InventoryID": str(k)}} for k in keys],
                pa.schema([("value", pa.struct([("InventoryID", pa.string())]))]))
    return d


def test_uppercase_keeps_keys(spark, folder):
    got = [r["value_upper"] for r in text.uppercase_values(spark, folder).orderBy("msg_offset").collect()]
    assert got[:2] == ["TIDE1", "TIDE2"]


def test_auction_table_keeps_latest_knife(spark, folder):
    assert [tuple(r) for r in tables.auction_price_table(spark, folder).collect()] == [("BREADKNIFE", "340")]


def test_word_counts(spark, folder):
    counts = {r["word"]: r["count"] for r in text.streaming_word_count(spark, folder).collect()}
    for w in ("harbour", "where", "are"):
        assert counts[w] == 2
    for w in ("hello", "the", "boats,", "tides", "lower?"):
        assert counts[w] == 1


def _measures(df):
    return {r["department"]: (r["total_salary"], r["employee_count"], r["avg_salary"]) for r in df.collect()}


def test_department_totals_stream_and_table(spark, folder):
    assert _measures(tables.department_stream_totals(spark, folder)) == {
        "office": (520, 1, 520.0), "workshop": (990, 3, 330.0), "yard": (1030, 3, 1030 / 3)}
    assert _measures(tables.department_table_totals(spark, folder)) == {
        "office": (520, 1, 520.0), "workshop": (580, 2, 290.0), "yard": (700, 2, 350.0)}


def _at(hh, mm, ss=0):
    return dt.datetime(2019, 2, 5, hh, mm, ss, tzinfo=UTC)


def _utc(ts):
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def test_user_last_login(spark, folder):
    got = {r["LoginID"]: (r["UserName"], r["LastLogin"]) for r in tables.user_last_login(spark, folder).collect()}
    assert got == {"P1": ("Ines", 1550150291000), "U87": ("Wren", 1550150580000)}


def test_clicks_and_top_three(spark, folder):
    counts = {r["NewsType"]: r["Clicks"] for r in clicks.clicks_per_news_type(spark, folder).collect()}
    assert counts.pop("WorldNews") == 2 and set(counts.values()) == {1} and len(counts) == 9
    top = [(r["rank"], r["NewsType"], r["Clicks"]) for r in clicks.top_three_news_types(spark, folder).collect()]
    assert sorted(top) == [(1, "WorldNews", 2), (2, "Business", 1), (3, "Education", 1)]
    doc = clicks.top_three_news_types_json(spark, folder).first()["json"]
    assert doc.startswith('{"top3NewsTypes":[{"NewsType":"WorldNews","Clicks":2}')
