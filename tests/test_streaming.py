"""Streaming runners: restarts lose and repeat nothing, replays are no-ops,
and final results equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.plans import delivery, tables, text
from keyflow.streaming.jobs import (run_invoice_fanout, run_json_invoice_consumer,
                                    run_materialized_table, run_word_count)
from keyflow.streaming.store import KeyedStore
from tests.oracle import assert_same


def split_topic(src_dir: str, name: str, dest: str, parts: int) -> list[str]:
    """Write the topic dump as ``parts`` files ordered by offset."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by("msg_offset")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"{name}-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(chunk, path)
    return paths


def stage(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="keyflow-stream-")


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_fanout_survives_restart(spark, small, work):
    files = split_topic(small, "pos_invoices", tempfile.mkdtemp(dir=work), 3)
    src, out, ckpt = os.path.join(work, "src"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    stage(files[:2], src)
    run_invoice_fanout(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(out).count()
    assert first > 0
    stage(files[2:], src)
    run_invoice_fanout(spark, src, out, ckpt).awaitTermination()
    run_invoice_fanout(spark, src, out, ckpt).awaitTermination()  # a replay with nothing new
    got = spark.read.parquet(out).select("route", "msg_offset", "out_key", "InvoiceNumber", "ItemCode",
                                         "ItemQty", "TotalValue", "EarnedLoyaltyPoints")
    expected = delivery.exactly_once_invoice_fanout(spark, small).toPandas()
    assert_same(got, expected)


def test_materialized_table_batches_and_replay(spark, small, work):
    files = split_topic(small, "price_ticks", tempfile.mkdtemp(dir=work), 4)
    src, store_path, ckpt = os.path.join(work, "src"), os.path.join(work, "prices"), os.path.join(work, "ckpt")
    stage(files[:1], src)
    run_materialized_table(spark, src, store_path, ckpt).awaitTermination()
    stage(files[1:], src)
    run_materialized_table(spark, src, store_path, ckpt, max_files_per_trigger=1).awaitTermination()
    store = KeyedStore(spark, store_path, "msg_key", "msg_offset")
    versions = store.committed_versions()
    assert len(versions) >= 2
    before = store.read().count()
    # Re-applying an already committed batch id changes nothing.
    assert not store.apply(store.read_all().limit(0), versions[-1])
    got = store.read().select(F.col("msg_key").alias("item"), "msg_offset", F.col("value").alias("price"))
    assert got.count() == before
    assert_same(got, tables.materialized_table(spark, small).toPandas(), ["item"])


def test_word_count_stream_equals_batch(spark, small, work):
    files = split_topic(small, "text_lines", tempfile.mkdtemp(dir=work), 2)
    src, store_path, ckpt = os.path.join(work, "src"), os.path.join(work, "words"), os.path.join(work, "ckpt")
    stage(files[:1], src)
    run_word_count(spark, src, store_path, ckpt).awaitTermination()
    stage(files[1:], src)
    run_word_count(spark, src, store_path, ckpt).awaitTermination()
    got = KeyedStore(spark, store_path, "word", "_batch").read().select("word", "count")
    assert_same(got, text.streaming_word_count(spark, small).toPandas(), ["word"])


def test_json_consumer_routes(spark, small, work):
    files = split_topic(small, "invoice_json_feed", tempfile.mkdtemp(dir=work), 2)
    src, out, ckpt = os.path.join(work, "src"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    stage(files, src)
    run_json_invoice_consumer(spark, src, out, ckpt).awaitTermination()
    routed = spark.read.parquet(out)
    from keyflow.plans import feeds
    ingest = feeds.json_invoice_ingest(spark, small)
    invalid = ingest.where(F.col("status") == "invalid").count()
    assert routed.where(F.col("route") == "quarantine").count() == invalid
    assert routed.where(F.col("route") == "items").count() == feeds.json_invoice_consumer(spark, small).count()


def test_department_totals_stream_retracts(spark, small, work):
    from keyflow.streaming.jobs import run_department_table_totals
    files = split_topic(small, "employee_changes", tempfile.mkdtemp(dir=work), 3)
    src, store_path, ckpt = os.path.join(work, "src"), os.path.join(work, "depts"), os.path.join(work, "ckpt")
    stage(files[:1], src)
    run_department_table_totals(spark, src, store_path, ckpt).awaitTermination()
    stage(files[1:], src)
    run_department_table_totals(spark, src, store_path, ckpt, max_files_per_trigger=1).awaitTermination()
    got = KeyedStore(spark, store_path, "department", "_batch").read().select(
        "department", "total_salary", "employee_count", "avg_salary")
    assert_same(got, tables.department_table_totals(spark, small).toPandas(), ["department"])


def test_news_type_leaderboard_stream(spark, small, work):
    from keyflow.plans import clicks
    from keyflow.streaming.jobs import leaderboard, run_news_type_counts
    files = split_topic(small, "ad_clicks", tempfile.mkdtemp(dir=work), 3)
    src, store_path, ckpt = os.path.join(work, "src"), os.path.join(work, "counts"), os.path.join(work, "ckpt")
    stage(files[:1], src)
    run_news_type_counts(spark, src, small, store_path, ckpt).awaitTermination()
    stage(files[1:], src)
    run_news_type_counts(spark, src, small, store_path, ckpt, max_files_per_trigger=1).awaitTermination()
    store = KeyedStore(spark, store_path, "NewsType", "_batch")
    assert_same(store.read().select("NewsType", "Clicks"),
                clicks.clicks_per_news_type(spark, small).toPandas(), ["NewsType"])
    assert_same(leaderboard(store), clicks.top_three_news_types(spark, small).toPandas(), ["rank"])


def test_xml_router_stream_routes_every_record_once(spark, small, work):
    from keyflow.plans import feeds
    from keyflow.streaming.jobs import run_xml_order_router
    files = split_topic(small, "xml_order_feed", tempfile.mkdtemp(dir=work), 2)
    src, out, ckpt = os.path.join(work, "src"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    stage(files[:1], src)
    run_xml_order_router(spark, src, out, ckpt).awaitTermination()
    stage(files[1:], src)
    run_xml_order_router(spark, src, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select("msg_offset", "route", "out_key", "orderTag")
    assert got.count() == got.select("msg_offset").distinct().count()
    assert_same(got, feeds.xml_order_router(spark, small).toPandas(), ["msg_offset"])


def test_avro_consumer_stream_json_outputs(spark, small, work):
    import json as jsonlib
    from keyflow.plans import retail
    from keyflow.streaming.jobs import run_avro_invoice_consumer
    files = split_topic(small, "pos_invoices", tempfile.mkdtemp(dir=work), 2)
    src, out, ckpt = os.path.join(work, "src"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    stage(files, src)
    run_avro_invoice_consumer(spark, src, out, ckpt).awaitTermination()
    routed = spark.read.parquet(out)
    items = routed.where(F.col("route") == "items")
    assert items.count() == retail.flatten_line_items(spark, small).count()
    for r in items.limit(200).collect():
        doc = jsonlib.loads(r["value"])
        assert all(v is not None for v in doc.values())
        assert "CustomerCardNo" not in doc and "AddressLine" not in doc


def test_uppercase_and_listener_streams(spark, small, work):
    from keyflow.streaming.jobs import run_stream_listener, run_uppercase_values
    files = split_topic(small, "text_lines", tempfile.mkdtemp(dir=work), 2)
    src = os.path.join(work, "src")
    stage(files, src)
    up, log = os.path.join(work, "up"), os.path.join(work, "log")
    run_uppercase_values(spark, src, up, os.path.join(work, "ck1")).awaitTermination()
    run_stream_listener(spark, src, log, os.path.join(work, "ck2")).awaitTermination()
    expected = text.uppercase_values(spark, small).select("msg_offset", F.col("msg_key").alias("key"),
                                                          F.col("value_upper").alias("value"))
    assert_same(spark.read.parquet(up), expected.toPandas(), ["msg_offset"])
    assert spark.read.json(log).count() == text.stream_listener_log(spark, small).count()


def test_invoice_dedup_stream_admits_each_number_once(spark, small, work):
    from keyflow.plans import retail
    from keyflow.streaming.jobs import run_invoice_dedup
    files = split_topic(small, "pos_invoices", tempfile.mkdtemp(dir=work), 3)
    src, out = os.path.join(work, "src"), os.path.join(work, "out")
    seen, ckpt = os.path.join(work, "seen"), os.path.join(work, "ckpt")
    stage(files[:1], src)
    run_invoice_dedup(spark, src, out, seen, ckpt).awaitTermination()
    stage(files[1:], src)
    run_invoice_dedup(spark, src, out, seen, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out).select("InvoiceNumber", "msg_offset", "StoreID", "TotalAmount")
    expected = retail.invoice_dedup(spark, small).drop("copies")
    assert_same(got, expected.toPandas(), ["InvoiceNumber"])


def test_invoice_validation_stream_routes(spark, small, work):
    from keyflow.plans import retail
    from keyflow.streaming.jobs import run_invoice_validation
    files = split_topic(small, "pos_invoices", tempfile.mkdtemp(dir=work), 2)
    src, out, ckpt = os.path.join(work, "src"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    stage(files, src)
    run_invoice_validation(spark, src, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    batch = retail.invoice_consistency_check(spark, small)
    assert got.where(F.col("route") == "quarantine").count() == batch.where(~F.col("valid")).count()
    assert got.count() == batch.count()


def test_fanout_failed_batch_then_restart(spark, small, work):
    """A batch that fails half-way is redone after a restart: the committed
    output neither loses nor repeats rows, and files of the failed attempt
    stay invisible to readers of the sink."""
    from keyflow.sources.sinks import publish
    from keyflow.streaming.jobs import dedup_stream, fanout_rows
    from keyflow.sources.topics import read_topic_stream
    files = split_topic(small, "pos_invoices", tempfile.mkdtemp(dir=work), 3)
    src, out, ckpt = os.path.join(work, "src"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    stage(files, src)
    marker = os.path.join(work, "fail-once")
    open(marker, "w").close()
    target = pq.read_table(files[1]).column("msg_offset")[0].as_py()

    @F.udf("boolean")
    def failing_check(offset):
        # Made-up failure for the test: raised while the marker file exists.
        if offset == target and os.path.exists(marker):
            raise RuntimeError("injected failure")
        return True

    def start():
        stream = dedup_stream(read_topic_stream(spark, src, "pos_invoices", max_files_per_trigger=1))
        rows = fanout_rows(stream.where(failing_check(F.col("msg_offset"))))
        return publish(rows, out, ckpt, partition_by=["route"])

    with pytest.raises(Exception):
        start().awaitTermination()
    committed = spark.read.parquet(out).count() if os.path.exists(os.path.join(out, "_spark_metadata")) else 0
    os.remove(marker)
    start().awaitTermination()
    got = spark.read.parquet(out).select("route", "msg_offset", "out_key", "InvoiceNumber", "ItemCode",
                                         "ItemQty", "TotalValue", "EarnedLoyaltyPoints")
    assert got.count() > committed
    assert_same(got, delivery.exactly_once_invoice_fanout(spark, small).toPandas())


def test_user_last_login_stream_equals_batch(spark, small, work):
    from keyflow.streaming.jobs import run_user_last_login
    tmp = tempfile.mkdtemp(dir=work)
    prof = split_topic(small, "user_profiles", tmp, 2)
    logs = split_topic(small, "user_logins", tmp, 3)
    src, root, ckpt = os.path.join(work, "src"), os.path.join(work, "users"), os.path.join(work, "ckpt")
    stage(prof[:1] + logs[:1], src)
    run_user_last_login(spark, src, root, ckpt).awaitTermination()
    stage(prof[1:] + logs[1:], src)
    run_user_last_login(spark, src, root, ckpt, max_files_per_trigger=1).awaitTermination()
    got = KeyedStore(spark, os.path.join(root, "joined"), "msg_key", "_batch").read().select(
        F.col("msg_key").alias("LoginID"), "UserName", "LastLogin")
    assert_same(got, tables.user_last_login(spark, small).toPandas(), ["LoginID"])


def test_materialized_table_on_interval_trigger(spark, small, work):
    files = split_topic(small, "price_ticks", tempfile.mkdtemp(dir=work), 2)
    src, store_path, ckpt = os.path.join(work, "src"), os.path.join(work, "prices"), os.path.join(work, "ckpt")
    stage(files, src)
    query = run_materialized_table(spark, src, store_path, ckpt, interval_seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = KeyedStore(spark, store_path, "msg_key", "msg_offset").read().select(
        F.col("msg_key").alias("item"), "msg_offset", F.col("value").alias("price"))
    assert_same(got, tables.materialized_table(spark, small).toPandas(), ["item"])


def test_stream_tap_metrics(spark, small, work):
    from keyflow.streaming.jobs import run_stream_tap
    files = split_topic(small, "pos_invoices", tempfile.mkdtemp(dir=work), 2)
    src, out, ckpt = os.path.join(work, "src"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    stage(files, src)
    query = run_stream_tap(spark, src, out, ckpt)
    query.awaitTermination()
    records = sum(p.observedMetrics["invoice_tap"]["records"] for p in query.recentProgress
                  if "invoice_tap" in (p.observedMetrics or {}))
    total = pq.read_table(os.path.join(small, "pos_invoices.parquet")).num_rows
    assert records == total == spark.read.parquet(out).count()


def test_stream_starts_on_an_empty_folder_with_a_declared_schema(spark, small, work):
    from keyflow.sources.topics import read_topic_stream
    schema = spark.read.parquet(os.path.join(small, "text_lines.parquet")).schema
    src = os.path.join(work, "empty")
    os.makedirs(src)
    query = (read_topic_stream(spark, src, "text_lines", schema=schema).writeStream.format("memory")
             .queryName("empty_start").start())
    try:
        query.processAllAvailable()
        files = split_topic(small, "text_lines", tempfile.mkdtemp(dir=work), 1)
        stage(files, src)
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.table("empty_start").count() == pq.read_table(files[0]).num_rows
