"""Streaming forms of the jobs.

Each runner reads a folder of topic dump files as a stream, applies the same
DataFrame operators as the batch jobs and writes with a checkpoint, so a
stopped query resumes where it committed. Runners return the started
``StreamingQuery``; ``availableNow`` processes what is there and stops.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from keyflow.operators import changelog, invoices, joins
from keyflow.operators.aggregates import measures_from_signed_sums, signed_sums, top_k
from keyflow.operators.records import tokenize, uppercase_values
from keyflow.schemas import INVOICE_FIELDS
from keyflow.session import checkpoint_dir
from keyflow.sources import xml_feed
from keyflow.sources.json_feed import parse_invoice_json
from keyflow.sources.sinks import json_without_nulls, publish
from keyflow.sources.topics import read_topic, read_topic_stream
from keyflow.streaming.store import KeyedStore, changelog_batch



def dedup_stream(df: DataFrame) -> DataFrame:
    """Drop redelivered copies in a stream, however late they or first arrivals come.

    The state keeps every offset seen (no record is ever too late), so it
    grows with the stream; use the RocksDB state store for long-lived jobs.
    """
    return df.dropDuplicates(["msg_offset"])


def fanout_rows(df: DataFrame) -> DataFrame:
    """The two invoice routes as one set of rows: ``loyalty`` (prime
    invoices keyed by card, card kept) and ``items`` (one row per line item
    keyed by store). One read feeds both; one sink commits both."""
    fields = "struct<route:string,out_key:string,ItemCode:string,ItemQty:int,TotalValue:double,EarnedLoyaltyPoints:double>"
    nothing = F.lit(None)
    loyalty = F.struct(F.lit("loyalty"), F.col("CustomerCardNo"), nothing, nothing, nothing,
                       invoices.earned_points(F.col("TotalAmount"))).cast(fields)
    items = F.transform("InvoiceLineItems", lambda item: F.struct(
        F.lit("items"), F.col("StoreID"), item["ItemCode"], item["ItemQty"], item["TotalValue"], nothing).cast(fields))
    rows = F.concat(F.when(invoices.is_prime(), F.array(loyalty)).otherwise(F.array().cast(f"array<{fields}>")),
                    F.coalesce(items, F.array().cast(f"array<{fields}>")))
    return df.select("msg_offset", "InvoiceNumber", F.explode(rows).alias("_row")).select(
        "_row.route", "msg_offset", "_row.out_key", "InvoiceNumber", "_row.ItemCode", "_row.ItemQty",
        "_row.TotalValue", "_row.EarnedLoyaltyPoints")


def run_invoice_fanout(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                       topic: str = "pos_invoices", max_files_per_trigger: int | None = None):
    """Exactly-once fan-out: loyalty notifications and per-item records are
    written by one query into one file sink partitioned by ``route``; each
    micro-batch commits both routes and the input position together, and a
    restart resumes from the last commit."""
    stream = read_topic_stream(spark, source_folder, topic, max_files_per_trigger)
    rows = fanout_rows(dedup_stream(stream))
    return publish(rows, output, checkpoint, partition_by=["route"])


def run_json_invoice_consumer(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                              topic: str = "invoice_json_feed"):
    """JSON invoice job as one stream: parsed invoices fan out to
    ``shipment``, ``loyalty`` and ``items`` routes and unparseable values to
    ``quarantine`` (raw text with its offset), all committed together."""
    stream = dedup_stream(read_topic_stream(spark, source_folder, topic))
    parsed = parse_invoice_json(stream)
    ok = parsed.where(F.col("status") == "ok")
    typed = ok.select("msg_offset", "msg_key", *INVOICE_FIELDS)

    def route(name: str, df: DataFrame, key: F.Column) -> DataFrame:
        return df.select(F.lit(name).alias("route"), "msg_offset", key.cast("string").alias("out_key"),
                         F.to_json(F.struct(*[c for c in df.columns if c not in ("msg_offset",)])).alias("value"))

    shipments = invoices.shipment_records(typed).drop("msg_key")
    notes = invoices.loyalty_notifications(typed).drop("msg_key")
    items = invoices.flatten_line_items(invoices.mask_invoice_pii(typed))
    quarantine = parsed.where(F.col("status") != "ok").select(
        F.lit("quarantine").alias("route"), "msg_offset", F.col("msg_key").alias("out_key"), "value")
    rows = (route("shipment", shipments, F.col("StoreID"))
            .unionByName(route("loyalty", notes, F.col("CustomerCardNo")))
            .unionByName(route("items", items, F.col("StoreID")))
            .unionByName(quarantine))
    return publish(rows, output, checkpoint, partition_by=["route"])


def run_materialized_table(spark: SparkSession, source_folder: str, store_path: str, checkpoint: str,
                           topic: str = "price_ticks", max_files_per_trigger: int | None = None,
                           value_cols: list[str] | None = None, interval_seconds: int | None = None):
    """Keep a changelog topic's current table persisted under ``store_path``.

    Each micro-batch is reduced to its latest record per key and merged into
    the :class:`KeyedStore` as a new committed version; a batch replayed
    after a restart is recognised by its id and skipped. With
    ``interval_seconds`` the query runs continuously on that trigger, so only
    the last update per key in each interval reaches the table (commit-interval
    coalescing); otherwise it processes what is available and stops.
    """
    store = KeyedStore(spark, store_path, "msg_key", "msg_offset")

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(changelog_batch(batch, value_cols=value_cols), batch_id)

    stream = read_topic_stream(spark, source_folder, topic, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if interval_seconds:
        return writer.trigger(processingTime=f"{interval_seconds} seconds").start()
    return writer.trigger(availableNow=True).start()


def run_word_count(spark: SparkSession, source_folder: str, store_path: str, checkpoint: str,
                   topic: str = "text_lines"):
    """Running word counts in update mode; each batch's changed counts are
    upserted into a keyed store (latest batch wins per word)."""
    store = KeyedStore(spark, store_path, "word", "_batch")
    lines = dedup_stream(read_topic_stream(spark, source_folder, topic)).where(F.col("value").isNotNull())
    counts = tokenize(lines.select("msg_time", "value")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch.withColumn("_batch", F.lit(batch_id).cast("long"))
                         .withColumn("_deleted", F.lit(False)), batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(apply)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


BALANCE_SCHEMA = T.StructType([
    T.StructField("CustomerCardNo", T.StringType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("InvoiceNumber", T.StringType()),
    T.StructField("EarnedLoyaltyPoints", T.DoubleType()),
    T.StructField("balance", T.DoubleType()),
])
BALANCE_STATE = T.StructType([T.StructField("balance", T.DoubleType()),
                              T.StructField("last_offset", T.LongType())])


def _balances(key, pdfs, state):
    """Per-card state: the balance so far and the last offset applied.

    A card's rows of one micro-batch may come in several chunks; they are
    sorted by offset; rows that arrive after newer ones add to the balance as
    it stands. The
    running balance is a vectorised cumulative sum seeded with the state
    (null until the first non-null amount, as a SQL running sum).
    """
    balance, last = (state.get if state.exists else (None, -1))
    frames = list(pdfs)
    if not frames:
        return
    rows = pd.concat(frames).sort_values("msg_offset")
    pts = rows["EarnedLoyaltyPoints"].astype("float64")
    seen = pts.notna().cumsum() + (0 if balance is None else 1)
    running = pts.fillna(0.0).cumsum() + (0.0 if balance is None else balance)
    out = pd.DataFrame({"CustomerCardNo": key[0], "msg_offset": rows["msg_offset"].to_numpy(),
                        "InvoiceNumber": rows["InvoiceNumber"].to_numpy(),
                        "EarnedLoyaltyPoints": pts.to_numpy(),
                        "balance": running.where(seen > 0).to_numpy()})
    final = out["balance"].iloc[-1]
    state.update((None if pd.isna(final) else float(final), max(last, int(out["msg_offset"].iloc[-1]))))
    yield out


def loyalty_balance_stream(stream: DataFrame) -> DataFrame:
    """Loyalty balance after each prime invoice, with per-card state kept in
    the streaming state store across batches and restarts."""
    notes = invoices.loyalty_notifications(stream).where(F.col("CustomerCardNo").isNotNull())
    return (notes.select("CustomerCardNo", "msg_offset", "InvoiceNumber", "EarnedLoyaltyPoints")
                 .groupBy("CustomerCardNo")
                 .applyInPandasWithState(_balances, BALANCE_SCHEMA, BALANCE_STATE, "append",
                                         GroupStateTimeout.NoTimeout))


def run_loyalty_balances(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                         topic: str = "pos_invoices", max_files_per_trigger: int | None = None):
    stream = dedup_stream(read_topic_stream(spark, source_folder, topic, max_files_per_trigger))
    return publish(loyalty_balance_stream(stream), output, checkpoint)


SIGNED_SCHEMA = T.StructType([
    T.StructField("emp_id", T.StringType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("sign", T.IntegerType()),
    T.StructField("department", T.StringType()),
    T.StructField("salary", T.IntegerType()),
])
LAST_ROW_STATE = T.StructType([T.StructField("last_offset", T.LongType()),
                               T.StructField("live", T.BooleanType()),
                               T.StructField("department", T.StringType()),
                               T.StructField("salary", T.IntegerType())])


def _signed_rows(key, pdfs, state):
    """Per-employee state: the current row (or its absence) and its offset.

    Each newer record retracts the stored row (-1) and inserts its own (+1,
    unless it is a delete); records not newer than the state are stale and
    ignored, so a deleted employee cannot be revived by an old row.
    """
    last, live, dept, sal = state.get if state.exists else (-1, False, None, None)
    frames = list(pdfs)
    if not frames:
        return
    rows = pd.concat(frames).sort_values("msg_offset")
    out = []
    for off, deleted, d, sl in zip(rows["msg_offset"], rows["deleted"], rows["department"], rows["salary"]):
        if off <= last:
            continue
        if live:
            out.append((key[0], off, -1, dept, sal))
        live, dept, sal = (not deleted), (None if deleted else d), (None if deleted or pd.isna(sl) else int(sl))
        if live:
            out.append((key[0], off, 1, dept, sal))
        last = off
    state.update((int(last), bool(live), dept, sal))
    if out:
        yield pd.DataFrame(out, columns=[f.name for f in SIGNED_SCHEMA.fields])


def signed_employee_changes_stream(stream: DataFrame) -> DataFrame:
    """Employee changelog (re-keyed by payload id) as signed rows, from
    per-employee state kept in the state store."""
    keyed = stream.select(
        F.when(F.col("value").isNull(), F.col("msg_key")).otherwise(F.col("value.id")).alias("emp_id"),
        "msg_offset", F.col("value").isNull().alias("deleted"),
        F.col("value.department").alias("department"), F.col("value.salary").alias("salary"))
    return (keyed.where(F.col("emp_id").isNotNull()).groupBy("emp_id")
                 .applyInPandasWithState(_signed_rows, SIGNED_SCHEMA, LAST_ROW_STATE, "append",
                                         GroupStateTimeout.NoTimeout))


def run_department_table_totals(spark: SparkSession, source_folder: str, store_path: str, checkpoint: str,
                                topic: str = "employee_changes", max_files_per_trigger: int | None = None):
    """Department measures over current employees, maintained by retraction:
    signed rows from the stateful step feed an update-mode aggregation whose
    changed groups are upserted into a keyed store (emptied groups become
    deletes)."""
    store = KeyedStore(spark, store_path, "department", "_batch")
    stream = dedup_stream(read_topic_stream(spark, source_folder, topic, max_files_per_trigger))
    signed = signed_employee_changes_stream(stream)
    sums = signed_sums(signed, "department")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = (measures_from_signed_sums(batch, "department")
                .withColumn("_batch", F.lit(batch_id).cast("long"))
                .withColumn("_deleted", F.col("employee_count") <= 0))
        store.apply(rows, batch_id)

    return (sums.writeStream.outputMode("update").foreachBatch(apply)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_news_type_counts(spark: SparkSession, clicks_folder: str, inventory_dir: str, store_path: str,
                         checkpoint: str, topic: str = "ad_clicks",
                         max_files_per_trigger: int | None = None):
    """Running clicks per news type kept as a named table that survives restarts.

    Each micro-batch looks its clicks up in the inventory as it is at that
    moment (re-read per batch, replicated when small), counts them per news
    type and adds the counts to the stored totals as a new committed version
    of the store; a replayed batch id is skipped. Rank the stored totals with
    :func:`leaderboard` (ranking the full count table stays right even if
    counts were ever to fall).
    """
    store = KeyedStore(spark, store_path, "NewsType", "_batch")

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = store.last_version()
        if last is not None and batch_id <= last:
            return
        log = read_topic(spark, inventory_dir, "ad_inventory", ["msg_offset", "msg_key", "value"])
        inventory = changelog.latest_per_key(log).select(F.col("msg_key").alias("_slot"),
                                                         F.col("value.NewsType").alias("NewsType"))
        per_slot = (batch.where(F.col("msg_key").isNotNull() & F.col("value").isNotNull())
                         .groupBy("msg_key").agg(F.count(F.lit(1)).alias("n")))
        counts = (joins.lookup_join(per_slot, inventory, F.col("msg_key"), "_slot", "inner", bound_source=log)
                  .groupBy("NewsType").agg(F.sum("n").cast("long").alias("Clicks")))
        current = store.read()
        if current is not None:
            counts = counts.unionByName(current.select("NewsType", "Clicks"))
        totals = (counts.groupBy("NewsType").agg(F.sum("Clicks").cast("long").alias("Clicks"))
                        .withColumn("_batch", F.lit(batch_id).cast("long"))
                        .withColumn("_deleted", F.lit(False)))
        store.apply(totals, batch_id)

    stream = dedup_stream(read_topic_stream(spark, clicks_folder, topic, max_files_per_trigger))
    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())


def leaderboard(store: KeyedStore, k: int = 3) -> DataFrame:
    """Top ``k`` news types of a count store, by clicks then name."""
    counts = store.read().select("NewsType", "Clicks")
    return top_k(counts, k, [F.col("Clicks").desc(), F.col("NewsType").asc()]).select("rank", "NewsType", "Clicks")


def run_avro_invoice_consumer(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                              topic: str = "pos_invoices"):
    """Typed-invoice job as one stream: ``loyalty`` notifications keyed by
    card and masked per-item records keyed by store, both as JSON text that
    leaves out null fields, committed together per micro-batch."""
    stream = dedup_stream(read_topic_stream(spark, source_folder, topic))
    notes = invoices.loyalty_notifications(stream)
    items = invoices.flatten_line_items(invoices.mask_invoice_pii(stream))
    loyalty = notes.select(F.lit("loyalty").alias("route"), "msg_offset", F.col("CustomerCardNo").alias("out_key"),
                           json_without_nulls(["InvoiceNumber", "CustomerCardNo", "TotalAmount",
                                               "EarnedLoyaltyPoints"]).alias("value"))
    records = items.select(F.lit("items").alias("route"), "msg_offset", F.col("StoreID").alias("out_key"),
                           json_without_nulls(invoices.FLAT_ITEM_COLUMNS).alias("value"))
    return publish(loyalty.unionByName(records), output, checkpoint, partition_by=["route"])


def run_xml_order_router(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                         topic: str = "xml_order_feed"):
    """XML order job as one stream: every record lands in exactly one route
    (``india``, ``abroad`` or ``error``). Valid orders are keyed by order id;
    errors keep the raw key and raw text and are keyed by their tag."""
    stream = dedup_stream(read_topic_stream(spark, source_folder, topic))
    routed = xml_feed.route_orders(xml_feed.order_tag(xml_feed.parse_orders(stream)))
    rows = routed.select("route", "msg_offset", "out_key", "orderTag", F.col("msg_key").alias("raw_key"),
                         F.col("value").alias("raw_value"))
    return publish(rows, output, checkpoint, partition_by=["route"])


def run_uppercase_values(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                         topic: str = "text_lines"):
    """Upper-cased values written keyed as the input."""
    stream = dedup_stream(read_topic_stream(spark, source_folder, topic))
    return publish(uppercase_values(stream).select("msg_offset", F.col("msg_key").alias("key"),
                                                   F.col("value_upper").alias("value")), output, checkpoint)


def run_stream_listener(spark: SparkSession, source_folder: str, log_folder: str, checkpoint: str,
                        topic: str = "text_lines"):
    """Every record as received (copies included) appended to a JSON log
    folder - a distributed log rather than lines printed by one process."""
    stream = read_topic_stream(spark, source_folder, topic)
    return publish(stream.select("msg_offset", "msg_partition", "msg_key", "value"), log_folder, checkpoint,
                   fmt="json")


TIMED_STATE = T.StructType([T.StructField("max_valid", T.LongType()),
                            T.StructField("last_offset", T.LongType())])


def _fallback_times(out_schema: T.StructType):
    names = [f.name for f in out_schema.fields]

    def assign(key, pdfs, state):
        """Per source partition: the largest valid payload time seen so far.

        Rows are taken in offset order; a row keeps its own time when positive,
        else takes the running maximum; rows with neither are dropped.
        """
        best, last = state.get if state.exists else (None, -1)
        frames = list(pdfs)
        if not frames:
            return
        rows = pd.concat(frames).sort_values("msg_offset")
        own = rows["CreatedTime"].where(rows["CreatedTime"] > 0)
        seen = own.cummax()
        if best is not None:
            seen = seen.fillna(best).clip(lower=best)
        event = own.fillna(seen)
        out = rows.assign(event_ms=event)[event.notna()]
        top = seen.max()
        state.update((None if pd.isna(top) else int(top), max(last, int(rows["msg_offset"].iloc[-1]))))
        if not out.empty:
            out = out.assign(event_ms=out["event_ms"].astype("int64"))
            yield out[names]
    return assign


def fallback_time_stream(stream: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """Event times for a stream with the per-partition fallback, as state
    keyed by source partition (each topic partition is consumed in offset
    order by one task anyway). Adds ``event_ms`` and ``event_time``.

    ``keys`` (default ``["msg_partition"]``) lets several topics share the
    one stateful step a streaming query may have, e.g. ``["side",
    "msg_partition"]`` over a tagged union.
    """
    keys = keys or ["msg_partition"]
    fields = {f.name: f for f in stream.schema.fields}
    base = ["msg_offset", "msg_partition", "CreatedTime"]
    keep = base + [c for c in [*keys, *columns] if c not in base]
    keep = list(dict.fromkeys(keep))
    out_schema = T.StructType([fields[c] for c in keep] + [T.StructField("event_ms", T.LongType())])
    timed = (stream.select(*keep).groupBy(*keys)
                   .applyInPandasWithState(_fallback_times(out_schema), out_schema, TIMED_STATE, "append",
                                           GroupStateTimeout.NoTimeout))
    return timed.withColumn("event_time", F.timestamp_millis("event_ms"))


def run_store_window_counts(spark: SparkSession, source_folder: str, store_path: str, checkpoint: str,
                            topic: str = "pos_invoices", max_files_per_trigger: int | None = None):
    """Invoices per store and 5-minute event-time window, emitted as windows
    change (update mode) and upserted into a store keyed by (store, window).
    Every record counts however late it comes: the state keeps one count per
    store and window, as the stored table does."""
    stream = dedup_stream(read_topic_stream(spark, source_folder, topic, max_files_per_trigger))
    timed = fallback_time_stream(stream, ["msg_key"]).where(F.col("msg_key").isNotNull())
    counts = (timed.groupBy(F.col("msg_key").alias("StoreID"), F.window("event_time", "5 minutes"))
                   .agg(F.count(F.lit(1)).alias("count")))
    store = KeyedStore(spark, store_path, ["StoreID", "window_start"], "_batch")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("StoreID", F.col("window.start").alias("window_start"),
                            F.col("window.end").alias("window_end"), "count",
                            F.lit(batch_id).cast("long").alias("_batch"), F.lit(False).alias("_deleted"))
        store.apply(rows, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(apply)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def payment_status_stream(requests: DataFrame, confirmations: DataFrame, window_ms: int = 300_000,
                          delay: str = "1435 minutes") -> DataFrame:
    """Stream-stream join of payment requests and confirmations of the same
    key whose event times lie within ``window_ms`` of each other.

    Both sides carry a watermark; the time-range condition lets Spark evict
    buffered rows once the watermark has passed their window, which bounds
    the join state. A streaming query allows one Python state step, which a
    join's two inputs cannot share, so the stream form takes the payload time
    where it is valid and skips records without one (the batch job applies
    the per-partition fallback to them).
    """
    def timed(df: DataFrame) -> DataFrame:
        # Copies repeat the whole row, event time included, so they are
        # removed within the event-time watermark (one watermark per input).
        return (df.where(F.col("CreatedTime") > 0)
                  .withColumn("event_time", F.timestamp_millis("CreatedTime"))
                  .withWatermark("event_time", delay)
                  .dropDuplicatesWithinWatermark(["msg_offset"]))
    req = timed(requests).select(F.col("msg_offset").alias("request_offset"), F.col("msg_key").alias("r_key"),
                                 F.col("event_time").alias("r_time"), "TransactionID", F.col("OTP").alias("r_otp"))
    conf = timed(confirmations).select(F.col("msg_offset").alias("confirmation_offset"),
                                       F.col("msg_key").alias("c_key"), F.col("event_time").alias("c_time"),
                                       F.col("OTP").alias("c_otp"))
    span = F.expr(f"INTERVAL {window_ms} MILLISECONDS")
    joined = req.join(conf, (F.col("r_key") == F.col("c_key"))
                      & (F.col("c_time") >= F.col("r_time") - span)
                      & (F.col("c_time") <= F.col("r_time") + span), "inner")
    status = F.when(F.coalesce(F.col("r_otp") == F.col("c_otp"), F.lit(False)), F.lit("Success")) \
              .otherwise(F.lit("Failure"))
    return joined.select("request_offset", "confirmation_offset", "TransactionID", status.alias("Status"))


def run_payment_status_join(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None):
    """Payment status pairs appended to ``output`` as both streams arrive."""
    requests = read_topic_stream(spark, source_folder, "payment_requests", max_files_per_trigger)
    confirmations = read_topic_stream(spark, source_folder, "payment_confirmations", max_files_per_trigger)
    return publish(payment_status_stream(requests, confirmations), output, checkpoint)


def run_invoice_dedup(spark: SparkSession, source_folder: str, output: str, store_path: str, checkpoint: str,
                      topic: str = "pos_invoices", max_files_per_trigger: int | None = None):
    """Admit each invoice number once: its first arrival.

    Each micro-batch keeps its first record per invoice number, drops numbers
    already in the store of seen numbers, writes the admitted rows to
    ``output/batch=<id>`` (overwritten on replay) and then commits them to the
    store, so a replayed batch admits exactly the same rows and a later batch
    never re-admits a seen number.
    """
    checkpoint_dir(spark)
    seen = KeyedStore(spark, store_path, "InvoiceNumber", "_order")
    cols = ["msg_offset", "InvoiceNumber", "StoreID", "TotalAmount"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = seen.last_version()
        if last is not None and batch_id <= last:
            return
        first = (batch.where(F.col("InvoiceNumber").isNotNull()).select(*cols)
                      .groupBy("InvoiceNumber")
                      .agg(F.min_by(F.struct(*[c for c in cols if c != "InvoiceNumber"]),
                                    F.col("msg_offset")).alias("_r"))
                      .select("InvoiceNumber", "_r.*"))
        known = seen.read()
        admitted = first if known is None else first.join(known.select("InvoiceNumber"), "InvoiceNumber",
                                                           "left_anti")
        admitted = admitted.checkpoint()
        admitted.select(*cols).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        seen.apply(admitted.select("InvoiceNumber", (-F.col("msg_offset")).alias("_order"),
                                   F.lit(False).alias("_deleted")), batch_id)

    stream = read_topic_stream(spark, source_folder, topic, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())


def run_invoice_validation(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                           topic: str = "pos_invoices"):
    """Check every invoice's stated figures against its items; consistent
    invoices go to the ``valid`` route, the others to ``quarantine`` with
    their reasons, in one checkpointed sink."""
    stream = dedup_stream(read_topic_stream(spark, source_folder, topic))
    checked = invoices.consistency_check(stream)
    rows = checked.select(F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine")).alias("route"),
                          "msg_offset", "InvoiceNumber", "reasons")
    return publish(rows, output, checkpoint, partition_by=["route"])


def run_user_last_login(spark: SparkSession, source_folder: str, store_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Current profile joined with current login, maintained as a stored
    table: a change on either side re-emits the joined row, a delete on
    either side deletes it.

    Both changelogs arrive as one tagged stream. Each micro-batch updates the
    two current tables (keyed stores ``profiles`` and ``logins``) and then
    recomputes the joined row of every key the batch touched, upserting it
    into ``joined`` (or deleting it when a side is missing). Every store
    skips batch ids it already holds, so a replay after a restart is safe.
    """
    profiles = KeyedStore(spark, f"{store_root}/profiles", "msg_key", "msg_offset")
    logins = KeyedStore(spark, f"{store_root}/logins", "msg_key", "msg_offset")
    joined = KeyedStore(spark, f"{store_root}/joined", "msg_key", "_batch")

    def side(name: str, value: F.Column) -> DataFrame:
        return (read_topic_stream(spark, source_folder, name, max_files_per_trigger)
                .select("msg_offset", "msg_key", F.lit(name).alias("side"),
                        F.when(F.col("value").isNotNull(), value).alias("value")))

    stream = (side("user_profiles", F.struct(F.col("value.UserName").alias("v")))
              .unionByName(side("user_logins", F.struct(F.col("value.CreatedTime").cast("string").alias("v")))))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("msg_key").isNotNull()).checkpoint()
        for store, name in ((profiles, "user_profiles"), (logins, "user_logins")):
            store.apply(changelog_batch(batch.where(F.col("side") == name), value_cols=["v"]), batch_id)
        last = joined.last_version()
        if last is not None and batch_id <= last:
            return
        touched = batch.select("msg_key").distinct()
        p, lg = profiles.read(), logins.read()
        if p is None or lg is None:
            rows = touched.select("msg_key", F.lit(None).cast("string").alias("UserName"),
                                  F.lit(None).cast("long").alias("LastLogin"), F.lit(True).alias("_deleted"))
        else:
            current = (touched.join(p.select("msg_key", F.col("v").alias("UserName")), "msg_key")
                              .join(lg.select("msg_key", F.col("v").cast("long").alias("LastLogin")), "msg_key"))
            gone = touched.join(current.select("msg_key"), "msg_key", "left_anti")
            rows = (current.withColumn("_deleted", F.lit(False))
                    .unionByName(gone.select("msg_key", F.lit(None).cast("string").alias("UserName"),
                                             F.lit(None).cast("long").alias("LastLogin"),
                                             F.lit(True).alias("_deleted"))))
        joined.apply(rows.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    checkpoint_dir(spark)
    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())


def run_stream_tap(spark: SparkSession, source_folder: str, output: str, checkpoint: str,
                   topic: str = "pos_invoices", name: str = "invoice_tap"):
    """Pass invoice records through unchanged while observing per-batch
    metrics (records, amount sum, null keys). The metrics arrive with each
    micro-batch's progress report (``query.recentProgress[i].observedMetrics``)
    without a second pass over the data."""
    stream = read_topic_stream(spark, source_folder, topic)
    tapped = stream.select("msg_offset", "msg_key", "InvoiceNumber", "TotalAmount").observe(
        name, F.count(F.lit(1)).alias("records"), F.sum("TotalAmount").alias("amount"),
        F.count(F.when(F.col("msg_key").isNull(), 1)).alias("null_keys"))
    return publish(tapped, output, checkpoint)
