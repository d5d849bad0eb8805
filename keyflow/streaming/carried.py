"""Streams in which each micro-batch goes on from tables that the batch before it left behind.

A step gets the batch and its predecessor's tables, and returns the tables of
this batch. They are written to one folder per batch, and count once the stream
notes that the batch is done. A batch that is run again starts from the same
tables and replaces its own, so stops change nothing.

These jobs need records in the order of their offsets from batch to batch.
Copies of earlier records are known by their offsets and passed over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.times import MINUTE_MS, millis_to_timestamp, positive_millis, truncate_millis
from keyflow.operators.event_time import DEFAULT_DELAY_MINUTES, FIVE_MINUTES_MS
from keyflow.operators.scans import running_aggregate, running_sums
from keyflow.sources.topics import read_topic_stream
from keyflow.streaming.batches import last_done, read_batches

Tables = dict[str, DataFrame]

PAYROLL = {
    "updates": T.StructType().add("msg_offset", "long").add("department", "string").add("total_salary", "long")
    .add("employee_count", "long").add("avg_salary", "double"),
    "totals": T.StructType().add("department", "string").add("salaries", "long").add("records", "long").add("paid", "long")
    .add("last_offset", "long"),
}
WINDOWS = {
    "windows": T.StructType().add("StoreID", "string").add("start_ms", "long").add("on_time", "long").add("closed", "boolean"),
    "late": T.StructType().add("msg_offset", "long").add("StoreID", "string").add("event_ms", "long").add("start_ms", "long"),
    "clocks": T.StructType().add("msg_partition", "integer").add("latest_ms", "long").add("last_offset", "long"),
}


def run_carried(rows: DataFrame, output: str, checkpoint: str, schemas: dict[str, T.StructType],
                step: Callable[[DataFrame, Tables], Tables], after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Run ``step`` on each micro-batch of what is there; ``after_write`` is called with each batch's number."""

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = {name: spark.read.schema(schema).parquet(f"{output}/{name}/batch={number - 1}") if number
                  else spark.createDataFrame([], schema) for name, schema in schemas.items()}
        for name, table in step(batch, before).items():
            table.write.mode("overwrite").parquet(f"{output}/{name}/batch={number}")
        if after_write:
            after_write(number)

    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _new_records(records: DataFrame, last_offset: int | None) -> DataFrame:
    return records.where(F.col("msg_offset") > F.lit(-1 if last_offset is None else last_offset)).distinct()


def payroll_step(batch: DataFrame, before: Tables) -> Tables:
    """Totals of a record's department after each record, and those that the next batch starts from."""
    totals = before["totals"]
    records = _new_records(
        batch.where(F.col("value.department").isNotNull())
        .select("msg_offset", F.col("value.department").alias("department"), F.col("value.salary").cast("long").alias("salary")),
        totals.agg(F.max("last_offset")).first()[0])
    sums = {"salaries": F.col("salary"), "records": F.lit(1).cast("long"), "paid": F.col("salary").isNotNull().cast("long")}
    updates = running_sums(records, ["department"], "msg_offset", sums, totals).select(
        "msg_offset", "department", F.col("salaries").alias("total_salary"), F.col("records").alias("employee_count"),
        F.when(F.col("paid") > 0, F.col("salaries") / F.col("paid")).alias("avg_salary"))
    added = records.select("department", *(F.coalesce(value, F.lit(0)).alias(name) for name, value in sums.items()),
                           F.col("msg_offset").alias("last_offset"))
    return {"updates": updates,
            "totals": totals.unionByName(added).groupBy("department").agg(
                *(F.sum(name).alias(name) for name in sums), F.max("last_offset").alias("last_offset"))}


def run_payroll_updates(spark: SparkSession, source_folder: str, output: str, checkpoint: str, topic: str = "employee_changes",
                        max_files_per_trigger: int | None = None, **options: Callable) -> StreamingQuery:
    """Follow each department's payroll record by record."""
    records = read_topic_stream(spark, source_folder, topic, max_files_per_trigger).select("msg_offset", "value")
    return run_carried(records, output, checkpoint, PAYROLL, payroll_step, **options)


def payroll_updates(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """One row per employee record with its department's totals up to then."""
    return read_batches(spark, f"{output}/updates", checkpoint, PAYROLL["updates"]).drop("batch")


PAYROLL_UPDATES_SQL = """
SELECT msg_offset, value.department AS department, coalesce(sum(value.salary) OVER w, 0)::BIGINT AS total_salary,
       count(*) OVER w AS employee_count, sum(value.salary) OVER w / nullif(count(value.salary) OVER w, 0) AS avg_salary
FROM (SELECT DISTINCT ON (msg_offset) * FROM employee_changes)
WHERE value IS NOT NULL AND value.department IS NOT NULL
WINDOW w AS (PARTITION BY value.department ORDER BY msg_offset)
"""


def window_step(batch: DataFrame, before: Tables, delay_minutes: int = DEFAULT_DELAY_MINUTES) -> Tables:
    """Count invoices in open windows, close those whose time is up and set late invoices aside.

    An invoice's time is its own, or the latest seen before it in its source
    partition. The watermark is the latest time of all invoices before it less
    the delay. Both scans go on from the ``clocks`` of the batch before.
    """
    clocks = before["clocks"]
    latest, last_offset = clocks.agg(F.max("latest_ms"), F.max("last_offset")).first()
    own = positive_millis(F.col("CreatedTime"))
    records = _new_records(batch, last_offset).withColumn("own_ms", own).drop("CreatedTime")
    seen = running_aggregate(records, ["msg_partition"], "msg_offset", F.col("own_ms"), "partition_ms")
    seen = running_aggregate(seen, [], "msg_offset", F.col("own_ms"), "all_ms", inclusive=False)
    event = F.coalesce("own_ms", F.greatest("partition_ms", "latest_ms"))
    watermark = F.greatest(F.col("all_ms"), F.lit(latest).cast("long")) - F.lit(delay_minutes * MINUTE_MS)
    timed = (seen.join(clocks.drop("last_offset"), "msg_partition", "left")
             .select("msg_offset", F.col("msg_key").alias("StoreID"), event.alias("event_ms"), watermark.alias("watermark"))
             .where(F.col("StoreID").isNotNull() & F.col("event_ms").isNotNull())
             .withColumn("start_ms", truncate_millis(F.col("event_ms"), FIVE_MINUTES_MS)))
    end = F.col("start_ms") + F.lit(FIVE_MINUTES_MS)
    is_late = F.coalesce(end <= F.col("watermark"), F.lit(False))

    clocks = clocks.unionByName(records.select("msg_partition", F.col("own_ms").alias("latest_ms"),
                                               F.col("msg_offset").alias("last_offset")))
    now = clocks.agg(F.max("latest_ms")).first()[0]
    counts = timed.where(~is_late).groupBy("StoreID", "start_ms").agg(F.count("*").alias("on_time"))
    windows = (before["windows"].where(~F.col("closed")).drop("closed").unionByName(counts)
               .groupBy("StoreID", "start_ms").agg(F.sum("on_time").alias("on_time")))
    closed = F.coalesce(end <= F.lit(now).cast("long") - F.lit(delay_minutes * MINUTE_MS), F.lit(False))
    return {"windows": windows.withColumn("closed", closed),
            "late": timed.where(is_late).select("msg_offset", "StoreID", "event_ms", "start_ms"),
            "clocks": clocks.groupBy("msg_partition").agg(F.max("latest_ms").alias("latest_ms"),
                                                          F.max("last_offset").alias("last_offset"))}


def run_closing_windows(spark: SparkSession, source_folder: str, output: str, checkpoint: str, topic: str = "pos_invoices",
                        max_files_per_trigger: int | None = None, delay_minutes: int = DEFAULT_DELAY_MINUTES,
                        **options: Callable) -> StreamingQuery:
    """Publish the invoices of each store's five-minute window once, when it closes.

    ``{output}/windows`` has a window as ``closed`` in the batch that closes
    it, and as open in each batch before. ``{output}/late`` has the invoices that came
    after their window had closed.
    """
    records = read_topic_stream(spark, source_folder, topic, max_files_per_trigger).select(
        "msg_offset", "msg_partition", "msg_key", "CreatedTime")
    return run_carried(records, output, checkpoint, WINDOWS,
                       lambda batch, before: window_step(batch, before, delay_minutes), **options)


def window_report(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """Invoices on time and late for each store and window, windows still open included."""
    windows = read_batches(spark, f"{output}/windows", checkpoint, WINDOWS["windows"])
    late = read_batches(spark, f"{output}/late", checkpoint, WINDOWS["late"])
    counted = windows.where(F.col("closed") | (F.col("batch") == last_done(spark, checkpoint)))
    parts = counted.select("StoreID", "start_ms", "on_time", F.lit(0).cast("long").alias("late")).unionByName(
        late.select("StoreID", "start_ms", F.lit(0).cast("long").alias("on_time"), F.lit(1).cast("long").alias("late")))
    return (parts.groupBy("StoreID", "start_ms").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
            .select("StoreID", millis_to_timestamp(F.col("start_ms")).alias("window_start"),
                    millis_to_timestamp(F.col("start_ms") + F.lit(FIVE_MINUTES_MS)).alias("window_end"), "on_time", "late"))


WINDOW_REPORT_SQL = """
WITH r AS (SELECT DISTINCT msg_offset AS o, msg_partition AS p, msg_key AS k, CASE WHEN CreatedTime > 0 THEN CreatedTime END AS t
           FROM pos_invoices),
e AS (SELECT *, coalesce(t, max(t) OVER (PARTITION BY p ORDER BY o)) AS ms FROM r),
m AS (SELECT *, ms // 300000 * 300000 AS s,
             max(ms) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1435 * 60000 AS mark FROM e),
l AS (SELECT k, s, coalesce(s + 300000 <= mark, false) AS late FROM m WHERE k IS NOT NULL AND ms IS NOT NULL)
SELECT k AS StoreID, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 300000) * 1000) AS window_end,
       count(*) FILTER (NOT late) AS on_time, count(*) FILTER (late) AS late
FROM l GROUP BY k, s
"""
