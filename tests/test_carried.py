"""Streams that go on from the tables of the batch before: any cut of the topic gives the same result. The rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from keyflow.streaming import carried

MINUTE = 60_000
PAY = [(1, ("a", 10)), (2, ("b", None)), (3, ("a", None)), (4, None), (5, (None, 7)), (6, ("a", 30)), (7, ("A", 1)), (8, ("b", 4))]
PAY_TOTALS = {(1, "a", 10, 1, 10.0), (2, "b", 0, 1, None), (3, "a", 10, 2, 10.0), (6, "a", 40, 3, 20.0), (7, "A", 1, 1, 1.0),
              (8, "b", 4, 2, 4.0)}
# Offset, partition, store and time; the allowance is ten minutes.
INVOICES = [(1, 0, "s", None), (2, 0, "s", 20 * MINUTE), (3, 0, None, 31 * MINUTE), (4, 1, "s", 0), (5, 1, "s", 16 * MINUTE),
            (6, 1, "s", -5), (7, 0, "s", None), (8, 0, "t", 21 * MINUTE), (9, 1, "s", 21 * MINUTE)]
# The window of minute 15 has closed when its first invoices come; that of minute 20 is still open for all of its invoices.
WINDOW_COUNTS = {("s", 15, 0, 2), ("s", 20, 2, 0), ("s", 30, 1, 0), ("t", 20, 1, 0)}
CUTS = [[], [4], [1, 2, 3, 5, 7]]


def parts(rows: list, cuts: list[int]) -> list[list]:
    """Rows cut at the given places; each part begins with a copy of the record before it."""
    return [rows[max(low - 1, 0):high] for low, high in zip([0, *cuts], [*cuts, len(rows)])]


@pytest.mark.parametrize("cuts", CUTS)
def test_payroll_after_each_record(spark, tmp_path, cuts):
    folder, out, at = (str(tmp_path / name) for name in ("in", "out", "at"))
    for i, rows in enumerate(parts(PAY, cuts)):
        spark.createDataFrame(rows, "msg_offset long, value struct<department:string,salary:int>") \
            .write.parquet(f"{folder}/employee_changes-{i}.parquet")
        carried.run_payroll_updates(spark, folder, out, at).awaitTermination()
    assert sorted(map(tuple, carried.payroll_updates(spark, out, at).collect())) == sorted(PAY_TOTALS)


@pytest.mark.parametrize("cuts", CUTS)
def test_windows_close_once_and_late_invoices_are_kept(spark, tmp_path, cuts):
    folder, out, at = (str(tmp_path / name) for name in ("in", "out", "at"))
    for i, rows in enumerate(parts(INVOICES, cuts)):
        spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_key string, CreatedTime long") \
            .write.parquet(f"{folder}/pos_invoices-{i}.parquet")
        carried.run_closing_windows(spark, folder, out, at, delay_minutes=10).awaitTermination()
    report = carried.window_report(spark, out, at).selectExpr("StoreID", "unix_seconds(window_start) div 60", "on_time", "late")
    assert sorted(map(tuple, report.collect())) == sorted(WINDOW_COUNTS)
    closed = spark.read.parquet(f"{out}/windows").where("closed")
    assert closed.count() == closed.select("StoreID", "start_ms").distinct().count()
