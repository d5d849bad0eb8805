"""Changelog-table jobs: employees, auction prices and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.operators import aggregates, changelog, joins, records
from keyflow.operators.scans import running_aggregate
from keyflow.sources.topics import read_records, read_topic

EMPLOYEES = "employee_changes"
PRICES = "price_ticks"
PROFILES = "user_profiles"
LOGINS = "user_logins"
EMPLOYEE_FIELDS = ["id", "name", "department", "salary"]

_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC) AS rn
              FROM {t} WHERE msg_key IS NOT NULL) WHERE rn = 1 AND value IS NOT NULL)"""


def changelog_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee changelog read as a table: latest record per key, deletes applied."""
    log = read_topic(spark, tables_dir, EMPLOYEES, ["msg_offset", "msg_key", "value"])
    return changelog.latest_per_key(log).select(
        "msg_key", "msg_offset", *[F.col(f"value.{c}").alias(c) for c in EMPLOYEE_FIELDS])


CHANGELOG_TABLE_SCAN_SQL = ("SELECT msg_key, msg_offset, value.id AS id, value.name AS name, "
                            "value.department AS department, value.salary AS salary FROM "
                            + _LATEST.format(t="employee_changes"))


def snapshot_as_of(spark: SparkSession, tables_dir: str, at: int | None = None) -> DataFrame:
    """The employee table as it stood at offset ``at`` (default: the end)."""
    log = read_topic(spark, tables_dir, EMPLOYEES, ["msg_offset", "msg_key", "value"])
    return changelog.snapshot_as_of(log, at).select(
        "msg_key", "msg_offset", F.col("value.department").alias("department"),
        F.col("value.salary").alias("salary"))


def rekey_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee records re-keyed by the id in their payload."""
    log = read_records(spark, tables_dir, EMPLOYEES, ["msg_key", "value"])
    return (records.rekey(log.where(F.col("value").isNotNull()), F.col("value.id"))
            .select("msg_offset", "old_key", "new_key", F.col("value.department").alias("department"),
                    F.col("value.salary").alias("salary")))


REKEY_STREAM_SQL = """
SELECT msg_offset, msg_key AS old_key, value.id AS new_key, value.department AS department, value.salary AS salary
FROM (SELECT DISTINCT ON (msg_offset) * FROM employee_changes) WHERE value IS NOT NULL
"""


def department_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary total, count and mean per department over every record received."""
    log = read_records(spark, tables_dir, EMPLOYEES, ["value"])
    rows = log.where(F.col("value").isNotNull() & F.col("value.department").isNotNull()) \
              .select(F.col("value.department").alias("department"), F.col("value.salary").alias("salary"))
    return aggregates.salary_measures(rows)


DEPARTMENT_STREAM_TOTALS_SQL = """
SELECT value.department AS department, sum(value.salary)::BIGINT AS total_salary, count(*) AS employee_count,
       sum(value.salary) / nullif(count(value.salary), 0) AS avg_salary
FROM (SELECT DISTINCT ON (msg_offset) * FROM employee_changes)
WHERE value IS NOT NULL AND value.department IS NOT NULL GROUP BY 1
"""


def _employees_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_records(spark, tables_dir, EMPLOYEES, ["msg_key", "value"])
    key = F.when(F.col("value").isNull(), F.col("msg_key")).otherwise(F.col("value.id"))
    return log.select("msg_offset", key.alias("emp_id"), "value")


def department_table_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department measures over each employee's current record: a transfer
    leaves the old department, a delete leaves the table."""
    current = changelog.latest_per_key(_employees_by_id(spark, tables_dir), key="emp_id", key_name="emp_id")
    rows = current.where(F.col("value.department").isNotNull()) \
                  .select(F.col("value.department").alias("department"), F.col("value.salary").alias("salary"))
    return aggregates.salary_measures(rows)


DEPARTMENT_TABLE_TOTALS_SQL = """
WITH k AS (SELECT DISTINCT ON (msg_offset) msg_offset, CASE WHEN value IS NULL THEN msg_key ELSE value.id END AS emp_id, value
           FROM employee_changes),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY msg_offset DESC) AS rn
        FROM k WHERE emp_id IS NOT NULL) WHERE rn = 1 AND value IS NOT NULL)
SELECT value.department AS department, sum(value.salary)::BIGINT AS total_salary, count(*) AS employee_count,
       sum(value.salary) / nullif(count(value.salary), 0) AS avg_salary
FROM cur WHERE value.department IS NOT NULL GROUP BY 1
"""


def table_to_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee table's changes as signed rows (-1 old value, +1 new)."""
    log = read_records(spark, tables_dir, EMPLOYEES, ["msg_key", "value"])
    return changelog.signed_changes(log, ["department", "salary"]).select(
        "msg_offset", "msg_key", F.col("sign").cast("int").alias("sign"), "department", "salary")


TABLE_TO_CHANGELOG_SQL = """
WITH r AS (SELECT DISTINCT ON (msg_offset) msg_offset, msg_key, value FROM employee_changes WHERE msg_key IS NOT NULL),
p AS (SELECT *, lag(value) OVER (PARTITION BY msg_key ORDER BY msg_offset) AS prev FROM r)
SELECT msg_offset, msg_key, -1 AS sign, prev.department AS department, prev.salary AS salary FROM p WHERE prev IS NOT NULL
UNION ALL
SELECT msg_offset, msg_key, 1 AS sign, value.department, value.salary FROM p WHERE value IS NOT NULL
"""


def employee_salary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of every department/salary version of each employee."""
    log = read_records(spark, tables_dir, EMPLOYEES, ["msg_key", "msg_time", "value"])
    return changelog.version_history(log, ["department", "salary"]).select(
        "msg_key", "msg_offset", "department", "salary", "valid_from", "valid_to", "current")


EMPLOYEE_SALARY_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (msg_offset) msg_offset, msg_key, msg_time, value FROM employee_changes WHERE msg_key IS NOT NULL),
n AS (SELECT *, lead(msg_time) OVER (PARTITION BY msg_key ORDER BY msg_offset) AS valid_to FROM r)
SELECT msg_key, msg_offset, value.department AS department, value.salary AS salary, msg_time AS valid_from,
       valid_to, valid_to IS NULL AS current
FROM n WHERE value IS NOT NULL
"""


def auction_price_table(spark: SparkSession, tables_dir: str, s: str = "KNIFE") -> DataFrame:
    """Latest price per item whose name contains ``s`` (case-sensitive)."""
    log = read_topic(spark, tables_dir, PRICES, ["msg_offset", "msg_key", "value"])
    current = changelog.latest_per_key(log)
    return current.where(F.col("msg_key").contains(s)).select(
        F.col("msg_key").alias("item"), F.col("value").alias("price"))


AUCTION_PRICE_TABLE_SQL = ("SELECT msg_key AS item, value AS price FROM "
                           + _LATEST.format(t="price_ticks") + " WHERE contains(msg_key, 'KNIFE')")


def materialized_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current auction prices: the content of the persisted price table."""
    log = read_topic(spark, tables_dir, PRICES, ["msg_offset", "msg_key", "value"])
    return changelog.latest_per_key(log).select(
        F.col("msg_key").alias("item"), "msg_offset", F.col("value").alias("price"))


MATERIALIZED_TABLE_SQL = ("SELECT msg_key AS item, msg_offset, value AS price FROM "
                          + _LATEST.format(t="price_ticks"))


def coalesced_updates(spark: SparkSession, tables_dir: str, interval_ms: int = 10_000) -> DataFrame:
    """Only the last price update per item in each 10-second arrival interval."""
    log = read_topic(spark, tables_dir, PRICES, ["msg_offset", "msg_key", "msg_time", "value"])
    return changelog.coalesce_per_interval(log, interval_ms).select(
        F.col("msg_key").alias("item"), "interval_start", "msg_offset",
        F.col("value").alias("price"), "deleted")


COALESCED_UPDATES_SQL = """
SELECT item, interval_start, msg_offset, price, price IS NULL AS deleted FROM (
  SELECT msg_key AS item, epoch_ms((epoch_ms(msg_time) // 10000) * 10000) AS interval_start, msg_offset,
         value AS price,
         row_number() OVER (PARTITION BY msg_key, epoch_ms(msg_time) // 10000 ORDER BY msg_offset DESC) AS rn
  FROM price_ticks WHERE msg_key IS NOT NULL) WHERE rn = 1
"""


def price_change_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.2) -> DataFrame:
    """Valid price updates moving more than ``threshold`` from the item's
    previous valid price (a delete forgets the previous price)."""
    log = read_records(spark, tables_dir, PRICES, ["msg_key", "value"]).where(F.col("msg_key").isNotNull())
    valid = F.col("value").rlike(r"^[0-9]+\z")
    price = F.when(valid, F.col("value").try_cast("bigint"))
    events = log.withColumn("price", price) \
                .where(F.col("value").isNull() | F.col("price").isNotNull())
    # The latest earlier event of the key: a valid price or a delete (price null).
    prev = running_aggregate(events, ["msg_key"], "msg_offset",
                             F.struct(F.col("msg_offset").alias("o"), F.col("price").alias("p")),
                             "_prev", agg="max", inclusive=False)
    p = F.col("_prev.p")
    change = (F.col("price") - p).cast("double") / p.cast("double")
    return (prev.where(F.col("price").isNotNull() & p.isNotNull() & (p > 0))
                .withColumn("change", change)
                .where(F.abs(F.col("change")) > F.lit(threshold))
                .select(F.col("msg_key").alias("item"), "msg_offset",
                        p.alias("previous_price"), "price", "change"))


PRICE_CHANGE_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT ON (msg_offset) msg_offset, msg_key,
                  CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS price, value
           FROM price_ticks WHERE msg_key IS NOT NULL),
v AS (SELECT * FROM e WHERE value IS NULL OR price IS NOT NULL),
p AS (SELECT *, lag(price) OVER (PARTITION BY msg_key ORDER BY msg_offset) AS prev,
             lag(msg_offset) OVER (PARTITION BY msg_key ORDER BY msg_offset) AS prev_off FROM v)
SELECT msg_key AS item, msg_offset, prev AS previous_price, price, (price - prev)::DOUBLE / prev AS change
FROM p WHERE price IS NOT NULL AND prev IS NOT NULL AND prev > 0 AND abs((price - prev)::DOUBLE / prev) > 0.2
"""


def _current_users_and_logins(spark: SparkSession, tables_dir: str):
    profiles = changelog.latest_per_key(read_topic(spark, tables_dir, PROFILES, ["msg_offset", "msg_key", "value"]))
    logins = changelog.latest_per_key(read_topic(spark, tables_dir, LOGINS, ["msg_offset", "msg_key", "value"]))
    return (profiles.select(F.col("msg_key").alias("LoginID"), F.col("value.UserName").alias("UserName")),
            logins.select(F.col("msg_key").alias("LoginID"), F.col("value.CreatedTime").alias("LastLogin")))


def user_last_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile joined with the current login: LastLogin is that
    login's time (latest by arrival, never by time)."""
    users, logins = _current_users_and_logins(spark, tables_dir)
    return joins.table_join(users, logins, "LoginID", "inner").select("LoginID", "UserName", "LastLogin")


USER_LAST_LOGIN_SQL = ("SELECT u.msg_key AS LoginID, u.value.UserName AS UserName, l.value.CreatedTime AS LastLogin FROM "
                       + _LATEST.format(t="user_profiles") + " u JOIN " + _LATEST.format(t="user_logins")
                       + " l ON u.msg_key = l.msg_key")


def table_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current user or login with the other side when present."""
    users, logins = _current_users_and_logins(spark, tables_dir)
    return (joins.table_join(users, logins, "LoginID", "full")
            .select("LoginID", "UserName", "LastLogin", F.col("has_left").alias("has_profile"),
                    F.col("has_right").alias("has_login")))


TABLE_OUTER_JOIN_SQL = ("SELECT coalesce(u.msg_key, l.msg_key) AS LoginID, u.value.UserName AS UserName, "
                        "l.value.CreatedTime AS LastLogin, u.msg_key IS NOT NULL AS has_profile, "
                        "l.msg_key IS NOT NULL AS has_login FROM " + _LATEST.format(t="user_profiles")
                        + " u FULL JOIN " + _LATEST.format(t="user_logins") + " l ON u.msg_key = l.msg_key")


SNAPSHOT_AS_OF_SQL = ("SELECT msg_key, msg_offset, value.department AS department, value.salary AS salary FROM "
                      + _LATEST.format(t="employee_changes"))
