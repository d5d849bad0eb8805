"""Ad-click jobs: inventory lookups, counts per news type and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.functions.times import HOUR_MS, millis_to_timestamp, timestamp_to_millis, truncate_millis
from keyflow.operators import aggregates, changelog, joins
from keyflow.sources.topics import read_records, read_topic

INVENTORY = "ad_inventory"
CLICKS = "ad_clicks"

_INVENTORY_SQL = """(SELECT msg_key AS InventoryID, value.NewsType AS NewsType FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC) AS rn
    FROM ad_inventory WHERE msg_key IS NOT NULL) WHERE rn = 1 AND value IS NOT NULL)"""
_CLICKS_SQL = "(SELECT DISTINCT ON (msg_offset) * FROM ad_clicks)"


def _inventory_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, INVENTORY, ["msg_offset", "msg_key", "msg_time", "value"])


def current_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ad slots (latest record per slot, deletes applied)."""
    return changelog.latest_per_key(_inventory_log(spark, tables_dir).drop("msg_time")).select(
        F.col("msg_key").alias("InventoryID"), F.col("value.NewsType").alias("NewsType"))


def global_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad inventory as a lookup table of current slots, marked for
    replication to every task when its size allows."""
    inv = current_inventory(spark, tables_dir)
    return joins.replicate_if_small(inv, _inventory_log(spark, tables_dir))


GLOBAL_TABLE_SCAN_SQL = f"SELECT * FROM {_INVENTORY_SQL}"


def clicks_per_news_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per news type, looking each click's key up in the inventory.

    Clicks are first counted per key (a partial aggregate that absorbs hot
    slots); only those per-slot counts meet the replicated inventory.
    """
    clicks = read_records(spark, tables_dir, CLICKS, ["msg_key", "value"])
    per_slot = (clicks.where(F.col("msg_key").isNotNull() & F.col("value").isNotNull())
                .groupBy("msg_key").agg(F.count(F.lit(1)).alias("n")))
    joined = joins.lookup_join(per_slot, current_inventory(spark, tables_dir), F.col("msg_key"),
                               "InventoryID", "inner", bound_source=_inventory_log(spark, tables_dir))
    return joined.groupBy("NewsType").agg(F.sum("n").cast("long").alias("Clicks"))


CLICKS_PER_NEWS_TYPE_SQL = f"""
SELECT i.NewsType, count(*) AS Clicks FROM {_CLICKS_SQL} c JOIN {_INVENTORY_SQL} i ON c.msg_key = i.InventoryID
WHERE c.value IS NOT NULL GROUP BY 1
"""


def top_three_news_types(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` news types with most joined clicks (ties by name)."""
    counts = clicks_per_news_type(spark, tables_dir)
    return aggregates.top_k(counts, k, [F.col("Clicks").desc(), F.col("NewsType").asc()]) \
        .select("rank", "NewsType", "Clicks")


TOP_THREE_NEWS_TYPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Clicks DESC, NewsType) AS INTEGER) AS rank, NewsType, Clicks
FROM ({CLICKS_PER_NEWS_TYPE_SQL}) ORDER BY Clicks DESC, NewsType LIMIT 3
"""


def top_three_news_types_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard as one JSON array under ``top3NewsTypes``."""
    return aggregates.leaderboard_json(top_three_news_types(spark, tables_dir), ["NewsType", "Clicks"])


def click_left_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with the news type of its key's current slot, if any."""
    clicks = read_records(spark, tables_dir, CLICKS, ["msg_key", "value"])
    joined = joins.lookup_join(clicks, current_inventory(spark, tables_dir), F.col("msg_key"),
                               "InventoryID", "left", bound_source=_inventory_log(spark, tables_dir))
    return joined.select("msg_offset", "msg_key", F.col("value.InventoryID").alias("payload_inventory_id"),
                         "NewsType")


CLICK_LEFT_LOOKUP_JOIN_SQL = f"""
SELECT c.msg_offset, c.msg_key, c.value.InventoryID AS payload_inventory_id, i.NewsType
FROM {_CLICKS_SQL} c LEFT JOIN {_INVENTORY_SQL} i ON c.msg_key = i.InventoryID
"""


def _asof_clicks(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    clicks = read_records(spark, tables_dir, CLICKS, ["msg_key", "msg_time"]).where(F.col("msg_key").isNotNull())
    return joins.asof_lookup(clicks, _inventory_log(spark, tables_dir), "msg_key", "msg_time", how=how)


def stream_table_asof_join(spark: SparkSession, tables_dir: str, how: str = "left") -> DataFrame:
    """Each click enriched with the inventory row in force at its arrival."""
    return _asof_clicks(spark, tables_dir, how).select(
        "msg_offset", F.col("msg_key").alias("InventoryID"), F.col("_asof.NewsType").alias("NewsType"))


# Each click (non-null key) with the inventory record in force at its
# arrival: latest msg_time not after the click, ties by larger offset.
_ASOF_SQL = f"""(SELECT * FROM (
  SELECT c.msg_offset, c.msg_key, c.msg_time, v.value,
         row_number() OVER (PARTITION BY c.msg_offset ORDER BY v.msg_time DESC, v.msg_offset DESC) AS rn
  FROM (SELECT * FROM {_CLICKS_SQL} WHERE msg_key IS NOT NULL) c
  LEFT JOIN (SELECT * FROM ad_inventory WHERE msg_key IS NOT NULL) v
    ON v.msg_key = c.msg_key AND v.msg_time <= c.msg_time) WHERE rn = 1)"""

STREAM_TABLE_ASOF_JOIN_SQL = f"""
SELECT msg_offset, msg_key AS InventoryID, value.NewsType AS NewsType FROM {_ASOF_SQL}
"""


def news_type_hourly_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per news type per arrival hour (inventory as of each click),
    ranked within the hour."""
    joined = _asof_clicks(spark, tables_dir, "inner")
    hour = millis_to_timestamp(truncate_millis(timestamp_to_millis(F.col("msg_time")), HOUR_MS))
    counts = joined.groupBy(hour.alias("hour"), F.col("_asof.NewsType").alias("NewsType")) \
                   .agg(F.count(F.lit(1)).alias("clicks"))
    ranked = aggregates.rank_within(counts, ["hour"], [F.col("clicks").desc(), F.col("NewsType").asc()])
    return ranked.select("hour", "NewsType", "clicks", "rank")


NEWS_TYPE_HOURLY_CLICKS_SQL = f"""
WITH t AS (SELECT value.NewsType AS NewsType, epoch_ms(epoch_ms(msg_time) // 3600000 * 3600000) AS hour
           FROM {_ASOF_SQL} WHERE value IS NOT NULL)
SELECT hour, NewsType, count(*) AS clicks,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, NewsType) AS INTEGER) AS rank
FROM t GROUP BY hour, NewsType
"""


def clicks_per_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per live ad slot (with its news type): each click's key looked
    up in the current inventory; clicks without a live slot drop out."""
    clicks = read_records(spark, tables_dir, CLICKS, ["msg_key", "value"])
    per_slot = (clicks.where(F.col("msg_key").isNotNull() & F.col("value").isNotNull())
                .groupBy("msg_key").agg(F.count(F.lit(1)).alias("Clicks")))
    joined = joins.lookup_join(per_slot, current_inventory(spark, tables_dir), F.col("msg_key"),
                               "InventoryID", "inner", bound_source=_inventory_log(spark, tables_dir))
    return joined.select("InventoryID", "NewsType", "Clicks")


CLICKS_PER_INVENTORY_SQL = f"""
SELECT i.InventoryID, i.NewsType, count(*) AS Clicks FROM {_CLICKS_SQL} c JOIN {_INVENTORY_SQL} i
  ON c.msg_key = i.InventoryID
WHERE c.value IS NOT NULL GROUP BY 1, 2
"""
