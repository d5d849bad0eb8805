"""Keyed aggregations: running reductions, department measures, word counts,
click counts and leaderboards.

All of them are hash aggregates with a partial (map-side) phase, so a hot
grouping key costs one pre-aggregated row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from keyflow.operators.invoices import earned_points, LOYALTY_RATE


def loyalty_running_total(notifications: DataFrame, rate: float = LOYALTY_RATE) -> DataFrame:
    """Per card: the latest invoice's notification plus points summed over all
    the card's invoices (the reduce of a re-keyed notification stream).

    ``notifications`` holds distinct records with ``msg_offset``,
    ``CustomerCardNo``, ``InvoiceNumber`` and ``TotalAmount``.
    """
    return (notifications.where(F.col("CustomerCardNo").isNotNull())
            .groupBy("CustomerCardNo")
            .agg(F.max_by(F.struct("InvoiceNumber", "TotalAmount"), F.col("msg_offset")).alias("_l"),
                 F.sum(earned_points(F.col("TotalAmount"), rate)).alias("TotalLoyaltyPoints"))
            .select("CustomerCardNo", F.col("_l.InvoiceNumber").alias("InvoiceNumber"),
                    F.col("_l.TotalAmount").alias("TotalAmount"),
                    earned_points(F.col("_l.TotalAmount"), rate).alias("EarnedLoyaltyPoints"),
                    "TotalLoyaltyPoints"))


def salary_measures(df: DataFrame, group: str = "department") -> DataFrame:
    """Total (64-bit), row count and mean salary per group.

    The mean divides by the rows with a salary and is null when none has one.
    """
    salary = F.col("salary").cast("long")
    return (df.groupBy(group)
              .agg(F.sum(salary).alias("total_salary"),
                   F.count(F.lit(1)).alias("employee_count"),
                   F.count(salary).alias("_with_salary"))
              .select(group, "total_salary", "employee_count",
                      F.try_divide(F.col("total_salary").cast("double"),
                                   F.col("_with_salary").cast("double")).alias("avg_salary")))


def signed_sums(changes: DataFrame, group: str = "department") -> DataFrame:
    """Per group: ``sum(sign * salary)``, ``sum(sign)`` and the signed count of
    rows with a salary, from -1/+1 change rows (a retracting aggregate)."""
    return (changes.where(F.col(group).isNotNull())
            .groupBy(group)
            .agg(F.sum(F.col("sign") * F.col("salary").cast("long")).alias("total_salary"),
                 F.sum(F.col("sign").cast("long")).alias("employee_count"),
                 F.sum(F.when(F.col("salary").isNotNull(), F.col("sign")).cast("long")).alias("_with_salary")))


def measures_from_signed_sums(sums: DataFrame, group: str = "department") -> DataFrame:
    """Final measures from :func:`signed_sums`: the total is null when no
    current employee has a salary (retracted salaries can leave a sum of 0
    behind), and the mean divides by the employees with a salary."""
    with_salary = F.col("_with_salary")
    total = F.when(with_salary > 0, F.col("total_salary"))
    return sums.select(group, total.alias("total_salary"), "employee_count",
                       F.try_divide(total.cast("double"), with_salary.cast("double")).alias("avg_salary"))


def signed_salary_measures(changes: DataFrame, group: str = "department") -> DataFrame:
    """Department measures from signed change rows (retracting aggregate).

    Summing ``sign`` and ``sign * salary`` over the -1/+1 rows gives the
    measures of the current table; groups that sum to zero employees are gone.
    """
    sums = signed_sums(changes, group).where(F.col("employee_count") > 0)
    return measures_from_signed_sums(sums, group)


def word_counts(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per word."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of ``k`` rows per partition, never a full sort.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """1-based position of each row within its group by ``order`` (ties
    broken by the order columns only). Use on aggregated data."""
    return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with 1-based ranks.

    Use on aggregated data, where each group has few rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def leaderboard_json(ranked: DataFrame, fields: list[str], order_col: str = "rank",
                     name: str = "top3NewsTypes") -> DataFrame:
    """A ranked result as one JSON document ``{name: [ {...}, ... ]}``."""
    rows = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"), *fields)))
    return ranked.agg(F.to_json(F.struct(
        F.transform(rows, lambda r: r.dropFields("_o")).alias(name))).alias("json"))
