"""Allow and block rules for hosts and paths.

A url is expanded into the expressions that a rule on it could have (a
suffix of its host, a beginning of its path), for instance
``a.b.org/x/y`` into ``a.b.org/``, ``b.org/``, ``org/``, ``a.b.org/x/`` and so
on. These meet the rules by a short hash, and the full digest confirms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyflow.llm.tables import small, written
from keyflow.session import table_path

ALLOW, BLOCK = "allow", "block"
# Rules of the pages report: verdict, host, path.
PAGE_RULES = ((BLOCK, "net", "/"), (ALLOW, "example.net", "/en/"), (BLOCK, "example.com", "/de/"), (ALLOW, "org", "/fr/"))
_PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression.cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of each page (``page_id``, ``url``).

    Rules have ``verdict``, ``host`` and ``path``; a path begins and ends with
    a slash. A rule fits its host and all subdomains where the url's path
    starts with the rule's. The longest fitting rule wins; of equally long
    ones a block, then the first by name. Urls that no rule fits get
    ``otherwise``. Null urls and those without ``://`` have an empty host and
    path. Only host and path shapes that some rule has are expanded, so a url
    with thousands of parts costs no more. Equal urls are judged once.
    """
    rule = F.concat("host", "path")
    rules = written(rules.select("verdict", rule.alias("rule"), _digest(rule).alias("digest"),
                                 F.size(F.split("host", r"\.")).alias("labels"),
                                 F.size(F.split("path", "/")).alias("parts")), "url-rules")
    if rules.where("rule not rlike '^[^/]+/(.*/)?$'").limit(1).count():
        raise ValueError("a rule needs a host and a path that begins and ends with a slash")
    urls = pages.select("url").distinct().select("url", url_host(F.col("url")).alias("host"),
                                                 url_path(F.col("url")).alias("path"))
    shapes = rules.select("labels", "parts").distinct().agg(F.collect_list(F.struct("labels", "parts"))).first()[0]
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    fitting = [F.when((F.size(labels) >= a) & (F.size(parts) >= b), F.concat(
        F.substring_index("host", ".", -a), F.substring_index("path", "/", b - 1), F.lit("/"))) for a, b in shapes]
    expanded = urls.select("url", F.explode(F.array_compact(F.array(*fitting)) if fitting else
                                            F.array().cast("array<string>")).alias("expression"))
    expanded = expanded.withColumn("full", _digest(F.col("expression")))
    table = small(rules.withColumn("short", F.substring("digest", 1, _PREFIX_DIGITS)), row_bytes=256)
    best = F.min(F.struct(-F.length("rule"), F.col("verdict") != BLOCK, "rule", "verdict")).alias("best")
    found = (expanded.withColumn("short", F.substring("full", 1, _PREFIX_DIGITS)).join(table, "short")
             .where("full = digest").groupBy("url").agg(best)
             .select("url", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("found")))
    return (pages.select("page_id", "url").join(found, "url", "left")
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
                    F.coalesce("found", F.lit(otherwise)).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page of the pages table."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url"), rules)
