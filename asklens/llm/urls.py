"""Judge URLs by host and path rules, as safe-browsing lists do.

A URL is expanded into every expression ``host suffix + path prefix`` that a rule could be
written as.  Expressions and rules meet on a short prefix of their SHA-256 digest; full digests
confirm the hit, and the most specific rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asklens.session import table_path

#: (verdict, host, path prefix)
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Hex digits of a digest that expressions and rules are joined on.
DIGEST_PREFIX = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.expr("substr({0}, instr({0}, '://') + 3)".format("_url")))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table ``(verdict, host, path)``, for ``judge_urls``."""
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    A rule fits its host and all subdomains if the URL's path starts with the rule's path.  The
    longest fitting rule wins, then the one with the longer host, then ``block``.  Without a
    fitting rule, ``rule`` is null and the verdict is ``default``.  Repeated pages and rules are
    judged alike; pages with a null or malformed URL have an empty host, which no rule fits.
    The rule table may be large: only the distinct path lengths in it, at most as many as the
    longest path has characters, are read by the driver.
    """
    rules = rules.filter(F.length("host") > 0).select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("_host_length"),
        F.length("path").alias("_path_length"), "verdict")
    lengths = [r[0] for r in rules.select("_path_length").distinct().collect() if r[0] is not None]
    host, path = host_and_path(F.col("_url"))
    rows = (pages.select(F.monotonically_increasing_id().alias("_row"), "page_id", F.col("url").alias("_url"))
            .withColumns({"host": host, "path": path}).drop("_url"))
    # Each suffix of the host that starts a label, joined with each path prefix of a rule's length.
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    wanted = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(
        wanted, lambda n: F.concat(s, F.substring(F.col("path"), F.lit(1), n)))))
    hits = rows.withColumn("_expression", F.explode_outer(expressions))
    hits = hits.withColumn("_digest", F.sha2("_expression", 256)).drop("_expression")
    rules = rules.withColumn("_full", F.sha2("rule", 256))
    short = lambda c: F.substring(c, 1, DIGEST_PREFIX)
    found = hits.join(rules, short("_digest") == short("_full"), "left")
    confirmed = F.col("_digest") == F.col("_full")
    rank = F.struct(F.length("rule"), "_host_length", F.col("verdict") == "block", "rule", "verdict")
    best = found.groupBy("_row").agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"),
                                     F.first("path").alias("path"),
                                     F.max(F.when(confirmed, rank)).alias("_best"))
    return best.select("page_id", "host", "path", F.col("_best.rule").alias("rule"),
                       F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every stored page's URL by the site rules."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")), rule_table(spark, SITE_RULES))
