"""Judge URLs by block and allow rules on hosts and paths.

A rule names a host and the beginning of a path, such as ``example.net/en/``,
and holds for the host's subdomains too. Each URL is expanded into the
expressions a rule could have: every suffix of its host with every beginning of
its path that is as long as some rule's path. Expressions meet rules by an
equi-join on a short prefix of their digests; the full digests confirm the
match, and of several rules the longest decides. So the cost of a URL does not
grow with the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.session import read_table

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8  # of the hexadecimal digest, so 32 bits

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty where there is none."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A short list of rules (host, path, verdict) as a table."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    A rule fits if the URL's host is the rule's or a subdomain of it and its
    path begins with the rule's. The longest fitting rule decides; of equal
    lengths the one with the longer host, and of equal rules with different
    verdicts, ``block``. URLs that no rule fits get ``default``. Null URLs and
    those without ``://`` have an empty host and path. Columns of ``pages``
    with the new names are replaced; every row stays. Rules with a null host
    or path fit nothing."""
    pages = pages.drop(*(c for c in ("host", "path", "rule", "verdict") if c != url))
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})

    text = F.concat("host", "path")
    digest = F.sha2(F.concat_ws("\u0000", "host", "path"), 256)
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.substring(digest, 1, PREFIX_DIGITS).alias("_prefix"),
        digest.alias("_rule_digest"),
        F.struct(
            F.length(text).alias("size"), F.length("host").alias("host_size"), F.col("verdict"), text.alias("rule")
        ).alias("_rule"),
        F.length("path").alias("_path_size"),
    )
    # A path has few lengths, whatever the number of rules.
    sizes = sorted(r[0] for r in rules.select("_path_size").distinct().collect())

    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), ".")
    )
    starts = F.filter(
        F.transform(F.lit(sizes).cast("array<int>"), lambda n: F.when(F.length("path") >= n, F.substring(F.col("path"), F.lit(1), n))),
        lambda start: start.isNotNull(),
    )
    # The verdict is the same for all pages with one host and path, so they are judged once.
    expressions = (
        pages.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("_host"), starts.alias("_starts"))
        .select("host", "path", "_host", F.explode("_starts").alias("_start"))
        .withColumn("_digest", F.sha2(F.concat_ws("\u0000", "_host", "_start"), 256))
        .withColumn("_prefix", F.substring("_digest", 1, PREFIX_DIGITS))
    )
    judged = (
        expressions.join(rules, "_prefix")
        .where(F.col("_digest") == F.col("_rule_digest"))
        .groupBy("host", "path")
        .agg(F.max("_rule").alias("_rule"))
    )
    return pages.join(judged, ["host", "path"], "left").select(
        *pages.columns,
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"),
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages a crawl may keep under the standing rules, and the rule that decides."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, RULES)).select("page_id", "host", "path", "rule", "verdict")
