"""URL filtering by host and path rules, looked up by hashes of the URL's host suffixes and path prefixes.

Each URL is expanded into every pair of a host suffix and a path prefix that a rule could name. The pairs
meet the rules in an equi-join on a short prefix of their digest; the full digest then confirms the match,
and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import planned_bytes, read, stored

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
DEFAULT_VERDICT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, replacing columns of those names.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, if the URL's
    path starts with the rule's. The longest rule (host and path together, then host) wins; of two verdicts
    for the same rule, ``block`` does. A URL that no rule fits, a null one included, has a null ``rule`` and
    the ``default`` verdict. Rules with a null in any column are ignored.
    """
    rules = rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = stored(rules.withColumn("digest", _digest(F.col("host"), F.col("path"))), "url-rules")
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().orderBy(F.length("path")).collect()]
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    pages = pages.select(*kept, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    head = F.substring("path", 1, max(lengths, default=0)).alias("_head")  # no rule reads further

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")
    prefixes = F.transform(F.filter(prefixes, lambda n: n <= F.length("_head")), lambda n: F.substring(F.col("_head"), F.lit(1), n))
    heads = pages.where("host <> ''").select("host", head).distinct()
    spread = heads.select("host", "_head", F.explode(suffixes).alias("_suffix"), prefixes.alias("_prefixes"))
    spread = spread.select("host", "_head", "_suffix", F.explode("_prefixes").alias("_prefix"))
    asked = spread.select("host", "_head", _digest(F.col("_suffix"), F.col("_prefix")).alias("_asked"))
    asked = asked.withColumn("_short", F.substring("_asked", 1, 8))
    listed = rules.select(
        F.substring("digest", 1, 8).alias("_short"), "digest", F.concat("host", "path").alias("rule"), F.length("host").alias("_n"), "verdict"
    )
    listed = F.broadcast(listed) if planned_bytes(rules) <= 8 << 20 else listed
    best = (
        asked.join(listed, "_short")
        .where("_asked = digest")
        .groupBy("host", "_head")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "_n", "rule", "verdict")).alias("_best"))
    )
    judged = pages.withColumn("_head", head).join(best, ["host", "_head"], "left")
    return judged.select(
        *kept, "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return filter_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
