"""Allowing and blocking URLs by host and path rules.

A URL is expanded into every pair of a host suffix and a path prefix that a rule could name.
Pairs meet rules by the first 32 bits of their SHA-256, then by the whole digest, and the
longest rule decides. Work grows with the URLs, not with the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Apply ``rules`` (host, path, verdict) to each row's ``url``.

    A rule fits its host and all subdomains where the URL's path starts with the rule's. The
    longest rule wins; among equally long ones the longer host, then ``block``. Returns
    (page_id, host, path, rule, verdict); ``rule`` is null and the verdict ``otherwise`` where
    none fits, as for null URLs. Repeated rows each get their row.
    """
    named = rules.filter("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.concat("host", "path").alias("rule"),
        F.length("path").alias("path_length"),
        F.struct(F.length("host"), F.col("verdict") == "block").alias("rank"),
        F.col("verdict").alias("found"),
    )
    digest = F.sha2(F.col("rule"), 256)
    named = named.withColumns({"digest": digest, "short": F.substring(digest, 1, 8)})
    lengths = [r[0] for r in named.select("path_length").distinct().collect()]  # at most one per length of a path

    split = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    pairs = (
        split.filter("url IS NOT NULL")
        .select("url", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("lengths"))
        .select("url", "suffix", "path", F.explode("lengths").alias("n"))
        .select("url", F.sha2(F.concat("suffix", F.expr("left(path, n)")), 256).alias("url_digest"))
    )
    fits = (F.substring("url_digest", 1, 8) == F.col("short")) & (F.col("url_digest") == F.col("digest"))
    best = (
        pairs.join(named, fits)
        .groupBy(F.col("url").alias("judged"))
        .agg(F.max(F.struct(F.length("rule"), "rank", "rule", "found")).alias("best"))
    )
    return split.join(best, F.col("url") == F.col("judged"), "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.found", F.lit(otherwise)).alias("verdict")
    )
