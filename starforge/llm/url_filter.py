"""URL filter: a blocked Bloom filter before an exact hash join with the listed URLs.

A listed URL is a host and a path, such as ``example.com/en/``. It covers its host and all
subdomains; if the path ends with ``/``, it covers everything below, otherwise that path
only. A page's URL is therefore looked up as every parent host with every parent path. The
Bloom filter drops nearly all of these keys where they arise, and the join removes its false
hits. Of several listed URLs that cover a page the longest one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.bloom import blocked_bloom
from starforge.operators.materialize import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else ''."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _parents(host: Column, path: Column) -> Column:
    """Every parent host with every parent path, the URL's own included."""
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    above = F.transform(F.slice(F.sequence(F.lit(0), F.size(steps)), 2, F.size(steps) - 1),
                        lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/")))
    paths = F.array_distinct(F.concat(above, F.array(path)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``listed`` has url (host and path, A-Z in lower case, no scheme) and verdict; of equal
    urls the smallest verdict counts. A page that no listed URL covers, a NULL url among
    them, has rule NULL and the verdict ``otherwise``. Repeated rows are each returned.
    """
    listed = listed.where(F.col("url").isNotNull()).groupBy("url").agg(F.min("verdict").alias("verdict"))
    listed = materialize(listed, "listed-urls")  # so that a URL which very many pages hit can be split in the join
    passes = blocked_bloom(listed.select("url"))

    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    # Beside its keys each row has a NULL, which keeps a row without a hit. In the join that
    # one gets a key of its own, or all such rows would meet in one task.
    none = F.array(F.lit(None).cast("string"))
    keys = rows.withColumn("hit", F.explode(F.concat(_parents(F.col("host"), F.col("path")), none)))
    keyed = keys.where(F.col("hit").isNull() | passes(F.col("hit"))).withColumn("hit", F.coalesce("hit", F.col("row").cast("string")))
    rules = listed.select(F.col("url").alias("hit"), F.struct(F.length("url").alias("n"), F.col("url").alias("rule"), "verdict").alias("found"))
    best = keyed.join(rules, "hit", "left").groupBy("row").agg(
        F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), F.max("found").alias("found"))
    return best.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                       F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
