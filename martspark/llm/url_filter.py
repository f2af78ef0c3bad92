"""Allowing and blocking pages by their url.

A rule names a host and the start of a path, such as ``example.org/en/``.  It
fits the host, all its subdomains and every path with that start; the longest
rule that fits decides.  Where no rule fits, a page is blocked if its host is
on the block list.  Rules and block list are held as key cascades built over
the keys of the pages at hand, so that judging a page needs no join.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.llm.key_cascade import build_cascade

#: Words in host names that put a host on the block list.
BLOCKED_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")


def url_host(url: Column) -> Column:
    """From the first ``://`` up to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_keys(host: Column, path: Column, rules: dict[str, str]) -> list[Column]:
    """For each shape of a rule (labels of the host, length of the path), the url's own key."""
    shapes = {(rule.partition("/")[0].count(".") + 1, len(rule) - len(rule.partition("/")[0])) for rule in rules}
    return [
        F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))
        for labels, length in sorted(shapes)
    ]


def blocked_host(host: Column, words: tuple[str, ...] = BLOCKED_WORDS) -> Column:
    """Whether a label of the host holds one of the words between hyphens or by itself."""
    return host.rlike(rf"(?:\A|[.-])(?:{'|'.join(words)})(?:[.-]|\z)")


def judge_urls(
    pages: DataFrame, rules: dict[str, str], listed_hosts: DataFrame | None = None, url: str = "url"
) -> DataFrame:
    """``pages`` with columns host, path, rule and verdict, which replace any of these names.

    ``rules`` maps a rule to ``allow`` or ``block``.  ``listed_hosts`` (column
    host) is the block list; by default it has the hosts of ``pages`` that
    :func:`blocked_host` finds.  A url that is null or has no ``://`` has an
    empty host and path, fits no rule and is allowed.  Every row stays.
    """
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    host, path = F.col("host"), F.col("path")
    keys = _rule_keys(host, path, rules)
    hosts = parts.select("host").distinct()
    if listed_hosts is None:
        hosts = hosts.select(F.col("host").alias("key"), blocked_host(host).alias("listed"))
    else:
        listed = listed_hosts.select(F.col("host").alias("key"), F.lit(True).alias("listed"))
        hosts = hosts.select(F.col("host").alias("key"), F.lit(False).alias("listed")).union(listed)
    host_list = build_cascade(hosts)
    fitting = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    if keys:
        urls = parts.select(F.explode(F.array(*keys)).alias("key")).distinct()
        found = []
        for verdict in ("allow", "block"):
            named = [rule for rule, says in rules.items() if says == verdict]
            cascade = build_cascade(urls.withColumn("listed", F.col("key").isin(named)))
            found += [
                F.when(
                    cascade.contains(key),
                    F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict")),
                )
                for key in keys
            ]
        fitting = reduce(lambda a, b: F.greatest(a, b), found)
    return (
        parts.withColumn("__fitting", fitting)
        .withColumn("__listed", host_list.contains(host))
        .withColumn("rule", F.col("__fitting.rule"))
        .withColumn(
            "verdict",
            F.coalesce("__fitting.verdict", F.when(F.col("__listed"), "block").otherwise("allow")),
        )
        .drop("__fitting", "__listed")
    )
