"""URL filter: path rules, and a list of blocked hosts in a cascade of Bloom filters.

A single Bloom filter also matches some keys that are not listed. But the corpus names
every key that will ever be asked for, so these false matches can be found beforehand.
The first filter holds the listed keys, the second the false matches of the first, the
third the listed keys that the second matches, and so on until nothing is left. A key's
verdict is given by the first filter that does not match it. This is exact for all keys
of the corpus, and needs no join: the filters are a few bits for each listed key.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.bloom import MOST_BYTES, BloomFilter, filter_bytes
from fiscalspark.llm.storage import stored


#: Words that host names of spam sites are made of: gambling, medicines, loans, adult pages, counterfeits, pirated files.
SPAM_WORDS = (
    "bet", "bets", "betting", "bingo", "blackjack", "casino", "casinos", "gamble", "gambling", "jackpot", "lotto", "poker", "roulette", "slots",
    "cialis", "diet", "pharma", "pharmacy", "pill", "pills", "steroids", "viagra", "weightloss", "xanax",
    "cash", "credit", "fastcash", "forex", "loan", "loans", "payday", "quickloan",
    "adult", "camgirls", "cams", "escort", "escorts", "porn", "porno", "sex", "sexcam", "webcam", "xxx",
    "fake", "replica", "replicas", "cheapbags", "outlet", "crack", "cracks", "keygen", "serials", "torrent", "torrents", "warez")


def spam_host(host: Column) -> Column:
    """Whether a part of the host name, between dots and hyphens, is one of ``SPAM_WORDS``."""
    return F.arrays_overlap(F.split(host, r"[.-]"), F.array(*map(F.lit, SPAM_WORDS)))


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, to the next ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (host and beginning of the path) that fits the host or a domain above it; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


class FilterCascade:
    """Exact membership of the keys of ``universe`` in ``listed`` (columns ``key``; nulls are not listed).

    ``listed`` holds distinct keys of the universe; ``filter_bytes`` tells how large the first filter gets.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        listed = stored(listed.where("key IS NOT NULL").distinct(), "listed")
        self.levels: list[BloomFilter] = []
        held, others = listed, None
        while not held.isEmpty():
            level = BloomFilter(held, len(self.levels))
            self.levels.append(level)
            if others is None:
                others = universe.where(level.matches(F.col("key"))).distinct().join(listed, "key", "left_anti")
            else:
                others = others.where(level.matches(F.col("key")))
            held, others = stored(others, "false-matches"), held

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for k, level in reversed(list(enumerate(self.levels))):
            listed = F.when(level.matches(key), listed).otherwise(k % 2 == 1)
        return F.coalesce(listed, F.lit(False))


def filter_urls(pages: DataFrame, rules: Mapping[str, str], blocked_hosts: DataFrame,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every page's id, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` maps host and path beginnings, such as ``example.org/en/``, to a verdict; the
    longest fitting one decides. Without one, a host in ``blocked_hosts`` (column
    ``key``) is blocked and any other allowed. Listed hosts that no page names are left out first;
    if the rest needs more than ``MOST_BYTES`` of filter, it is joined instead. Null urls, and those without ``://``, have
    empty host and path and are allowed. Repeated rows stay; other columns are not read.
    """
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    hosts = parts.select(F.col("host").alias("key"))
    named = stored(blocked_hosts.select("key").distinct().join(hosts.distinct(), "key", "left_semi"), "named-hosts")
    judged = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if filter_bytes(named.count()) <= MOST_BYTES:
        judged = judged.withColumn("blocked", FilterCascade(named, hosts).holds(F.col("host")))
    else:
        judged = judged.join(named.select(F.col("key").alias("host"), F.lit(True).alias("blocked")), "host", "left").select(*parts.columns, "rule", "blocked")
    verdict = F.when(F.col("blocked"), F.lit("block")).otherwise(F.lit("allow"))
    for rule, decided in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decided)).otherwise(verdict)
    return judged.withColumn("verdict", verdict).drop("blocked")
