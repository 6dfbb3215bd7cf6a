"""Blocks and allows web addresses, aliases included.

Rules name a host, with its subdomains, and the start of a path.  Addresses that redirect to
each other, or name the same canonical address, are one page under several names: their
connected components carry a block from any alias to all others.  A component with an
explicitly allowed alias isn't blocked, and an address's own rule always comes first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbler.llm.common import packed, saved, table, unpacked
from tumbler.llm.components import connected_components

#: (verdict, host, start of the path).
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
#: Query parameters that only track where a visitor comes from.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)"
#: Tags of a page that name its canonical address or redirect to another one.
CANONICAL = r"""(?i)<link\b(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*\bhref\s*=\s*["']?([^"'\s<>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*\burl\s*=\s*["']?([^"'\s<>]+)"""


def _after_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty for no url."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """A url without scheme, fragment and tracking parameters; null if it has no ``://``."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(query, rf"(?<=[?&]){TRACKING}=[^&]*(?:&|$)", "")
    return F.when(F.locate("://", url) > 0, F.concat(host_of(url), path_of(url),
                                                     F.regexp_replace(query, "[?&]+$", "")))


@F.pandas_udf(T.StringType())
def _absolute(links: pd.Series, urls: pd.Series) -> pd.Series:
    """Links as they stand in a page's tags, resolved against the page's url; null for none."""
    def one(link: str | None, url: str | None) -> str | None:
        # Without a semicolon, "&reg" in "?a=1&region=2" is no character reference.
        link = re.sub(r"&#?\w+;", lambda found: unescape(found[0]), link or "")
        try:
            return urljoin(url or "", link) if link else None
        except ValueError:
            return link

    return pd.Series([one(*pair) for pair in zip(links, urls)], dtype=object)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Pairs of addresses of one page: where its canonical link and its redirect lead, and the plain
    spelling (no ``www.`` or ``m.``, closing slash or ``.html``) that sites redirect to."""
    own, body = address_of(F.col(url)), F.coalesce(F.col(html), F.lit(""))
    plain = F.regexp_replace(F.regexp_replace(own, r"^(?:www|m)\.", ""), r"(?:/|\.html?)(?=\?|$)", "")
    targets = F.array(plain, *[address_of(_absolute(F.regexp_extract(body, tag, 1), F.col(url)))
                               for tag in (CANONICAL, REFRESH)])
    return (pages.select(own.alias("address"), F.explode(F.array_distinct(targets)).alias("target"))
            .where(F.col("address") != F.col("target")))


def match_rules(addresses: DataFrame, host: Column, path: Column, rules: DataFrame) -> DataFrame:
    """``addresses`` (distinct rows) with ``rule`` and ``rule_verdict`` of the longest rule that fits,
    of equally long ones that with the longer host; null if none fits."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    found = (packed(addresses, path=path, suffix=F.explode(suffixes))
             .join(rules, (F.col("suffix") == rules.rule_host) & F.col("path").startswith(rules.rule_path))
             .groupBy("row").agg(F.max(F.struct(
                 F.length("rule").alias("length"), F.length("rule_host").alias("host_length"),
                 "rule", "rule_verdict")).alias("best")))
    return found.select("row.*", "best.rule", "best.rule_verdict")


def judge_urls(pages: DataFrame, links: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES,
               url: str = "url") -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, ``rule`` (null: no rule fits) and ``verdict``.

    ``links`` has pairs of equivalent addresses, ``address`` and ``target``.  The verdict is the
    rule's; without a rule, it is ``block`` if an alias is blocked and none is allowed, else
    ``allow``.  A null url and one without ``://`` have an empty host and path, fit no rule and
    are allowed.  Input columns with the names of results are replaced.
    """
    spark = pages.sparkSession
    rule_table = spark.createDataFrame(
        [(verdict, host, path, host + path) for verdict, host, path in rules],
        "rule_verdict string, rule_host string, rule_path string, rule string")
    links = saved(links.select("address", "target").distinct(), "page-links")
    groups = connected_components(links, "address", "target")
    members = saved(groups.union(groups.select("component", "component")).distinct(), "aliases")
    node_url = F.concat(F.lit("http://"), F.col("node"))
    judged = match_rules(members, host_of(node_url), path_of(node_url), rule_table)
    blocked = (judged.groupBy("component")
               .agg(F.bool_or(F.col("rule_verdict") == "allow").alias("allowed"))
               .where(~F.col("allowed")).select("component"))
    tainted = members.join(blocked, "component").select(F.col("node").alias("alias"))

    hosts = pages.select(host_of(F.col(url)).alias("h"), path_of(F.col(url)).alias("p")).distinct()
    own = match_rules(hosts, F.col("h"), F.col("p"), rule_table)
    rows = packed(pages, host=host_of(F.col(url)), path=path_of(F.col(url)),
                  address=address_of(F.col(url)))
    joined = (rows.join(own, (rows.host == own.h) & (rows.path == own.p), "left")
              .join(tainted, rows.address == tainted["alias"], "left"))
    return unpacked(joined, host=F.col("host"), path=F.col("path"), rule=F.col("rule"),
                    verdict=F.coalesce("rule_verdict", F.when(F.col("alias").isNotNull(), "block"),
                                       F.lit("allow")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is blocked, by its own rule or through its aliases."""
    pages = table(spark, folder, "pages")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).drop("url")
