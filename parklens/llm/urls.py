"""URL filters whose block decisions reach the aliases of a page.

A page is judged by the longest rule that fits its own URL.  Pages that no rule fits are judged by
their aliases: redirects and canonical links join addresses into groups, found as connected
components, and a group with a blocked address is blocked unless a rule allows one of its members.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.llm.storage import stored
from parklens.operators.graph import connected_components

# Verdict, host and path.  A rule fits its host and all subdomains.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/")]
ALLOW, BLOCK = "allow", "block"

_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"
# Query parameters that only tell where a visitor came from.
_TRACKING = r"(?i)(?<=[?&])(utm_[a-z]*|ref)=[^&]*(&|$)"


def _after_scheme(url: Column) -> Column:
    place = F.instr(url, "://")
    return F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """What identifies a page: host, path and query without scheme, fragment, tracking parameters
    and closing slash.  NULL without a host."""
    query = F.regexp_replace(F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1), _TRACKING, "")
    host = host_of(url)
    return F.when(host != "", F.regexp_replace(F.concat(host, path_of(url), query), r"/?[?&]?$", ""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, or NULL."""
    fits = [F.when(((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path),
                   F.struct(F.lit(len(rule_host + rule_path)).alias("size"), F.lit(rule_host + rule_path).alias("rule"),
                            F.lit(verdict).alias("verdict")))
            for verdict, rule_host, rule_path in rules]
    return F.array_max(F.array(*fits))


def resolved(stated: Column, url: Column) -> Column:
    """The URL that a link ``stated`` on the page ``url`` leads to."""
    stated_path, own_path = F.regexp_extract(stated, r"^[^?#]*", 0), path_of(url)
    folder = F.concat(F.lit("/"), F.regexp_extract(own_path, r"^/(.*/)?", 1))
    path = (F.when(stated_path == "", own_path).when(stated_path.startswith("/"), stated_path)
             .otherwise(F.concat(folder, stated_path)))
    # A closing . or .. names a folder.  The first part, before the leading slash, is empty and stays.
    parts = F.aggregate(
        F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/"), F.array().cast("array<string>"),
        lambda before, part: F.when(part == "..", F.slice(before, F.lit(1), F.greatest(F.size(before) - 1, F.lit(1))))
                              .when(part == ".", before).otherwise(F.concat(before, F.array(part))))
    return (F.when(stated.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), stated)
             .when(stated.startswith("//"), F.concat(F.lit("http:"), stated))
             .when(stated.startswith("#"), url)
             .otherwise(F.concat(F.lit("http://"), host_of(url), F.array_join(parts, "/"),
                                 F.regexp_extract(stated, r"^[^?#]*(.*)", 1))))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links ``(url, target)`` from pages to the canonical address or redirect target they state.

    Relative targets are resolved against the page's own URL.
    """
    stated = F.array(F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), _HREF, 1),
                     F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), _TARGET, 1))
    return (pages.select(F.col(url).alias("url"), F.explode(stated).alias("stated"))
                 .where(F.col("stated") != "").select("url", resolved(F.col("stated"), F.col("url")).alias("target")))


def judge(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]] = RULES,
          key: str = "page_id", url: str = "url") -> DataFrame:
    """One row ``(key, host, path, rule, verdict)`` for each page.

    ``links`` holds pairs ``(url, target)`` of aliases; targets need not be pages.  A page without
    a fitting rule is allowed if a rule allows one of its aliases, blocked if a rule blocks one, and
    allowed otherwise.  NULL URLs and those without ``://`` have no host, no aliases and no rule.
    """
    def ruled(urls: DataFrame) -> DataFrame:
        judged = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")),
                                   "address": address_of(F.col("url"))})
        return judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))

    own = stored(ruled(pages.select(F.col(key).alias("key"), F.col(url).alias("url"))).drop("url"), "pages")
    ends = stored(links.select("url", "target").distinct(), "links")
    groups = stored(connected_components(ends.select(
        address_of(F.col("url")).alias("src"), address_of(F.col("target")).alias("dst"))), "aliases")

    # One row for each address that a rule fits: the verdict that counts for its aliases.
    known = own.select("address", "fit").union(
        ruled(ends.select(F.col("target").alias("url"))).select("address", "fit"))
    strength = F.when(F.col("fit.verdict") == ALLOW, 2).otherwise(1)
    by_address = known.where(F.col("fit").isNotNull() & F.col("address").isNotNull()).groupBy("address").agg(
        F.max(strength).alias("strength"))
    by_group = stored(by_address.join(groups, by_address.address == groups.id, "left")
                                .groupBy(F.coalesce("component", "address").alias("group"))
                                .agg(F.max("strength").alias("strength")), "decisions")
    placed = own.join(groups, own.address == groups.id, "left").withColumn("group", F.coalesce("component", "address"))
    inherited = F.when(F.col("strength") == 1, BLOCK).otherwise(ALLOW)
    return placed.join(by_group, "group", "left").select(
        F.col("key").alias(key), "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", inherited).alias("verdict"))


def run_url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all stored pages, with aliases taken from the pages themselves."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return judge(pages, page_links(pages))
