"""Allow and block rules for page addresses, carried over to redirected and canonical aliases."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.llm.components import connected_components
from renewlens.llm.storage import checkpointed

#: What a page of an HTML document says about its own address: canonical link, then meta refresh.
CANONICAL_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
META_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

#: Query parameters that follow a visitor and never choose the page.
TRACKING_PARAMETER = r"(utm_[a-z]+|gclid|fbclid|ref)=[^&]*"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def canonical_address(url: Column) -> Column:
    """Host, path and choosing parameters: what sites name as canonical for scheme, fragment and tracking variants."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    chosen = F.array_join(
        F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING_PARAMETER}$"))), "&"
    )
    path = F.regexp_replace(path_of(url), "/+$", "")
    return F.concat(host_of(url), path, F.when(chosen != "", F.concat(F.lit("?"), chosen)).otherwise(F.lit("")))


def _absolute(link: Column, url: Column) -> Column:
    """A link as found in the page at ``url``, made absolute."""
    scheme = F.regexp_extract(url, "^(?s:(.*?))://", 1)
    site = F.concat(scheme, F.lit("://"), host_of(url))
    folder = F.concat(site, F.regexp_extract(path_of(url), "^(?s:(.*/))", 1))
    return (
        F.when(link == "", None)
        .when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(F.when(folder.endswith("/"), folder).otherwise(F.concat(site, F.lit("/"))), link))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): addresses that pages declare to be the same, by canonical link or refresh redirect."""
    found = pages.where("url IS NOT NULL").select(
        "url",
        F.explode(
            F.array(*[F.regexp_extract(F.coalesce("html", F.lit("")), p, 1) for p in (CANONICAL_LINK, META_REFRESH)])
        ).alias("link"),
    )
    return found.where("link <> ''").select(F.col("url").alias("a"), _absolute(F.col("link"), F.col("url")).alias("b"))


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of the longest rule that fits each distinct host and path.

    A rule ``(host, path, verdict)`` fits its host and all subdomains if the
    path starts with the rule's. Of two equally long rules, allow wins. Each host
    is joined by its own few suffixes, so the number of rules costs nothing.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(
        F.lower("host").alias("suffix"), F.coalesce("path", F.lit("")).alias("start"), F.col("verdict").alias("says")
    ).where("suffix <> '' AND says IN ('allow', 'block')")
    rank = F.struct(F.length(F.concat("suffix", "start")), F.col("says") == "allow", F.length("suffix"))
    return (
        addresses.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes))
        .join(named, "suffix")
        .where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.concat("suffix", "start").alias("rule"), F.col("says").alias("verdict")), rank).alias("hit"))
        .select("host", "path", "hit.*")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, by_alias`` for every row of ``pages``.

    A page under a rule takes the rule's verdict. Any other page takes its alias
    group's: allow if a rule allows one of its aliases, else block if a rule
    blocks one, else allow. Aliases are addresses connected by canonical links,
    refresh redirects, variants of one canonical address, and ``redirects(a, b)``
    from a crawler's log. ``by_alias`` tells whether an alias decided.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null url or one without ``://`` has an empty host and path, no rule, no
    alias, and is allowed. Repeated pages each get their row.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("a", "b"))
    links = checkpointed(links.where("a LIKE '%://%' AND b LIKE '%://%'"))
    ends = links.select(F.explode(F.array("a", "b")).alias("url"))  # rules also decide on addresses that are no page here
    urls = pages.where("url LIKE '%://%'").select("url").unionByName(ends).distinct()
    key = canonical_address(F.col("url"))
    named = connected_components(
        links.select(canonical_address(F.col("a")).alias("a"), canonical_address(F.col("b")).alias("b"))
    ).withColumnRenamed("node", "address")
    known = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), key.alias("address"))
    ruled = (
        known.join(match_rules(known, rules), ["host", "path"], "left")
        .join(named, "address", "left")
        .withColumn("component", F.coalesce("component", "address"))
    )
    # "allow" sorts before "block", so the least verdict of a group is its decision.
    groups = ruled.where("verdict IS NOT NULL").groupBy("component").agg(F.min("verdict").alias("group_verdict"))
    decided = ruled.join(groups, "component", "left").select(
        F.col("url").alias("known_url"), "rule", "verdict", "group_verdict"
    )
    return pages.select("page_id", "url").join(decided, F.col("url") == F.col("known_url"), "left").select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", "group_verdict", F.lit("allow")).alias("verdict"),
        F.expr("verdict IS NULL AND group_verdict IS NOT NULL").alias("by_alias"),
    )
