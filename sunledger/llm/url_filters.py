"""Block and allow decisions for page addresses, shared between aliases of a page.

Rules name a host with the start of a path. An address that no rule fits takes the
decision of its aliases: addresses that redirect to one another, or that name the same
canonical address, are one page, and a block on one of them blocks all. An explicit allow
rule always wins over a block that comes through an alias.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.components import connected_components
from sunledger.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK_TAG = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH_TAG = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


class Rule(NamedTuple):
    """A decision for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Rules used when none are given.
DEFAULT_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """Host of an address, A-Z in lower case; empty without ``://`` and for null."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of an address with its first slash; empty without ``://`` and for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null.

    Of equally long rules an allow comes before a block.
    """
    decision = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        decision = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(decision)
    return decision


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, its ``.`` and ``..`` segments resolved."""
    segments = F.split(path, "/")
    kept = F.aggregate(
        F.slice(segments, 2, F.size(segments)),
        F.array().cast("array<string>"),
        lambda kept, part: F.when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))).when(part == ".", kept).otherwise(F.concat(kept, F.array(part))),
    )
    return F.regexp_replace(F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise("")), "^//$", "/")


def _resolved(named: Column, url: Column) -> Column:
    """The full address that a page at ``url`` means by ``named``; null for itself and for other schemes."""
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(url), r"[^/]*$", "")
    path, rest = F.regexp_extract(named, r"(?s)^[^?#]*", 0), F.regexp_extract(named, r"(?s)^[^?#]*(.*)$", 1)
    return (
        F.when((named == "") | named.startswith("#"), None)
        .when(named.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), F.when(named.rlike(r"^[^:]*://"), named))
        .when(named.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?)://", 1), F.lit(":"), named))
        .when(named.startswith("?"), F.concat(site, path_of(url), named))
        .when(named.startswith("/"), F.concat(site, _without_dots(path), rest))
        .otherwise(F.concat(site, _without_dots(F.concat(F.when(folder == "", "/").otherwise(folder), path)), rest))
    )


def _targets(html: Column, url: Column) -> Column:
    """The addresses that a page names as canonical or sends its readers to."""
    attribute = r"""(?is)\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    links = F.transform(F.regexp_extract_all(html, F.lit(LINK_TAG), 0), lambda tag: F.concat(*(F.regexp_extract(tag, attribute, k) for k in (1, 2, 3))))
    redirects = F.transform(F.regexp_extract_all(html, F.lit(REFRESH_TAG), 0), lambda tag: F.regexp_extract(tag, r"""(?is)\burl\s*=\s*['"]?([^"'>]+)""", 1))
    return F.transform(F.concat(links, redirects), lambda named: _resolved(F.trim(F.replace(named, F.lit("&amp;"), F.lit("&"))), url))


def _address(url: Column) -> Column:
    """Host, path and query: one address whatever its scheme and fragment."""
    query = F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1)
    return F.concat(host_of(url), path_of(url), query)


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Decide for every page whether its address is allowed or blocked.

    One row per input row: ``page_id``, ``host``, ``path``, the ``rule`` that fits (null
    if none) and the ``verdict``: the rule's; without a rule, ``block`` if a rule blocks
    an alias of the address, else ``allow``. Aliases come from canonical links and
    refresh redirects in ``html``, and from ``redirects``, a table of observed redirects
    with the columns ``source_url`` and ``target_url``. Null addresses, and those without
    ``://``, have an empty host and path, and no rule or alias.

    Only addresses with an edge to another one enter the search for aliases.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    judged = pages.select("page_id", "html", url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("decision", fitting_rule(F.col("host"), F.col("path"), rules))
    links = judged.where((F.col("host") != "") & F.col("html").rlike(r"(?i)canonical|refresh")).select("url", F.explode(_targets(F.col("html"), F.col("url"))).alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select(F.col("source_url").alias("url"), F.col("target_url").alias("target")))
    links = stored(links.where(F.col("target").contains("://") & F.col("url").contains("://")), "page-links")
    groups = connected_components(links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b")))
    ends = links.select(F.explode(F.array("url", "target")).alias("url")).distinct()
    blocked = (
        ends.where(fitting_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"] == "block")
        .select(_address(F.col("url")).alias("node"))
        .join(groups, "node")
        .select("component")
        .distinct()
    )
    aliases = groups.join(blocked, "component").select(F.col("node").alias("address"), F.lit("block").alias("of_alias"))
    return (
        judged.select("page_id", "host", "path", "decision", _address(F.col("url")).alias("address"))
        .join(aliases, "address", "left")
        .select("page_id", "host", "path", F.col("decision.rule").alias("rule"), F.coalesce("decision.verdict", "of_alias", F.lit("allow")).alias("verdict"))
    )
