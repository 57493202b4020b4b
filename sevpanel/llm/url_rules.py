"""URL allow and block rules that follow redirects and canonical links.

A rule names a host with all its subdomains and the start of a path. Pages that
no rule fits take the verdict of their aliases: pages that redirect to each
other or name the same canonical address form a connected component, and a
block on one of them blocks the others, unless one of them is explicitly
allowed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevpanel.llm.components import connected_components, fixed

#: Comments and scripts, whose tags do not count, or a whole tag with its name and attributes.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(link|meta|base)(?=[\s/])((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(>?)""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
#: The address in a refresh: after the seconds, with or without ``url=`` and quotes.
_REFRESH = re.compile(r"""[\s\d.]*[;,]?\s*(?:url\s*=\s*)?(?:"([^"]*)|'([^']*)|(.*))""", re.I | re.S)
CAPITALS, LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), CAPITALS, LETTERS)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """A URL without what cannot change its page: the fragment, capitals in scheme and host, the usual port, and a missing first slash."""
    scheme = F.translate(F.regexp_extract(url, r"^(?s:(.*?))://", 1), CAPITALS, LETTERS)
    host = F.regexp_replace(F.concat(scheme, F.lit("://"), url_host(url)), "^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.when(url_path(url).startswith("/"), url_path(url)).otherwise(F.concat(F.lit("/"), url_path(url)))
    return F.concat(host, path, F.regexp_extract(url, r"^[^?#]*([?][^#]*)", 1))


def declared_targets(url: str, html: str | None) -> list[str]:
    """The web addresses that a page names as canonical or redirects to, resolved against its base or own URL."""
    base, found = None, []
    for tag in _TAG.finditer(html or ""):
        fields: dict[str, str] = {}
        for name, *values in _ATTRIBUTE.findall(tag[2] or ""):
            fields.setdefault(name.lower(), unescape("".join(values)).strip())
        kind = (tag[1] or "").lower() if tag[3] else ""  # the page may end within a tag
        if kind == "base" and base is None:
            base = fields.get("href")
        elif kind == "link" and "canonical" in fields.get("rel", "").lower().split():
            found.append(fields.get("href", ""))
        elif kind == "meta" and fields.get("http-equiv", "").lower() == "refresh":
            found.append("".join(x or "" for x in _REFRESH.match(fields.get("content", "")).groups()).strip())
    targets = []
    for target in filter(None, found):
        try:
            targets.append(urljoin(urljoin(url, base or ""), target))
        except ValueError:  # not an address, such as an unclosed bracket in the host
            continue
    return [t for t in dict.fromkeys(targets) if re.match("https?://", t, re.I)]


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Edges ``a``, ``b`` between addresses: each URL to the targets its page declares, and all of these to their plain forms.

    Declared targets are those of ``<link rel="canonical">`` and ``<meta http-equiv="refresh">``.
    Null URLs and those without ``://`` have no edges.
    """
    url, html = F.col(url_column), F.col(html_column)

    @F.pandas_udf("array<string>")
    def targets(urls: pd.Series, htmls: pd.Series) -> pd.Series:
        return pd.Series([declared_targets(u, h) for u, h in zip(urls, htmls)], dtype=object)

    tagged = F.when(html.rlike(r"(?i)<(?:link|meta)[\s/]"), html)  # other pages declare nothing and need not be sent to Python
    found = pages.where(url.contains("://")).select(url.alias("url"), targets(url, tagged).alias("targets"))
    found = found.select("url", F.explode(F.concat(F.array("url"), "targets")).alias("address"))
    address = F.col("address")
    edges = F.array(F.struct(address.alias("a"), plain_address(address).alias("b")), F.struct(F.col("url").alias("a"), address.alias("b")))
    return found.select(F.inline(edges)).where("a <> b")


def matched_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``allow``; null if none does."""
    fits = F.lit(None).cast("struct<name:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        under = (host == rule.host) | host.endswith(f".{rule.host}")
        fits = F.when(under & path.startswith(rule.path), F.struct(F.lit(rule.name).alias("name"), F.lit(rule.allow).alias("allow"))).otherwise(fits)
    return fits


def judge(pages: DataFrame, links: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Per page: id, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``links`` are redirects and canonical links between full addresses, columns
    ``a`` and ``b``. A page's own rule decides; without one, an allow among its
    aliases, then a block among them, then allow. Aliases need not be pages.
    Null URLs have no host, no aliases and are allowed. Each row gets a row.
    """
    url = F.col(url_column)
    rows = pages.select(F.col(id_column), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("fits", matched_rule(F.col("host"), F.col("path"), rules))
    roots = fixed(connected_components(links).withColumnRenamed("node", "url"))
    node = F.col("url")
    ruled = roots.select("root", matched_rule(url_host(node), url_path(node), rules).alias("fits")).where("fits IS NOT NULL")
    ruled = ruled.groupBy("root").agg(F.max("fits.allow").alias("allowed"))
    aliases = roots.join(ruled, "root").select("url", "allowed")
    allow = F.coalesce("fits.allow", "allowed", F.lit(True))
    return rows.join(aliases, "url", "left").select(
        id_column, "url", "host", "path", F.col("fits.name").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict"))
