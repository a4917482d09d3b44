"""URL filtering that propagates block decisions to all aliases of a page via redirects and canonical links."""

from __future__ import annotations

import contextlib
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import annotate, to_valid_text
from tillstream.operators.graph import connected_components
from tillstream.operators.joins import lookup_join
from tillstream.storage import materialize, materialized

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
# Comments, scripts and styles are matched only to skip them; group 2 captures the relevant tags.
_HEAD_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|((?:link|meta|base)\s[^<>]*>))"
_ALIAS_TAG = r"(?i)canonical|refresh|^base"
_REFRESH = re.compile(
    r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def classify_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the matching ``rule``, and the ``verdict``.

    ``rules`` follows ``RULE_SCHEMA`` and may be large. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest match takes precedence; ties prefer allow, then the longer
    host. Rules with no host or an unknown verdict are ignored, and a null path matches every path.

    ``links`` maps a ``url`` to its ``target``, e.g. from :func:`extract_alias_links` or a crawler's redirect log.
    All URLs in a connected component are aliases, regardless of link direction or whether they were crawled.
    A page that matches a rule gets that rule's verdict. Otherwise, it is blocked if an alias is blocked and
    none is explicitly allowed.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Duplicate pages are
    preserved. Cycles, duplicate links and links with a null endpoint are tolerated.
    """
    links = materialize(
        links.select("url", "target").filter(_has_host("url") & _has_host("target"))
    )
    urls = pages.select("url").union(links.select(F.explode(F.array("url", "target"))))
    host_rules = _rules_by_host(
        urls.select(_host("url").alias("host")).distinct(), rules
    )
    blocked_urls = _find_blocked_urls(_with_matching_rule(urls, host_rules), links)

    rows = pages.select("url", F.struct("*").alias("row"))
    classified_df = lookup_join(
        _with_matching_rule(rows, host_rules).withColumn("node", _normalize_url("url")),
        blocked_urls,
        ["node"],
    )
    verdict = F.coalesce("own", F.when(F.col("blocked"), BLOCK).otherwise(ALLOW))
    row = F.col("row")
    for name in ("host", "path", "rule"):
        row = row.withField(name, F.col(name))
    return classified_df.select(row.withField("verdict", verdict).alias("row")).select(
        "row.*"
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract canonical and meta refresh links from each page's ``html`` as ``url`` and absolute ``target`` pairs.

    Relevant tags are extracted in the JVM, and only pages that have any are sent to Python. Tags in comments
    and scripts, unresolvable targets, and null inputs produce no links.
    """
    tags = F.filter(
        F.regexp_extract_all(to_valid_text("html"), F.lit(_HEAD_TAGS), 2),
        lambda tag: tag.rlike(_ALIAS_TAG),
    )
    markup = F.concat(F.lit("<"), F.array_join(tags, "<"))
    # The generator prevents filter pushdown, which would run the regex twice on every page.
    markup_df = pages.select(
        "url", F.explode_outer(F.array(markup)).alias("markup")
    ).filter("markup <> '<'")
    resolved_df = annotate(
        markup_df,
        "targets array<string>",
        _resolve_alias_targets,
        "markup",
        to_valid_text("url"),
    )
    return resolved_df.select("url", F.explode("targets").alias("target"))


@materialized
def _find_blocked_urls(judged: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``blocked`` URL ``node``: it or an alias is blocked by a rule, and none of them is explicitly allowed."""
    edges = (
        links.select(
            _normalize_url("url").alias("a"), _normalize_url("target").alias("b")
        )
        .filter("a <> b")
        .distinct()
    )
    aliases = connected_components(edges)
    matched_df = judged.filter("own IS NOT NULL").select(
        _normalize_url("url").alias("node"), "own"
    )
    by_component = lookup_join(matched_df, aliases, ["node"]).groupBy(
        F.coalesce("component", "node").alias("component")
    )
    blocked_components = materialize(
        by_component.agg(F.every(F.col("own") == BLOCK).alias("blocked")).filter(
            "blocked"
        )
    )
    return (
        lookup_join(aliases, blocked_components, ["component"], "inner")
        .select("node", "blocked")
        .union(blocked_components)
        .distinct()
    )


@materialized
def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each ``host`` into ``candidates``, in precedence order. Hosts with none are omitted."""
    domain = _ascii_lower(F.col("host"))
    prefix = F.coalesce("path", F.lit(""))
    candidate = F.struct(
        (-F.length(domain) - F.length(prefix)).alias("shortness"),
        F.col("verdict"),
        prefix.alias("prefix"),
        F.concat(domain, prefix).alias("rule"),
    )
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    domain_rules = materialize(
        valid_rules.select(domain.alias("domain"), candidate.alias("candidate"))
    )
    domains = hosts.select(
        "host", F.explode(F.regexp_extract_all("host", F.lit(r"(?s)(?<![^.])(?=(.+))")))
    )
    matched_df = lookup_join(
        domains.toDF("host", "domain"), domain_rules, ["domain"], "inner"
    )
    return matched_df.groupBy("host").agg(
        F.sort_array(F.collect_set("candidate")).alias("candidates")
    )


def _with_matching_rule(urls: DataFrame, host_rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule``, and that rule's verdict as ``own``."""
    parsed_df = urls.withColumns({"host": _host("url"), "path": _part("url", 2)})
    best_match = F.get(
        F.filter("candidates", lambda rule: F.col("path").startswith(rule["prefix"])), 0
    )
    return lookup_join(parsed_df, host_rules, ["host"]).withColumns(
        {"rule": best_match["rule"], "own": best_match["verdict"]}
    )


def _normalize_url(url: str) -> Column:
    """Normalize a URL to a page key by removing the scheme, default port, tracking parameters and fragment."""
    query = F.filter(
        F.split(_part(url, 3), "&"), lambda parameter: ~parameter.rlike("^(utm_|$)")
    )
    host = F.regexp_replace(_host(url), ":(80|443)$", "")
    return F.concat(
        host,
        F.regexp_replace(_part(url, 2), "^/?", "/"),
        F.lit("?"),
        F.array_join(query, "&"),
    )


def _part(url: str, group_index: int) -> Column:
    return F.regexp_extract(to_valid_text(url), _URL_PARTS, group_index)


def _host(url: str) -> Column:
    return _ascii_lower(_part(url, 1))


def _has_host(url: str) -> Column:
    return _part(url, 1) != ""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ALPHABET.upper(), _ALPHABET)


class _AliasTagParser(HTMLParser):
    """Parser that collects base URLs and alias targets from HTML tags."""

    def __init__(self, markup: str):
        super().__init__()
        self.bases, self.targets = [], []
        self.feed(markup)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "base" and attributes.get("href"):
            self.bases.append(attributes["href"])
        elif (
            tag == "link"
            and "canonical" in attributes.get("rel", "").lower().split()
            and attributes.get("href")
        ):
            self.targets.append(attributes["href"])
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if match := _REFRESH.match(attributes.get("content", "")):
                self.targets.append(match[1].strip())

    def resolve(self, url: str) -> list[str]:
        absolute_urls = []
        for target in self.targets:
            with contextlib.suppress(ValueError):
                absolute_urls.append(
                    urljoin(urljoin(url, self.bases[0]) if self.bases else url, target)
                )
        return absolute_urls


def _resolve_alias_targets(markups: pa.Array, urls: pa.Array) -> list[list[list[str]]]:
    return [
        [
            _AliasTagParser(markup).resolve(url)
            for markup, url in zip(markups.to_pylist(), urls.to_pylist())
        ]
    ]
