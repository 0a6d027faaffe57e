"""URL allow and block rules, with blocks propagated through redirects and canonical links."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.components import connected_components
from lakelayers.llm.markup import parse_attributes, decode_entities, tokenize_html
from lakelayers.llm.urls import lower_ascii, url_host, url_path, url_query
from lakelayers.operators.skew import salted_join
from lakelayers.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# URL parts that do not affect which page is addressed: user info, a "www" or mobile prefix, a
# trailing dot and a default port; a trailing slash or index file; and tracking parameters.
_HOST_STRIP_PATTERN = r"\A([^@]*+@)?((www|m)\.)?|\.?(:(80|443))?\z"
_PATH_STRIP_PATTERN = r"/(index\.(html?|php))?\z"
_TRACKING_PARAMETER_PATTERN = r"[?&](utm_\w+|ref|fbclid|gclid)=[^&]*"

_META_REFRESH_PATTERN = re.compile(
    r"""\s*+[0-9.]++\s*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]+)""", re.IGNORECASE
)
_HTML_ENTITY_PATTERN = re.compile(r"&#?\w++;")


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate each page and its aliases against `rules` (`verdict`, `host`, `path`).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest matching rule takes precedence, and "allow" wins ties. URLs are aliases if a chain of
    `redirects` (`url`, `target`), meta refresh tags or canonical links connects them in either
    direction. Every URL is also linked to its `normalize_address` form. Scheme and fragment are
    ignored. A page with no matching rule is blocked if any alias is blocked, whether or not that
    alias was crawled. An explicitly allowed page stays allowed.

    Returns one row per input row: `page_id`, `host`, `path`, `rule` (the direct match, or null),
    `verdict` and `blocked_by` (the rule that blocks the page, directly or through an alias).

    A null URL or one without "://" has an empty host and path and no aliases, and is allowed. Rules
    and redirects containing nulls are ignored, except that a null rule path is treated as empty.
    Null ids and duplicate rows are preserved, and other columns are ignored. Empty input returns
    an empty result.
    """
    links = extract_page_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    endpoints = _parse_address(F.col("url")).alias("a"), _parse_address(
        F.col("target")
    ).alias("b")
    explicit_edges = materialize(links.select(*endpoints))
    page_addresses = materialize(
        pages.select("page_id", _parse_address(F.col("url")).alias("address"))
    )
    known_addresses = page_addresses.select("address").union(
        explicit_edges.select(F.explode(F.array("a", "b")))
    )
    normalization_edges = known_addresses.select(
        "address", normalize_address(F.col("address"))
    )
    aliases = connected_components(
        explicit_edges.union(normalization_edges).where("a.host != '' AND b.host != ''")
    )
    aliases = aliases.withColumnRenamed("node", "address")

    addresses = (
        page_addresses.select("address").union(aliases.select("address")).distinct()
    )
    rule_matches = materialize(_match_rules(addresses, rules))
    blocked_components = (
        aliases.join(rule_matches.where(F.col("verdict") == BLOCK), "address")
        .groupBy("component")
        .agg(F.min("rule").alias("alias_rule"))
    )
    decisions = rule_matches.join(
        salted_join(aliases, blocked_components, "component"), "address", "full"
    )

    direct_verdict = F.col("verdict")
    blocked_by = F.when(direct_verdict == BLOCK, F.col("rule")).when(
        direct_verdict.isNull(), F.col("alias_rule")
    )
    return salted_join(page_addresses, decisions, "address", "left").select(
        "page_id",
        "address.host",
        "address.path",
        "rule",
        F.when(blocked_by.isNull(), ALLOW).otherwise(BLOCK).alias("verdict"),
        blocked_by.alias("blocked_by"),
    )


def extract_page_aliases(pages: DataFrame) -> DataFrame:
    """Return a (`url`, `target`) row for each canonical link and meta refresh tag in each page."""

    @F.arrow_udf("array<string>")
    def extract_targets_udf(urls: pa.Array, htmls: pa.Array) -> pa.Array:
        targets = [
            list(_extract_alias_targets(url.as_py(), html.as_py()))
            for url, html in zip(urls, htmls)
        ]
        return pa.array(targets, pa.list_(pa.string()))

    candidate_pages = pages.where(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    return candidate_pages.select(
        "url", F.explode(extract_targets_udf("url", "html")).alias("target")
    )


def normalize_address(address: Column) -> Column:
    """Normalize an address (`host`, `path`, `query`) to the form sites typically redirect to."""
    query = F.regexp_replace(address["query"], _TRACKING_PARAMETER_PATTERN, "")
    return F.struct(
        F.regexp_replace(address["host"], _HOST_STRIP_PATTERN, "").alias("host"),
        F.regexp_replace(address["path"], _PATH_STRIP_PATTERN, "").alias("path"),
        F.regexp_replace(query, r"\A&", "?").alias("query"),
    )


def _parse_address(url: Column) -> Column:
    return F.struct(
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        url_query(url).alias("query"),
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each `address` with a match."""
    rules = rules.where(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "verdict",
        lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    (max_domain_labels,) = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()
    host_suffixes = [
        F.substring_index("address.host", ".", -n - 1)
        for n in range(max_domain_labels or 1)
    ]
    domain = F.explode(F.array_distinct(F.array(*host_suffixes)))
    candidates_df = materialize(addresses).withColumn("domain", domain)

    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    return (
        salted_join(candidates_df, rules, "domain")
        .where(F.col("address.path").startswith(F.col("prefix")))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def _extract_alias_targets(url: str, html: str) -> Iterator[str]:
    for _, tag, is_end_tag, raw_attributes in tokenize_html(html):
        if is_end_tag or tag not in ("base", "link", "meta"):
            continue
        attributes = parse_attributes(raw_attributes)
        target = None
        if tag == "base":
            url = _resolve_url(url, attributes.get("href")) or url
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            target = attributes.get("href")
        elif attributes.get("http-equiv", "").lower() == "refresh":
            target = (
                refresh_match := _META_REFRESH_PATTERN.match(
                    attributes.get("content", "")
                )
            ) and refresh_match[1]
        if target := _resolve_url(url, target):
            yield target


def _resolve_url(base_url: str, reference: str | None) -> str | None:
    """Resolve `reference` to an absolute URL, or return None if it is missing or malformed."""
    if not reference:
        return None
    # In an attribute, "&copy=1" is a query parameter, not a character reference.
    reference = _HTML_ENTITY_PATTERN.sub(
        lambda match: decode_entities(match[0]), reference.strip()
    )
    try:
        return urljoin(base_url, reference)
    except ValueError:
        return None
