"""URL allow/block rules whose verdicts propagate to aliases: URLs linked by redirects and canonical tags."""

import html
import string
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.llm.components import find_connected_components
from claimtally.llm.tables import find_hot_groups, materialize, with_totals, workspace
from claimtally.operators.skew import join_lookup

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|fbclid|gclid)(=|$)"

# Comments and scripts are matched but not captured, so any tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\b[^<>]*>)"
)
_CANONICAL_TAG_PATTERN = r"""(?is)^<link.*\srel\s*=\s*["']?canonical\b"""
_REFRESH_TAG_PATTERN = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_URL_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return page_id, url, host, path, rule, verdict and alias_rule per row of `pages` (page_id, url, html).

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains by path prefix.
    The longest match wins, and allow wins a tie. A URL with a matching `rule` gets that rule's verdict.

    Other URLs inherit from their aliases transitively: they are blocked if an alias is blocked and none is
    explicitly allowed, and `alias_rule` names the deciding rule. Links come from canonical tags, meta
    refresh tags and a crawler's `redirects` (url, target). All variants of a URL normalize to a single
    node, so the graph contains only links between different pages.

    A URL that is null or lacks "://" has an empty host and path, has no aliases, and is allowed. Null HTML
    has no links. Rules without a host or a known verdict are ignored; those without a path match all paths.
    """
    with workspace(pages.sparkSession) as store:
        raw_links = extract_page_links(pages)
        if redirects is not None:
            raw_links = raw_links.union(redirects.select("url", "target"))
        raw_links = store(
            raw_links.filter(
                F.col("url").contains("://") & F.col("target").contains("://")
            )
        )
        links = raw_links.select(
            *(normalize_url(F.col(name)).alias(name) for name in ("url", "target"))
        )
        components = find_connected_components(
            store(links.filter("url != target").distinct())
        )

        raw_urls = (
            pages.select("url")
            .filter(F.col("url").contains("://"))
            .union(_explode_link_endpoints(raw_links))
        )
        url_variants = raw_urls.withColumn("node", normalize_url(F.col("url")))
        urls = store(
            url_variants.withColumn("url", F.explode(F.array("url", "node"))).distinct()
        )
        urls_with_rules = store(
            find_hot_groups(urls, "node")
            .join(urls, components, "left", spread_by="url")
            .select("url", F.coalesce("component", "node").alias("component"))
            .join(_match_longest_rules(urls, rules), "url", "left")
        )
        verdicts = materialize(_resolve_verdicts(urls_with_rules))

    pages = pages.select("page_id", "url")
    page_verdicts = find_hot_groups(pages, "url").join(
        pages, verdicts, "left", spread_by="page_id"
    )
    return page_verdicts.select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        "alias_rule",
    )


def extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Set the scheme to https and strip user info, "www.", default ports, tracking parameters and fragment.

    None of these affect which page a URL identifies. Normalization is idempotent.
    """
    host = F.regexp_replace(extract_host(url), r"(?s)^(.*@)?(www\.)*+", "")
    host = F.regexp_replace(host, r"(?<!\.|:80|:443)(\.|:80|:443)++\z", "")
    path = F.when(extract_path(url) == "", "/").otherwise(extract_path(url))
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(query_params, "&"), F.lit(""))
    return F.concat_ws("?", F.concat(F.lit("https://"), host, path), query)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the page `url` and absolute `target` of each canonical or meta refresh tag."""
    tag = F.col("tag")
    target = F.when(
        tag.rlike(_CANONICAL_TAG_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
    ).when(
        tag.rlike(_REFRESH_TAG_PATTERN), F.regexp_extract(tag, _REFRESH_URL_PATTERN, 1)
    )
    return (
        pages.filter(F.col("url").isNotNull())
        .select(
            "url",
            F.explode(F.regexp_extract_all("html", F.lit(_TAG_PATTERN), 1)).alias(
                "tag"
            ),
        )
        .select("url", target.alias("target"))
        .filter(F.col("target") != "")
        .select(
            "url",
            F.udf(_resolve_url, "string", useArrow=True)("url", "target").alias(
                "target"
            ),
        )
    )


def _resolve_url(url: str, target: str) -> str | None:
    try:
        return urljoin(url, html.unescape(target) if ";" in target else target)
    except ValueError:
        return None


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest `rule` and its `verdict` for each matched URL, via an equi-join on host suffixes."""
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host = F.col("host")
    host_suffixes = F.array_distinct(
        F.array(*(F.substring_index(host, ".", -n) for n in range(1, max_depth + 1)))
    )
    domains = urls.withColumn("host", extract_host(F.col("url"))).withColumn(
        "domain", F.explode(host_suffixes)
    )
    matches_prefix = extract_path(F.col("url")).startswith(F.col("prefix"))
    rule = F.concat("domain", "prefix")
    return (
        join_lookup(domains, rules, "domain", spread_by="url", condition=matches_prefix)
        .groupBy("url")
        .agg(
            F.min(F.struct(-F.length(rule), "verdict", rule.alias("rule"))).alias(
                "best"
            )
        )
        .select("url", "best.rule", "best.verdict")
    )


def _resolve_verdicts(urls_with_rules: DataFrame) -> DataFrame:
    """Return verdicts for the URLs that match a rule directly or through an alias."""
    with_component_rules = with_totals(
        urls_with_rules,
        find_hot_groups(urls_with_rules, "component"),
        allowed_by=F.min(F.when(F.col("verdict") == ALLOW, F.col("rule"))),
        blocked_by=F.min(F.when(F.col("verdict") == BLOCK, F.col("rule"))),
    )
    inherited_rule = F.coalesce("allowed_by", "blocked_by")
    inherited_verdict = F.when(F.col("allowed_by").isNull(), BLOCK).otherwise(ALLOW)
    return with_component_rules.filter(inherited_rule.isNotNull()).select(
        "url",
        "rule",
        F.coalesce("verdict", inherited_verdict).alias("verdict"),
        F.when(F.col("rule").isNull(), inherited_rule).alias("alias_rule"),
    )


def _explode_link_endpoints(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("url", "target")).alias("url"))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
