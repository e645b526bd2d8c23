"""Classify URLs with hand-written site rules, falling back to association rules mined from labelled URLs.

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.association_rules import Pruning, matching_rules, mine_rules

# Captures the host, path and query (including its question mark) after the first "://".
URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_REGEX, group_index)


def url_host(url: Column) -> Column:
    """Extract the host and lowercase A-Z. Like the path, it is empty if the URL is null or has no "://"."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct lowercase tokens of a URL, each prefixed with `host:`, `path:` or `query:`."""

    def tokenize(prefix: str, group_index: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_url_part(url, group_index)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))

    return F.array_distinct(
        F.concat(tokenize("host:", 1), tokenize("path:", 2), tokenize("query:", 3))
    )


def _with_site_rule(df: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the longest matching `rule` and its `verdict` (null if none)."""
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        )
    ]
    longest_match = F.coalesce(
        *reversed(match_exprs), F.lit(None).cast("array<string>")
    )
    parsed = df.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def learn_url_rules(reviews: DataFrame, pruning: Pruning = Pruning()) -> DataFrame:
    """Mine token combinations associated with blocked URLs. See `mine_rules` for the output schema.

    `reviews` has a `url` and a `blocked` flag, which is null if unreviewed. Site rules are not applied first, because
    the URLs they leave unmatched would not resemble any allowed ones. Reviews are deduplicated by URL; each URL keeps
    all its tokens and counts as blocked if any review blocks it. Null and unlabelled URLs are ignored, so no rules
    are produced without reviews.
    """
    labelled = reviews.select("url", "blocked").dropna()
    urls = labelled.groupBy(F.col("url").alias("example")).agg(
        F.bool_or("blocked").alias("positive")
    )
    return mine_rules(urls.withColumn("tokens", url_tokens(F.col("example"))), pruning)


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], learned_rules: DataFrame
) -> DataFrame:
    """Assign each page (`page_id`, `url`) a `verdict` of "allow" or "block".

    The longest matching site rule takes precedence and is returned as `rule`; ties prefer the longer host, then
    "block". If no site rule matches, the page is blocked when any of `learned_rules` does. In either case, the best
    learned match, ranked by confidence and then support, is returned as `pattern` and `confidence`.

    A null or malformed URL has an empty `host` and `path` and is allowed. Rows are deduplicated by id and URL, with
    null treated as a regular id. URLs are never truncated. Extra columns are ignored regardless of name, and empty
    input produces empty output.
    """
    urls = pages.select("page_id", F.col("url").cast("string").alias("url"))
    matches = matching_rules(
        urls.withColumn("tokens", url_tokens(F.col("url"))), learned_rules, "left"
    )
    rank_key = F.when(
        F.col("pattern").isNotNull(), F.struct("confidence", "support", "pattern")
    )
    annotated = _with_site_rule(
        matches.groupBy("page_id", "url").agg(F.max(rank_key).alias("best")), site_rules
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("best").isNull(), "allow").otherwise("block")
    ).alias("verdict")
    return annotated.select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        verdict,
        "best.pattern",
        "best.confidence",
    )
