"""URL filtering by explicit rules, falling back to an empirical-Bayes host reputation when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    when,
)

from tillsight.llm.frames import WORD_PATTERN, ascii_lower, stored
from tillsight.llm.quality import MIN_WORDS, SYMBOL_PATTERN

HOST_LEVELS = ("suffix", "domain", "host")
# Second-level labels that are part of a country-code public suffix, as in co.uk or com.br.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
MAX_SYMBOLS_PER_WORD = 0.1
# Bounds on the prior strength, as a pseudo-count of pages.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 200.0


class UrlRule(NamedTuple):
    """Allows or blocks the paths that start with ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> list[Column]:
    """Extract the lowercased ``host`` and the ``path``. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def host_ancestors(host: Column) -> list[Column]:
    """Extract a host's ``suffix`` and registered ``domain``. An IP address is its own domain, with no suffix."""
    hostname = regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    is_ip = hostname.rlike(r"^(\[.*|[0-9.]*)$")
    n_labels = when(
        hostname.rlike(rf"\.({'|'.join(REGISTRY_LABELS)})\.[a-z][a-z]$"), 2
    ).otherwise(1)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    suffix = when(is_ip, "").otherwise(get_last_labels(n_labels))
    return [
        suffix.alias("suffix"),
        when(is_ip, hostname).otherwise(get_last_labels(n_labels + 1)).alias("domain"),
    ]


def label_pages(pages: DataFrame) -> DataFrame:
    """Return ``(url, bad)``: true if the visible text has too few words or too many symbols, null without HTML."""
    texts = pages.select(
        "url", regexp_replace("html", MARKUP_PATTERN, " ").alias("text")
    )
    n_words, n_symbols = (
        regexp_count("text", lit(pattern)) for pattern in (WORD_PATTERN, SYMBOL_PATTERN)
    )
    return texts.select(
        "url",
        ((n_words < MIN_WORDS) | (n_symbols > MAX_SYMBOLS_PER_WORD * n_words)).alias(
            "bad"
        ),
    )


def host_reputation(page_labels: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute per-host ``n_labelled``, ``n_bad``, posterior ``bad_rate`` and its ``lower_bound`` from ``(url, bad)``.

    A host's rate has a beta prior centred on its registered domain's rate, which in turn has one centred on
    its suffix's rate. The less sibling rates vary on a level, the stronger its prior. When rolling up, a node's
    counts are discounted to at most that strength, so one large host cannot dominate its domain.
    Null labels are ignored, and a host with only null labels inherits the rate of its domain.
    """
    labelled = page_labels.select(url_parts(col("url"))[0], col("bad").cast("boolean"))
    counts = labelled.groupBy("host").agg(
        F.count("bad").alias("n"), count_if("bad").alias("k")
    )
    nodes = stored(counts.select(*host_ancestors(col("host")), "*"))
    levels = []
    for depth in reversed(range(len(HOST_LEVELS))):
        parent_keys = HOST_LEVELS[:depth]
        strength = estimate_prior_strength(nodes, parent_keys)
        levels.insert(0, (nodes, parent_keys, strength))
        discount = (strength + 1) / (strength + col("n"))
        nodes = stored(
            nodes.groupBy(*parent_keys).agg(
                *(F.sum(discount * col(name)).alias(name) for name in "nk")
            )
        )

    total = nodes.fillna(0).first()
    overall_rate = (total.k + 1) / (total.n + 2)
    priors = None
    for nodes, parent_keys, strength in levels:
        nodes = (
            nodes.join(priors, list(parent_keys))
            if parent_keys
            else nodes.withColumn("prior", lit(overall_rate))
        )
        alpha = strength * col("prior") + col("k")
        weight = strength + col("n")
        posterior = stored(
            nodes.withColumns(
                {"alpha": alpha, "beta": weight - alpha, "bad_rate": alpha / weight}
            )
        )
        priors = posterior.select(
            *HOST_LEVELS[: len(parent_keys) + 1], col("bad_rate").alias("prior")
        )
    bound = beta_lower_bound(col("alpha"), col("beta"), confidence).alias("lower_bound")
    return posterior.select(
        "host", col("n").alias("n_labelled"), col("k").alias("n_bad"), "bad_rate", bound
    )


def estimate_prior_strength(nodes: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta prior's strength from the overdispersion of ``k / n`` among siblings (Kleinman, 1973)."""
    n, k = col("n"), col("k")
    rate = F.sum(k) / F.sum(n)
    variance = rate * (1 - rate)
    dof = F.count("*") - 1
    excess = F.sum(k / n * k) - F.sum(k) * rate - variance * dof
    max_excess = variance * (F.sum(n) - F.sum(F.pow(n, 2)) / F.sum(n) - dof)
    parent_stats = (
        nodes.filter(n > 0)
        .groupBy(*parent_keys)
        .agg(excess.alias("excess"), max_excess.alias("room"))
    )
    excess, max_excess = parent_stats.agg(F.sum("excess"), F.sum("room")).first()
    if max_excess is None or max_excess < 1e-9:
        # There are no siblings to estimate the variance from, so use the weakest prior.
        return MIN_STRENGTH
    return (
        min(max(max_excess / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` quantile of a beta distribution (Abramowitz and Stegun, 26.5.22).

    The formula requires both shape parameters to be at least 1. Below that, the bound is conservatively low.
    """
    z = NormalDist().inv_cdf(confidence)
    shift = (z * z - 3) / 6
    beta = greatest(beta, lit(1.0))
    alpha_term = 1 / (2 * alpha - 1)
    beta_term = 1 / (2 * beta - 1)
    harmonic = 2 / (alpha_term + beta_term)
    exponent = z * sqrt(harmonic + shift) / harmonic - (beta_term - alpha_term) * (
        shift + 5 / 6 - 2 / (3 * harmonic)
    )
    return when(alpha >= 1, alpha / (alpha + beta * exp(2 * exponent))).otherwise(0.0)


def filter_urls(
    pages: DataFrame,
    page_labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the ``host``, ``path``, ``rule``, ``verdict`` and host reputation for each ``(page_id, url)`` row.

    The longest matching rule applies, with ties broken by list order. If no rule matches, ``rule`` is null and
    the page is blocked only if the ``(url, bad)`` rows in ``page_labels`` show with ``confidence`` that more
    than ``max_bad_rate`` of its host's pages are bad. Null and malformed URLs are grouped under the empty host.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("bad"))
    observations = page_labels.select("url", col("bad").cast("boolean")).unionByName(
        unlabelled
    )
    reputation = host_reputation(observations, confidence)
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in reversed(sorted(rules, key=lambda rule: -len(rule.host + rule.path))):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        decision = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(is_match, decision).otherwise(best_match)
    reputation_verdict = when(col("lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    verdict = coalesce(best_match["verdict"], reputation_verdict).alias("verdict")
    scored = pages.select("page_id", *url_parts(col("url"))).join(reputation, "host")
    return scored.select(
        "page_id",
        "host",
        "path",
        best_match["rule"].alias("rule"),
        verdict,
        *reputation.columns[1:],
    )
