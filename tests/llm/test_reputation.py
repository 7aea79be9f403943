"""Tests for URL rules against handwritten cases and host reputation against known rates. All hosts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import collect_sorted, random_text, read_source_rows
from tillsight.llm import reputation
from tillsight.llm.queries import URL_RULES, url_verdicts

OUTCOMES_SCHEMA = "url string, bad boolean"


def test_longest_matching_rule_takes_precedence(table):
    cases = {
        "https://WWW.Example.COM/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://net/fr/x://b/es/": ("net", "/fr/x://b/es/", "net/fr/", "block"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = reputation.filter_urls(
        table(enumerate(cases), "page_id long, url string"),
        table([], OUTCOMES_SCHEMA),
        URL_RULES,
    )
    assert [
        tuple(row.values())[1:5] for row in collect_sorted(verdicts_df, "page_id")
    ] == list(cases.values())


def test_extracts_suffix_and_registered_domain(table):
    cases = {
        "a.b.example.org": ("org", "example.org"),
        "me@shop.example.co.uk.:8080": ("co.uk", "example.co.uk"),
        "10.0.0.1:80": ("", "10.0.0.1"),
        "localhost": ("localhost", "localhost"),
    }
    hosts_df = table([[host] for host in cases], "host string")
    assert hosts_df.select(*reputation.host_ancestors(col("host"))).collect() == list(
        cases.values()
    )


def test_host_bad_rate_shrinks_towards_domain_prior(table):
    counts = {f"h{i}.good.org": (2 + i % 3, 40) for i in range(8)} | {
        f"h{i}.spam.org": (36, 40) for i in range(8)
    }
    counts |= {"unlucky.good.org": (2, 2), "hacked.good.org": (4900, 5000)}
    outcomes = [
        (f"http://{host}/", page < n_bad)
        for host, (n_bad, total) in counts.items()
        for page in range(total)
    ]
    expected = {
        "unlucky.good.org": "allow",
        "hacked.good.org": "block",
        "new.good.org": "allow",
    }
    expected |= {"h0.spam.org": "block", "new.unknown.info": "allow"}
    pages_df = table(
        enumerate(f"http://{host}/" for host in [*expected, "new.spam.org"]),
        "page_id long, url string",
    )
    rows_by_host = {
        row.host: row
        for row in reputation.filter_urls(
            pages_df, table(outcomes, OUTCOMES_SCHEMA)
        ).collect()
    }
    assert {host: rows_by_host[host].verdict for host in expected} == expected
    assert (
        rows_by_host["new.good.org"].bad_rate
        < 0.3
        < 0.7
        < rows_by_host["new.spam.org"].bad_rate
    )
    assert all(row.lower_bound < row.bad_rate for row in rows_by_host.values())


def test_prior_strength_is_recovered(table):
    rng = np.random.default_rng(0)
    totals = rng.integers(1, 60, 4000)
    counts_df = table(
        zip(totals, rng.binomial(totals, rng.beta(4, 16, 4000))), "n long, k long"
    )
    assert reputation.estimate_prior_strength(counts_df, []) == pytest.approx(
        20, rel=0.15
    )


def test_lower_bound_matches_posterior_quantile(table):
    shapes = [(1.5, 9.0), (4.0, 4.0), (30.0, 2.0), (500.0, 900.0)]
    bounds_df = table(shapes, "a double, b double").select(
        reputation.beta_lower_bound(col("a"), col("b"), 0.95)
    )
    empirical_quantiles = [
        np.quantile(np.random.default_rng(0).beta(a, b, 400_000), 0.05)
        for a, b in shapes
    ]
    assert [row[0] for row in bounds_df.collect()] == pytest.approx(
        empirical_quantiles, abs=0.005
    )


def test_page_labels_use_visible_text_only(table):
    text = random_text(60, 1)
    cases = {
        f"<p>{text}&amp;</p>": False,
        f"<script>{text}</script>hi": True,
        "$$$ buy " * 40: True,
        None: None,
    }
    pages_df = table([("u", html) for html in cases], "url string, html string")
    assert [row.bad for row in reputation.label_pages(pages_df).collect()] == list(
        cases.values()
    )


def test_every_sample_page_gets_a_verdict(spark, sample):
    for row, page in zip(
        collect_sorted(url_verdicts(spark, sample), "page_id"),
        read_source_rows(sample, "pages"),
        strict=True,
    ):
        assert f"://{row['host']}{row['path']}" in page["url"]
        assert row["verdict"] in ("allow", "block")
