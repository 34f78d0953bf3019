"""Check URL rules against their SQL definition and reputation scores against their formulas. All URLs are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ludomart.llm.urls import (
    DEFAULT_PRIOR,
    STRONGEST_PRIOR,
    UrlRule,
    evaluate_urls,
    estimate_prior_strength,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    run_sql_definition,
    collect_records,
    load_sample_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_tuples

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://",
    "HTTP://WWW.Example.ORG/es/x",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://org",
    "http://org/",
    "http://example.org?x=/es/",
    "http://example.org#/es/",
    "http://example.org:80/es/",
    "http://É.example.com/de/\nx?y",
    "a://b.com/de/://c.org/",
    "http://[::1]:8/",
    "x://..",
]


def make_pages_df(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    ).coalesce(2)


def make_outcomes_df(spark, counts_by_host):
    rows = [
        (f"http://{host}/{page}", page < bad_count)
        for host, (bad_count, page_count) in counts_by_host.items()
        for page in range(page_count)
    ]
    return spark.createDataFrame(rows, "url string, bad boolean").coalesce(2)


def test_rules_match_sql_definition_and_default_to_allow_without_labels(spark):
    pages_df = make_pages_df(
        spark, [*EDGE_CASE_URLS, *(row["url"] for row in load_sample_rows("pages"))]
    )
    expected = [
        (*row[:4], row[4] or "allow")
        for row in collect_sorted_tuples(
            run_sql_definition("url_rules", pages=pages_df.toArrow())
        )
    ]
    result = evaluate_urls(
        with_colliding_columns(pages_df), make_outcomes_df(spark, {}), RULES
    ).toArrow()
    assert (
        collect_sorted_tuples(result, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert_colliding_columns_preserved(result.to_pylist())


def test_hosts_inherit_domain_prior_and_rules_take_precedence(spark):
    counts_by_host = {f"h{n}.good{n % 8}.co.uk": (n % 2, 20) for n in range(24)}
    counts_by_host |= {f"h{n}.farm.co.uk": (19, 20) for n in range(5)}
    counts_by_host |= {"unlucky.good0.co.uk": (1, 1), "10.0.0.1": (60, 60)}
    expected_verdicts = {
        "h0.farm.co.uk/": "block",
        "me@new.farm.co.uk.:8080/": "block",
        "h0.farm.co.uk/about": "allow",
        "unlucky.good0.co.uk/": "allow",
        "unseen.co.uk/": "allow",
        "10.0.0.1/": "block",
    }
    pages_df = make_pages_df(spark, [f"http://{url}" for url in expected_verdicts])
    result_df = evaluate_urls(
        pages_df.union(pages_df),
        make_outcomes_df(spark, counts_by_host),
        [UrlRule("allow", "farm.co.uk", "/about")],
    )
    assert collect_sorted_tuples(result_df, "page_id", "verdict") == sorted(
        [*enumerate(expected_verdicts.values())] * 2
    )


def test_posterior_is_hierarchical_and_lower_bound_is_beta_quantile(spark):
    posterior_mean = (30 + 0.5) / (50 + 1)
    for _ in ("suffix", "domain", "host"):
        posterior_mean = (30 + DEFAULT_PRIOR * posterior_mean) / (50 + DEFAULT_PRIOR)
    draws = np.random.default_rng(0).beta(
        posterior_mean * 60, (1 - posterior_mean) * 60, 200_000
    )
    (page,) = collect_records(
        evaluate_urls(
            make_pages_df(spark, ["http://a.b.net"]),
            make_outcomes_df(spark, {"a.b.net": (30, 50)}),
        )
    )
    assert page["bad_share"] == pytest.approx(posterior_mean)
    assert page["bad_share_bound"] == pytest.approx(np.quantile(draws, 0.05), abs=0.005)


def test_estimates_prior_strength_from_data(spark):
    random = np.random.default_rng(1)
    label_counts = random.integers(1, 80, 4000)

    def estimate_strength(bad_rates):
        host_stats = {
            "domain": np.arange(4000) % 50,
            "labelled": label_counts,
            "bad": random.binomial(label_counts, bad_rates),
        }
        return estimate_prior_strength(
            spark.createDataFrame(pa.table(host_stats)), "domain"
        )

    assert estimate_strength(random.beta(3, 9, 4000)) == pytest.approx(12, rel=0.15)
    assert estimate_strength(0.25) > 0.3 * STRONGEST_PRIOR


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_urls(make_pages_df(spark, []), make_outcomes_df(spark, {})).collect()
        == []
    )
