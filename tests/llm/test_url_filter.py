"""Tests for URL filtering. All URLs in this module are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.building import make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    assert_native_plan,
    write_corpus_tables,
    with_conflicting_columns,
)
from tillmart.llm.queries import url_verdicts
from tillmart.llm.url_filter import UrlRule, host_reputation, classify_urls
from tillmart.plain_sql import load_sql

PAGES_SCHEMA = "page_id long, url string, bad boolean"


def make_pages(
    host: str, good: int = 0, bad: int = 0, unlabelled: int = 0
) -> list[tuple]:
    return [
        (0, f"https://{host}/", label)
        for label in [False] * good + [True] * bad + [None] * unlabelled
    ]


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?x=/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com?next=/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        (
            "x://net/es/\nhttp://b.com/",
            "net",
            "/es/\nhttp://b.com/",
            "net/es/",
            "block",
        ),
        ("://É.NET/fr/#a", "É.net", "/fr/", "net/fr/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            "http://a.org/" + "1/" * 100_000,
            "a.org",
            "/" + "1/" * 100_000,
            None,
            "allow",
        ),
    ]
    pages_df = make_df(
        spark,
        "page_id long, url string",
        *((n, case[0]) for n, case in enumerate(cases)),
    )
    labels_df = make_df(spark, "doc_id long, quality int, toxic int")
    verdicts_df = url_verdicts(
        spark, write_corpus_tables(tmp_path, pages=pages_df, labels=labels_df)
    )
    assert [row[1:5] for row in collect_sorted_rows(verdicts_df)] == [
        case[1:] for case in cases
    ]


def test_supplied_page_rule_verdicts_match_sql_without_python_udfs(spark, supplied):
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    verdicts_df = url_verdicts(spark, supplied).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_matches_sql(verdicts_df, supplied, load_sql("url_rule_verdicts"))
    assert_native_plan(spark, lambda: url_verdicts(spark, supplied))


@pytest.mark.usefixtures("like_a_cluster")
def test_host_uses_domain_prior_until_its_own_labels_outweigh_it(spark):
    rows = []
    for n in range(30):
        rows += make_pages(f"h{n}.spam.co.uk", 1, 19) + make_pages(
            f"h{n}.fine.co.uk", 19, 1
        )
    rows += make_pages("u@new.spam.co.uk.:8080", unlabelled=1) + make_pages(
        "new.fine.co.uk", unlabelled=1
    )
    rows += make_pages("unlucky.fine.co.uk", bad=1) + make_pages(
        "hacked.fine.co.uk", 10, 50
    )
    rows += make_pages("unknown.co.uk", unlabelled=1)
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, *rows, (None, None, None)),
        "host path verdict domain",
    )
    verdicts_df = classify_urls(pages_df, [UrlRule("allow", "h0.spam.co.uk")])
    blocked_hosts = {
        host
        for (host,) in collect_sorted_rows(
            verdicts_df.filter("verdict = 'block'"), "host"
        )
    }
    assert blocked_hosts == {
        *(f"h{n}.spam.co.uk" for n in range(1, 30)),
        "u@new.spam.co.uk.:8080",
        "hacked.fine.co.uk",
    }
    assert verdicts_df.count() == len(rows) + 1


def test_estimates_prior_strength_and_shrinkage_reduces_mse(spark):
    rng, true_rates = np.random.default_rng(1), {}
    for domain, mean in enumerate(rng.beta(4, 8, 400)):
        true_rates |= {
            f"h{n}.d{domain}.example": rate
            for n, rate in enumerate(rng.beta(10 * mean, 10 - 10 * mean, 12))
        }
    pages = [
        (host, bool(rng.random() < rate))
        for host, rate in true_rates.items()
        for _ in range(8)
    ]
    hosts = host_reputation(
        make_df(spark, "host string, bad boolean", *pages)
    ).collect()
    assert hosts[0].alpha + hosts[0].beta - 8 == pytest.approx(10, rel=0.15)
    shrinkage_mse, raw_mse = np.mean(
        [
            (np.array([row.bad_rate, row.bad / 8]) - true_rates[row.host]) ** 2
            for row in hosts
        ],
        axis=0,
    )
    assert shrinkage_mse < 0.6 * raw_mse


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(make_df(spark, PAGES_SCHEMA)).count() == 0
