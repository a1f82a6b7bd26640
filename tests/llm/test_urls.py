"""Tests for URL filtering rules and host reputation, using synthetic sites."""

import pytest

from seclog.llm import urls
from seclog.llm.queries import URL_POLICY
from seclog.llm.urls import ALLOW, BLOCK, Policy, Rule
from tests.helpers import final_plan
from tests.llm.corpora import table, with_conflicting_columns


def run_url_filter(spark, page_urls, outcomes, policy):
    pages_df = with_conflicting_columns(
        table(spark, enumerate(page_urls), page_id="int64", url="string")
    )
    return urls.evaluate_urls(
        pages_df, table(spark, outcomes, url="string", is_bad="bool"), policy
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.COM/X?q=/1#f": ("a.com", "/X", "com/", ALLOW),
        "http://m.example.com/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", ALLOW),
        "x://net/fr/\n": ("net", "/fr/\n", "net/fr/", BLOCK),
        "http://a.net/FR/": ("a.net", "/FR/", None, ALLOW),
        "http://a.com?to=http://b.net/es/": ("a.com", "", None, ALLOW),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, ALLOW),
        "http://tie.org/": ("tie.org", "/", "org/", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "http://a.com/" + "x" * 10**5: ("a.com", "/" + "x" * 10**5, "com/", ALLOW),
    }
    policy = Policy(
        [*URL_POLICY.rules, Rule(ALLOW, "org", "/"), Rule(BLOCK, "org", "/")]
    )
    result_df = run_url_filter(spark, [*cases, *cases], [], policy)
    assert [row[1:5] for row in sorted(result_df.collect())] == 2 * [*cases.values()]
    assert "Python" not in final_plan(result_df)


def test_hosts_with_few_labels_fall_back_to_domain_reputation(spark):
    def make_outcomes(host, bad_count, good_count):
        return [
            (f"http://{host}/", is_bad)
            for is_bad in [True] * bad_count + [False] * good_count
        ]

    outcomes = [(None, None), ("http://a.shop.co.uk/", None)]
    for subdomain in "abcde":
        outcomes += make_outcomes(f"{subdomain}.spam.co.uk", 38, 2) + make_outcomes(
            f"{subdomain}.shop.co.uk", 2, 38
        )
    outcomes += make_outcomes("unlucky.shop.co.uk", 1, 0) + make_outcomes(
        "lucky.spam.co.uk", 0, 1
    )
    outcomes += make_outcomes("192.0.2.1", 30, 0) + make_outcomes("other.test", 2, 0)
    expected_verdicts = {
        "a.spam.co.uk": BLOCK,
        "me@a.spam.co.uk.:8080": BLOCK,
        "new.spam.co.uk": BLOCK,
        "lucky.spam.co.uk": BLOCK,
        "192.0.2.1": BLOCK,
        "b.spam.co.uk": ALLOW,
        "unlucky.shop.co.uk": ALLOW,
        "new.co.uk": ALLOW,
        "other.test": ALLOW,
        "198.51.2.1": ALLOW,
    }
    policy = Policy([Rule(ALLOW, "b.spam.co.uk", "/")])
    actual = run_url_filter(
        spark, [f"http://{host}/" for host in expected_verdicts], outcomes, policy
    ).collect()
    assert {row.host: row.verdict for row in actual} == expected_verdicts
    bad_shares = {row.host: row.bad_share for row in actual}
    # The method-of-moments prior from sibling hosts has a mean of ~5.5% and a weight of 11 pages.
    assert bad_shares["unlucky.shop.co.uk"] == pytest.approx(
        (0.055 * 11 + 1) / 12, abs=0.01
    )
    assert all(0 < row.bad_share_low < row.bad_share < 1 for row in actual)


def test_host_with_many_labels_uses_its_own_reputation(spark):
    bad_shares = {f"{subdomain}.blogs.test": 0.05 for subdomain in "abcdef"} | {
        "rogue.blogs.test": 0.9
    }
    outcomes = [
        (f"http://{host}/", n < 100 * share)
        for host, share in bad_shares.items()
        for n in range(100)
    ]
    actual = run_url_filter(
        spark, [f"http://{host}/" for host in bad_shares], outcomes, Policy()
    ).collect()
    assert {row.host: row.bad_share for row in actual} == pytest.approx(
        bad_shares, abs=0.03
    )
    assert [row.host for row in actual if row.verdict == BLOCK] == ["rogue.blogs.test"]
