"""Test URL rules against hand-computed results and brute-force matching. All URLs are synthetic."""

import random

import pytest

from haulhouse.llm import jobs
from haulhouse.llm.equivalent_sql import URL_VERDICTS_SQL
from haulhouse.llm.urls import apply_url_rules, publish_rules
from tests.llm.support import verify_and_collect, sort_rows, with_conflicting_columns
from tests.support import assert_matches_sql, get_physical_plan


def make_rules_df(spark, rules):
    return with_conflicting_columns(
        spark.createDataFrame(rules, "verdict string, host string, path string")
    )


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(
            [(url, "old") for url in urls], "url string, verdict string"
        )
    )


def test_parses_urls_and_applies_rules_without_shuffle(spark):
    long_host = "a." * 50_000 + "net"
    long_path = "/fr/" + "x/" * 100_000
    expected = [
        (
            "https://Shop.Example.COM/en/a?b=/c#d",
            "shop.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("http://É.net/es/ñ", "É.net", "/es/ñ", "net/es/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("x://net/fr/://com/", "net", "/fr/://com/", "net/fr/", "block"),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/fr/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = publish_rules(make_rules_df(spark, list(jobs.DEFAULT_URL_RULES)))
    verdicts_df = apply_url_rules(
        make_pages_df(spark, [url for url, *_ in expected]), rules
    )
    assert verify_and_collect(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_handles_null_rule_fields_and_breaks_ties(spark):
    rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        ("block", None, "/"),
        (None, "b.org", "/"),
    ]
    rules += [("allow", "c.org", "/"), ("block", "org", "/xy")]
    pages_df = make_pages_df(spark, ["x://a.org", "x://b.org/", "x://c.org/xy"])
    verdicts_df = apply_url_rules(
        pages_df, publish_rules(make_rules_df(spark, rules)), default="block"
    )
    actual = verify_and_collect(verdicts_df, "host", "rule", "verdict")
    assert actual == [
        ("a.org", "a.org", "block"),
        ("b.org", None, "block"),
        ("c.org", "c.org/", "allow"),
    ]


def test_resolves_hash_collisions_by_comparing_rule_strings(cluster_like):
    rng = random.Random(1)

    def generate_host_and_path():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=3)
        )

    rule_targets = [generate_host_and_path() for _ in range(90)]
    rules = {
        (host, path[: rng.randint(2, 4)]): rng.choice(["allow", "block"])
        for host, path in rule_targets
    }
    expected = []
    for host, path in (generate_host_and_path() for _ in range(400)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"x://{host}{path}",
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )

    rules_df = make_rules_df(
        cluster_like, [(verdict, *rule) for rule, verdict in rules.items()]
    )
    verdicts_df = apply_url_rules(
        make_pages_df(cluster_like, [url for url, *_ in expected]),
        publish_rules(rules_df, hash_of=len),
    )
    assert verify_and_collect(verdicts_df, "url", "rule", "verdict") == sort_rows(
        expected
    )


def test_handles_empty_input_and_rejects_oversized_rule_list(spark):
    empty_rules = publish_rules(make_rules_df(spark, []))
    assert verify_and_collect(
        apply_url_rules(make_pages_df(spark, ["x://a/"]), empty_rules),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    assert apply_url_rules(make_pages_df(spark, []), empty_rules).isEmpty()
    with pytest.raises(ValueError, match="max_bytes"):
        publish_rules(make_rules_df(spark, list(jobs.DEFAULT_URL_RULES)), max_bytes=50)


def test_url_verdicts_job_matches_sql(spark, medium):
    assert_matches_sql(jobs.url_verdicts(spark, medium), URL_VERDICTS_SQL, medium)
