"""Test that Bloom cascades are exact on their universe and verdicts match a brute-force rule scan. URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from caselake.llm.bloom_cascade import BloomCascade
from caselake.llm.url_filter import classify_urls
from caselake.runtime import literal_table
from tests.llm.support import assert_native_plan, to_multiset, documents
from tests.support import get_executed_plan

RULE_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "a.net/",
        "://",
        "http://net",
        "http://net?x/",
        "http://NET/#y",
        "http://magnet/",
        "http://a.net:80/",
    ),
    *(
        "http://É.A.net/En",
        "x://a.net./",
        "http://b.org/en/?to=http://a.net/",
        "http://a.org/\nen",
        "ftp://.net/",
    ),
    "http://" + "a." * 5000 + "net/" + "en/" * 5000,
]


def _reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def _make_pages(spark, urls):
    return (
        documents(spark, enumerate(urls))
        .withColumnRenamed("text", "url")
        .withColumn("host", F.lit("stale"))
    )


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(20_000).select(
        F.col("id").cast("string").alias("key"), "id"
    )
    cascade = BloomCascade.of(universe_df.filter("id % 100 = 0"), universe_df)
    assert len(cascade.levels) > 2
    assert (
        universe_df.filter(cascade.levels[0].might_contain(F.col("key"))).count() > 200
    )
    assert [
        row.id for row in universe_df.filter(cascade.contains(F.col("key"))).collect()
    ] == list(range(0, 20_000, 100))


@pytest.mark.parametrize("rules_per_cascade", [1000, 25])
def test_longest_matching_rule_takes_precedence(spark, rules_per_cascade):
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(
            [*rng.choices(["a", "b", "ab"], k=rng.randint(0, 3)), rng.choice(tlds)]
        )

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/en", "/e", "/de"], k=rng.randint(0, 3)))

    tlds = ["net", "org"]
    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(40)
    ]
    rules += [("net", "/", "allow"), ("net", "/", "block"), rules[0]]
    tlds.append("com")
    urls = [
        f"https://{generate_host()}{generate_path()}{rng.choice(['', '?/en', '#/de'])}"
        for _ in range(1500)
    ] + EDGE_CASE_URLS * 2
    rules_df = literal_table(
        spark, [*rules, (None, "/", "block"), ("co", "m", "block")], RULE_SCHEMA
    )
    classified_df = classify_urls(
        _make_pages(spark, urls), rules_df, rules_per_cascade=rules_per_cascade
    )
    assert_native_plan(classified_df)
    assert "Join" not in get_executed_plan(classified_df)
    expected = to_multiset(_reference_url_verdict(url, rules) for url in urls)
    assert (
        to_multiset(classified_df.select("url", "host", "path", "rule", "verdict"))
        == expected
    )


def test_path_prefix_keys_are_generated_only_for_matching_hosts(spark, monkeypatch):
    build_cascade = BloomCascade.of
    universe_sizes = []

    def build_and_record_size(members, universe):
        universe_sizes.append(universe.count())
        return build_cascade(members, universe)

    monkeypatch.setattr(BloomCascade, "of", build_and_record_size)
    rules = [
        ("a.org", "/" + "é" * length, ["allow", "block"][length % 2])
        for length in range(100)
    ]
    rules.append(("site7.org", "/", "block"))
    urls = [f"http://site{site_id}.org/{'é' * 120}" for site_id in range(300)]
    urls += [f"http://www.a.org/{'é' * length}" for length in (0, 7, 120)]
    classified_df = classify_urls(
        _make_pages(spark, urls), literal_table(spark, rules, RULE_SCHEMA)
    )
    expected = to_multiset(_reference_url_verdict(url, rules) for url in urls)
    assert (
        to_multiset(classified_df.select("url", "host", "path", "rule", "verdict"))
        == expected
    )
    assert max(universe_sizes) < 2 * len(urls)


def test_handles_empty_inputs_and_applies_default_verdict(spark):
    classified_df = classify_urls(
        _make_pages(spark, ["http://a.net/"]),
        literal_table(spark, [], RULE_SCHEMA),
        default="block",
    )
    assert to_multiset(classified_df.select("rule", "verdict")) == to_multiset(
        [(None, "block")]
    )
    assert (
        classify_urls(
            _make_pages(spark, []),
            literal_table(spark, [("NET", None, "block")], RULE_SCHEMA),
        ).collect()
        == []
    )
