import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from claimloom.llm.queries import URL_RULES
from claimloom.llm.url_filter import classify_urls, propagate_trust, build_rule_table
from tests.llm.corpora import sort_rows, collect_sorted_rows

# All URLs are synthetic test data.
CASES = [
    (
        "https://WWW.Example.ORG/es/1?q=/x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://one.org?/es/", "one.org", "", None, "allow"),
    ("http://a.b.example.com/fr/", "a.b.example.com", "/fr/", "com/fr/", "allow"),
    ("x://com/de/y://z", "com", "/de/y://z", "com/de/", "block"),
    ("http://É.test:80/a\nb", "É.test:80", "/a\nb", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages.withColumns(
        {name: lit(name) for name in ("host", "rule", "verdict", "linked")}
    )


def test_longest_matching_rule_applies_including_edge_cases(any_spark):
    htmls = [None, "", "<a " * 200_000]
    rows = [(n or None, url, htmls[n % 3]) for n, (url, *_) in enumerate(CASES)] * 2
    classified = classify_urls(
        make_pages_df(any_spark, rows), build_rule_table(any_spark, URL_RULES), steps=3
    )
    expected = [(n or None, *rest) for n, (_, *rest) in enumerate(CASES)] * 2
    assert collect_sorted_rows(
        classified, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_many_rules_per_host_match_brute_force(large_spark):
    rng = random.Random(2)
    hosts = ["test", "big.test", "a.big.test", "abig.test"]

    def generate_url_parts(max_length):
        return rng.choice(hosts), "/" + "".join(
            rng.choices("abé/", k=rng.randint(3, max_length))
        )

    def find_best_rule(host, path):
        matches = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else None

    rules = [
        (*generate_url_parts(12), rng.choice(["allow", "block"])) for _ in range(2000)
    ]
    urls = [generate_url_parts(14) for _ in range(300)]
    pages = make_pages_df(
        large_spark, [(n, "x://" + "".join(url), "") for n, url in enumerate(urls)]
    )
    rules_df = large_spark.createDataFrame(
        rules, "host string, path string, verdict string"
    )
    classified = classify_urls(pages, rules_df, steps=1)
    expected = [
        (n, *best_rule)
        for n, url in enumerate(urls)
        if (best_rule := find_best_rule(*url))
    ]
    assert (
        collect_sorted_rows(
            classified.dropna(subset="rule"), "page_id", "verdict", "rule"
        )
        == expected
    )
    assert len(expected) < classified.count() == len(urls)


def test_trust_propagates_forward_and_distrust_backward(spark):
    outlinks = {
        "spam": ["victim"],
        "farm": ["spam"],
        "feeder": ["farm"],
        "good": ["news"],
        "news": ["spam"],
        "victim": [],
        "alone": [],
    }
    link_template = '<A id=1 HREF="//{}.test/x">'
    rows = [
        (
            n,
            f"http://{host}.test/",
            "".join(link_template.format(dst.upper()) for dst in targets),
        )
        for n, (host, targets) in enumerate(outlinks.items())
    ]
    rules = build_rule_table(spark, [("block", "spam.test"), ("allow", "good.test/")])
    classified = classify_urls(make_pages_df(spark, rows), rules)
    blocked = collect_sorted_rows(
        classified.filter("verdict = 'block'"), "host", "rule"
    )
    assert blocked == [
        ("farm.test", None),
        ("feeder.test", None),
        ("spam.test", "spam.test"),
    ]


def test_scores_match_power_iteration_on_hub_graph(large_spark):
    rng, num_hosts = random.Random(1), 60
    weights = np.zeros((num_hosts, num_hosts))
    for host in range(1, num_hosts):
        weights[host, [0, rng.randrange(num_hosts)]] = rng.randint(1, 5)
    seeds = np.zeros((num_hosts, 2))
    seeds[[3, 4, 0], [0, 0, 1]] = [1.0, 0.5, 1.0]
    expected = seeds.copy()
    for col, matrix in enumerate([weights, weights.T]):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        for _ in range(7):
            expected[:, col] = (
                0.2 * seeds[:, col] + 0.8 * expected[:, col] @ transitions
            )

    edges = [(str(a), str(b), float(weights[a, b])) for a, b in np.argwhere(weights)]
    seed_rows = [(str(host), *row) for host, row in enumerate(seeds.tolist())]
    scores = propagate_trust(
        large_spark.createDataFrame(edges, "src string, dst string, weight double"),
        large_spark.createDataFrame(
            seed_rows, "host string, trust double, distrust double"
        ),
        damping=0.8,
        steps=7,
    )
    actual = np.zeros((num_hosts, 2))
    for row in scores.collect():
        actual[int(row.host)] = row.trust, row.distrust
    assert actual == pytest.approx(expected)


def test_accepts_empty_inputs_and_rejects_invalid_verdict(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), build_rule_table(spark, []), steps=2
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        build_rule_table(spark, [("maybe", "org/")])
