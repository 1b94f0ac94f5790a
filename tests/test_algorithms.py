"""Test the graph, set and statistics operators against brute-force implementations."""

import math
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from claimloom.operators.graphs import connected_components, find_roots
from claimloom.operators.itemsets import count_baskets, frequent_itemsets
from claimloom.operators.quantiles import exact_quantiles
from claimloom.operators.similarity import find_similar_sets
from claimloom.operators.trimming import trim_outliers
from tests.rows import values


def test_connected_components_of_long_path_star_and_cycle(any_spark):
    path = Random(0).sample(range(100), 100)
    star = [(199, leaf) for leaf in range(100, 199)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200), (202, 202)]
    edges = any_spark.createDataFrame([*pairwise(path), *star, *cycle], "a int, b int")
    assert values(connected_components(edges)) == [
        (n, n // 100 * 100) for n in range(203)
    ]


def test_find_roots_handles_long_chain_fan_out_and_cycles(any_spark):
    parents = (
        {0: None} | {n: n - 1 for n in range(1, 70)} | dict.fromkeys(range(100, 150), 3)
    )
    parents |= {200: 200, 201: 202, 202: 203, 203: 201, 204: 203}

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] is None:
                return node, depth
            node = parents[node]
        return None, None

    rows = [("a", *edge) for edge in parents.items()] + [("b", 3, None)]
    nodes = any_spark.createDataFrame(rows, "scope string, node int, parent int")
    expected = [
        ("a", *edge, *find_root_and_depth(edge[0])) for edge in parents.items()
    ] + [("b", 3, None, 3, 0)]
    assert values(find_roots(nodes, ["scope"], "node", "parent")) == expected


def test_frequent_itemsets(any_spark):
    rng = Random(0)
    baskets = [rng.sample("abcdefghijkl", rng.randint(0, 7)) for _ in range(80)]
    baskets += [list("uvwxyz")] * 5
    counts = Counter(
        subset
        for b in baskets
        for size in range(1, 5)
        for subset in combinations(sorted(b), size)
    )
    df = any_spark.createDataFrame(
        [(basket,) for basket in baskets], "basket array<string>"
    )
    basket_counts, total = count_baskets(df, "basket")
    assert total == len(baskets)
    expected = sorted(
        (list(subset), count) for subset, count in counts.items() if count >= 5
    )
    assert values(frequent_itemsets(basket_counts, min_count=5, max_size=4)) == expected


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(2, 3), Fraction(1)])
def test_similar_sets(any_spark, threshold):
    rng = Random(0)
    weights = [1 / rank for rank in range(1, 26)]
    sets = [rng.choices(range(25), weights, k=rng.randint(1, 14)) for _ in range(70)]
    sets.append(max(sets, key=len))
    expected = []
    for (a, first), (b, second) in combinations(enumerate(map(set, sets)), 2):
        intersection_size = len(first & second)
        union_size = len(first | second)
        if (
            min(len(first), len(second)) >= 3
            and intersection_size >= threshold * union_size
        ):
            expected.append((a, b, intersection_size, intersection_size / union_size))
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    memberships = any_spark.createDataFrame(rows, "name int, element int")
    assert (
        expected
        and values(find_similar_sets(memberships, threshold, min_size=3)) == expected
    )


def test_exact_quantiles(any_spark):
    rng = Random(0)
    groups = {
        size: sorted(rng.choices(range(60), k=size)) for size in (1, 2, 4, 5, 200)
    }
    rows = [(key, x) for key, xs in groups.items() for x in [*xs, None]]
    percentiles = {"low": 25, "middle": 50, "top": 100}
    expected = [
        (
            size,
            size,
            *(
                xs[math.ceil(size * percent / 100) - 1]
                for percent in percentiles.values()
            ),
        )
        for size, xs in groups.items()
    ]
    df = any_spark.createDataFrame(rows, "key int, x int")
    assert values(exact_quantiles(df, ["key"], "x", percentiles)) == expected


@pytest.mark.parametrize("tail_values", [2, 5000])
def test_trim_outliers(spark, tail_values):
    rng = Random(0)
    groups = {
        "at the limit": [-3, 3] + [0] * 17,
        "equal": [7] * 30,
        "lone": [5],
        "long tail": [int(rng.lognormvariate(8, 1)) for _ in range(300)]
        + [10**12, -(10**6)],
    }

    def compute_trimmed_stats(sample, iterations=0):
        exact = list(map(Fraction, sample))
        mean = statistics.mean(exact)
        variance = statistics.variance(exact) if sample[1:] else 0
        inliers = [x for x in sample if (x - mean) ** 2 <= 9 * variance]
        if len(inliers) < len(sample):
            return compute_trimmed_stats(inliers, iterations + 1)
        return len(sample), sum(sample), min(sample), max(sample), iterations

    df = spark.createDataFrame(
        [(key, x) for key in groups for x in groups[key]], ["key", "x"]
    )
    expected = [
        (key, len(xs), *compute_trimmed_stats(xs)) for key, xs in groups.items()
    ]
    assert values(trim_outliers(df, "key", "x", tail_values=tail_values)) == expected
