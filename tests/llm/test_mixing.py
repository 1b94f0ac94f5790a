import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimloom.llm.mixing import capped_targets, mix_sources, plan_mixture
from claimloom.llm.queries import cycled_weights
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    odd_documents,
    sort_rows,
    collect_sorted_rows,
    words_of,
)

WEIGHTS = {"hot": 1, "mid": 2, "rare": 3, None: 1}


def generate_skewed_documents():
    rng = random.Random(1)
    sources = (
        ["hot"] * 600 + ["mid"] * 250 + ["rare"] * 20 + [None] * 100 + ["unwanted"] * 30
    )
    return [
        (n, "w " * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]


def test_excess_is_redistributed_until_all_targets_are_within_caps():
    targets = capped_targets(np.array([10, 45, 300]), [3, 2, 1], 100)
    assert targets.tolist() == pytest.approx([10, 45, 45])
    assert capped_targets(np.array([10, 20, 300]), [1, 1, 0], 100).tolist() == [
        10,
        20,
        0,
    ]
    with pytest.raises(ValueError):
        capped_targets(np.array([10]), [-1], 5)


@pytest.mark.parametrize("length_tilt", [0.0, 0.25, 1.0])
def test_sampling_rates_are_exponential_and_meet_targets(spark, length_tilt):
    docs = make_documents_df(spark, generate_skewed_documents())
    plan = plan_mixture(docs, WEIGHTS, length_tilt=length_tilt).toPandas()
    by_source = plan.groupby("source", dropna=False)
    assert by_source.target.max().sum() == pytest.approx(plan["size"].sum())
    assert ((plan.copies - plan.rate).abs() <= 1).all() and plan.copies.max() == 3
    for _, rows in by_source:
        target = rows.target.max()
        assert (rows.rate * rows["size"]).sum() == pytest.approx(target, rel=1e-5)
        assert abs(rows.taken.sum() - target) <= rows["size"].max() / 2
        unclipped = rows[(rows.rate > 0) & (rows.rate < 3)]
        multipliers = np.log(unclipped.rate) / unclipped["size"] ** length_tilt
        assert np.allclose(multipliers, multipliers.mean())
    assert set(plan[(plan.source == "rare") & (plan["size"] > 0)].copies) == {3}
    assert set(plan[plan.source == "unwanted"].copies) == {0}


def test_short_documents_fill_remaining_budget(spark):
    documents = [(n, "w " * (1000 if n < 9 else 5), "a") for n in range(409)]
    plan = plan_mixture(make_documents_df(spark, documents), {"a": 1}, budget_share=0.5)
    assert plan.agg(F.sum("taken"), F.max("target")).first() == (5500, 5500)


def test_sampling_is_deterministic_per_seed(spark, large_spark):
    documents = generate_skewed_documents()
    baseline = collect_sorted_rows(
        plan_mixture(make_documents_df(spark, documents), WEIGHTS), "doc_id", "copies"
    )
    reordered = plan_mixture(
        make_documents_df(large_spark, documents[::-1]).repartition(5), WEIGHTS
    )
    assert collect_sorted_rows(reordered, "doc_id", "copies") == baseline
    reseeded = plan_mixture(make_documents_df(spark, documents), WEIGHTS, seed=1)
    assert collect_sorted_rows(reseeded, "doc_id", "copies") != baseline


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "\uffee", "😀", None]
    docs = make_documents_df(
        spark, [(n, "", source) for n, source in enumerate(sources)]
    )
    plan = plan_mixture(docs, cycled_weights, size=lit(18))
    assert [target for _, target in collect_sorted_rows(plan, "doc_id", "target")] == [
        10,
        20,
        30,
        10,
        20,
    ]


def test_edge_case_rows_are_replicated_as_planned(any_spark):
    docs = make_documents_df(any_spark, odd_documents())
    plan = plan_mixture(docs, cycled_weights).collect()
    sizes = sort_rows(
        (doc_id, len(words_of(text))) for doc_id, text, _ in odd_documents()
    )
    assert sort_rows((row.doc_id, row.size) for row in plan) == sizes
    assert all(math.isfinite(row.rate) and (row.size or not row.copies) for row in plan)
    mixed = mix_sources(docs, cycled_weights)
    planned_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter(collect_sorted_rows(mixed, "doc_id", "source")) == planned_counts
    assert_columns_preserved(mixed)


def test_empty_table_and_null_text(spark):
    assert mix_sources(make_documents_df(spark, []), cycled_weights).count() == 0
    plan = plan_mixture(make_documents_df(spark, [(1, None, "a")]), cycled_weights)
    assert collect_sorted_rows(plan, "size", "target", "taken") == [(0, 0.0, 0)]
