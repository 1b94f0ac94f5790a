import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest

from claimloom.llm import jaccard_join
from claimloom.llm.jaccard_join import JaccardJoin
from claimloom.llm.shingles import count_shared_shingles
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    make_documents_df,
    make_documents,
    odd_documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    words_of,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text, n=5):
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold):
    for left, right in combinations(range(len(shingle_sets)), 2):
        if overlap := len(shingle_sets[left] & shingle_sets[right]):
            similarity = Fraction(
                overlap, len(shingle_sets[left] | shingle_sets[right])
            )
            if similarity >= Fraction(str(threshold)):
                yield left, right, float(similarity)


def brute_force_components(documents, threshold=0.75, n=5):
    shingle_sets = [shingles(text, n) for _, text, _ in documents]
    components = [{i} for i in range(len(shingle_sets))]
    for left, right, _ in find_similar_pairs(shingle_sets, threshold):
        merged = components[left] | components[right]
        for i in merged:
            components[i] = merged
    return sort_rows(
        (doc_id, len(shingle_set), sort_rows(documents[i][:1] for i in component)[0][0])
        for (doc_id, _, _), shingle_set, component in zip(
            documents, shingle_sets, components
        )
    )


def generate_overlapping_texts(seed):
    """Generate edit chains, a cluster near the threshold, and texts that are mostly boilerplate."""
    rng = random.Random(seed)
    texts = []
    for _ in range(6):
        texts.append(generate_text(rng, rng.randint(30, 150)))
        for _ in range(12):
            texts.append(apply_random_edits(rng, texts[-1], rng.randint(0, 4)))
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 22))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


def test_default_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h",
        "A B C D E F G",
        "m n o p q r s t u v w",
        "m n o p q r s t u",
    ]
    texts += ["É x", "é x", "é  X", "é x y"]
    groups_df = JaccardJoin().groups(make_documents_df(spark, make_documents(texts)))
    assert [row[1:] for row in collect_sorted_rows(groups_df, *COLUMNS)] == [
        (4, 0),
        (3, 0),
        (7, 2),
        (5, 3),
        (1, 4),
        (1, 5),
        (1, 5),
        (1, 7),
    ]


def test_groups_match_brute_force_with_small_tiles(large_spark):
    documents = make_documents(generate_overlapping_texts(1))
    groups_df = JaccardJoin(tile_shingles=2000).groups(
        make_documents_df(large_spark, documents)
    )
    assert collect_sorted_rows(groups_df, *COLUMNS) == brute_force_components(documents)


@pytest.mark.parametrize(("threshold", "words", "orders"), [(0.6, 1, 5), (0.9, 3, 1)])
def test_groups_match_brute_force_with_custom_settings(spark, threshold, words, orders):
    documents = make_documents(generate_overlapping_texts(2))
    groups_df = JaccardJoin(threshold, words, orders).groups(
        make_documents_df(spark, documents)
    )
    assert collect_sorted_rows(groups_df, *COLUMNS) == brute_force_components(
        documents, threshold, words
    )


def test_cluster_just_below_threshold_does_not_materialize_candidate_pairs(spark):
    rng = random.Random(5)
    base_text = generate_text(rng, 120)
    documents = make_documents(
        apply_random_edits(rng, base_text, 3) for _ in range(600)
    )
    row_counts = []
    original_store = jaccard_join.store

    def store_spy(df):
        stored_df = original_store(df)
        row_counts.append(stored_df.count())
        return stored_df

    with mock.patch.object(jaccard_join, "store", store_spy):
        groups_df = JaccardJoin(tile_shingles=30_000).groups(
            make_documents_df(spark, documents)
        )
    assert collect_sorted_rows(groups_df, *COLUMNS) == brute_force_components(documents)
    assert max(row_counts) < 30 * len(documents)


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of candidate pairs in each pass of the join."""
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(self, probes_df, members_df, *args, **kwargs):
        pair_counts.append(probes_df.join(members_df, "meeting").count())
        return original_verify(self, probes_df, members_df, *args, **kwargs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    return pair_counts


def test_phrase_shared_with_one_member_does_not_trigger_full_group_scan(
    spark, comparisons
):
    rng = random.Random(6)
    templates = [generate_text(rng, 60), generate_text(rng, 60)]
    headlines = [generate_text(rng, 8) for _ in range(300)]
    documents = make_documents(
        f"{template} {line}" for template in templates for line in headlines
    )
    groups_df = JaccardJoin().groups(make_documents_df(spark, documents))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (n, n // 300 * 300) for n in range(600)
    ]
    assert len(comparisons) > 1 and sum(comparisons) < 5 * len(documents)


def test_merges_large_groups_via_single_edge_missed_by_hubs(spark):
    def make_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    texts = []
    for side in ("left", "right"):
        base_text = f"{make_words('both', 30)} {make_words(side, 5)}"
        texts += [f"{base_text} {side}-own{n}" for n in range(100)] + [
            f"{base_text} rare"
        ]
    # These two texts have no rarer word, so one becomes the hub for the bridging pair's first word.
    texts += [f"{make_words('decoy', count)} rare" for count in (34, 35)]
    texts += [f"{make_words('decoy', 35)} decoy-own{n}" for n in range(5)]
    texts[100] += " private extra0 extra1 extra2 extra3 extra4"
    texts[201] += " secret extra0 extra1 extra2 extra3 extra4"
    texts += [f"{make_words('extra', 5)} extra-own{n}" for n in range(250)]
    documents = make_documents(texts)
    actual = collect_sorted_rows(
        JaccardJoin(words=1).groups(make_documents_df(spark, documents)), *COLUMNS
    )
    assert actual == brute_force_components(documents, n=1)
    assert {component for _, _, component in actual[:202]} == {0}


def test_long_chain_limits_candidate_pairs_to_neighbours(spark, comparisons):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 12)) for start in range(150)
    ]
    pairs_df = JaccardJoin().pairs(make_documents_df(spark, make_documents(texts)))
    assert collect_sorted_rows(pairs_df) == [(n, n + 1, 7 / 9) for n in range(149)]
    assert comparisons[-1] < len(texts) ** 2 / 4


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_overlapping_texts(3)
    shingle_sets = [shingles(text) for text in texts]
    distinct_sets = [
        s if s not in shingle_sets[:i] else set() for i, s in enumerate(shingle_sets)
    ]
    pairs_df = JaccardJoin(tile_shingles=3000).pairs(
        make_documents_df(spark, make_documents(texts))
    )
    assert collect_sorted_rows(pairs_df) == sort_rows(
        find_similar_pairs(distinct_sets, 0.75)
    )


def test_shared_shingles_are_never_undercounted(spark):
    texts = generate_overlapping_texts(4)
    shingle_sets = [shingles(text) for text in texts]
    counts_df = count_shared_shingles(
        make_documents_df(spark, make_documents(texts)), 5
    )
    for doc_id, num_shared in collect_sorted_rows(
        counts_df, "row_key.doc_id", "shared"
    ):
        assert num_shared >= len(
            shingle_sets[doc_id]
            & set().union(*shingle_sets[:doc_id], *shingle_sets[doc_id + 1 :])
        )


def test_shared_shingle_counts_are_unchanged_with_more_buckets_than_shingles(
    spark, monkeypatch
):
    rng = random.Random(7)
    base_text = generate_text(rng, 40)
    docs_df = make_documents_df(
        spark,
        make_documents(
            [
                base_text,
                apply_random_edits(rng, base_text, 2),
                generate_text(rng, 30),
                None,
            ]
        ),
    )
    columns = ("row_key.doc_id", "n_shingles", "shared")
    baseline = collect_sorted_rows(count_shared_shingles(docs_df, 5), *columns)
    monkeypatch.setattr("claimloom.llm.shingles._LOT_BYTES", 4)
    assert collect_sorted_rows(count_shared_shingles(docs_df, 5), *columns) == baseline
    assert baseline[0][2] >= 26


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(spark, odd_documents())
    assert collect_sorted_rows(
        JaccardJoin().groups(docs_df), *COLUMNS
    ) == brute_force_components(odd_documents())
    deduped_df = JaccardJoin().deduplicate(docs_df)
    assert [row[0] for row in collect_sorted_rows(deduped_df, "doc_id")] == [
        -10,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        None,
        None,
    ]
    assert_columns_preserved(deduped_df)


def test_empty_table(spark):
    assert JaccardJoin().groups(make_documents_df(spark, [])).count() == 0
