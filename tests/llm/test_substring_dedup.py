import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.substring_dedup import SubstringDedup
from claimloom.llm.suffixes import longest_previous_factors, build_suffix_array
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    make_documents_df,
    make_documents,
    odd_documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def brute_force_dedup(documents, min_length, keep_first):
    texts = sort_rows((doc_id, (text or "").encode()) for doc_id, text, _ in documents)
    hashes = [
        [
            hash(data[pos : pos + min_length])
            for pos in range(len(data) - min_length + 1)
        ]
        for _, data in texts
    ]
    counts = Counter(h for doc_hashes in hashes for h in doc_hashes)
    seen = set()
    expected = []
    for (doc_id, data), doc_hashes in zip(texts, hashes):
        removal_mask = bytearray(len(data))
        for pos, window_hash in enumerate(doc_hashes):
            if window_hash in seen if keep_first else counts[window_hash] > 1:
                removal_mask[pos : pos + min_length] = b"x" * min_length
            seen.add(window_hash)
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected.append((doc_id, len(data), spans, remaining))
    return sort_rows(expected)


def generate_repetitive_texts(seed):
    """Generate texts with shared passages, near-duplicates, periodic texts and random a/b strings."""
    rng = random.Random(seed)
    passage = generate_text(rng, 12)
    base = generate_text(rng, 80)
    texts = [
        generate_text(rng, 6) + passage[rng.randint(0, 40) :] + generate_text(rng, 6)
        for _ in range(70)
    ]
    texts += [apply_random_edits(rng, base, rng.randint(0, 12)) for _ in range(15)]
    texts += ["a" * size for size in (39, 40, 41, 300)] + [
        "b" * 41,
        "c" * 40,
        "xyz" * 50,
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=200)) for _ in range(15)]
    rng.shuffle(texts)
    return texts


@settings(database=None, deadline=None)
@given(st.text("ab", min_size=8, max_size=60))
def test_longest_previous_factors_match_brute_force(text):
    depth, data = 8, text.encode()
    suffixes, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(data) - 7), depth
    )
    for pos, length, match_pos in zip(
        suffixes, *longest_previous_factors(suffixes, lcp)
    ):
        match_lengths = [
            len(commonprefix([data[pos : pos + depth], data[prev:]]))
            for prev in range(pos)
        ]
        assert length == max(match_lengths, default=0)
        assert not length or match_lengths[match_pos] == length


def test_default_minimum_duplicate_length_is_400_bytes(spark):
    passage = random.Random(1).randbytes(400).hex()
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[401:]}>",
        f"[{passage[401:]}]",
    ]
    texts += [passage[:200], passage[200:400]]
    cleaned = SubstringDedup().remove(make_documents_df(spark, make_documents(texts)))
    assert [text for _, text in collect_sorted_rows(cleaned, "doc_id", "text")] == [
        texts[0],
        "[]",
        *texts[2:],
    ]
    assert_columns_preserved(cleaned)


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("bucket_segments", [4096, 3])
def test_spans_match_brute_force_at_any_bucket_size(
    large_spark, keep_first, bucket_segments
):
    documents = make_documents(generate_repetitive_texts(bucket_segments))
    report = SubstringDedup(40, keep_first, bucket_segments).report(
        make_documents_df(large_spark, documents)
    )
    assert collect_sorted_rows(report) == brute_force_dedup(documents, 40, keep_first)


def test_edge_case_rows_match_brute_force(spark):
    report = SubstringDedup(keep_first=False).report(
        make_documents_df(spark, odd_documents())
    )
    assert collect_sorted_rows(report) == brute_force_dedup(
        odd_documents(), 400, keep_first=False
    )


def test_duplicate_rows_get_same_result_and_split_utf8_characters_are_replaced(spark):
    docs = make_documents_df(
        spark, [(1, "abcdé", "a"), (1, "abcdé", "a"), (2, "abcdè", "a")]
    )
    cleaned = SubstringDedup(5).remove(docs)
    assert collect_sorted_rows(cleaned, "text") == [("abcdé",), ("abcdé",), ("\ufffd",)]


def test_empty_table(spark):
    assert SubstringDedup().report(make_documents_df(spark, [])).count() == 0
