import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa

from claimloom.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_copies,
)
from claimloom.llm.ragged import Ragged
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

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(documents):
    groups = defaultdict(list)
    for doc_id, text, _ in documents:
        groups["".join(words_of(text))].append((-len(text or ""), doc_id))
    return sort_rows(
        (
            doc_id,
            sort_rows(group)[0][1],
            len(group),
            rank == 0,
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for rank, (_, doc_id) in enumerate(sort_rows(group))
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs_df = make_documents_df(
        spark, make_documents(["ab", "a b", "a\nb", "éé", "Ab", "a\u00a0b"])
    )
    assert collect_sorted_rows(
        find_copies(docs_df), "doc_id", "keep_id", "group_size"
    ) == [
        (0, 1, 3),
        (1, 1, 3),
        (2, 1, 3),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_handles_edge_case_rows_and_hot_key(any_spark):
    documents = odd_documents() + [
        (100 + n, "same text" + " " * (n % 4), "a") for n in range(200)
    ]
    assert collect_sorted_rows(
        find_copies(make_documents_df(any_spark, documents)), *COLUMNS
    ) == brute_force_dedup(documents)


def test_detects_hash_collisions_and_widens_ids(spark):
    documents = make_documents(f"text {n % 700}" for n in range(900))
    result_df = find_copies(make_documents_df(spark, documents), id_bytes=1)
    assert collect_sorted_rows(result_df, *COLUMNS) == brute_force_dedup(documents)


def test_texts_with_reordered_chunks_are_not_duplicates(spark):
    text = generate_text(random.Random(1), 2000).encode("ascii", "ignore").decode()
    [(first, second, *rest)] = content_defined_chunks(
        Ragged.from_strings(pa.array([text])), 1024
    )
    swapped = b"".join([second, first, *rest]).decode()
    assert (
        collect_sorted_rows(
            find_copies(make_documents_df(spark, make_documents([text, swapped]))),
            "kept",
        )
        == [(True,)] * 2
    )


def test_edit_changes_only_nearby_chunks():
    rng = random.Random(2)
    text = generate_text(rng, 5000)
    texts = Ragged.from_strings(
        pa.array([text, "new " + apply_random_edits(rng, text, 1), "a" * 5000])
    )
    original_chunks, edited_chunks, repeated_char_chunks = content_defined_chunks(
        texts, 128
    )
    assert b"".join(original_chunks) == "".join(words_of(text)).encode()
    assert (
        len(set(edited_chunks) - set(original_chunks)) <= 6 < len(original_chunks) / 20
    )
    assert max(map(len, repeated_char_chunks)) <= 8 * 128


def test_dedup_keeps_one_row_per_group_and_preserves_columns(any_spark):
    documents = odd_documents() + [(20, "again", "a")] * 3
    deduped_df = drop_exact_duplicates(make_documents_df(any_spark, documents))
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        row[:1] for row in brute_force_dedup(documents) if row[3]
    ]
    assert_columns_preserved(deduped_df)


def test_empty_table(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
