import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from claimloom.llm.packing import pack_best_fit, build_sequences, pack_documents
from tests.llm.corpora import (
    make_documents_df,
    odd_documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    words_of,
)

ITEMS = st.tuples(
    st.integers(1, 12), st.sampled_from([None, *"abc"]), st.none() | st.integers(0, 5)
)


def assert_valid_packing(pieces, documents, capacity, max_sources):
    pieces = pieces.toPandas()
    sizes = sort_rows((len(words_of(text)),) for _, text, _ in documents)
    assert sort_rows(pieces[pieces.start == 0][["size"]].values) == sizes
    assert pieces.length.sum() == sum(size for size, in sizes)
    assert (pieces.bin.isna() == (pieces.length == 0)).all()
    assert set(pieces.bin.dropna()) == set(range(pieces.bin.nunique()))
    for _, bin_df in pieces.sort_values("bin_offset").groupby("bin"):
        assert (bin_df.length.cumsum() - bin_df.length == bin_df.bin_offset).all()
        assert (
            bin_df.length.sum() <= capacity
            and bin_df.source.nunique(dropna=False) <= max_sources
        )
    return pieces


@settings(database=None, deadline=None)
@given(st.lists(ITEMS, max_size=40))
def test_best_fit_selects_fullest_compatible_bin(items):
    bins = []
    for item, placement in zip(items, pack_best_fit(items, 12, 2), strict=True):
        length, source, cluster = item
        candidates = [
            (-used, bin_id)
            for bin_id, bin_items in enumerate([*bins, []])
            if (used := sum(other[0] for other in bin_items)) + length <= 12
            and len({source, *(other[1] for other in bin_items)}) <= 2
            and (cluster is None or all(other[2] != cluster for other in bin_items))
        ]
        neg_used, bin_id = min(candidates)
        assert placement == (bin_id, -neg_used)
        bins += [[]] if bin_id == len(bins) else []
        bins[bin_id].append(item)


def test_duplicates_never_share_a_bin_and_bin_count_is_near_optimal(any_spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randint(5, 90)) if n % 3 else "one hot text"
        for n in range(900)
    ]
    documents = [(n, text, rng.choice("aaaabcdef")) for n, text in enumerate(texts)]
    packed = pack_documents(
        make_documents_df(any_spark, documents), 64, max_sources=3, lot_pieces=300
    )
    pieces = assert_valid_packing(packed, documents, 64, 3)
    assert pieces[pieces.doc_id % 3 == 0].bin.is_unique
    # Lower bound: one bin for each of the 300 duplicates, plus one per piece too long to join them.
    single_batch = pack_documents(
        make_documents_df(any_spark, documents), 64, max_sources=3
    ).toPandas()
    assert single_batch.bin.nunique() <= 1.01 * (300 + (pieces.length > 61).sum())
    reordered = pack_documents(
        make_documents_df(any_spark, documents[::-1]), 64, max_sources=3, lot_pieces=300
    )
    assert collect_sorted_rows(reordered) == collect_sorted_rows(packed)


def test_custom_size_and_cluster_columns(spark):
    docs = make_documents_df(spark, [(n, None, "a") for n in range(4)])
    packed = pack_documents(docs, 10, size=lit(2), cluster=col("doc_id") < 3)
    assert collect_sorted_rows(packed, "doc_id", "bin") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 0),
    ]


def test_packs_edge_case_rows(spark):
    pieces = assert_valid_packing(
        pack_documents(make_documents_df(spark, odd_documents())),
        odd_documents(),
        2048,
        4,
    )
    duplicates = pieces[(pieces.doc_id == 9) & (pieces["size"] == 120)]
    assert sorted(duplicates["copy"]) == [0, 1] and duplicates.bin.is_unique


def test_identical_rows_get_distinct_copy_numbers_and_bins(large_spark):
    packed = pack_documents(
        make_documents_df(large_spark, [(7, "a b c", None)] * 100), lot_pieces=30
    )
    assert (
        collect_sorted_rows(packed, "copy")
        == collect_sorted_rows(packed, "bin")
        == [(n,) for n in range(100)]
    )


def test_builds_sequences_from_custom_token_ids(spark):
    rows = [
        (1, "a", [1, 2, 3, 4, 5, 6, 7]),
        (2, "a", [8, 9, 10]),
        (3, "b", []),
        (4, "b", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, ids array<int>")
    assert collect_sorted_rows(
        build_sequences(docs, 5, tokens=col("ids"), cluster=col("doc_id"))
    ) == [
        (0, [1, 2, 3, 4, 5], [(1, "a", 0, 5, 0)]),
        (1, [8, 9, 10, 6, 7], [(2, "a", 0, 3, 0), (1, "a", 5, 2, 3)]),
    ]


def test_edge_case_rows_round_trip_through_sequences(any_spark):
    documents = odd_documents() + [(20, "once more", "a")] * 40
    actual = []
    for sequence in build_sequences(
        make_documents_df(any_spark, documents), lot_pieces=50
    ).collect():
        assert (
            len(sequence.tokens)
            == sum(piece.length for piece in sequence.pieces)
            <= 2048
        )
        assert sequence.tokens.count("once") <= 1
        for doc_id, source, start, length, offset in sequence.pieces:
            actual.append(
                (doc_id, source, start, sequence.tokens[offset : offset + length])
            )
    tokenized = [(doc_id, source, words_of(text)) for doc_id, text, source in documents]
    assert sort_rows(actual) == sort_rows(
        (doc_id, source, start, words[start : start + 2048])
        for doc_id, source, words in tokenized
        for start in range(0, len(words), 2048)
    )


def test_empty_table(spark):
    assert pack_documents(make_documents_df(spark, [])).count() == 0
    assert build_sequences(make_documents_df(spark, [])).count() == 0
