from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from claimloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    odd_documents,
    sort_rows,
    collect_sorted_rows,
)

SOURCES = {"hot": 700, "mid": 203, "rare": 9, None: 91}
DOCUMENTS = [
    (n, "text", source) for n, source in enumerate(Counter(SOURCES).elements())
]


def assert_balanced_and_contiguous(df, num_shards):
    assignments = collect_sorted_rows(df, "shard", "slot")
    counts = [
        sum(shard == row_shard for row_shard, _ in assignments)
        for shard in range(num_shards)
    ]
    assert max(counts) - min(counts) <= 1
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


def test_each_shard_and_its_prefix_preserve_source_proportions(any_spark):
    sharded = assign_shards(make_documents_df(any_spark, DOCUMENTS), 8)
    assert_balanced_and_contiguous(sharded, 8)
    for _, shard in sharded.toPandas().sort_values("slot").groupby("shard"):
        for prefix in (shard.source.tolist(), shard.source.tolist()[:40]):
            for source, count in SOURCES.items():
                assert (
                    abs(prefix.count(source) - len(prefix) * count / len(DOCUMENTS)) < 2
                )


def test_shard_assignment_is_deterministic_per_seed(spark):
    columns = ("shard", "slot", "doc_id")
    baseline = collect_sorted_rows(
        assign_shards(make_documents_df(spark, DOCUMENTS), 8), *columns
    )
    reordered = make_documents_df(spark, DOCUMENTS[::-1]).repartition(3)
    assert collect_sorted_rows(assign_shards(reordered, 8), *columns) == baseline
    assert (
        collect_sorted_rows(assign_shards(reordered, 8, seed=1), *columns) != baseline
    )


def test_edge_case_rows_with_more_shards_than_rows(spark):
    sharded = assign_shards(make_documents_df(spark, odd_documents()), 20)
    assert_balanced_and_contiguous(sharded, 20)
    assert collect_sorted_rows(sharded, "doc_id", "text", "source") == sort_rows(
        odd_documents()
    )
    assert_columns_preserved(assign_shards(sharded, 2).drop("shard", "slot"))


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(make_documents_df(spark, DOCUMENTS), str(tmp_path / "shards"), 3)
    ids = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        ids += [row["doc_id"] for row in rows]
    assert sorted(ids) == list(range(len(DOCUMENTS)))


def test_written_shards_match_assignment(any_spark, tmp_path):
    docs = make_documents_df(any_spark, DOCUMENTS)
    columns = ("doc_id", "shard", "slot")
    write_shards(docs, f"{tmp_path}/shards", 3, seed=4)
    written = any_spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(written, *columns) == collect_sorted_rows(
        assign_shards(docs, 3, seed=4), *columns
    )


def test_write_preserves_edge_case_and_duplicate_rows(large_spark, tmp_path):
    documents = odd_documents() + [(20, "again", "a")] * 60
    write_shards(make_documents_df(large_spark, documents), f"{tmp_path}/shards", 4)
    written = large_spark.read.parquet(f"{tmp_path}/shards")
    assert_balanced_and_contiguous(written, 4)
    assert collect_sorted_rows(written, "doc_id", "text", "source") == sort_rows(
        documents
    )
    assert_columns_preserved(written.drop("shard", "slot"))


def test_rows_a_microsecond_apart_are_not_treated_as_duplicates(spark, tmp_path):
    constant_columns = {"doc_id": lit(1), "text": lit("text"), "source": lit("a")}
    docs = (
        spark.range(3)
        .select(timestamp_micros("id").alias("seen"))
        .withColumns(constant_columns)
    )
    write_shards(docs, f"{tmp_path}/shards", 2)
    timestamps = spark.read.parquet(f"{tmp_path}/shards").select(
        unix_micros("seen").alias("seen")
    )
    assert collect_sorted_rows(timestamps) == [(0,), (1,), (2,)]


def test_empty_table(spark, tmp_path):
    assert assign_shards(make_documents_df(spark, []), 8).count() == 0
    write_shards(make_documents_df(spark, []), f"{tmp_path}/shards", 8)
    assert not list(tmp_path.rglob("*.parquet"))
