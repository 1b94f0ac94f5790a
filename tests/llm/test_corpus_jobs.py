"""Tests for the corpus jobs and pipeline, using the sample tables."""

import zlib
from pathlib import Path

import pandas as pd
import pytest
from pyspark import TaskContext

import corpus_pipeline
from claimloom.llm import queries
from claimloom.llm.__main__ import main
from claimloom.llm.exact_dedup import find_copies
from claimloom.llm.frames import store
from claimloom.llm.jaccard_join import JaccardJoin
from claimloom.llm.substring_dedup import SubstringDedup
from claimloom.plain_sql import load_statement
from claimloom.sources.storage import get_shared_folder
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_labels_df,
    odd_documents,
    sort_rows,
    collect_sorted_rows,
    words_of,
)


def list_stored_tables(spark):
    return {file.parent.name for file in Path(get_shared_folder(spark)).rglob("part-*")}


@pytest.mark.parametrize("job", [queries.exact_copies, queries.near_duplicate_groups])
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), load_statement(job.__name__), sample_dir)


@pytest.mark.parametrize(
    ("job", "kind", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.99),
    ],
)
def test_held_out_accuracy(spark, large_sample_dir, job, kind, least_f1):
    labels = pd.read_parquet(f"{large_sample_dir}/labels.parquet")
    scored = job(spark, large_sample_dir).where("held_out").toPandas().merge(labels)
    true_positives = (scored.predicted & scored[kind]).sum()
    assert (
        2 * true_positives / (scored.predicted.sum() + scored[kind].sum()) >= least_f1
    )
    assert scored.score.mean() == pytest.approx(scored[kind].mean(), abs=0.02)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    is_held_out = labels.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2)
    labels.loc[is_held_out, "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        queries.toxicity_scores(spark, sample_dir)
    )


def test_cli_writes_shard_sizes_and_checksums(spark, tmp_path):
    make_documents_df(spark, [(1, "é", "a"), (2, None, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tables_before = list_stored_tables(spark)
    main(["shard_assignment", str(tmp_path), f"{tmp_path}/out"])
    assert list_stored_tables(spark) <= tables_before
    output_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "doc_id", "size", "text_crc32", "law"
    )
    assert output_rows == [(1, 3, zlib.crc32("é".encode()), "rows"), (2, 1, 0, "rows")]


@pytest.mark.parametrize(
    "job", ["exact_copies", "source_mixture", "packed_sequences", "shard_assignment"]
)
def test_job_cleans_up_unreferenced_intermediate_tables(spark, sample_dir, job):
    tables_before = list_stored_tables(spark)
    referenced_tables = {
        Path(file).parent.name
        for file in queries.JOBS[job](spark, sample_dir).inputFiles()
    }
    assert list_stored_tables(spark) - tables_before == referenced_tables


@pytest.mark.parametrize(
    "operator", [JaccardJoin().groups, SubstringDedup().report, find_copies]
)
def test_task_retries_do_not_change_results(spark, sample_dir, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    docs_df = queries.read_corpus_table(spark, sample_dir)
    assert collect_sorted_rows(
        operator(docs_df.mapInArrow(fail_first_attempt, docs_df.schema))
    ) == collect_sorted_rows(operator(docs_df))


def test_every_pipeline_stage_takes_effect(spark, sample_dir):
    docs_df = queries.read_corpus_table(spark, sample_dir)
    snapshots = [docs_df.toPandas()]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, sample_dir))
        snapshots.append(docs_df.toPandas())
    raw, filtered, exact_deduped, near_deduped, mixed, packed = snapshots
    assert all(list(table.columns) == list(raw.columns) for table in snapshots[:-1])
    assert (
        set(raw.doc_id)
        > set(filtered.doc_id)
        > set(exact_deduped.doc_id)
        > set(near_deduped.doc_id)
    )
    assert exact_deduped.text.is_unique and set(near_deduped.doc_id) > set(mixed.doc_id)
    assert 1 < mixed.doc_id.value_counts().max() <= 3

    word_counts = [
        table.text.map(words_of).map(len) for table in (raw, near_deduped, mixed)
    ]
    labelled = raw[word_counts[0] >= 50].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (labelled.doc_id.isin(filtered.doc_id) == labelled.quality).mean() > 0.98
    assert (
        packed.length.sum()
        == word_counts[2].sum()
        == pytest.approx(word_counts[1].sum(), rel=0.02)
    )
    assert not packed.duplicated(["bin", "doc_id"]).any()
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, sample_dir)
    ) == collect_sorted_rows(docs_df)


@pytest.fixture
def unlabelled_dir(spark, tmp_path):
    labels_df = make_labels_df(spark, [(None, None)]).toDF("doc_id", "quality")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("documents", [odd_documents, list])
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, unlabelled_dir, documents
):
    docs_df = make_documents_df(spark, documents())
    for _, stage in corpus_pipeline.STAGES:
        assert_columns_preserved(docs_df)
        docs_df = store(stage(spark, docs_df, unlabelled_dir))
    assert docs_df.isEmpty() != bool(documents())


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.filter_quality, [6, 7, 8, 9, 10, 11, 12, 14]),
        (corpus_pipeline.drop_exact_copies, [2, 3, 4, 5, 6, 7, 10, 12, 14]),
        (corpus_pipeline.drop_near_copies, [0, 1, 2, 3, 5, 6, 7, 10, 12, 13, 14]),
    ],
)
def test_single_stage_retains_expected_edge_case_rows(
    spark, unlabelled_dir, stage, staying
):
    documents = odd_documents()
    result_df = store(stage(spark, make_documents_df(spark, documents), unlabelled_dir))
    assert collect_sorted_rows(result_df, "doc_id", "text", "source") == sort_rows(
        documents[i] for i in staying
    )
    assert_columns_preserved(result_df)


def test_blank_texts_are_excluded_from_mixture_and_have_null_bin(spark, unlabelled_dir):
    docs_df = make_documents_df(spark, odd_documents())
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs_df, unlabelled_dir)
    assert {
        bool(words_of(text)) for (text,) in collect_sorted_rows(mixed_df, "text")
    } == {True}
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, unlabelled_dir)
    assert collect_sorted_rows(packed_df.where("bin IS NULL"), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (None,),
    ]
    packed_word_count = sum(
        length for (length,) in collect_sorted_rows(packed_df, "length")
    )
    assert packed_word_count == sum(
        len(words_of(text)) for _, text, _ in odd_documents()
    )
