"""Tests for the requests that grouping jobs send to the grouper and the tables they write."""

import csv
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from claimloom.catalog import JOBS
from claimloom.plans.grouping.ingest import ingest_records
from claimloom.plans.grouping.own_claims import (
    group_claim_lines,
    group_claims_in_pieces,
    group_claims_licensed,
)
from claimloom.plans.grouping.submitted import group_claims_custom_output
from claimloom.sources.schema_files import (
    request_schema,
    short_answer_schema,
)
from claimloom.sources.storage import get_shared_folder
from tests.rows import (
    answer,
    change,
    line,
    member,
    submission,
    table,
    values,
    write_data_folder,
)

CODE_COLUMNS = ("sequencenumber", "finalgroup")


def get_sent_claims(grouper):
    """Return the line key list of each claim sent to a `watched` grouper."""
    input_files = Path(grouper.exchange_dir).glob("*/input.txt")
    records = [
        record
        for path in input_files
        for record in csv.reader(path.read_text().splitlines())
    ]
    assert all(len(record) == 56 for record in records)
    return sorted(record[2] for record in records)


def test_chunked_claim_returns_groups_for_all_lines(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, claim_lines=map(line, range(1100)), members=[member()]
    )
    grouped_df = group_claims_in_pieces(spark, data_dir)
    assert values(grouped_df, *CODE_COLUMNS) == [(key, "10") for key in range(1100)]


def test_each_chunk_uses_header_of_full_claim(spark, tmp_path):
    valid_rows = [
        line(key, icddiag1=None if key == 450 else "D100") for key in range(900)
    ]
    rejected_rows = [
        line(key, claimid="C2", icddiag1="D1" * (key > 900)) for key in range(900, 1400)
    ]
    data_dir = write_data_folder(
        tmp_path, claim_lines=valid_rows + rejected_rows, members=[member()]
    )
    grouped_df = group_claims_in_pieces(spark, data_dir)
    assert values(grouped_df, *CODE_COLUMNS) == [
        (key, "10" if key < 900 else "0") for key in range(1400)
    ]


def test_externally_written_table_is_not_overwritten(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, claim_lines=[line(1)], members=[member()])
    spark.range(3).write.parquet(f"{tmp_path}/out/claim_level.parquet")
    with pytest.raises(FileExistsError):
        group_claim_lines(spark, data_dir, f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/claim_level.parquet").count() == 3


def test_prepare_claims_writes_base_table(spark, tmp_path):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    JOBS["prepare_claims"](
        spark, write_data_folder(tmp_path, claim_lines=[line(1), line(2)])
    )
    (output_dir,) = set(shared_dir.iterdir()) - existing_paths
    assert values(spark.read.parquet(f"{output_dir}/base_table.parquet")) == [
        (1,),
        (2,),
    ]


def test_corrupt_records_are_quarantined_or_fail_in_strict_mode(spark, tmp_path):
    responses = [
        answer(0, "1", "10"),
        answer(1, "2;3", "10"),
        answer(2, "2", "10", numvisits="x"),
    ]
    texts = [
        ",".join(str(r.get(n, "")) for n in short_answer_schema().names)
        for r in responses
    ]
    rows = [
        {"record_id": n, "record_text": text}
        for n, text in enumerate([*texts, "Done."])
    ]
    records_df = table(spark, "grouper_records", rows)
    base_df = spark.range(1, 3).toDF("sequencenumber")

    claim_level_df, line_level_df = ingest_records(
        records_df, base_df, f"{tmp_path}/lenient"
    )
    assert values(claim_level_df, "record_id") == [(0,)]
    assert values(line_level_df, *CODE_COLUMNS) == [(1, "10"), (2, "0")]
    quarantine_df = spark.read.parquet(f"{tmp_path}/lenient/quarantine.parquet")
    expected_reasons = [(1, "list_lengths"), (2, "bad_value"), (3, "malformed")]
    assert values(quarantine_df, "record_id", "reason") == expected_reasons
    with pytest.raises(Exception, match="list_lengths in record"):
        ingest_records(records_df.limit(2), base_df, f"{tmp_path}/strict", strict=True)
