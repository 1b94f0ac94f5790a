"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql.functions import lit

from claimloom import prepare_requests
from claimloom.catalog import JOBS
from claimloom.operators.describe import add_descriptions
from claimloom.operators.sizing import (
    estimate_num_partitions,
    get_shuffle_partitions,
    estimate_source_bytes,
)
from claimloom.plans.spend import groups
from claimloom.sources.lookups import read_lookup_tables
from claimloom.sources.tables import read_table
from tests.rows import line, member, table, values, write_data_folder


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("conform_to_schema", 0),
        ("decode_grouper_records", 0),
        ("unpack_submitted_lines", 0),
        ("aligned_diagnoses", 1),
        ("unpack_visits", 1),
        ("diff_grouper_runs", 1),
    ],
)
def test_job_runs_in_jvm_with_expected_shuffle_count(
    spark, sample_dir, plan_of, job, shuffles
):
    operators = parse_plan_operators(plan_of(JOBS[job](spark, sample_dir)))
    assert operators.count("Exchange") == shuffles
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Cartesian|NestedLoop", name)
    ]


def test_prepare_requests_shuffles_lines_and_members_once_each(
    spark, sample_dir, plan_of
):
    tables = (
        read_table(spark, sample_dir, name) for name in ("claim_lines", "members")
    )
    operators = parse_plan_operators(plan_of(prepare_requests(*tables).claims))
    assert operators.count("Exchange") == 2
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Cartesian|NestedLoop", name)
    ]


def test_sort_merge_join_with_members_does_not_reshuffle_claims(large_spark, plan_of):
    lines_df = table(large_spark, "claim_lines", [line(1), line(2, member_id="M2")])
    claims_df = prepare_requests(
        lines_df, table(large_spark, "members", [member()])
    ).claims
    plan = plan_of(claims_df)
    assert "SortMergeJoin" in parse_plan_operators(plan)
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert sum("admitdate" in columns for columns in shuffle_inputs) == 1
    assert values(claims_df, "medicalrecordnumber", "sex") == [("1", "F"), ("2", None)]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["price_volume_mix"](spark, sample_dir))
    assert "struct<sequencenumber:bigint,allowed:decimal(12,2),fromdate:date>" in plan
    assert "GreaterThan(allowed,0.00)" in plan
    assert "itemtotalpayment" not in plan


def test_audit_sample_applies_window_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["audit_sample"](spark, sample_dir))
    assert parse_plan_operators(plan).count("WindowGroupLimit") == 2


def test_lookups_are_broadcast_only_if_small(spark, large_spark, sample_dir, plan_of):
    for session, expected_broadcasts in ((spark, 3), (large_spark, 0)):
        codes_df = read_table(session, sample_dir, "procedure_groups")
        plan = plan_of(
            add_descriptions(codes_df, read_lookup_tables(session, sample_dir))
        )
        assert (
            parse_plan_operators(plan).count("BroadcastHashJoin") == expected_broadcasts
        )


@pytest.mark.parametrize("tasks", [11, 22])
def test_claim_aggregation_partition_count_scales_with_input_size(
    large_spark, tmp_path, monkeypatch, plan_of, tasks
):
    rows = [line(key, claimid=f"C{key // 2}") for key in range(40)]
    data_dir = write_data_folder(tmp_path, claim_lines=rows)
    lines_df = read_table(large_spark, data_dir, "claim_lines").withColumn(
        "finalgroup", lit("10")
    )
    monkeypatch.setattr(
        groups, "_STORED_BYTES_PER_TASK", estimate_source_bytes(lines_df) // tasks + 1
    )
    report_df = groups.build_spend_rollup(
        lines_df, read_table(large_spark, data_dir, "group_codes")
    )
    partition_counts = re.findall(
        r"hashpartitioning\(member_id#\d+, claimid#\d+, (.*?)\)", plan_of(report_df)
    )
    assert partition_counts == [str(tasks)]
    assert (
        values(report_df, "line_count", "claim_count", "member_count")
        == [(40, 20, 1)] * 4
    )


def test_unknown_input_size_falls_back_to_session_shuffle_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "key int")
    assert estimate_num_partitions(df, 1) == get_shuffle_partitions(df)
