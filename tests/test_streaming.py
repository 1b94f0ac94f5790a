"""Tests that streaming jobs restart without losing or duplicating data."""

import re
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from claimloom.operators.sizing import estimate_source_bytes
from claimloom.plain_sql import load_statement
from claimloom.sources.stored_table import VersionedTable
from claimloom.sources.tables import read_table
from claimloom.streaming import answers, latency, lines
from claimloom.streaming.feeds import read_file_stream
from claimloom.streaming.live_table import MicroBatchLog, UpsertTable
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.rows import (
    FIXED_TABLES,
    NOON,
    answer,
    line,
    table,
    values,
    write_data_folder,
    write_rows,
)


def read_totals(spark, folder):
    group_codes_df = table(spark, "group_codes", FIXED_TABLES["group_codes"])
    return answers.read_group_totals(spark, folder, group_codes_df)


# Job name -> (input tables, function that starts the query, function that reads its output).
STATEFUL_JOBS = {
    "stream_claim_assembly": (
        ["claim_lines"],
        lines.start_claim_assembly,
        lines.read_assembled_claims,
    ),
    "stream_line_changes": (
        ["line_changes"],
        lines.start_line_changes,
        lines.read_line_changes,
    ),
    "stream_upload_sessions": (
        ["claim_lines"],
        lines.start_upload_sessions,
        lines.read_upload_sessions,
    ),
    "stream_group_totals": (
        ["grouped_claims"],
        answers.start_group_totals,
        read_totals,
    ),
    "stream_refusal_alerts": (
        ["grouped_claims"],
        answers.start_refusal_alerts,
        answers.read_refusal_alerts,
    ),
    "stream_answer_latency": (
        ["claim_lines", "grouped_claims"],
        latency.start_answer_latency,
        latency.read_answer_latency,
    ),
}


@pytest.fixture(scope="module")
def tables():
    return generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("tables"), **tables)


def write_micro_batches(folder, table_name, rows, batch_ids):
    """Write the selected batches of a random three-way split, so that many rows arrive late."""
    shuffled = Random(0).sample(rows, len(rows))
    for batch_id in batch_ids:
        write_rows(
            folder / f"{table_name}.parquet/{batch_id}.parquet",
            table_name,
            shuffled[batch_id::3],
        )


@pytest.mark.parametrize("job", STATEFUL_JOBS)
def test_recovers_from_failure_between_write_and_commit(
    spark, tables, data_dir, tmp_path, monkeypatch, job
):
    inputs, start_query, read_output = STATEFUL_JOBS[job]
    original_write = MicroBatchLog.write

    def write_then_fail(log, batch_df, batch_id):
        original_write(log, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    def run_batches(batch_ids):
        for name in inputs:
            write_micro_batches(tmp_path, name, tables[name], batch_ids)
        streams = [
            read_file_stream(spark, f"{tmp_path}/{name}.parquet", name, 1)
            for name in inputs
        ]
        start_query(*streams, f"{tmp_path}/out").awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(MicroBatchLog, "write", write_then_fail)
        run_batches([0, 1])
    run_batches([2])
    assert_matches_sql(
        read_output(spark, f"{tmp_path}/out"), load_statement(job), data_dir
    )


def test_totals_update_per_batch_and_retract_superseded_lines(spark, tmp_path):
    table_name = "grouped_claims"
    steps = [
        (
            answer(2, "a;b", "10;20", itemtotalpayment="1;2"),
            [("10", 1, 1), ("20", 1, 2)],
        ),
        (answer(3, "a", "20", itemtotalpayment="5"), [("20", 2, 7)]),
        (answer(1, "a;c", "30;30"), [("20", 2, 7), ("30", 1, 0)]),
    ]
    for batch_id, (row, expected) in enumerate(steps):
        write_rows(tmp_path / table_name / f"{batch_id}.parquet", table_name, [row])
        stream = read_file_stream(spark, f"{tmp_path}/{table_name}", table_name)
        answers.start_group_totals(stream, f"{tmp_path}/out").awaitTermination()
        assert (
            values(read_totals(spark, f"{tmp_path}/out").drop("group_description"))
            == expected
        )


def run_totals_in_batches(spark, folder, *batches):
    """Process each batch of grouper results, restarting in between, and return the last query."""
    table_name = "grouped_claims"
    for batch_id, rows in enumerate(batches):
        write_rows(folder / table_name / f"{batch_id}.parquet", table_name, rows)
        stream = read_file_stream(spark, f"{folder}/{table_name}", table_name)
        query = answers.start_group_totals(stream, f"{folder}/out")
        query.awaitTermination()
    return query


def test_line_results_are_passed_to_state_function_in_one_column(
    spark, tmp_path, capsys
):
    run_totals_in_batches(spark, tmp_path, [answer(1, "1;2", "10;20")]).explain()
    (arguments,) = set(re.findall(r"move_totals\((.*?)\)", capsys.readouterr().out))
    assert re.findall(r"(\w+)#", arguments) == ["entry", "listing"]


def test_totals_handle_edge_case_keys_and_duplicate_results(spark, tmp_path):
    # Synthetic test data, intentionally malformed.
    rows = [
        answer(1, None, "10"),
        answer(2, ";", "10;10"),
        answer(
            3,
            '7;07; 7;7\n;"中,😀"',
            "10;10;;1\n0",
            itemtotalpayment="-1.5;1e3;.5;0.005",
        ),
        answer(4, "a;a", "20;30", itemtotalpayment="1;9999999999.99"),
        answer(5, "b", None, grouped_at=None),
        answer(6, "c", None) | {"result_id": None},
    ]
    run_totals_in_batches(spark, tmp_path, rows * 2, [], rows[:4])
    assert values(read_totals(spark, f"{tmp_path}/out").drop("group_description")) == [
        ("", 1, 0),
        ("0", 3, 0),
        ("1\n0", 1, Decimal("0.01")),
        ("10", 2, Decimal("-1.50")),
        ("30", 1, Decimal("9999999999.99")),
    ]


def test_line_results_are_ordered_as_integers_across_batches(spark, tmp_path):
    def make_result(key, group, year, result_id):
        sort_fields = {"grouped_at": NOON.replace(year=year), "result_id": result_id}
        return answer(0, key, group) | sort_fields

    older = {
        "a": (2016, 9),
        "b": (2016, 2**62),
        "c": (1999, 2),
        "d": (1960, 2),
        "e": (2016, -2),
    }
    newer = {"a": (2016, 10), "b": (2016, 2**62 + 1), "c": (2016, 1), "d": (1965, 1)}
    late = {"e": (2016, -3)}
    first_batch = [make_result(key, "10", *sort_key) for key, sort_key in older.items()]
    second_batch = [
        make_result(key, "20", *sort_key) for key, sort_key in (newer | late).items()
    ]
    run_totals_in_batches(spark, tmp_path, first_batch, second_batch)
    totals_df = read_totals(spark, f"{tmp_path}/out")
    assert values(totals_df, "finalgroup", "line_count") == [("10", 1), ("20", 4)]


def assemble_claims_in_batches(spark, folder, rows):
    """Stream claim lines in three micro-batches and return the assembled claims."""
    write_micro_batches(folder, "claim_lines", rows, range(3))
    stream = read_file_stream(spark, f"{folder}/claim_lines.parquet", "claim_lines", 1)
    lines.start_claim_assembly(stream, f"{folder}/out").awaitTermination()
    return lines.read_assembled_claims(spark, f"{folder}/out")


def get_shuffle_keys(df, capsys):
    """Return the partitioning columns of each shuffle in the physical plan."""
    df.explain()
    shuffles = re.findall(r"Exchange (.*)", capsys.readouterr().out)
    return sorted(re.findall(r"(\w+)#", shuffle) for shuffle in shuffles)


def make_edge_case_claims():
    """Build claims covering null and empty keys, each with two segments and a duplicate line."""
    keys = [(None, None), (None, "C1"), ("M1", None), ("", ""), ("M1", "C1")]
    return [
        line(
            base_sequence + offset,
            member_id=member_id,
            claimid=claim_id,
            hcpcs=code,
            icddiag1=code,
        )
        for base_sequence, (member_id, claim_id) in enumerate(keys)
        for offset, code in [(0, None), (10, ""), (20, "P1"), (20, "P1"), (2**20, "P2")]
    ]


def test_stored_claims_are_shuffled_once(any_spark, tmp_path, capsys):
    claims_df = assemble_claims_in_batches(any_spark, tmp_path, make_edge_case_claims())
    shuffle_keys = get_shuffle_keys(claims_df, capsys)
    assert_matches_sql(claims_df, load_statement("stream_claim_assembly"), tmp_path)
    assert shuffle_keys == [["member_id", "claimid"]]


def test_claim_assembly_partition_count_scales_with_table_size(
    spark, tmp_path, monkeypatch
):
    assemble_claims_in_batches(spark, tmp_path, make_edge_case_claims())
    stored_bytes = estimate_source_bytes(
        VersionedTable(spark, f"{tmp_path}/out/claims").read()
    )
    monkeypatch.setattr(lines, "_STORED_BYTES_PER_TASK", stored_bytes // 20 + 1)
    assert (
        lines.read_assembled_claims(spark, f"{tmp_path}/out").rdd.getNumPartitions()
        == 20
    )


def test_skewed_claim_drops_superseded_segments_before_merging(
    large_spark, tmp_path, capsys
):
    hot_key_rows = [
        line(100 + n + 2**20 * (n % 2), member_id=None, claimid=None) for n in range(60)
    ]
    claims_df = assemble_claims_in_batches(
        large_spark, tmp_path, make_edge_case_claims() + hot_key_rows
    )
    assert ["member_id", "claimid", "segment"] in get_shuffle_keys(claims_df, capsys)
    assert_matches_sql(claims_df, load_statement("stream_claim_assembly"), tmp_path)


def test_late_line_merges_sessions_at_gap_of_exactly_30_minutes(spark, tmp_path):
    table_name = "claim_lines"
    for batch_id, (seconds, expected_counts) in enumerate(
        [((0, 3600, 5401), [1, 1, 1]), ((1800,), [1, 3])]
    ):
        rows = [
            line(second, received_at=NOON + timedelta(seconds=second))
            for second in seconds
        ]
        write_rows(tmp_path / table_name / f"{batch_id}.parquet", table_name, rows)
        stream = read_file_stream(spark, f"{tmp_path}/{table_name}", table_name)
        lines.start_upload_sessions(stream, f"{tmp_path}/out").awaitTermination()
        sessions_df = lines.read_upload_sessions(spark, f"{tmp_path}/out")
        assert [
            count for (count,) in values(sessions_df, "line_count")
        ] == expected_counts


def test_replay_uses_multiple_batches_and_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        current_df = lines.stream_line_changes(spark, data_dir, str(tmp_path))
        assert_matches_sql(current_df, load_statement("stream_line_changes"), data_dir)
        assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) == 3


def test_uses_rocksdb_state_store_without_changing_caller_config(
    spark, data_dir, tmp_path
):
    lines.stream_line_changes(spark, data_dir, str(tmp_path))
    assert list(tmp_path.glob("progress/state/*/*/*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_micro_batch_respects_byte_limit(spark, tmp_path):
    for key in range(8):
        write_rows(tmp_path / f"in/{key}.parquet", "claim_lines", [line(key)])
    two_file_byte_limit = int(2.5 * (tmp_path / "in/0.parquet").stat().st_size)
    stream = read_file_stream(
        spark, f"{tmp_path}/in", "claim_lines", two_file_byte_limit
    )
    lines.start_upload_sessions(stream, f"{tmp_path}/out").awaitTermination()
    assert len(list(tmp_path.glob("out/progress/commits/[0-9]*"))) == 4


def test_multi_file_table_is_replayed_in_place(spark, tables, data_dir, tmp_path):
    write_micro_batches(tmp_path, "line_changes", tables["line_changes"], range(3))
    current_df = lines.stream_line_changes(spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(current_df, load_statement("stream_line_changes"), data_dir)
    assert {folder.name for folder in (tmp_path / "out").iterdir()} == {
        "changes",
        "progress",
    }


def test_compaction_and_batch_retries_preserve_rows(spark, tmp_path):
    upsert_table = UpsertTable(spark, f"{tmp_path}/live", ["key"], fan_in=2)
    log = MicroBatchLog(spark, f"{tmp_path}/log", fan_in=2)
    for batch_id, key in enumerate([None, "a", None, "b", "a"]):
        batch_df = spark.createDataFrame([(key, batch_id)], "key string, value int")
        for sink in (upsert_table, upsert_table, log, log):
            sink.write(batch_df, batch_id)
    assert values(upsert_table.read()) == [(None, 2), ("a", 4), ("b", 3)]
    assert values(log.read()) == [(None, 0), (None, 2), ("a", 1), ("a", 4), ("b", 3)]
    assert set(VersionedTable(spark, f"{tmp_path}/log").parts) == {"3", "4"}


def test_line_and_its_results_are_read_once_into_one_state_row(spark, tmp_path):
    grouped_at = NOON + timedelta(days=7)
    inputs = {
        "claim_lines": [line(1), line(2)],
        "grouped_claims": [
            answer(result_id, "1;2", "10;20", grouped_at=grouped_at)
            for result_id in range(5)
        ],
    }
    for name, rows in inputs.items():
        write_rows(tmp_path / name / "0.parquet", name, rows)
    streams = [read_file_stream(spark, f"{tmp_path}/{name}", name) for name in inputs]
    query = latency.start_answer_latency(*streams, f"{tmp_path}/out")
    query.awaitTermination()
    progress = query.recentProgress[0]
    assert progress.numInputRows == 7
    assert sorted(state.numRowsUpdated for state in progress.stateOperators) == [2, 5]
    latency_df = latency.read_answer_latency(spark, f"{tmp_path}/out")
    assert values(latency_df, "sequencenumber", "result_id") == [(1, 0), (2, 0)]


def test_result_at_deadline_is_matched_for_any_received_date(spark, tmp_path):
    week = timedelta(days=7)
    received_times = [
        NOON.replace(year=1969, month=10) + timedelta(days=day) for day in range(170)
    ]
    data_dir = write_data_folder(
        tmp_path,
        claim_lines=[
            line(key, received_at=ts) for key, ts in enumerate(received_times)
        ],
        grouped_claims=[
            answer(key, str(key), "10", grouped_at=ts + week)
            for key, ts in enumerate(received_times)
        ],
    )
    latency_df = latency.stream_answer_latency(spark, data_dir)
    assert values(latency_df, "wait_seconds") == [(week.total_seconds(),)] * len(
        received_times
    )
