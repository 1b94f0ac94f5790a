"""Tests for the command-line interface."""

import shlex
import sys
from pathlib import Path

import pytest

from claimloom import cli
from claimloom.catalog import JOBS, get_job_summary
from claimloom.grouper import stand_in_program
from claimloom.plain_sql import load_statement
from claimloom.sources.storage import get_shared_folder
from tests.comparison import assert_matches_sql
from tests.rows import line, member, submission, values, write_data_folder


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_job(capsys):
    cli.main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_describes_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if f"`{name}` | {get_job_summary(job)}" not in readme
    ] == []


def test_run_with_custom_grouper(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", claim_lines=[line(1)], members=[member()]
    )
    (tmp_path / "rules.csv").write_text("P1,77,1,01\n")
    command = shlex.join([sys.executable, "-I", stand_in_program.__file__])
    options = ["--grouper", command, "--option", f"rules={tmp_path}/rules.csv"]
    cli.main(
        [
            "run",
            "group_claim_lines",
            data_dir,
            *options,
            "--result",
            f"{tmp_path}/result",
        ]
    )
    result = spark.read.parquet(f"{tmp_path}/result")
    assert values(result, "sequencenumber", "finalgroup") == [(1, "77")]


def test_run_with_custom_schema_writes_claims_and_base_table(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", claim_lines=[line(1), line(2)])
    (tmp_path / "keys.csv").write_text(
        "name,datatype,nullable\nmedicalrecordnumber,string,true"
    )
    options = ["--schema", f"{tmp_path}/keys.csv", "--output-dir", str(tmp_path)]
    cli.main(["run", "prepare_claims", data_dir, *options])
    assert values(spark.read.parquet(f"{tmp_path}/claims.parquet")) == [("1;2",)]
    assert values(spark.read.parquet(f"{tmp_path}/base_table.parquet")) == [(1,), (2,)]


@pytest.mark.parametrize("job", ["resolve_replacement_chains", "stream_line_changes"])
def test_run_cleans_up_intermediate_claim_files(spark, sample_dir, tmp_path, job):
    shared_dir = Path(get_shared_folder(spark))
    files_before = set(shared_dir.rglob("part-*"))
    cli.main(["run", job, sample_dir, "--result", f"{tmp_path}/result"])
    assert set(shared_dir.rglob("part-*")) - files_before <= set(
        shared_dir.glob(f"{job}-*/**/part-*")
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), load_statement(job), sample_dir
    )


def test_descriptions_can_be_disabled(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", submitted_claims=[submission(1)])
    options = ["--no-descriptions", "--result", f"{tmp_path}/result"]
    cli.main(["run", "group_submitted_claims", data_dir, *options])
    result = spark.read.parquet(f"{tmp_path}/result")
    assert values(result) == [("1a", "10", "2", "02"), ("1b", "20", "3", "03")]


@pytest.mark.parametrize(
    ("job", "complaint"),
    [
        ("decode_grouper_records", "(malformed|bad_value) record"),
        ("ingest_grouper_records", "in record"),
        ("unpack_claim_items", "lists differ in length"),
        ("required_field_nulls", "nulls in admitdate"),
    ],
)
def test_strict_job_fails_on_bad_data(awkward_dir, tmp_path, job, complaint):
    with pytest.raises(Exception, match=complaint):
        cli.main(
            ["run", job, awkward_dir, "--strict", "--result", f"{tmp_path}/result"]
        )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["prepare_claims", "data", "--grouper", "grouper"], "unexpected keyword"),
        (["group_claims_licensed", "data"], "missing a required"),
        (["group_claim_lines", "data", "--option", "a=b"], "need a --grouper"),
    ],
)
def test_rejects_invalid_job_arguments(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["run", *arguments])


def test_load_reports_loaded_and_quarantined_row_counts(tmp_path, capsys):
    # Synthetic test data; the last row is intentionally malformed.
    (tmp_path / "m.csv").write_text(
        "member_id,gender,dob\nM1,F,1970-05-05\nM2,M,someday\n"
    )
    cli.main(["load", "members", f"{tmp_path}/m.csv", f"{tmp_path}/out"])
    assert capsys.readouterr().out == "1 rows loaded, 1 quarantined\n"
