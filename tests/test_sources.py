"""Tests for CSV loading and table storage."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from claimloom.plans.quality.codes import check_lookup_references
from claimloom.sources.csv_files import load_csv_files, write_csv_files
from claimloom.sources.lookups import load_lookup_files
from claimloom.sources.storage import materialize, get_shared_folder, write_table
from claimloom.sources.stored_table import VersionedTable
from claimloom.sources.tables import get_table_schema
from tests.rows import NOON, line, table, values

# Synthetic test data; the second and third rows are intentionally malformed.
MEMBERS_CSV = "member_id,gender,dob\nM1,F,1970-05-05\nM2,M,someday\nM3,U\n007,F,\n"

LOOKUP_FILES = {
    "group_codes": (
        "finalgroup,group_description,finalgrouptype,finalgroupcategory,service_line\n"
        '010," Level ""I"", léger ",1,01,Surgery\n020,Other,1,1,Surgery\n'
    ),
    "group_types": 'finalgrouptype,type_description\n1,Used\n2,""\n',
    "group_categories": "finalgroupcategory,category_description\n01,Used\n",
}


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        " a ",
        "a,b",
        '"',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#",
        "007",
        "中😀",
    ]
    received_at = NOON + timedelta(microseconds=1)
    rows = [
        line(key, hcpcs=text, received_at=received_at) for key, text in enumerate(texts)
    ]
    lines_df = table(spark, "claim_lines", rows)
    write_csv_files(lines_df, f"{tmp_path}/in")
    loaded = load_csv_files(
        spark, f"{tmp_path}/in", get_table_schema("claim_lines"), str(tmp_path)
    )
    assert values(loaded.table) == values(lines_df)
    assert loaded.quarantine.isEmpty()


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_rows_are_quarantined_with_raw_text(
    spark, tmp_path, line_end, line_breaks
):
    (tmp_path / "m.csv").write_text(MEMBERS_CSV, newline=line_end)
    path = f"{tmp_path}/m.csv"
    schema = get_table_schema("members")
    loaded = load_csv_files(spark, path, schema, str(tmp_path), line_breaks=line_breaks)
    assert values(loaded.table, "member_id") == [("007",), ("M1",)]
    assert values(loaded.quarantine) == [("m.csv", "M2,M,someday"), ("m.csv", "M3,U")]


def test_long_malformed_row_is_quarantined_without_truncation(spark, tmp_path):
    # Synthetic test data, intentionally malformed.
    row = '"' + "a long line\n" * 2000 + '",F,someday'
    (tmp_path / "m.csv").write_text(f"member_id,gender,dob\n{row}\nM1,F,\n")
    loaded = load_csv_files(
        spark, f"{tmp_path}/m.csv", get_table_schema("members"), str(tmp_path)
    )
    assert values(loaded.quarantine, "row_text") == [(row,)]


@pytest.mark.parametrize("text", [MEMBERS_CSV, "gender,member_id,dob\nF,M1,\n"])
def test_strict_load_fails_on_malformed_row_or_header(spark, tmp_path, text):
    (tmp_path / "m.csv").write_text(text)
    schema = get_table_schema("members")
    with pytest.raises(Exception, match="MALFORMED_RECORD|CSV header does not conform"):
        load_csv_files(spark, f"{tmp_path}/m.csv", schema, str(tmp_path), strict=True)


def write_lookups(folder, **extra_rows):
    for name, text in LOOKUP_FILES.items():
        (folder / f"{name}.csv").write_text(
            text + extra_rows.get(name, ""), encoding="utf-8"
        )
    return str(folder)


def test_lookups_load_unchanged_and_join_on_exact_codes(spark, tmp_path):
    references_df = check_lookup_references(
        load_lookup_files(spark, write_lookups(tmp_path))
    )
    assert values(references_df, "lookup_name", "code", "description", "linked") == [
        ("group_categories", "01", "Used", True),
        ("group_codes", "010", ' Level "I", léger ', True),
        ("group_codes", "020", "Other", False),
        ("group_types", "1", "Used", True),
        ("group_types", "2", "", False),
    ]


@pytest.mark.parametrize("row", ["3,Too,many\n", "3\n", ",No code\n", "1,Again\n"])
def test_malformed_lookup_row_fails_the_load(spark, tmp_path, row):
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|(null in|repeated) finalgrouptype"
    ):
        load_lookup_files(spark, write_lookups(tmp_path, group_types=row))


def test_existing_table_is_never_overwritten(spark, tmp_path):
    stored_df = write_table(spark.range(2), f"{tmp_path}/t")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), f"{tmp_path}/t")
    assert stored_df.count() == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_update_preserves_previous_version(spark, tmp_path):
    VersionedTable(spark, tmp_path).replace(spark.range(3))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        VersionedTable(spark, tmp_path).replace(failing_df)
    assert VersionedTable(spark, tmp_path).read().count() == 3


def test_reads_are_snapshot_isolated(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path)
    versioned_table.put("a", spark.range(1))
    snapshot_df = versioned_table.read()
    versioned_table.put("b", spark.range(5, 7), retire=["a"])
    assert (values(snapshot_df), values(versioned_table.read())) == (
        [(0,)],
        [(5,), (6,)],
    )


def test_folder_is_unused_once_all_its_parts_are_superseded(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path)
    versioned_table.put_by(col("id").cast("string"), spark.range(2))
    (original_dir,) = (tmp_path / "data").iterdir()
    versioned_table.put("0", spark.range(1))
    assert versioned_table.unused_folders() == []
    versioned_table.put("1", spark.range(1))
    assert versioned_table.unused_folders() == [str(original_dir)]


def test_conflicting_write_is_rejected(spark, tmp_path):
    first_writer = VersionedTable(spark, tmp_path)
    second_writer = VersionedTable(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert VersionedTable(spark, tmp_path).read().count() == 1


def test_large_partition_is_split_by_max_records_per_file(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1)
    write_csv_files(df, f"{tmp_path}/in")
    row_counts = [
        len(file.read_text().splitlines()) - 1 for file in tmp_path.glob("in/*.csv")
    ]
    assert sorted(row_counts) == [50_000, 100_000, 100_000]
    loaded = load_csv_files(spark, f"{tmp_path}/in", df.schema, str(tmp_path))
    assert loaded.table.count() == loaded.table.distinct().count() == 250_000
