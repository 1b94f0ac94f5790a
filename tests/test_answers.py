"""Tests for unpacking grouper results into claim lines and adding descriptions."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from claimloom.domain import NOT_PROCESSED_TEXT
from claimloom.operators.checks import DataCheckError
from claimloom.operators.describe import add_descriptions
from claimloom.operators.diff import diff, normalize_for_diff
from claimloom.operators.records import decode_records
from claimloom.operators.unpack import attach_codes, unpack_answers
from claimloom.plans.answers.line_groups import (
    build_group_history,
    get_latest_codes,
    merge_groups,
)
from claimloom.plans.quality.formats import build_null_report
from claimloom.sources.lookups import read_lookup_tables
from tests.rows import answer, line, table, values

LISTS = {"key": "medicalrecordnumber", "code": "itemfinalgroup"}
CODED_SCHEMA = "sequencenumber string, finalgroup string"


def test_list_lengths_must_match_or_all_reach_the_cap(spark):
    rows = [
        answer(1, "a;b", "1;"),
        answer(2, "c;d;e;f", "1;2;3"),
        answer(3, "g;h;i", "1;2;3;4"),
        answer(4, "j;k;l", "1;2"),
        answer(5, "m", None),
        answer(6, None, None),
    ]
    lines, rejected = unpack_answers(table(spark, "grouped_claims", rows), LISTS, cap=3)
    codes = ["1", "", "1", "2", "3", None, "1", "2", "3"]
    assert values(lines, "key", "code") == list(zip("abcdefghi", codes))
    assert values(rejected, "result_id") == [(4,), (5,)]


@pytest.mark.parametrize(("keys", "groups"), [("a;b", "1"), (None, "1")])
def test_strict_unpacking_fails_even_if_no_column_is_read(spark, keys, groups):
    grouper_results = table(spark, "grouped_claims", [answer(1, keys, groups)])
    with pytest.raises(Exception, match="lists differ in length"):
        unpack_answers(grouper_results, LISTS, strict=True).lines.count()


def test_attaches_codes_to_every_base_row(any_spark):
    base_table = any_spark.createDataFrame(
        [("a",), ("b",), ("c",)], "sequencenumber string"
    )
    codes = any_spark.createDataFrame(
        [("a", "1")] * 30 + [("b", None), ("stray", "2")], CODED_SCHEMA
    )
    assert values(attach_codes(base_table, codes)) == [("a", "1")] * 30 + [
        ("b", "0"),
        ("c", "0"),
    ]


def test_null_key_in_the_base_table_fails(spark):
    base_table = spark.createDataFrame([(None,)], "sequencenumber string")
    with pytest.raises(Exception, match="null in sequencenumber"):
        attach_codes(base_table, spark.createDataFrame([], CODED_SCHEMA)).collect()


def test_group_description_requires_matching_type_and_category(spark, empty_dir):
    triples = [("0", "0", "0"), ("10", "1", "02"), ("10", "2", "02")]
    lines = spark.createDataFrame(
        triples, ["finalgroup", "finalgrouptype", "finalgroupcategory"]
    )
    enriched = add_descriptions(lines, read_lookup_tables(spark, empty_dir))
    assert [row[3:] for row in values(enriched)] == [
        (NOT_PROCESSED_TEXT, "0", NOT_PROCESSED_TEXT, NOT_PROCESSED_TEXT),
        (NOT_PROCESSED_TEXT, "0", "Type 1", "Category 2"),
        ('Group "1", léger', "Line 1", "Type 2", "Category 2"),
    ]
    assert add_descriptions(lines, None) is lines


def test_decodes_records_with_custom_schema(spark):
    texts = ['" a,b",07\r', ",", "a,seven", "a", "a,1,2"]
    records = spark.createDataFrame(enumerate(texts), "id int, record_text string")
    schema = StructType.fromDDL("name string, amount int")
    assert values(decode_records(records, schema).drop("record_text")) == [
        (0, "ok", " a,b", 7),
        (1, "ok", None, None),
        (2, "bad_value", None, None),
        (3, "malformed", None, None),
        (4, "malformed", None, None),
    ]
    with pytest.raises(Exception, match="bad_value record: a,seven"):
        decode_records(records.filter("id < 3"), schema, strict=True).count()


def test_selects_latest_codes_and_deduplicates_results(spark):
    rows = [
        answer(2, "1;02;1", "20;30;40"),
        answer(1, "1;2", "10"),
        answer(1, "1;2", "10"),
    ]
    lines = table(spark, "claim_lines", map(line, (1, 2, 3)))
    codes = get_latest_codes(lines, table(spark, "grouped_claims", rows))
    expected = [(1, "40", 2, 3), (2, "0", 1, 1), (3, "0", None, 0)]
    assert (
        values(codes, "sequencenumber", "finalgroup", "result_id", "listings")
        == expected
    )


def test_history_has_one_version_per_group_change(any_spark):
    groups = ["10"] * 20 + ["20"] + ["10"] * 9
    rows = [answer(result_id, "1", group) for result_id, group in enumerate(groups)]
    history = (
        build_group_history(table(any_spark, "grouped_claims", rows))
        .sort("version_no")
        .collect()
    )
    assert [(row.finalgroup, row.listings) for row in history] == [
        ("10", 20),
        ("20", 1),
        ("10", 9),
    ]
    assert [row.valid_to for row in history] == [
        history[1].valid_from,
        history[2].valid_from,
        None,
    ]


def test_merge_keeps_valid_group_over_unprocessed_result_and_is_idempotent(spark):
    existing = spark.createDataFrame(
        [("a", "10"), ("b", "10"), ("c", "10")], CODED_SCHEMA
    )
    incoming = spark.createDataFrame(
        [("b", "0"), ("c", "20"), ("d", "0")], CODED_SCHEMA
    )
    merged = merge_groups(existing, incoming)
    assert values(merged) == [
        ("a", "10", "10", "kept"),
        ("b", "10", "10", "kept"),
        ("c", "20", "10", "updated"),
        ("d", "0", None, "inserted"),
    ]
    merged_twice = merge_groups(merged, incoming)
    assert values(merged_twice, *existing.columns) == values(merged, *existing.columns)


def test_diff_compares_row_counts_on_both_sides_after_normalization(spark):
    old = [(None, 0.06), ("twice", 1.0), ("twice", 1.0), ("gone", None)]
    new = [("", 0.059999943), ("twice", 1.0), ("added", float("nan"))]
    normalized = [
        normalize_for_diff(spark.createDataFrame(rows, "a string, b float"))
        for rows in (old, new)
    ]
    expected = [
        ("added", None, 0, 1),
        ("gone", None, 1, 0),
        ("twice", Decimal(1), 2, 1),
    ]
    assert values(diff(*normalized)) == expected


def test_null_report_counts_nulls_and_raises_with_field_names_when_strict(spark):
    df = spark.createDataFrame(
        [(None, "", None), (1, "x", None)], "a int, b string, c string"
    )
    assert values(build_null_report(df, ["a", "b"])) == [
        ("*", True, 1, 1, False),
        ("a", True, 1, 0, False),
        ("b", True, 0, 1, True),
        ("c", False, 2, 0, True),
    ]
    with pytest.raises(DataCheckError, match=r"^nulls in a \(1 rows\)$"):
        build_null_report(df, ["a", "b"], strict=True)
