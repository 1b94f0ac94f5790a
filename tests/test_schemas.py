"""Tests for schema files, record layouts and schema conformance."""

import pytest
from pyspark.sql.types import DecimalType, IntegerType, StructField

from claimloom.operators.conform import conform
from claimloom.plans.quality.formats import find_layout_violations, compare_layouts
from claimloom.sources.layouts import (
    parse_layout_fields,
    read_spec_files,
    render_layout,
)
from claimloom.sources.schema_files import (
    full_answer_schema,
    parse_schema,
    read_schema,
    request_schema,
    short_answer_schema,
)
from claimloom.sources.tables import TABLES, read_table, get_table_path
from tests.rows import values

HEADER = "name,datatype,nullable"


def test_extra_schema_file_columns_are_parsed_as_metadata(tmp_path):
    text = f'\ufeff{HEADER},label\n# note\nkey,Integer,FALSE,Key\npaid,"decimal(12,2)", True,Paid\n'
    (tmp_path / "schema.csv").write_text(text, encoding="utf-8")
    assert list(read_schema(tmp_path / "schema.csv")) == [
        StructField("key", IntegerType(), False, {"label": "Key"}),
        StructField("paid", DecimalType(12, 2), True, {"label": "Paid"}),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("name,datatype\na,string", "needs the columns"),
        (f"{HEADER}\na,blob,true", "unknown type"),
        (f"{HEADER}\na,string,maybe", "not true or false"),
        (f"{HEADER}\na,string,true,extra", "more values"),
        (f"{HEADER}\na,string,true\na,date,true", "twice"),
    ],
)
def test_invalid_schema_file_raises_error(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_schema(text)


def test_full_response_schema_includes_request_and_short_response_fields():
    full_schema = full_answer_schema()
    assert (len(request_schema()), len(short_answer_schema()), len(full_schema)) == (
        56,
        20,
        186,
    )
    assert full_schema.names[:56] == request_schema().names
    assert all(full_schema[field.name] == field for field in short_answer_schema())


@pytest.mark.parametrize("name", TABLES)
def test_declared_schema_matches_parquet_schema(spark, sample_dir, name):
    parquet_df = spark.read.parquet(get_table_path(sample_dir, name))
    assert read_table(spark, sample_dir, name).dtypes == parquet_df.dtypes


def test_conform_selects_orders_and_casts(spark):
    rows = [("x", 1, " +01 ", 2**40), ("y", None, "1.5", 3)]
    source_df = spark.createDataFrame(
        rows, "dropped string, key int, code string, big long"
    )
    schema = parse_schema(
        f"{HEADER}\ncode,integer,false\nkey,string,false\nbig,integer,true"
    )
    conformed_df = conform(source_df, schema)
    assert conformed_df.dtypes == [("code", "int"), ("key", "string"), ("big", "int")]
    assert values(conformed_df) == [(None, None, 3), (1, "1", None)]


@pytest.mark.parametrize("declared_type", ["string", "bigint"])
def test_conform_merges_metadata_with_source_precedence(spark, declared_type):
    source_df = spark.range(1).withMetadata("id", {"label": "own", "origin": "feed"})
    schema = parse_schema(f"{HEADER},label,width\nid,{declared_type},true,declared,5")
    merged_metadata = conform(source_df, schema).schema["id"].metadata
    assert merged_metadata == {"label": "own", "origin": "feed", "width": "5"}


def test_conform_raises_error_on_missing_field(spark):
    with pytest.raises(ValueError, match="lacks the declared fields absent"):
        conform(spark.range(1), parse_schema(f"{HEADER}\nabsent,string,true"))


@pytest.fixture
def spec_lines(spark, tmp_path):
    schema = parse_schema(
        f"{HEADER},width,slots\nname,string,true,4,1\ncodes,string,true,2,3"
    )
    (tmp_path / "tiny.dic").write_text(
        render_layout(schema, for_input=True), newline="\r\n"
    )
    (tmp_path / "tiny.csv").write_text(
        f"{HEADER}\n NAME ,string,true\n\nother,date,true\nmore,,"
    )
    return read_spec_files(spark, str(tmp_path))


def test_layout_files_are_compared_with_their_schemas(spec_lines):
    columns = (
        "field_no",
        "layout_name",
        "declared_name",
        "start_at",
        "end_at",
        "agrees",
    )
    assert values(compare_layouts(spec_lines), *columns) == [
        (1, "name", "name", 1, 4, True),
        (2, "codes", "other", 5, 10, False),
        (3, None, "more", None, None, False),
    ]


def test_values_exceeding_layout_limits_are_reported(spark, spec_lines):
    rows = [(1, "😀😀😀😀", "aa;;bb"), (2, "a;b;c", "a;bbb;;"), (3, None, None)]
    claims_df = spark.createDataFrame(rows, "id int, Name string, codes string")
    assert values(
        find_layout_violations(claims_df, "id", parse_layout_fields(spec_lines))
    ) == [
        (2, "codes", "too_many_items", 4, 3),
        (2, "codes", "too_wide", 3, 2),
        (2, "name", "too_wide", 5, 4),
    ]
