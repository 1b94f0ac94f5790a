"""Validate layouts against schemas, and requests against both."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    struct,
    transform,
    when,
)

from claimloom.functions.columns import fill_null, quote_identifier
from claimloom.functions.lists import item_count, items
from claimloom.operators.checks import assert_no_nulls
from claimloom.operators.ordered import row_count, with_preceding
from claimloom.sources.layouts import parse_schema_fields, parse_layout_fields
from claimloom.sources.schema_files import request_schema
from claimloom.sources.tables import read_table, read_tables

_REQUEST_STEM = "request"
_ANY_REQUIRED_FIELD = "*"


def parse_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List layout and schema fields side by side. Order matters because records are read by position."""
    return compare_layouts(read_table(spark, data_dir, "spec_lines"))


def compare_layouts(spec_lines: DataFrame) -> DataFrame:
    """Compare layout and schema field names per file stem and position, flagging matches in `agrees`."""
    layouts = _add_field_numbers(parse_layout_fields(spec_lines)).withColumnRenamed(
        "name", "layout_name"
    )
    schemas = _add_field_numbers(parse_schema_fields(spec_lines)).withColumnRenamed(
        "name", "declared_name"
    )
    return layouts.join(schemas, ["stem", "field_no"], "full").select(
        "stem",
        "field_no",
        "layout_name",
        "declared_name",
        "is_input",
        "is_output",
        "start_at",
        "width",
        "slots",
        (col("start_at") + col("width").cast("long") * col("slots") - 1).alias(
            "end_at"
        ),
        fill_null(col("layout_name") == col("declared_name"), False).alias("agrees"),
    )


def _add_field_numbers(fields: DataFrame) -> DataFrame:
    numbered = with_preceding(
        fields, ["stem"], ["line_no", "name"], {"field_no": row_count()}
    )
    return numbered.withColumn("field_no", (col("field_no") + 1).cast("int"))


def layout_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted claims that exceed the request layout's item count or width limits."""
    submitted, spec_lines = read_tables(
        spark, data_dir, "submitted_claims", "spec_lines"
    )
    layout = parse_layout_fields(spec_lines).filter(col("stem") == _REQUEST_STEM)
    return find_layout_violations(submitted, "submission_id", layout)


def find_layout_violations(
    df: DataFrame, id_column: str, layout: DataFrame
) -> DataFrame:
    """Return one row per ID, string column and exceeded `layout` limit (see `parse_layout_fields`)."""
    string_columns = {name.lower(): name for name in _get_string_columns(df)}
    limits = (
        layout.filter(col("name").isin(*string_columns))
        .groupBy(col("name").alias("field_name"))
        .agg(F.min(struct("line_no", "width", "slots")).alias("first"))
        .select("field_name", "first.width", "first.slots")
    )
    unpivoted = (
        df.select(id_column, *string_columns.values())
        .toDF(id_column, *string_columns)
        .unpivot(id_column, None, "field_name", "text")
    )
    width, slots = col("width"), col("slots")
    field_items = when(slots > 1, items("text")).otherwise(array("text"))
    lengths = transform(field_items, lambda item: length(item))
    checks = {
        "too_many_items": (array_size("lengths"), slots),
        "too_wide": (array_max("lengths"), width),
    }
    check_results = [
        struct(
            lit(name).alias("problem"),
            observed.alias("observed"),
            limit.alias("maximum"),
        )
        for name, (observed, limit) in checks.items()
    ]
    # `limits` has at most one row per column, so it is safe to broadcast.
    return (
        unpivoted.filter(isnotnull("text"))
        .join(broadcast(limits), "field_name")
        .filter((octet_length("text") > width) | (item_count("text") > slots))
        .withColumn("lengths", lengths)
        .select(id_column, "field_name", inline(array(*check_results)))
        .filter(col("observed") > col("maximum"))
    )


def required_field_nulls(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count nulls per request field and check the schema's not-null constraints."""
    submitted, spec_lines = read_tables(
        spark, data_dir, "submitted_claims", "spec_lines"
    )
    field_names = request_schema().names
    declared_fields = parse_schema_fields(spec_lines).filter(
        col("stem") == _REQUEST_STEM
    )
    required_fields = declared_fields.filter(
        col("required") & col("name").isin(field_names)
    )
    (required_columns,) = required_fields.agg(collect_set("name")).first()
    return build_null_report(
        submitted.select(*field_names), required_columns, strict=strict
    )


def build_null_report(
    df: DataFrame, required_columns: Collection[str], *, strict: bool = False
) -> DataFrame:
    """Count rows with null or empty values per column and, under `*`, in any required column.

    If `strict`, nulls in required columns raise a `DataCheckError` that names those columns.
    """
    if strict:
        assert_no_nulls(df, sorted(required_columns))
    string_columns = _get_string_columns(df)
    column_sets = {name: [name] for name in df.columns} | {
        _ANY_REQUIRED_FIELD: required_columns
    }
    null_checks = [
        [f"{quote_identifier(n)} IS NULL" for n in names]
        for names in column_sets.values()
    ]
    empty_checks = [
        [f"{quote_identifier(n)} = ''" for n in names if n in string_columns]
        for names in column_sets.values()
    ]
    counts = df.agg(
        lit(list(column_sets)).alias("field_name"),
        _count_matching_any(null_checks).alias("null_rows"),
        _count_matching_any(empty_checks).alias("empty_rows"),
    )
    is_required = col("field_name").isin(*required_columns, _ANY_REQUIRED_FIELD)
    return counts.select(inline(arrays_zip(*counts.columns))).select(
        "field_name",
        is_required.alias("required"),
        "null_rows",
        "empty_rows",
        (~is_required | (col("null_rows") == 0)).alias("passes"),
    )


def _count_matching_any(condition_sets: Iterable[Sequence[str]]) -> Column:
    """Build an aggregate that counts, for each set of SQL conditions, the rows matching any of them."""
    counts = (
        f"count_if({' OR '.join(conditions) or 'false'})"
        for conditions in condition_sets
    )
    return expr(f"array({', '.join(counts)})")


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]
