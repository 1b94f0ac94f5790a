"""Compare two DataFrames, either as multisets of rows or field by field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    expr,
    inline_outer,
    isnull,
    lit,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from claimloom.functions.columns import MONEY_TYPE, fill_null, quote_identifier
from claimloom.functions.csv_text import format_two_decimals


def diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row whose `old_count` and `new_count` differ, with those counts.

    A single null-safe aggregation handles added, removed and duplicate rows.
    """
    combined = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
    row_counts = combined.groupBy(*old_df.columns).agg(
        count_if(~col("_is_new")).alias("old_count"),
        count_if("_is_new").alias("new_count"),
    )
    return row_counts.filter(col("old_count") != col("new_count"))


def diff_fields(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per `key` and `field_name` whose `old_value` and `new_value` differ.

    A key present in only one input produces a single row with the other three columns null.
    """
    fields = [name for name in old_df.columns if name != key]
    string_values = expr(
        f"array({', '.join(f'string({quote_identifier(name)})' for name in fields)})"
    )
    before = old_df.select(key, string_values.alias("old_value"))
    after = new_df.select(key, string_values.alias("new_value"))
    is_changed = ~col("old_value").eqNullSafe(col("new_value"))
    by_field = arrays_zip(lit(fields).alias("field_name"), "old_value", "new_value")
    changed = (
        before.join(after, key, "full")
        .filter(is_changed)
        .select(key, inline_outer(by_field))
    )
    return changed.filter(is_changed | isnull("field_name"))


def normalize_for_diff(df: DataFrame) -> DataFrame:
    """Round floats to cents and replace null strings with "" to ignore text round-trip changes."""
    return df.select(
        *(_normalize_field(field).alias(field.name) for field in df.schema)
    )


def _normalize_field(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        return fill_null(value, "")
    if isinstance(field.dataType, FloatType):
        return format_two_decimals(field.name).try_cast(MONEY_TYPE)
    if isinstance(field.dataType, DoubleType):
        return value.try_cast(MONEY_TYPE)
    return value
