"""Conform a DataFrame to a target schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from claimloom.functions.columns import quote_identifier
from claimloom.functions.parsing import parse_padded_integer


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema`, dropping any extra columns.

    Values that cannot be cast become null. Nullability is not enforced; see `operators.checks`
    for that. Field metadata from `schema` and the input is merged, with the input taking
    precedence on conflicts.
    """
    source_fields = {field.name: field for field in df.schema}
    if missing := [name for name in schema.names if name not in source_fields]:
        raise ValueError(f"the input lacks the declared fields {', '.join(missing)}")
    casts = {
        field.name: _cast(source_fields[field.name], field.dataType)
        for field in schema
        if source_fields[field.name].dataType not in (field.dataType, NullType())
    }
    target_fields = [
        StructField(
            f.name, f.dataType, True, f.metadata | source_fields[f.name].metadata
        )
        for f in schema
    ]
    return df.withColumns(casts).to(StructType(target_fields))


def _cast(source_field: StructField, target_type: DataType) -> Column:
    value = col(quote_identifier(source_field.name))
    if isinstance(source_field.dataType, StringType) and isinstance(
        target_type, IntegralType
    ):
        return parse_padded_integer(value, target_type)
    return value.try_cast(target_type)
