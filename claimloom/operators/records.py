"""Decode raw CSV records using a declared schema."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, concat_ws, get, lit, transform, when
from pyspark.sql.types import StringType, StructType

from claimloom.functions.columns import prevent_inlining
from claimloom.functions.csv_text import parse_csv_record
from claimloom.functions.lists import null_if_empty
from claimloom.functions.parsing import try_parse
from claimloom.operators.checks import fail_unless
from claimloom.sources.schema_files import short_answer_schema

RECORD_TEXT = "record_text"
OK = "ok"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"


def decode_records(
    records: DataFrame, schema: StructType | None = None, *, strict: bool = False
) -> DataFrame:
    """Add a `status` and the fields of `schema` (default: the short response) to each record.

    The status is `malformed` unless `record_text` is a single CSV record with the schema's field
    count, `bad_value` if a field cannot be parsed as its type, and `ok` otherwise. Empty fields
    are null, as are all fields of an invalid record. If `strict`, invalid records fail the query.
    """
    schema = schema or short_answer_schema()
    fields = col("_fields")
    raw_values = [get(fields, index) for index in range(len(schema))]
    parsed_values = [
        try_parse(raw, field.dataType) for raw, field in zip(raw_values, schema)
    ]
    parse_failures = [
        raw.isNotNull() & value.isNull()
        for raw, value, field in zip(raw_values, parsed_values, schema)
        if not isinstance(field.dataType, StringType)
    ]
    status = (
        when(~array_size(fields).eqNullSafe(len(schema)), MALFORMED)
        .when(reduce(operator.or_, parse_failures, lit(False)), BAD_VALUE)
        .otherwise(OK)
    )
    csv_fields = transform(parse_csv_record(RECORD_TEXT), null_if_empty)
    parsed_df = records.withColumn("_fields", prevent_inlining(csv_fields))
    parsed_df = parsed_df.withColumn("status", prevent_inlining(status))
    if strict:
        parsed_df = fail_unless(
            parsed_df, is_valid_record(), concat_ws(" record: ", "status", RECORD_TEXT)
        )
    cleaned_df = parsed_df.withColumn("_fields", when(is_valid_record(), fields))
    decoded_columns = [
        value.alias(name) for name, value in zip(schema.names, parsed_values)
    ]
    return cleaned_df.select(*records.columns, "status", *decoded_columns)


def is_valid_record() -> Column:
    """Return a predicate that is true for successfully decoded records."""
    return col("status") == OK


def decode_valid_records(
    records: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Decode the records and return the valid ones, dropping the status and raw text columns."""
    return (
        decode_records(records, schema)
        .filter(is_valid_record())
        .drop("status", RECORD_TEXT)
    )
