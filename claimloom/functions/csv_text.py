"""Serialize and parse RFC 4180 CSV records, one record per row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    to_csv,
    transform,
    when,
)
from pyspark.sql.types import FloatType, StructType

from claimloom.functions.columns import ColumnOrName, as_column, quote_identifier

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A leading comment character triggers quoting, so use a character that is always quoted.
    "comment": ",",
}


def record_text(schema: StructType) -> Column:
    """Serialize the `schema` columns as CSV with no line terminator. Nulls become empty fields."""
    fields = [
        format_two_decimals(f.name) if f.dataType == FloatType() else f.name
        for f in schema
    ]
    return to_csv(struct(*fields), _CSV_WRITE_OPTIONS)


def parse_csv_record(record: ColumnOrName) -> Column:
    """Return an array of unquoted fields, or null unless the input is exactly one CSV record.

    A single trailing carriage return is treated as part of a CRLF line ending and stripped.
    `from_csv` accepts invalid quoting, so it cannot be used to detect malformed records.
    """
    record = as_column(record)
    text = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    is_simple_record = ~(text.contains('"') | text.contains("\r") | text.contains("\n"))
    raw_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(is_simple_record, split(text, ",")).when(
        text.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote_field)
    )


def format_two_decimals(column_name: str) -> Column:
    """Format a 32-bit float's exact value to two decimal places, rounding half away from zero.

    The output never uses scientific notation or negative zero. NaN and infinities return null.
    """
    value_sql = f"double({quote_identifier(column_name)})"
    abs_sql = f"abs({value_sql})"
    return expr(f"""CASE
          WHEN {abs_sql} < pow(2, 24) THEN string(cast({value_sql} AS DECIMAL(18, 2)))
          WHEN {abs_sql} < pow(2, 128) THEN if({value_sql} < 0, '-', '') || {_large_float_digits_sql(abs_sql)} || '.00'
        END""")


def _large_float_digits_sql(abs_sql: str) -> str:
    """Build SQL that renders every digit of a 32-bit float >= 2**24; a cast keeps only 17.

    These floats are integers, so the value is reconstructed from four 32-bit words. The last
    digit is computed separately because the largest floats exceed the maximum decimal precision
    by one digit.
    """
    words = {
        2**bit: f"bigint({abs_sql} / pow(2, {bit}) % pow(2, 32))"
        for bit in (0, 32, 64, 96)
    }
    tens_sql = " + ".join(
        f"{word} * {weight // 10}BD" for weight, word in words.items()
    )
    ones_sql = " + ".join(f"{word} * {weight % 10}" for weight, word in words.items())
    return f"string({tens_sql} + ({ones_sql}) div 10) || string(({ones_sql}) % 10)"


def _unquote_field(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), regexp_replace(content, '""', '"')).otherwise(
        field
    )
