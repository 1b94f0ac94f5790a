"""Layout files, which define the fields of a grouper record and their sizes.

A field line has 27 colon-separated tokens. Counting from 1, token 1 is the name, 2 an alias,
4 and 5 the input and output flags, 15 the start position, 16 the item width and 17 the number
of item slots. The trailing `newline` field contains no data.
"""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    get,
    left,
    length,
    lit,
    lower,
    posexplode,
    split,
)
from pyspark.sql.types import StructType

from claimloom.sources.schema_files import full_answer_schema

_DEFAULT_TEXT_LIMITS = {"width": 255, "slots": 1}
_PIECES = 27
_NAME = 0
_ALIAS = 1
_INPUT = 3
_OUTPUT = 4
_START = 14
_WIDTH = 15
_SLOTS = 16
_CLOSING_FIELD = "newline"
_OPENING_LINE = 'MAIN\t"house layout"\tBEGIN'


def render_layout(schema: StructType, *, for_input: bool = False) -> str:
    """Render a schema as layout file text.

    A field's `width` and `slots` come from its metadata, falling back to the standard field with
    the same name and then to the defaults for a single long string.
    """
    standard_metadata = {field.name: field.metadata for field in full_answer_schema()}
    field_sizes = []
    for field in schema:
        metadata = (
            _DEFAULT_TEXT_LIMITS
            | standard_metadata.get(field.name.lower(), {})
            | field.metadata
        )
        field_sizes.append((field.name, int(metadata["width"]), int(metadata["slots"])))
    lines, start = [], 1
    for name, width, slots in [*field_sizes, (_CLOSING_FIELD, 2, 1)]:
        tokens = {
            _NAME: name,
            _ALIAS: name,
            _INPUT: int(for_input),
            _OUTPUT: int(not for_input),
        }
        tokens |= {_START: start, _WIDTH: width, _SLOTS: slots}
        lines.append(":".join(str(tokens.get(index, "")) for index in range(_PIECES)))
        start += width * slots
    return "\n".join([_OPENING_LINE, "", *lines, "", "END", ""])


def validate_layout(layout: str, schema: StructType) -> None:
    """Raise ValueError unless the layout's field names match the schema's in order, ignoring case.

    For the standard full response schema, a licensed grouper's layout may use its own names for
    fields whose name contains `group`.
    """
    tokenized_lines = [line.split(":") for line in layout.splitlines()]
    names = [
        tokens[_NAME].strip().lower()
        for tokens in tokenized_lines
        if len(tokens) == _PIECES
    ]
    layout_names = [name for name in names if name != _CLOSING_FIELD]
    is_standard = schema == full_answer_schema()
    for position, (actual, expected) in enumerate(
        zip_longest(layout_names, schema.names, fillvalue=""), 1
    ):
        if actual != expected.lower() and not (
            is_standard and actual and "group" in expected
        ):
            raise ValueError(
                f"field {position} of the layout is {actual!r}, not {expected!r}"
            )


def read_spec_files(spark: SparkSession, path: str) -> DataFrame:
    """Read layout and schema files as rows of `file_name`, `line_no` and `line_text`."""
    files = spark.read.text(path, wholetext=True)
    lines = posexplode(split("value", "\r?\n")).alias("index", "line_text")
    return files.select("_metadata.file_name", lines).select(
        "file_name", (col("index") + 1).alias("line_no"), "line_text"
    )


def parse_layout_fields(spec_lines: DataFrame) -> DataFrame:
    """Parse all `.dic` layout files into one row per data field."""
    tokens = split("line_text", ":")
    numeric_indexes = {"start_at": _START, "width": _WIDTH, "slots": _SLOTS}
    is_field = array_size(tokens) == _PIECES
    for index in numeric_indexes.values():
        is_field &= get(tokens, index).rlike(r"\A[0-9]{1,9}\z")
    fields = _filter_by_extension(spec_lines, ".dic").filter(is_field)
    return fields.select(
        "stem",
        "line_no",
        _normalize_token(get(tokens, _NAME)).alias("name"),
        (get(tokens, _INPUT) == "1").alias("is_input"),
        (get(tokens, _OUTPUT) == "1").alias("is_output"),
        *(
            get(tokens, index).try_cast("int").alias(name)
            for name, index in numeric_indexes.items()
        ),
    ).filter(col("name") != _CLOSING_FIELD)


def parse_schema_fields(spec_lines: DataFrame) -> DataFrame:
    """Parse all `.csv` schema files into one row per field, with a `required` flag."""
    values = split("line_text", ",")
    is_field = (col("line_no") > 1) & col("line_text").rlike(r"\S")
    fields = _filter_by_extension(spec_lines, ".csv").filter(is_field)
    return fields.select(
        "stem",
        "line_no",
        _normalize_token(get(values, 0)).alias("name"),
        _normalize_token(get(values, 2)).eqNullSafe("false").alias("required"),
    )


def _filter_by_extension(spec_lines: DataFrame, extension: str) -> DataFrame:
    file_name = col("file_name")
    stem = left(file_name, length(file_name) - len(extension))
    return spec_lines.filter(file_name.endswith(extension)).withColumn("stem", stem)


def _normalize_token(token: Column) -> Column:
    return lower(btrim(token, lit(" \t\r\n")))
