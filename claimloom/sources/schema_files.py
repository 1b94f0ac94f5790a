"""Schemas declared in CSV files.

A schema file has the columns `name`, `datatype` and `nullable`, and one line per field. Additional
columns become field metadata. Lines that start with `#` are comments.
"""

import csv
import re
from importlib import resources
from pathlib import Path

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_DECLARATION_COLUMNS = ("name", "datatype", "nullable")
_BOOLEAN_VALUES = {"true": True, "false": False}
_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}
_DECIMAL_PATTERN = re.compile(r"decimal\((\d+), *(\d+)\)")


def read_schema(path: str | Path) -> StructType:
    """Read a schema from a schema file."""
    return parse_schema(Path(path).read_text(encoding="utf-8-sig"))


def load_packaged_schema(name: str) -> StructType:
    """Load a schema from this package's `schemas` directory."""
    schema_file = resources.files(__package__) / "schemas" / f"{name}.csv"
    return parse_schema(schema_file.read_text(encoding="utf-8"))


def request_schema() -> StructType:
    """Return the 56-field schema of a claim sent to the grouper."""
    return load_packaged_schema("request")


def short_answer_schema() -> StructType:
    """Return the 20-field short grouper response schema used by reports."""
    return load_packaged_schema("short_answer")


def full_answer_schema() -> StructType:
    """Return the 186-field full response schema: the echoed request, then the grouper's results."""
    fields = [*request_schema(), *load_packaged_schema("findings")]
    return StructType(
        [StructField(f.name, f.dataType, True, f.metadata) for f in fields]
    )


def select_answer_schema(*names: str) -> StructType:
    """Return the full response schema projected to the named fields, in the given order."""
    full_schema = full_answer_schema()
    return StructType([full_schema[name] for name in names])


def parse_schema(text: str) -> StructType:
    """Parse the contents of a schema file into a StructType."""
    lines = (
        line for line in text.splitlines() if line.strip() and not line.startswith("#")
    )
    declarations = csv.DictReader(lines, restval="")
    if not set(_DECLARATION_COLUMNS) <= set(declarations.fieldnames or ()):
        raise ValueError(
            f"a schema file needs the columns {', '.join(_DECLARATION_COLUMNS)}"
        )
    schema = StructType([_parse_field(declaration) for declaration in declarations])
    if len(set(schema.names)) < len(schema):
        raise ValueError("a schema file declares a field twice")
    return schema


def _parse_field(declaration: dict[str, str]) -> StructField:
    name, datatype, nullable = (
        declaration[column].strip() for column in _DECLARATION_COLUMNS
    )
    if None in declaration:
        raise ValueError(
            f"field {name!r} has more values than the schema file has columns"
        )
    if nullable.lower() not in _BOOLEAN_VALUES:
        raise ValueError(f"field {name!r} has nullable {nullable!r}, not true or false")
    metadata = {
        key: value
        for key, value in declaration.items()
        if key not in _DECLARATION_COLUMNS
    }
    return StructField(
        name,
        _parse_data_type(datatype.lower()),
        _BOOLEAN_VALUES[nullable.lower()],
        metadata,
    )


def _parse_data_type(type_name: str) -> DataType:
    if decimal_match := _DECIMAL_PATTERN.fullmatch(type_name):
        return DecimalType(int(decimal_match[1]), int(decimal_match[2]))
    if type_name not in _TYPES:
        raise ValueError(f"a schema file names the unknown type {type_name!r}")
    return _TYPES[type_name]
