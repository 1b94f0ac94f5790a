"""Readers for the input tables, each a `<table>.parquet` file or directory under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from claimloom.functions.diagnoses import find_diagnosis_columns
from claimloom.sources.schema_files import load_packaged_schema

TABLES = (
    "claim_lines",
    "members",
    "line_changes",
    "claim_replacements",
    "submitted_claims",
    "grouped_claims",
    "grouper_records",
    "procedure_groups",
    "group_codes",
    "group_types",
    "group_categories",
    "spec_lines",
)

# Tables whose schema is a few columns of their own, followed by the fields of a payload schema.
_PAYLOAD_SCHEMAS = {
    "line_changes": "claim_lines",
    "submitted_claims": "request",
    "grouped_claims": "short_answer",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def get_table_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    payload_fields = (
        load_packaged_schema(_PAYLOAD_SCHEMAS[name]) if name in _PAYLOAD_SCHEMAS else ()
    )
    return StructType([*load_packaged_schema(name), *payload_fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Line tables keep extra diagnosis columns."""
    path = get_table_path(data_dir, name)
    schema = get_table_schema(name)
    if find_diagnosis_columns(schema.names):
        for column in find_diagnosis_columns(spark.read.parquet(path).columns):
            if column not in schema.names:
                schema.add(column, StringType())
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the requested order."""
    return [read_table(spark, data_dir, name) for name in names]
