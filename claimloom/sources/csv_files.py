"""Schema-enforced reads and lossless writes of CSV files with headers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StringType, StructField, StructType

from claimloom.sources.storage import write_split, write_table

_COMMON_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "multiLine": True,
    # Disabled so that a header that does not match the schema fails instead of being ignored.
    "enforceSchema": False,
    "columnPruning": False,
}
_ROW_TEXT = "row_text"
_FILE_NAME = "file_name"


class CsvLoadResult(NamedTuple):
    """The valid, typed rows, and the `row_text` and `file_name` of quarantined malformed rows."""

    table: DataFrame
    quarantine: DataFrame | None


def write_csv_files(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new directory of CSV files readable by `read_csv_files`.

    The files are not splittable on read, so larger outputs are spread across more files.
    """
    df.write.options(
        **_WRITE_OPTIONS, lineSep="\n", maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_csv_files(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read CSV files in FAILFAST mode, so a row that does not match the schema fails the query.

    Empty strings are read as null. Values may contain line breaks, so each file is read by one task.
    """
    options = {**_READ_OPTIONS, "mode": "FAILFAST", **options}
    return spark.read.schema(schema).options(**options).csv(path)


def load_csv_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    output_dir: str,
    *,
    strict: bool = False,
    line_breaks: bool = True,
) -> CsvLoadResult:
    """Load CSV files into a Parquet table and quarantine malformed rows, in a single pass.

    If `strict` is set, a malformed row fails the load and there is no quarantine table. Pass
    `line_breaks=False` if no value contains a line break, so large files can be split across tasks.
    """
    target_path = f"{output_dir}/rows"
    if strict:
        df = read_csv_files(spark, path, schema, multiLine=line_breaks)
        return CsvLoadResult(write_table(df, target_path), None)

    permissive_schema = StructType([*schema, StructField(_ROW_TEXT, StringType())])
    permissive_options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _ROW_TEXT}
    df = read_csv_files(
        spark, path, permissive_schema, multiLine=line_breaks, **permissive_options
    )
    is_malformed = isnotnull(_ROW_TEXT)
    tagged_df = df.withColumns(
        {
            _FILE_NAME: when(is_malformed, col("_metadata.file_name")),
            "outcome": when(is_malformed, "quarantined").otherwise("loaded"),
        }
    )
    valid_df, quarantined_df = write_split(
        tagged_df, target_path, "outcome", ["loaded", "quarantined"]
    )
    return CsvLoadResult(
        valid_df.select(*schema.names), quarantined_df.select(_FILE_NAME, _ROW_TEXT)
    )
