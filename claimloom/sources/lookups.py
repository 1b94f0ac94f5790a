"""Loaders for the three description lookups, from tables or their published CSV files."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.checks import fail_on_nulls, fail_on_duplicates
from claimloom.operators.describe import Lookups
from claimloom.sources.csv_files import read_csv_files
from claimloom.sources.schema_files import load_packaged_schema
from claimloom.sources.storage import materialize
from claimloom.sources.tables import read_tables


def read_lookup_tables(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the lookup tables from `data_dir`."""
    return Lookups(*read_tables(spark, data_dir, *Lookups._fields))


def read_lookups(spark: SparkSession, data_dir: str, lookup_dir: str | None) -> Lookups:
    """Read lookups from the CSV files in `lookup_dir` if given, otherwise from the tables."""
    if lookup_dir is None:
        return read_lookup_tables(spark, data_dir)
    return load_lookup_files(spark, lookup_dir, allow_empty=True)


def load_lookup_files(
    spark: SparkSession, lookup_dir: str, *, allow_empty: bool = False
) -> Lookups:
    """Load `group_codes.csv`, `group_types.csv` and `group_categories.csv` using their schemas.

    The files are read eagerly, so a malformed row, a missing value or a duplicate code (which would
    cause join fan-out) fails here rather than at the end of a long grouping run. With `allow_empty`,
    empty strings are read as null and do not raise an error.
    """

    def load_lookup(name: str) -> DataFrame:
        schema = load_packaged_schema(name)
        path = f"{lookup_dir}/{name}.csv"
        if allow_empty:
            df = read_csv_files(spark, path, schema)
        else:
            # A custom nullValue preserves quoted empty strings; unquoted empty fields are still null.
            df = read_csv_files(spark, path, schema, nullValue="\0")
            df = fail_on_nulls(
                df, [field.name for field in schema if not field.nullable]
            )
        return materialize(fail_on_duplicates(df, schema.names[0]))

    return Lookups(*map(load_lookup, Lookups._fields))
