"""Data quality checks that fail a job on a constraint violation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    count_if,
    first,
    isnull,
    lit,
    raise_error,
    struct,
)


class DataCheckError(ValueError):
    """Raised when a data quality check fails."""


def assert_no_nulls(df: DataFrame, columns: Sequence[str]) -> None:
    """Check `columns` in one pass and raise `DataCheckError` listing any that contain nulls."""
    if not columns:
        return
    counts = df.agg(*(count_if(isnull(name)).alias(name) for name in columns)).first()
    if violations := [
        f"{name} ({count} rows)" for name, count in zip(columns, counts) if count
    ]:
        raise DataCheckError(f"nulls in {', '.join(violations)}")


def fail_on_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails the query when any of `columns` evaluates to null.

    Applied before a write, it prevents invalid data from being committed without an extra scan.
    """
    return df.withColumns(
        {name: coalesce(name, raise_error(f"null in {name}")) for name in columns}
    )


def fail_on_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add a lazy check that fails the query if `key` is not unique."""
    key_counts = df.groupBy(key).agg(
        first(struct(*df.columns)).alias("row"), F.count("*").alias("rows")
    )
    message = concat_ws(" ", lit(f"repeated {key}"), key)
    return fail_unless(key_counts, col("rows") == 1, message).select("row.*")


def fail_unless(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Add a lazy check that fails the query if any row does not satisfy `condition`."""
    return df.filter(assert_true(condition, message).isNull())
