"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    try_divide,
)

ColumnOrName = Column | str

MONEY_TYPE = "decimal(22,2)"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(column_name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression.

    Every `Column` operation is a call into the JVM, so expressions repeated across many fields
    are built as SQL strings, which need only one call.
    """
    return "`" + column_name.replace("`", "``") + "`"


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace null with the literal `default`."""
    return coalesce(value, lit(default))


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact signed sum of an amount, or 0 if there are no non-null values."""
    return fill_null(F.sum(amount), 0).cast(MONEY_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(numerator: ColumnOrName, denominator: Column | int) -> Column:
    """Divide and truncate towards zero, without the precision loss of double division."""
    return call_function("div", as_column(numerator), lit(denominator))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in a generator to prevent Catalyst from inlining it.

    Predicate pushdown copies a derived column's expression into the filter for every reference,
    so an expensive parse would otherwise run many times per row.
    """
    return explode(array(expr))
