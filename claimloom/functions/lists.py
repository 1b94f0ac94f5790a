"""Helpers for lists stored as `;`-delimited strings, without escaping."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    octet_length,
    replace,
    split,
    when,
)

from claimloom.domain import ITEM_SEPARATOR
from claimloom.functions.columns import ColumnOrName, as_column, fill_null


def items(text: ColumnOrName) -> Column:
    """Split a delimited string into an array, preserving empty items.

    An empty string yields one empty item, and null yields an empty array.
    """
    return coalesce(split(text, ITEM_SEPARATOR), array())


def item_count(text: ColumnOrName) -> Column:
    """Return the size of `items(text)` without building the array."""
    separator_count = octet_length(text) - octet_length(
        replace(text, lit(ITEM_SEPARATOR))
    )
    return fill_null(separator_count + 1, 0)


def join_items(values: Column) -> Column:
    """Join any array into a delimited string. Nulls become empty items to preserve positions."""
    return array_join(values.cast("array<string>"), ITEM_SEPARATOR, "")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return when(text != "", text)


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Return whether a string is null or empty."""
    return fill_null(text, "") == ""
