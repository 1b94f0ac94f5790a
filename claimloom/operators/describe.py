"""Enrich claim lines with descriptions of their group, type and category codes."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from claimloom.domain import CODE_COLUMNS, NOT_PROCESSED, NOT_PROCESSED_TEXT
from claimloom.operators.sizing import broadcast_if_small


class Lookups(NamedTuple):
    """Lookup tables for group codes, types and categories."""

    group_codes: DataFrame
    group_types: DataFrame
    group_categories: DataFrame


def add_descriptions(lines: DataFrame, lookups: Lookups | None) -> DataFrame:
    """Add the group, type and category descriptions and the service line. No-op without lookups.

    The group lookup joins on all three codes, so the type and category must also match.
    """
    if lookups is None:
        return lines
    lines = add_lookup_columns(
        lines, lookups.group_codes, CODE_COLUMNS, "group_description", "service_line"
    )
    lines = add_lookup_columns(
        lines, lookups.group_types, ("finalgrouptype",), "type_description"
    )
    return add_lookup_columns(
        lines, lookups.group_categories, ("finalgroupcategory",), "category_description"
    )


def with_group_attributes(
    df: DataFrame, group_codes: DataFrame, *columns: str
) -> DataFrame:
    """Add `columns` from `group_codes`, joining on `finalgroup` only."""
    return add_lookup_columns(df, group_codes, ("finalgroup",), *columns)


def add_lookup_columns(
    df: DataFrame, lookup: DataFrame, join_keys: tuple[str, ...], *columns: str
) -> DataFrame:
    """Left join `columns` from `lookup`, filling nulls with the not-processed text or code `0`."""
    right_df = broadcast_if_small(lookup.select(*join_keys, *columns))
    defaults = {
        name: NOT_PROCESSED_TEXT if name.endswith("_description") else NOT_PROCESSED
        for name in columns
    }
    return (
        df.join(right_df, list(join_keys), "left")
        .select(*df.columns, *columns)
        .fillna(defaults)
    )
