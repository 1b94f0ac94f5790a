"""Shared predicates for claim lines and grouper responses."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from claimloom.domain import NOT_PROCESSED, PLACEHOLDER_MEMBER, UNASSIGNED_GROUP
from claimloom.functions.columns import fill_null


def is_professional() -> Column:
    """Return whether the line bills a professional service."""
    return _class_starts_with("P")


def is_outpatient() -> Column:
    """Return whether the line bills an outpatient facility service."""
    return _class_starts_with("O")


def is_inpatient() -> Column:
    """Return whether the line belongs to an inpatient stay."""
    return _class_starts_with("I")


def has_valid_member() -> Column:
    """Return whether the member ID is neither null nor the unmatched-member placeholder."""
    return col("member_id") != PLACEHOLDER_MEMBER


def has_assigned_group() -> Column:
    """Return whether the grouper processed the line and assigned it a group."""
    return ~col("finalgroup").isin(NOT_PROCESSED, UNASSIGNED_GROUP)


def is_processed() -> Column:
    """Return whether the grouper processed the claim, or null if the response flag is null."""
    return col("claimprocessedflag") == 0


def _class_starts_with(prefix: str) -> Column:
    return fill_null(col("line_class").startswith(prefix), False)
