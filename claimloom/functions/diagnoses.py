"""Helpers for numbered diagnosis and present-on-admission (POA) flag columns."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, replace, when

from claimloom.domain import ITEM_SEPARATOR, MAX_DIAGNOSES
from claimloom.functions.columns import ColumnOrName, as_column, fill_null

DIAGNOSIS_PREFIX = "icddiag"
POA_PREFIX = "poa"

# POA flags the grouper accepts, the numeric alias for "Y", and the default for other values.
_POA_FLAGS = ("Y", "N", "U", "W")
_POA_NUMERIC_YES = "1"
_POA_DEFAULT = "N"


def find_numbered_columns(
    columns: Collection[str], prefix: str, limit: int = MAX_DIAGNOSES
) -> dict[int, str]:
    """Return existing columns from `<prefix>1` to `<prefix><limit>`, keyed and sorted by number."""
    candidates = {number: f"{prefix}{number}" for number in range(1, limit + 1)}
    return {number: name for number, name in candidates.items() if name in columns}


def find_diagnosis_columns(columns: Collection[str]) -> list[str]:
    """Return all numbered diagnosis and POA columns, including those beyond the request limit."""
    pattern = re.compile(rf"({DIAGNOSIS_PREFIX}|{POA_PREFIX})\d+")
    return [name for name in columns if pattern.fullmatch(name)]


def normalize_poa(raw: ColumnOrName) -> Column:
    """Normalize a raw value to a POA flag, or null if it is not recognized."""
    raw = as_column(raw).cast("string")
    valid_values = (*_POA_FLAGS, _POA_NUMERIC_YES)
    return when(raw.isin(*valid_values), replace(raw, lit(_POA_NUMERIC_YES), lit("Y")))


def poa_flag(raw: ColumnOrName) -> Column:
    """Return the POA flag to send to the grouper. Unrecognized values and nulls default to `N`."""
    return fill_null(normalize_poa(raw), _POA_DEFAULT)


def build_diagnosis_fields(
    columns: Collection[str], *, align_poa: bool = False
) -> dict[str, Column]:
    """Build the request's four diagnosis fields from the available numbered columns.

    The lowest-numbered column is the principal diagnosis. The secondary diagnosis list skips
    nulls, while the POA list has one item per column, so the two may be misaligned. With
    `align_poa`, each flag is matched to its diagnosis by column number and the lists are aligned.
    """
    diagnosis_cols = find_numbered_columns(columns, DIAGNOSIS_PREFIX)
    poa_cols = find_numbered_columns(columns, POA_PREFIX)
    for prefix, matched_cols in (
        (DIAGNOSIS_PREFIX, diagnosis_cols),
        (POA_PREFIX, poa_cols),
    ):
        if not matched_cols:
            raise ValueError(
                f"the source has none of {prefix}1 to {prefix}{MAX_DIAGNOSES}"
            )

    principal_col, *secondary_cols = diagnosis_cols.values()
    if align_poa:
        principal_flag, *aligned_flags = (
            poa_flag(poa_cols.get(n, lit(None))) for n in diagnosis_cols
        )
        secondary_flags = [
            when(isnotnull(name), flag)
            for name, flag in zip(secondary_cols, aligned_flags)
        ]
    else:
        principal_flag, *secondary_flags = map(poa_flag, poa_cols.values())
    return {
        "principaldiagnosis": col(principal_col),
        "secondarydiagnosis": concat_ws(ITEM_SEPARATOR, *secondary_cols),
        "principaldiagnosispoa": principal_flag,
        "secondarydiagnosispoa": concat_ws(ITEM_SEPARATOR, *secondary_flags),
    }
