"""Apply a change data capture (CDC) feed to claim lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from claimloom.domain import LINE_KEY
from claimloom.functions.diagnoses import find_diagnosis_columns
from claimloom.operators.ordered import get_latest_per_key

CHANGE_ORDER = ("changed_at", "change_id")


def is_deletion() -> Column:
    """Return whether a change is a delete. All other changes are full-row upserts."""
    return col("change_type") == "D"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each line by event time, regardless of arrival order."""
    return get_latest_per_key(changes, [LINE_KEY], CHANGE_ORDER)


def apply_changes(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_changes` to `lines`. This is idempotent.

    Diagnosis columns present in only one of the inputs are preserved.
    """
    unchanged = lines.join(latest_changes.select(LINE_KEY), LINE_KEY, "left_anti")
    new_columns = [
        name
        for name in find_diagnosis_columns(latest_changes.columns)
        if name not in lines.columns
    ]
    merged = unchanged.unionByName(
        latest_changes.filter(~is_deletion()), allowMissingColumns=True
    )
    return merged.select(*lines.columns, *new_columns)
