"""Derive the final claim lines after corrections, replacements and reversals."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.domain import CLAIM_KEY
from claimloom.operators.changes import apply_changes, get_latest_changes
from claimloom.operators.skew import join_summary
from claimloom.plans.corrections.replacements import find_superseded_claims
from claimloom.plans.corrections.reversals import drop_reversed_lines, pair_reversals
from claimloom.sources.storage import resolve_output_folder, write_table
from claimloom.sources.tables import read_tables


def final_claim_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the corrected lines to group, excluding superseded claims and reversed lines."""
    folder = resolve_output_folder(spark, output_dir, "final_claim_lines")
    tables = read_tables(
        spark, data_dir, "claim_lines", "line_changes", "claim_replacements"
    )
    current = write_table(get_current_lines(*tables), f"{folder}/current_lines.parquet")
    return drop_reversed_lines(
        current, write_table(pair_reversals(current), f"{folder}/reversals.parquet")
    )


def get_current_lines(
    lines: DataFrame, changes: DataFrame, notices: DataFrame
) -> DataFrame:
    """Apply the latest changes and drop the lines of superseded claims."""
    corrected = apply_changes(lines, get_latest_changes(changes))
    return join_summary(
        corrected, find_superseded_claims(notices), CLAIM_KEY, "left_anti", hot_in=lines
    )
