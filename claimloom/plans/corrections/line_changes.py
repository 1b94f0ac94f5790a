"""Merge corrections into stored claim lines."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from claimloom.domain import LINE_KEY
from claimloom.functions.columns import money_sum, fill_null
from claimloom.functions.dates import month_start
from claimloom.operators.changes import apply_changes, is_deletion, get_latest_changes
from claimloom.sources.key_ranges import rewrite_key_ranges
from claimloom.sources.storage import materialize, resolve_output_folder
from claimloom.sources.stored_table import VersionedTable
from claimloom.sources.tables import read_table, read_tables, get_table_path

_NEW_DELIVERY_CUTOFF = datetime(2018, 1, 1, tzinfo=UTC)


def apply_line_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into the stored claim lines.

    The table in `output_dir` is initialized from `claim_lines`, whose files are never modified.
    """
    table = VersionedTable(
        spark, resolve_output_folder(spark, output_dir, "apply_line_changes")
    )
    if not table.exists:
        schema = read_table(spark, data_dir, "claim_lines").schema
        table.adopt(get_table_path(data_dir, "claim_lines"), schema)
    merge_changes(table, read_table(spark, data_dir, "line_changes"))
    return table.read()


def merge_changes(table: VersionedTable, changes: DataFrame) -> None:
    """Commit a new table version with `changes` applied. Until then, readers see the previous one.

    Only the affected key ranges are rewritten. The table does not track when a line was changed,
    so `changes` must contain the full change history of every line it references. Otherwise a
    late-arriving change could overwrite a newer one.
    """
    rewrite_key_ranges(
        table, changes, lambda lines: apply_changes(lines, get_latest_changes(changes))
    )


def restate_service_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: datetime = _NEW_DELIVERY_CUTOFF,
) -> DataFrame:
    """Rewrite the service month partitions affected by new corrections and report the impact.

    If the table does not exist in `output_dir`, it is initialized with its state as of `new_from`.
    """
    lines, changes = read_tables(spark, data_dir, "claim_lines", "line_changes")
    is_new = col("received_at") >= new_from
    before = apply_changes(lines, get_latest_changes(changes.filter(~is_new)))
    table = VersionedTable(
        spark, resolve_output_folder(spark, output_dir, "restate_service_months")
    )
    if not table.exists:
        write_by_month(table, before)
        before = table.read()
    rewritten_months = restate_months(table, get_latest_changes(changes).filter(is_new))
    return compare_months(before, table.read(), rewritten_months)


def write_by_month(table: VersionedTable, lines: DataFrame) -> None:
    """Overwrite the table with `lines`, partitioned by service month."""
    table.put_by(_month_partition_name("fromdate"), lines, retire=table.parts)


def restate_months(table: VersionedTable, latest_changes: DataFrame) -> list[str]:
    """Apply the output of `get_latest_changes` to a monthly table and return the rewritten months.

    Both the old and the new partition of each changed line are rewritten. Other partitions keep
    their files, and partitions that become empty are dropped.
    """
    latest_changes = materialize(latest_changes)
    old_dates = (
        table.read().join(latest_changes, LINE_KEY, "left_semi").select("fromdate")
    )
    new_dates = latest_changes.filter(~is_deletion()).select("fromdate")
    affected_partitions = (
        old_dates.union(new_dates).select(_month_partition_name("fromdate")).distinct()
    )
    months = sorted(month for (month,) in affected_partitions.collect())
    if months:
        restated = apply_changes(table.read(months), latest_changes)
        table.put_by(_month_partition_name("fromdate"), restated, retire=months)
    return months


def compare_months(
    before: DataFrame, after: DataFrame, rewritten_months: list[str]
) -> DataFrame:
    """Compare line counts and paid amounts per service month before and after a restatement."""
    combined = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    is_after = col("is_after")
    monthly_totals = combined.groupBy(
        month_start("fromdate").alias("service_month")
    ).agg(
        count_if(~is_after).alias("lines_before"),
        count_if(is_after).alias("lines_after"),
        money_sum(when(~is_after, col("paid"))).alias("paid_before"),
        money_sum(when(is_after, col("paid"))).alias("paid_after"),
    )
    return monthly_totals.withColumn(
        "rewritten", _month_partition_name("service_month").isin(rewritten_months)
    )


def _month_partition_name(date_column: str) -> Column:
    return fill_null(month_start(date_column).cast("string"), "undated")
