"""Net out reversed lines, which the grouper would otherwise count as separate services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, isnotnull, when

from claimloom.domain import CLAIM_KEY, LINE_KEY
from claimloom.functions.dates import utc_date
from claimloom.operators.ordered import sum_of, with_preceding
from claimloom.sources.storage import resolve_output_folder, write_table
from claimloom.sources.tables import read_table

_REVERSAL_MATCH_KEY = (*CLAIM_KEY, "fromdate", "hcpcs", "amount")


def match_reversals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match reversals to the lines they cancel and write the remaining lines."""
    folder = resolve_output_folder(spark, output_dir, "match_reversals")
    lines = read_table(spark, data_dir, "claim_lines")
    reversals = write_table(pair_reversals(lines), f"{folder}/reversals.parquet")
    write_table(drop_reversed_lines(lines, reversals), f"{folder}/net_lines.parquet")
    return reversals


def pair_reversals(lines: DataFrame) -> DataFrame:
    """Return each line with a negative payment and its `cancelled_line`, null if unmatched.

    For a given claim, service date, procedure and amount, the nth reversal cancels the nth charge.
    """
    nonzero_lines = (
        lines.filter(col("paid") != 0)
        .withColumns({"amount": F.abs("paid"), "received_on": utc_date("received_at")})
        .select(*_REVERSAL_MATCH_KEY, LINE_KEY, "paid", "received_on")
    )
    is_reversal = col("paid") < 0
    preceding_counts = {
        "reversals": sum_of(is_reversal.cast("int")),
        "charges": sum_of((~is_reversal).cast("int")),
    }
    pair_index = when(is_reversal, col("reversals")).otherwise(col("charges"))
    pairs = (
        with_preceding(nonzero_lines, _REVERSAL_MATCH_KEY, [LINE_KEY], preceding_counts)
        .groupBy(*_REVERSAL_MATCH_KEY, pair_index)
        .agg(
            F.max(when(is_reversal, col(LINE_KEY))).alias(LINE_KEY),
            F.min("paid").alias("paid"),
            F.max(when(~is_reversal, col(LINE_KEY))).alias("cancelled_line"),
            datediff(
                F.max(when(is_reversal, col("received_on"))),
                F.max(when(~is_reversal, col("received_on"))),
            ).alias("days_between"),
        )
    )
    reversals = pairs.filter(isnotnull(LINE_KEY))
    return reversals.select(LINE_KEY, "paid", "cancelled_line", "days_between")


def drop_reversed_lines(lines: DataFrame, reversals: DataFrame) -> DataFrame:
    """Drop both lines of each pair found by `pair_reversals`. Unmatched reversals are kept."""
    matched = reversals.filter(isnotnull("cancelled_line"))
    paired_keys = matched.select(
        explode(array(LINE_KEY, "cancelled_line")).alias(LINE_KEY)
    )
    return lines.join(paired_keys, LINE_KEY, "left_anti")
