"""Compare the delivered responses with a trial run of a newer grouper version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from claimloom.domain import KEY_LIST_COLUMN, LINE_KEY, NOT_PROCESSED
from claimloom.functions.columns import money_sum, fill_null, safe_divide
from claimloom.functions.lists import null_if_empty
from claimloom.functions.parsing import PAYMENT_TYPE, try_parse
from claimloom.operators.diff import diff, normalize_for_diff
from claimloom.operators.listings import (
    RESPONSE_ORDER,
    RECORD_ORDER,
    get_latest_listings,
)
from claimloom.operators.records import decode_valid_records
from claimloom.operators.sizing import hint_merge_unless_small
from claimloom.sources.tables import read_tables

_COMPARED_COLUMNS = (
    KEY_LIST_COLUMN,
    "claimprocessedflag",
    "claimedits",
    "itemfinalgroup",
    "totalpayment",
)


def diff_grouper_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses whose counts differ between the two runs, ignoring floating-point noise."""
    responses, records = read_tables(
        spark, data_dir, "grouped_claims", "grouper_records"
    )
    old, new = (
        normalize_for_diff(run.select(*_COMPARED_COLUMNS))
        for run in (responses, decode_valid_records(records))
    )
    return diff(old, new)


def version_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a new grouper version shifts lines and payments between groups."""
    responses, records = read_tables(
        spark, data_dir, "grouped_claims", "grouper_records"
    )
    return summarize_group_transitions(responses, decode_valid_records(records))


def summarize_group_transitions(
    responses: DataFrame, decoded_records: DataFrame
) -> DataFrame:
    """Aggregate line counts and payments by old and new group, for line keys in both versions."""
    old = _get_latest_group_and_payment(responses, RESPONSE_ORDER, "old")
    new = _get_latest_group_and_payment(decoded_records, RECORD_ORDER, "new")
    transitions = (
        hint_merge_unless_small(old)
        .join(new, LINE_KEY)
        .groupBy("old_group", "new_group")
        .agg(
            count("*").alias("line_count"),
            money_sum("old_payment").alias("old_payment"),
            money_sum("new_payment").alias("new_payment"),
        )
    )
    old_group_total = F.sum("line_count").over(Window.partitionBy("old_group"))
    return transitions.withColumn(
        "share_of_old", safe_divide("line_count", old_group_total)
    )


def _get_latest_group_and_payment(
    responses: DataFrame, order_by: tuple[str, ...], prefix: str
) -> DataFrame:
    lists = {"group": "itemfinalgroup", "payment": "itemtotalpayment"}
    return get_latest_listings(responses, lists, order=order_by).select(
        LINE_KEY,
        fill_null(null_if_empty("group"), NOT_PROCESSED).alias(f"{prefix}_group"),
        try_parse("payment", PAYMENT_TYPE).alias(f"{prefix}_payment"),
    )
