"""Extract line-level results from stored grouper responses.

A *listing* is one occurrence of a line key in a response, with the list items at the same position.
Claims are regrouped after late-arriving lines and reruns, so a line can have many listings. The
latest one takes precedence.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from claimloom.domain import KEY_LIST_COLUMN, LINE_KEY, NOT_PROCESSED
from claimloom.functions.parsing import parse_line_number
from claimloom.operators.ordered import get_latest_per_key
from claimloom.operators.sizing import hint_merge_unless_small
from claimloom.operators.unpack import ITEM_NO, explode_lists
from claimloom.sources.tables import read_tables

# Chronological sort keys for delivered responses and for raw output records.
RESPONSE_ORDER = ("grouped_at", "result_id")
RECORD_ORDER = ("written_at", "record_id")
LISTING_ORDER = (*RESPONSE_ORDER, ITEM_NO)

GROUP_LIST = {"finalgroup": "itemfinalgroup"}
LINE_CODES_SETTING = "spark.claimloom.lineCodes"


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by `result_id`, since a response can be delivered more than once."""
    return responses.dropDuplicates(["result_id"])


def listings(
    responses: DataFrame,
    list_columns: Mapping[str, str],
    keep_columns: Sequence[str] = (),
    order: Sequence[str] = RESPONSE_ORDER,
) -> DataFrame:
    """Return all listings with a non-empty key, with the key as a string in `sequencenumber`."""
    exploded_df = explode_lists(
        responses, {LINE_KEY: KEY_LIST_COLUMN, **list_columns}, [*order, *keep_columns]
    )
    return exploded_df.filter(col(LINE_KEY) != "")


def get_latest_listings(
    responses: DataFrame,
    list_columns: Mapping[str, str],
    keep_columns: Sequence[str] = (),
    order: Sequence[str] = RESPONSE_ORDER,
) -> DataFrame:
    """Return the latest listing for each key."""
    return get_latest_per_key(
        listings(responses, list_columns, keep_columns, order),
        [LINE_KEY],
        [*order, ITEM_NO],
    )


def get_line_listings(
    responses: DataFrame,
    list_columns: Mapping[str, str],
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the listings whose key is a valid line number, with the key parsed as a number."""
    parsed_df = listings(responses, list_columns, keep_columns).withColumn(
        LINE_KEY, parse_line_number(LINE_KEY)
    )
    return parsed_df.filter(isnotnull(LINE_KEY))


def with_latest_listing(
    lines: DataFrame,
    responses: DataFrame,
    list_columns: Mapping[str, str],
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Left join each line to its latest listing. Unmatched lines get null listing columns."""
    latest_df = get_latest_per_key(
        get_line_listings(responses, list_columns, keep_columns),
        [LINE_KEY],
        LISTING_ORDER,
    )
    return lines.join(hint_merge_unless_small(latest_df), LINE_KEY, "left")


def with_final_group(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the latest `finalgroup` to each line, defaulting to `0`."""
    joined_df = with_latest_listing(lines, responses, GROUP_LIST)
    return joined_df.drop(*LISTING_ORDER).fillna(NOT_PROCESSED, ["finalgroup"])


def read_grouped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claim lines in `data_dir` with their `finalgroup`, the input to most reports.

    If the session config points to a table written by `latest_line_groups`, the groups are read
    from it, so that a series of reports explodes the responses only once.
    """
    lines, responses = read_tables(spark, data_dir, "claim_lines", "grouped_claims")
    groups_path = spark.conf.get(LINE_CODES_SETTING, None)
    if groups_path is None:
        return with_final_group(lines, responses)
    groups = spark.read.parquet(groups_path).select(LINE_KEY, "finalgroup")
    return lines.join(groups, LINE_KEY, "left").fillna(NOT_PROCESSED, ["finalgroup"])
