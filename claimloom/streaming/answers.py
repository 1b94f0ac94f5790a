"""Streaming jobs over incoming grouper responses."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    regexp_replace,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from claimloom.domain import KEY_LIST_COLUMN, LINE_KEY, NOT_PROCESSED
from claimloom.functions.columns import money_sum, fill_null, safe_divide
from claimloom.functions.dates import utc_date
from claimloom.functions.lines import is_processed
from claimloom.functions.lists import join_items
from claimloom.functions.parsing import PAYMENT_TYPE, try_parse
from claimloom.operators.describe import with_group_attributes
from claimloom.operators.listings import RESPONSE_ORDER, GROUP_LIST, listings
from claimloom.operators.unpack import ITEM_NO
from claimloom.sources.storage import resolve_output_folder
from claimloom.sources.tables import read_table
from claimloom.streaming import counted_listings
from claimloom.streaming.feeds import (
    AVAILABLE_NOW,
    Trigger,
    replay_table,
    start_foreach_batch,
)
from claimloom.streaming.live_table import MicroBatchLog, UpsertTable

cloudpickle.register_pickle_by_value(counted_listings)

_COUNTED_LISTS = {**GROUP_LIST, "payment": "itemtotalpayment"}
_STATUS_COLUMNS = (*RESPONSE_ORDER, "claimprocessedflag")

_WINDOW_DAYS = 7
_ALERT_MIN_ANSWERS = 20
_ALERT_REFUSED_PERCENT = 15


def stream_group_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain line counts and payment totals per group as responses arrive and are superseded."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_group_totals")
    input_columns = [*RESPONSE_ORDER, KEY_LIST_COLUMN, *_COUNTED_LISTS.values()]
    responses = replay_table(spark, data_dir, "grouped_claims", job_dir, input_columns)
    start_group_totals(responses, job_dir).awaitTermination()
    return read_group_totals(spark, job_dir, read_table(spark, data_dir, "group_codes"))


def start_group_totals(
    answers: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Aggregate the latest listing of each line key, retracting the listing it supersedes.

    The current listings are held in Spark's state store, and each micro-batch emits only per-group
    deltas. Keys that differ only in their last two digits share a state entry. An entry holds at
    most 111 keys, usually including all the keys of a claim.
    """
    incoming_listings = listings(answers, _COUNTED_LISTS).select(
        col(LINE_KEY).alias("key"),
        unix_micros("grouped_at").alias("micros"),
        "result_id",
        ITEM_NO,
        fill_null("finalgroup", NOT_PROCESSED).alias("finalgroup"),
        (fill_null(try_parse("payment", PAYMENT_TYPE), 0) * 100)
        .cast("long")
        .alias("cents"),
    )
    state_key = regexp_replace("key", r"[0-9]{1,2}\z", "")
    serialized_listing = join_items(
        array(*(col(name).cast("string") for name in incoming_listings.columns))
    )
    deltas = (
        incoming_listings.mapInPandas(
            counted_listings.newest_of_batches, incoming_listings.schema
        )
        .select(state_key.alias("entry"), serialized_listing.alias("listing"))
        .groupBy("entry")
        .applyInPandasWithState(
            counted_listings.move_totals,
            counted_listings.DELTA_SCHEMA,
            counted_listings.STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("payment", col("cents").cast("decimal(20,0)") / 100)
    )
    totals_log = _open_totals_log(answers.sparkSession, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_log.write(_sum_deltas(batch_df), batch_id)

    return start_foreach_batch(deltas, write_batch, output_dir, trigger, "append")


def read_group_totals(
    spark: SparkSession, output_dir: str, group_codes: DataFrame
) -> DataFrame:
    """Return the latest totals and the description of each group that still has lines."""
    totals = _open_totals_log(spark, output_dir).read().where(col("line_count") > 0)
    enriched_totals = with_group_attributes(totals, group_codes, "group_description")
    return enriched_totals.select(
        "finalgroup", "group_description", "line_count", "payment"
    )


def _open_totals_log(spark: SparkSession, output_dir: str) -> MicroBatchLog:
    return MicroBatchLog(spark, f"{output_dir}/totals", _sum_deltas)


def _sum_deltas(movements: DataFrame) -> DataFrame:
    return movements.groupBy("finalgroup").agg(
        F.sum("line_count").alias("line_count"), money_sum("payment").alias("payment")
    )


def stream_refusal_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the claim refusal rate over a seven-day sliding window, and raise alerts."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_refusal_alerts")
    responses = replay_table(
        spark, data_dir, "grouped_claims", job_dir, _STATUS_COLUMNS
    )
    start_refusal_alerts(responses, job_dir).awaitTermination()
    return read_refusal_alerts(spark, job_dir)


def start_refusal_alerts(
    answers: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the windows affected by each micro-batch. A window starts at every UTC midnight."""
    day = utc_date("grouped_at")
    response_count = count("*")
    refused_count = count_if(~is_processed())
    should_alert = (response_count >= _ALERT_MIN_ANSWERS) & (
        100 * refused_count > _ALERT_REFUSED_PERCENT * response_count
    )
    windows = (
        answers.select(*_STATUS_COLUMNS)
        .dropDuplicates(["result_id"])
        .withColumn(
            "window_start", explode(sequence(date_sub(day, _WINDOW_DAYS - 1), day))
        )
        .groupBy("window_start")
        .agg(
            response_count.alias("answer_count"),
            refused_count.alias("refused_count"),
            safe_divide(refused_count, response_count).alias("refused_share"),
            should_alert.alias("alert"),
        )
    )
    table = _open_windows_table(answers.sparkSession, output_dir)
    return start_foreach_batch(windows, table.write, output_dir, trigger)


def read_refusal_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every non-empty window with its `alert` flag, as of the latest micro-batch."""
    return _open_windows_table(spark, output_dir).read()


def _open_windows_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/windows", ["window_start"])
