"""Streaming job that measures grouper response latency per claim line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    inline,
    isnull,
    sequence,
    struct,
    transform,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from claimloom.domain import KEY_LIST_COLUMN, LINE_KEY
from claimloom.functions.columns import integer_divide
from claimloom.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND
from claimloom.operators.listings import (
    RESPONSE_ORDER,
    deduplicate_responses,
    get_line_listings,
)
from claimloom.sources.storage import resolve_output_folder
from claimloom.streaming.feeds import (
    AVAILABLE_NOW,
    Trigger,
    replay_table,
    start_foreach_batch,
)
from claimloom.streaming.live_table import MicroBatchLog

_DEADLINE_MICROS = 7 * MICROS_PER_DAY
# State is bucketed by time period, so a frequently listed key does not grow one row without bound.
_PERIOD_MICROS = 10 * _DEADLINE_MICROS
_LINE_COLUMNS = (LINE_KEY, "providerid", "received_at")
_ANSWER_COLUMNS = (*RESPONSE_ORDER, KEY_LIST_COLUMN)


def stream_answer_latency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming lines to responses, and flag lines with no response within seven days."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_answer_latency")
    lines = replay_table(spark, data_dir, "claim_lines", job_dir, _LINE_COLUMNS)
    responses = replay_table(
        spark, data_dir, "grouped_claims", job_dir, _ANSWER_COLUMNS
    )
    start_answer_latency(lines, responses, job_dir).awaitTermination()
    return read_answer_latency(spark, job_dir)


def start_answer_latency(
    lines: DataFrame,
    answers: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Match each line to its first response within the deadline, regardless of arrival order.

    A stream-stream outer join needs watermarks, drops late rows and delays the most recent lines,
    while an inner join reads and writes its state several times per row. Instead, both streams are
    unioned and aggregated by line key and period into one state row, which a micro-batch reads and
    writes at most once. A line is emitted whenever that row changes, and readers select its
    earliest response.
    """
    events = _build_line_events(lines).unionByName(
        _build_answer_events(answers), allowMissingColumns=True
    )
    events_by_key = events.groupBy(LINE_KEY, "period").agg(
        collect_set("line").alias("lines"), collect_set("answer").alias("answers")
    )
    candidates = events_by_key.select(LINE_KEY, inline("lines"), "answers")
    matches = candidates.select(
        *_LINE_COLUMNS, _first_answer_within_deadline(col("answers")).alias("answer")
    )
    matches_log = _open_matches_log(lines.sparkSession, output_dir)
    return start_foreach_batch(matches, matches_log.write, output_dir, trigger)


def read_answer_latency(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each line with its latency. A line is `overdue` while it has no on-time response."""
    matches = _open_matches_log(spark, output_dir).read()
    return matches.select(
        *_LINE_COLUMNS,
        "answer.result_id",
        integer_divide("answer.wait", MICROS_PER_SECOND).alias("wait_seconds"),
        isnull("answer").alias("overdue"),
    )


def _build_line_events(lines: DataFrame) -> DataFrame:
    period = integer_divide(unix_micros("received_at"), _PERIOD_MICROS)
    line = struct("providerid", "received_at")
    return lines.select(LINE_KEY, period.alias("period"), line.alias("line"))


def _build_answer_events(answers: DataFrame) -> DataFrame:
    """Emit each listing for the one or two periods whose lines it could match by the deadline."""
    line_listings = get_line_listings(
        deduplicate_responses(answers.select(*_ANSWER_COLUMNS)), {}
    )
    response_micros = unix_micros("grouped_at")
    period_bounds = (
        integer_divide(ts, _PERIOD_MICROS)
        for ts in (response_micros - _DEADLINE_MICROS, response_micros)
    )
    period = explode(sequence(*period_bounds))
    return line_listings.select(
        LINE_KEY, period.alias("period"), struct(*RESPONSE_ORDER).alias("answer")
    )


def _first_answer_within_deadline(answers: Column) -> Column:
    """Return the `wait` and `result_id` of the earliest response within the line's deadline."""

    def with_latency(response: Column) -> Column:
        latency_micros = unix_micros(response["grouped_at"]) - unix_micros(
            "received_at"
        )
        return struct(
            latency_micros.alias("wait"), response["result_id"].alias("result_id")
        )

    latencies = transform(answers, with_latency)
    return array_min(
        F.filter(latencies, lambda x: x["wait"].between(0, _DEADLINE_MICROS))
    )


def _open_matches_log(spark: SparkSession, output_dir: str) -> MicroBatchLog:
    return MicroBatchLog(spark, f"{output_dir}/matches", _get_earliest_answers)


def _get_earliest_answers(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_LINE_COLUMNS).agg(F.min("answer").alias("answer"))
