"""Streaming jobs over incoming claim lines and their corrections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimloom.domain import CLAIM_KEY, KEY_LIST_COLUMN, LINE_KEY, NO_PROCEDURE
from claimloom.functions.columns import MONEY_TYPE, money_sum, fill_null
from claimloom.functions.dates import MICROS_PER_SECOND, utc_date
from claimloom.functions.lists import join_items
from claimloom.operators.changes import CHANGE_ORDER, is_deletion
from claimloom.operators.rollup import RollupSpec, roll_up_by_keys
from claimloom.operators.sizing import estimate_num_partitions
from claimloom.operators.skew import detect_hot_keys
from claimloom.sources.storage import resolve_output_folder
from claimloom.streaming.feeds import (
    AVAILABLE_NOW,
    Trigger,
    replay_table,
    start_foreach_batch,
)
from claimloom.streaming.live_table import UpsertTable

_ASSEMBLY_COLUMNS = (
    *CLAIM_KEY,
    LINE_KEY,
    "hcpcs",
    "icddiag1",
    "claim_fromdate",
    "claim_todate",
    "mr_paid",
    "received_at",
)
_TRACKED_COLUMNS = (*CLAIM_KEY, "hcpcs", "paid")

# Each claim segment covers a range of 2**16 line keys.
_SEGMENT_BITS = 16
# Segments expand to many times their on-disk size while a task sorts and concatenates them.
_STORED_BYTES_PER_TASK = 4 * 2**20
_SESSION_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND
_LATE_AFTER_DAYS = 90


def stream_claim_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each claim's record up to date as its lines arrive, even months apart."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_claim_assembly")
    lines = replay_table(spark, data_dir, "claim_lines", job_dir, _ASSEMBLY_COLUMNS)
    start_claim_assembly(lines, job_dir).awaitTermination()
    return read_assembled_claims(spark, job_dir)


def start_claim_assembly(
    lines: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the claim segments affected by each micro-batch.

    A claim is stored as one segment per range of line keys. Typical claims have one. A very large
    claim is split across many, so every state entry fits in a task and a new line rewrites only
    one segment.
    """
    line = struct(LINE_KEY, fill_null("hcpcs", NO_PROCEDURE).alias("hcpcs"))
    sorted_lines = sort_array(collect_list(line))
    segment = shiftright(LINE_KEY, _SEGMENT_BITS).alias("segment")
    segments = lines.groupBy(*CLAIM_KEY, segment).agg(
        F.min(LINE_KEY).alias(LINE_KEY),
        count("*").alias("line_count"),
        join_items(sorted_lines[LINE_KEY]).alias(KEY_LIST_COLUMN),
        join_items(sorted_lines["hcpcs"]).alias("procedurehcpcs"),
        min_by("icddiag1", LINE_KEY).alias("principaldiagnosis"),
        F.min("claim_fromdate").alias("admitdate"),
        F.max("claim_todate").alias("dischargedate"),
        F.sum("mr_paid").alias("totalcharges"),
        F.max("received_at").alias("last_received"),
    )
    table = _open_claim_segments_table(lines.sparkSession, output_dir)
    return start_foreach_batch(segments, table.write, output_dir, trigger)


def read_assembled_claims(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per claim, as of the latest micro-batch.

    A single shuffle by claim key is used both to select the latest version of each segment and to
    merge the segments. Hot claims are shuffled by segment first, so only their latest segment
    versions reach the merge.
    """
    aggregations = {
        "admitdate": F.min,
        "dischargedate": F.max,
        "totalcharges": lambda amount: F.sum(amount).cast(MONEY_TYPE),
        "last_received": F.max,
    }
    list_columns = [KEY_LIST_COLUMN, "procedurehcpcs"]
    first_value_columns = ["principaldiagnosis"]
    rollup = RollupSpec(
        list_columns, first_value_columns, {"line_count": F.sum, **aggregations}
    )
    table = _open_claim_segments_table(spark, output_dir)

    def merge_segments(segments: DataFrame) -> DataFrame:
        claims = roll_up_by_keys(segments, CLAIM_KEY, rollup)
        return claims.select(
            *CLAIM_KEY, "line_count", *list_columns, *first_value_columns, *aggregations
        )

    is_hot = _detect_hot_claims(table.stored_rows())
    if is_hot is None:
        return merge_segments(table.read(_repartition_by_claim))
    non_hot_segments = table.read(lambda df: _repartition_by_claim(df.filter(~is_hot)))
    return merge_segments(non_hot_segments).unionByName(
        merge_segments(table.read(lambda df: df.filter(is_hot)))
    )


def _repartition_by_claim(segments: DataFrame) -> DataFrame:
    return segments.repartition(
        estimate_num_partitions(segments, _STORED_BYTES_PER_TASK), *CLAIM_KEY
    )


def _detect_hot_claims(segments: DataFrame) -> Column | None:
    """Detect hot claim keys by stored line count, since even very large claims have few segments."""
    lines = segments.select(*CLAIM_KEY, explode(sequence(lit(1), "line_count")))
    return detect_hot_keys(lines, CLAIM_KEY)


def _open_claim_segments_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/claims", [*CLAIM_KEY, "segment"])


def stream_line_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest correction per line from a change feed with duplicate and late events."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_line_changes")
    input_columns = [LINE_KEY, *CHANGE_ORDER, "change_type", *_TRACKED_COLUMNS]
    changes = replay_table(spark, data_dir, "line_changes", job_dir, input_columns)
    start_line_changes(changes, job_dir).awaitTermination()
    return read_line_changes(spark, job_dir)


def start_line_changes(
    changes: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Track each line's latest change. Tombstones are kept so older changes cannot undo a delete."""
    values = [when(~is_deletion(), col(name)).alias(name) for name in _TRACKED_COLUMNS]
    change = struct("change_id", "changed_at", is_deletion().alias("deleted"), *values)
    latest_changes = (
        changes.select(LINE_KEY, *CHANGE_ORDER, change.alias("change"))
        .dropDuplicates(["change_id"])
        .groupBy(LINE_KEY)
        .agg(
            max_by("change", struct(*CHANGE_ORDER)).alias("winner"),
            count("*").alias("change_count"),
        )
        .select(LINE_KEY, "winner.*", "change_count")
    )
    table = _open_changes_table(changes.sparkSession, output_dir)
    return start_foreach_batch(latest_changes, table.write, output_dir, trigger)


def read_line_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the most recent change for each line, as of the latest micro-batch."""
    return _open_changes_table(spark, output_dir).read()


def _open_changes_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/changes", [LINE_KEY])


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect each provider's upload sessions, so that grouping can start when an upload ends."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_upload_sessions")
    input_columns = ["providerid", "received_at", "fromdate", "paid"]
    lines = replay_table(spark, data_dir, "claim_lines", job_dir, input_columns)
    start_upload_sessions(lines, job_dir).awaitTermination()
    return read_upload_sessions(spark, job_dir)


def start_upload_sessions(
    lines: DataFrame, output_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Aggregate lines by provider and 30-minute bucket for `read_upload_sessions` to sessionize.

    All lines in a bucket belong to the same session. Unlike a session window, these aggregates need
    no watermark, let a late line merge two sessions, and spread a large provider across tasks.
    """
    micros = unix_micros("received_at")
    bucket_start = micros - pmod(micros, lit(_SESSION_GAP_MICROS))
    is_late = datediff(utc_date("received_at"), "fromdate") > _LATE_AFTER_DAYS
    totals = lines.groupBy("providerid", bucket_start.alias("half_hour")).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        count("*").alias("line_count"),
        money_sum("paid").alias("paid"),
        count_if(is_late).alias("late_lines"),
    )
    table = _open_half_hours_table(lines.sparkSession, output_dir)
    return start_foreach_batch(totals, table.write, output_dir, trigger)


def read_upload_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the sessions as of the latest micro-batch. A gap of over 30 minutes ends a session."""
    provider_window = Window.partitionBy("providerid").orderBy("half_hour")
    gap_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(provider_window)
    )
    return (
        _open_half_hours_table(spark, output_dir)
        .read()
        .withColumn(
            "session", count_if(gap_micros > _SESSION_GAP_MICROS).over(provider_window)
        )
        .groupBy("providerid", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("line_count").alias("line_count"),
            money_sum("paid").alias("paid"),
            F.sum("late_lines").alias("late_lines"),
        )
        .drop("session")
    )


def _open_half_hours_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/half_hours", ["providerid", "half_hour"])
