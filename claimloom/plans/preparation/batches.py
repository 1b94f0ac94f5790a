"""Batching and splitting of claims to fit a single grouper run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    arrays_zip,
    col,
    collect_list,
    element_at,
    inline,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from claimloom.domain import CLAIM_KEY, KEY_LIST_COLUMN, LINE_KEY, MAX_RESPONSE_LINES
from claimloom.functions.columns import integer_divide
from claimloom.functions.lists import join_items
from claimloom.operators.ordered import (
    row_count,
    sum_of,
    with_preceding,
    with_preceding_in_slices,
)
from claimloom.operators.skew import join_summary
from claimloom.sources.storage import materialize
from claimloom.sources.tables import read_table

_CLAIM_DAY_KEY = (*CLAIM_KEY, "fromdate")


def plan_grouper_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign whole claims to 64 deterministic batches with roughly equal line counts."""
    return plan_batches(read_table(spark, data_dir, "claim_lines"))


def plan_batches(lines: DataFrame, batches: int = 64) -> DataFrame:
    """Order claims by first line key and assign balanced batches by cumulative line count."""
    claims = lines.groupBy(*CLAIM_KEY).agg(
        F.min(LINE_KEY).alias("first_line"), F.count("*").alias("line_count")
    )
    with_offsets = with_preceding_in_slices(
        claims, [], ["first_line"], {"lines_before": sum_of("line_count")}
    )
    total_lines = lines.agg(F.count("*")).scalar()
    batch_no = integer_divide(col("lines_before") * batches, total_lines)
    return with_offsets.withColumn("batch_no", batch_no.cast("int"))


def split_oversize_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split claims to fit the grouper's response line limit, keeping each day's lines together."""
    return summarize_claim_pieces(read_table(spark, data_dir, "claim_lines"))


def summarize_claim_pieces(
    lines: DataFrame, limit: int = MAX_RESPONSE_LINES
) -> DataFrame:
    """Return one row per piece assigned by `with_piece_no`, with its key list and date range."""
    sort_key = struct(isnull("fromdate"), "fromdate", LINE_KEY)
    return (
        with_piece_no(lines.select(*_CLAIM_DAY_KEY, LINE_KEY), limit)
        .groupBy(*CLAIM_KEY, "piece_no")
        .agg(
            F.count("*").cast("int").alias("line_count"),
            join_items(sort_array(collect_list(sort_key))[LINE_KEY]).alias(
                KEY_LIST_COLUMN
            ),
            F.min("fromdate").alias("first_day"),
            F.max("fromdate").alias("last_day"),
        )
    )


def with_piece_no(lines: DataFrame, limit: int = MAX_RESPONSE_LINES) -> DataFrame:
    """Add a `piece_no` column that splits each claim into pieces of at most `limit` lines.

    Pieces are filled in date order, with null dates last. The grouper treats a day as a visit, so
    a day is split, in line key order, only if it exceeds the limit on its own.
    """
    day_pieces = materialize(_assign_days_to_pieces(lines, limit))
    unsplit_lines = join_summary(lines, day_pieces, _CLAIM_DAY_KEY, "left_anti")
    split_lines = join_summary(lines, day_pieces, _CLAIM_DAY_KEY)
    ranked = with_preceding(
        split_lines, _CLAIM_DAY_KEY, [LINE_KEY], {"rank": row_count()}, hot_in=lines
    )
    piece_no = (col("first_piece") + integer_divide("rank", limit)).cast("int")
    return unsplit_lines.withColumn("piece_no", lit(1)).unionByName(
        ranked.select(*lines.columns, piece_no.alias("piece_no"))
    )


def _assign_days_to_pieces(lines: DataFrame, limit: int) -> DataFrame:
    """Return the starting piece for each day of an oversize claim, using only daily line counts."""
    day = struct(isnull("fromdate").alias("undated"), "fromdate", "count")
    oversize_claims = (
        lines.groupBy(*_CLAIM_DAY_KEY)
        .count()
        .groupBy(*CLAIM_KEY)
        .agg(F.sum("count").alias("lines"), sort_array(collect_list(day)).alias("days"))
        .filter(col("lines") > limit)
    )

    def append_end_offset(offsets: Column, count: Column) -> Column:
        """Append a day's end offset, first padding to the next piece if the day does not fit."""
        offset = element_at(offsets, -1)
        remaining = pmod(-offset, lit(limit))
        return array_append(
            offsets, offset + when(count > remaining, remaining).otherwise(0) + count
        )

    end_offsets = aggregate(
        col("days.count"), array(lit(0).cast("long")), append_end_offset
    )
    days = arrays_zip("days", F.slice(end_offsets, 2, array_size("days")).alias("end"))
    return oversize_claims.select(*CLAIM_KEY, inline(days)).select(
        *CLAIM_KEY,
        "days.fromdate",
        (integer_divide(col("end") - col("days.count"), limit) + 1).alias(
            "first_piece"
        ),
    )
