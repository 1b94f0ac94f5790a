"""Streaming job that runs the grouper on submitted claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimloom.domain import CODE_COLUMNS
from claimloom.grouper.program import GrouperProgram
from claimloom.grouper.stand_in import load_stand_in_grouper
from claimloom.grouper.submissions import get_submission_line_codes
from claimloom.operators.describe import add_lookup_columns
from claimloom.sources.storage import resolve_output_folder
from claimloom.sources.tables import read_table
from claimloom.streaming.feeds import AVAILABLE_NOW, Trigger, replay_table, start_stream


def stream_group_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    program: GrouperProgram | None = None,
) -> DataFrame:
    """Group submitted claims as they arrive, and append their coded lines to a table."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_group_claims")
    start_grouping(
        replay_table(spark, data_dir, "submitted_claims", job_dir),
        program or load_stand_in_grouper(spark, data_dir),
        read_table(spark, data_dir, "group_codes"),
        job_dir,
    ).awaitTermination()
    return read_streamed_lines(spark, job_dir)


def start_grouping(
    submitted_claims: DataFrame,
    program: GrouperProgram,
    group_codes: DataFrame,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Run the grouper program on each micro-batch. The query is stateless and has no shuffle.

    Spark's file sink logs the committed files, so a retried micro-batch adds no duplicates.
    """
    lines = get_submission_line_codes(submitted_claims, program)
    enriched_lines = add_lookup_columns(
        lines, group_codes, CODE_COLUMNS, "group_description"
    )
    writer = enriched_lines.writeStream.format("parquet").option(
        "path", f"{output_dir}/lines"
    )
    return start_stream(writer, output_dir, trigger)


def read_streamed_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines that `start_grouping` has appended so far."""
    return spark.read.parquet(f"{output_dir}/lines")
