"""Resumable grouping of claims in batches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimloom.functions.dates import utc_date
from claimloom.grouper.program import GrouperProgram
from claimloom.grouper.stand_in import load_stand_in_grouper
from claimloom.grouper.submissions import get_submission_line_codes
from claimloom.operators.sizing import spread
from claimloom.sources.files import HadoopFolder
from claimloom.sources.storage import resolve_output_folder
from claimloom.sources.stored_table import VersionedTable
from claimloom.sources.tables import read_table

_LOG = logging.getLogger(__name__)


def group_in_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    program: GrouperProgram | None = None,
) -> DataFrame:
    """Group submitted claims in yearly batches, skipping years completed by earlier runs."""
    return group_by_year(
        read_table(spark, data_dir, "submitted_claims"),
        program or load_stand_in_grouper(spark, data_dir),
        resolve_output_folder(spark, output_dir, "group_in_batches"),
    )


def group_by_year(
    submissions: DataFrame, program: GrouperProgram, output_dir: str
) -> DataFrame:
    """Group the batches missing from `output_dir`, oldest first, and return all stored lines.

    A batch holds the submissions of one UTC year. Its lines are committed and it is marked complete
    atomically, so an interruption loses at most the batch in progress. Each line carries the
    `run_no` of the run that committed it. Nothing is written if no batches are pending.
    """
    spark = submissions.sparkSession
    table = VersionedTable(spark, f"{output_dir}/lines")
    runs_folder = HadoopFolder(spark, f"{output_dir}/runs")
    run_no = len(runs_folder.names()) + 1

    def group_batch(batch: DataFrame) -> DataFrame:
        return get_submission_line_codes(spread(batch), program).withColumn(
            "run_no", lit(run_no)
        )

    years = submissions.select(F.year(utc_date("submitted_at"))).distinct().collect()
    pending_years = sorted(year for (year,) in years if str(year) not in table.parts)
    if pending_years:
        runs_folder.publish_text(
            f"{run_no:06d}.txt", f"batches to group: {pending_years}\n"
        )
    for year in pending_years:
        _LOG.info("run %d groups the batch of %d", run_no, year)
        # Filter on the raw column so that predicate pushdown skips files from other years.
        start, end = (
            lit(f"{y:04d}-01-01T00:00:00Z").cast("timestamp") for y in (year, year + 1)
        )
        batch = submissions.filter(
            (col("submitted_at") >= start) & (col("submitted_at") < end)
        )
        table.put(str(year), group_batch(batch))
    return table.read() if table.exists else group_batch(submissions)
