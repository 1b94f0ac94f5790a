"""Diagnose grouping run failures: logged errors, crashes and altered field values."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, when

from claimloom.domain import LINE_KEY
from claimloom.functions.charsets import unescape_keys
from claimloom.grouper.program import FAILURE_COLUMNS, GrouperProgram
from claimloom.grouper.stand_in import load_stand_in_grouper
from claimloom.grouper.submissions import run_grouper_on_submissions
from claimloom.operators.diff import diff_fields, normalize_for_diff
from claimloom.operators.sizing import spread
from claimloom.plans.grouping.run import CLAIM_LEVEL_TABLE
from claimloom.sources.files import HadoopFolder
from claimloom.sources.schema_files import request_schema
from claimloom.sources.storage import resolve_output_folder, write_table
from claimloom.sources.tables import read_table


def grouper_error_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    program: GrouperProgram | None = None,
) -> DataFrame:
    """Group submitted claims with one error log per run and return all log entries."""
    folder = resolve_output_folder(spark, output_dir, "grouper_error_logs")
    log_dir = f"{folder}/error_logs"
    HadoopFolder(spark, log_dir).create()
    program = replace(
        program or load_stand_in_grouper(spark, data_dir), error_log_dir=log_dir
    )
    submissions = spread(read_table(spark, data_dir, "submitted_claims"))
    write_table(
        run_grouper_on_submissions(submissions, program),
        f"{folder}/{CLAIM_LEVEL_TABLE}",
    )
    return read_error_logs(spark, log_dir)


def read_error_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the CSV error logs in `log_dir`. Each record holds a problem and a line key."""
    entries = spark.read.csv(
        log_dir,
        schema=f"problem string, {LINE_KEY} string",
        escape='"',
        multiLine=True,
        pathGlobFilter="error_log_*.txt",
    )
    return entries.select(unescape_keys(LINE_KEY).alias(LINE_KEY), "problem")


def isolate_failing_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    program: GrouperProgram | None = None,
) -> DataFrame:
    """Isolate the submitted claims that crash the grouper and group the rest."""
    return group_with_failure_isolation(
        spread(read_table(spark, data_dir, "submitted_claims")),
        program
        or load_stand_in_grouper(spark, data_dir).with_options(enforce_layout="on"),
        resolve_output_folder(spark, output_dir, "isolate_failing_claims"),
    )


def group_with_failure_isolation(
    submissions: DataFrame, program: GrouperProgram, output_dir: str
) -> DataFrame:
    """Return each submission's status, `answered` or `failed`, with its groups if answered.

    A batch that crashes is split until the failing claims are isolated. Their records and the
    program's final error output are written to `quarantine.parquet`.
    """
    responses = run_grouper_on_submissions(submissions, program, isolate_crashes=True)
    results = write_table(responses, f"{output_dir}/{CLAIM_LEVEL_TABLE}")
    is_failed = isnotnull("failure")
    quarantined = results.filter(is_failed).select("submission_id", *FAILURE_COLUMNS)
    write_table(quarantined, f"{output_dir}/quarantine.parquet")
    status = when(is_failed, "failed").otherwise("answered")
    return results.select("submission_id", status.alias("status"), "itemfinalgroup")


def check_echoed_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    program: GrouperProgram | None = None,
) -> DataFrame:
    """Find request values that the grouper echoes back altered, e.g. truncated or corrupted.

    The grouper uses the values as it parsed them, so a mismatch may explain an unexpected group.
    A claim with no response is reported as a single row with a null `field_name`.
    """
    folder = resolve_output_folder(spark, output_dir, "check_echoed_fields")
    submissions = read_table(spark, data_dir, "submitted_claims")
    program = program or load_stand_in_grouper(spark, data_dir)
    fields = request_schema().names
    responses = run_grouper_on_submissions(
        spread(submissions), program, fields, isolate_crashes=True
    )
    successful = write_table(responses, f"{folder}/{CLAIM_LEVEL_TABLE}").filter(
        isnull("failure")
    )
    normalized = (
        normalize_for_diff(df.select("submission_id", *fields))
        for df in (submissions, successful)
    )
    return diff_fields(*normalized, "submission_id")
