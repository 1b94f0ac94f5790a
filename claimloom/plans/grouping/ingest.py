"""Ingest the output of an external grouper run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, when
from pyspark.sql.types import StructType

from claimloom.domain import LINE_KEY
from claimloom.operators.checks import fail_unless
from claimloom.operators.describe import Lookups, add_descriptions
from claimloom.operators.records import RECORD_TEXT, decode_records, is_valid_record
from claimloom.operators.unpack import LINE_LISTS, list_lengths_match
from claimloom.plans.grouping.run import (
    CLAIM_LEVEL_TABLE,
    LINE_LEVEL_TABLE,
    GroupedTables,
    build_coded_lines,
)
from claimloom.sources.lookups import read_lookups
from claimloom.sources.run_folder import RunFolder
from claimloom.sources.storage import resolve_output_folder
from claimloom.sources.tables import read_table

_QUARANTINE_TABLE = "quarantine.parquet"


def ingest_grouper_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schema: StructType | None = None,
    strict: bool = False,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Write raw grouper output as typed responses and return every claim line with its codes."""
    return ingest_records(
        read_table(spark, data_dir, "grouper_records"),
        read_table(spark, data_dir, "claim_lines").select(LINE_KEY),
        resolve_output_folder(spark, output_dir, "ingest_grouper_records"),
        lookups=read_lookups(spark, data_dir, lookup_dir),
        schema=schema,
        strict=strict,
    ).line_level


def ingest_records(
    records: DataFrame,
    base_table: DataFrame,
    output_dir: str,
    *,
    lookups: Lookups | None = None,
    schema: StructType | None = None,
    strict: bool = False,
) -> GroupedTables:
    """Decode records in a single pass and write the same tables as a grouping run.

    Malformed records and records with mismatched list lengths are written to `quarantine.parquet`
    with a `reason`. If `strict`, they fail the job instead.
    """
    reason = when(~is_valid_record(), col("status")).when(
        ~list_lengths_match(LINE_LISTS.values()), "list_lengths"
    )
    flagged = decode_records(records, schema).withColumn("reason", reason)
    is_valid = isnull("reason")
    if strict:
        flagged = fail_unless(
            flagged, is_valid, concat_ws(" in record: ", "reason", RECORD_TEXT)
        )
    routed = flagged.drop("status").withColumns(
        {
            RECORD_TEXT: when(~is_valid, col(RECORD_TEXT)),
            "table": when(is_valid, CLAIM_LEVEL_TABLE).otherwise(_QUARANTINE_TABLE),
        }
    )
    folder = RunFolder(records.sparkSession, output_dir)
    folder.retire(LINE_LEVEL_TABLE)
    folder.write_split(routed, "table", [CLAIM_LEVEL_TABLE, _QUARANTINE_TABLE])
    responses = folder.read(
        CLAIM_LEVEL_TABLE, flagged.drop(RECORD_TEXT, "status", "reason")
    )
    lines = add_descriptions(build_coded_lines(responses, base_table), lookups)
    return GroupedTables(responses, folder.write(LINE_LEVEL_TABLE, lines))
