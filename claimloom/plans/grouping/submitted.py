"""Grouping of claims that other payers submit already in request format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.domain import CODE_LIST_COLUMNS, KEY_LIST_COLUMN
from claimloom.functions.charsets import replace_unencodable
from claimloom.grouper.program import GrouperProgram
from claimloom.grouper.stand_in import load_stand_in_grouper
from claimloom.operators.requests import explode_request_keys
from claimloom.operators.sizing import spread
from claimloom.plans.grouping.run import group_claims
from claimloom.sources.layouts import render_layout
from claimloom.sources.lookups import read_lookups
from claimloom.sources.schema_files import select_answer_schema, request_schema
from claimloom.sources.storage import resolve_output_folder
from claimloom.sources.tables import read_table

_TRIAL_VERSION = "18010"
_TRIAL_FIELDS = (
    KEY_LIST_COLUMN,
    "patientid",
    "admitdate",
    "grouperversionused",
    "claimprocessedflag",
    *CODE_LIST_COLUMNS.values(),
)


def group_submitted_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    program: GrouperProgram | None = None,
    *,
    schema: StructType | None = None,
    layout: str | None = None,
    descriptions: bool = True,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Group submitted claims and return a row with codes and descriptions per listed line key."""
    requests = read_requests(spark, data_dir)
    return group_claims(
        spread(requests),
        explode_request_keys(requests),
        program or load_stand_in_grouper(spark, data_dir),
        resolve_output_folder(spark, output_dir, "group_submitted_claims"),
        lookups=read_lookups(spark, data_dir, lookup_dir) if descriptions else None,
        answer_schema=schema,
        answer_layout=layout,
    ).line_level


def group_claims_custom_output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    program: GrouperProgram | None = None,
    *,
    schema: StructType | None = None,
    layout: str | None = None,
) -> DataFrame:
    """Run a trial grouper version on submitted claims and return the selected response fields.

    Defaults to the next grouper version and an eight-field response. Override the version through
    the program's options, and the fields with a `schema` and matching `layout`.
    """
    program = program or load_stand_in_grouper(spark, data_dir)
    if not program.is_given("grouper"):
        program = program.with_options(grouper=_TRIAL_VERSION)
    if schema is None and layout is None:
        schema = select_answer_schema(*_TRIAL_FIELDS)
        layout = render_layout(schema)
    # Trials show text as the grouper received it, so replace unencodable characters in keys too.
    requests = read_requests(spark, data_dir).withColumn(
        KEY_LIST_COLUMN, replace_unencodable(KEY_LIST_COLUMN)
    )
    return group_claims(
        spread(requests),
        explode_request_keys(requests),
        program,
        resolve_output_folder(spark, output_dir, "group_claims_custom_output"),
        answer_schema=schema,
        answer_layout=layout,
    ).claim_level


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request columns of the submitted claims in `data_dir`."""
    return read_table(spark, data_dir, "submitted_claims").select(
        *request_schema().names
    )
