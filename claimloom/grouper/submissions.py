"""Group submitted claims and trace each response back to its submission.

A resubmitted claim has the same keys as the original, so keys cannot identify a submission. The
submission ID is prepended to the account number, which the grouper echoes but does not use.
This avoids a join between requests and responses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, get, split

from claimloom.domain import CODE_COLUMNS, NOT_PROCESSED
from claimloom.functions.csv_text import parse_csv_record
from claimloom.grouper.bridge import run_grouper
from claimloom.grouper.program import GrouperProgram
from claimloom.operators.unpack import LINE_LISTS, unpack_answers
from claimloom.sources.layouts import render_layout
from claimloom.sources.schema_files import select_answer_schema, request_schema

_SUBMISSION_ID_FIELD = "accountnumber"


def run_grouper_on_submissions(
    submissions_df: DataFrame,
    program: GrouperProgram,
    response_fields: Sequence[str] = tuple(LINE_LISTS.values()),
    *,
    isolate_crashes: bool = False,
) -> DataFrame:
    """Return `submission_id` and `response_fields` for each submission; see `run_grouper`."""
    request_fields = request_schema().names
    tagged_account = concat_ws(" ", "submission_id", _SUBMISSION_ID_FIELD)
    requests_df = submissions_df.withColumn(
        _SUBMISSION_ID_FIELD, tagged_account
    ).select(*request_fields)
    schema = select_answer_schema(
        *dict.fromkeys([*response_fields, _SUBMISSION_ID_FIELD])
    )
    responses_df = run_grouper(
        requests_df,
        program,
        schema,
        render_layout(schema),
        isolate_crashes=isolate_crashes,
    )
    echoed_account = col(_SUBMISSION_ID_FIELD)
    if isolate_crashes:
        echoed_account = coalesce(
            echoed_account,
            get(
                parse_csv_record("failed_request"),
                request_fields.index(_SUBMISSION_ID_FIELD),
            ),
        )
    parts = split(echoed_account, " ", 2)
    result_df = responses_df.select(parts[0].cast("long").alias("submission_id"), "*")
    if _SUBMISSION_ID_FIELD not in response_fields:
        return result_df.drop(_SUBMISSION_ID_FIELD)
    return result_df.withColumn(_SUBMISSION_ID_FIELD, get(parts, 1))


def get_submission_line_codes(
    submissions_df: DataFrame, program: GrouperProgram
) -> DataFrame:
    """Return the three group codes per submission and `item_no`, without a shuffle."""
    responses_df = run_grouper_on_submissions(submissions_df, program)
    lines_df = unpack_answers(responses_df, keep=["submission_id"], strict=True).lines
    return lines_df.fillna(NOT_PROCESSED, CODE_COLUMNS)
