"""Run the grouper on claims stored at line level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when
from pyspark.sql.types import StructType

from claimloom.domain import CLAIM_KEY
from claimloom.grouper.program import REQUEST_LAYOUT, GrouperProgram
from claimloom.grouper.stand_in import load_stand_in_grouper
from claimloom.operators.describe import Lookups
from claimloom.operators.requests import (
    header_columns,
    build_flagged_base_table,
    prepare_requests,
)
from claimloom.operators.rollup import first_line_struct
from claimloom.operators.skew import join_summary
from claimloom.plans.grouping.run import GroupedTables, LineOutputSpec, group_claims
from claimloom.plans.preparation.batches import with_piece_no
from claimloom.sources.lookups import read_lookups
from claimloom.sources.run_folder import RunFolder
from claimloom.sources.schema_files import full_answer_schema
from claimloom.sources.storage import resolve_output_folder, scratch_space
from claimloom.sources.tables import read_tables


def group_claim_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    program: GrouperProgram | None = None,
    *,
    schema: StructType | None = None,
    layout: str | None = None,
    request_schema: StructType | None = None,
    request_layout: str | None = None,
    claim_fields: Sequence[str] = (),
    descriptions: bool = True,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Roll lines up to claims, group them, and return every line with codes and descriptions.

    Responses and requests each accept a custom schema and layout text. The response's
    `claim_fields` are copied onto each of its lines, and `lookup_dir` holds descriptions as CSV
    files. All of these are validated before any claim is submitted.
    """
    program = program or load_stand_in_grouper(spark, data_dir)
    if request_layout is not None:
        program = program.with_file(REQUEST_LAYOUT, request_layout)
    return group_lines(
        *read_tables(spark, data_dir, "claim_lines", "members"),
        program,
        resolve_output_folder(spark, output_dir, "group_claim_lines"),
        read_lookups(spark, data_dir, lookup_dir) if descriptions else None,
        request_schema=request_schema,
        answer_schema=schema,
        answer_layout=layout,
        claim_fields=claim_fields,
    ).line_level


def group_claims_licensed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    program: GrouperProgram,
    schema: StructType | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Group claim lines with a licensed grouper and write full responses with edits and payments.

    A licensed grouper uses its own field names, so its `input_template` and `upload_template`
    options must point to its bundled layout files. Response fields are read by position.
    The `schedule` option selects a payment schedule.
    """
    options = {"schema": schema or full_answer_schema(), "lookup_dir": lookup_dir}
    return group_claim_lines(spark, data_dir, output_dir, program, **options)


def group_claims_in_pieces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    program: GrouperProgram | None = None,
    *,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Group claim lines, splitting oversized claims into pieces so that every line gets a response.

    Each piece is submitted as a separate claim, with the diagnoses and provider from the original
    claim's first line. `pieces.parquet` maps each line to its piece.
    """
    folder = resolve_output_folder(spark, output_dir, "group_claims_in_pieces")
    lines, members = read_tables(spark, data_dir, "claim_lines", "members")
    lookups = read_lookups(spark, data_dir, lookup_dir)
    program = program or load_stand_in_grouper(spark, data_dir)
    with scratch_space(spark):
        pieces = RunFolder(spark, folder).write("pieces.parquet", with_piece_no(lines))
        return group_lines(
            _convert_pieces_to_claims(pieces), members, program, folder, lookups
        ).line_level


def group_lines(
    lines: DataFrame,
    members: DataFrame,
    program: GrouperProgram,
    output_dir: str,
    lookups: Lookups | None = None,
    *,
    request_schema: StructType | None = None,
    answer_schema: StructType | None = None,
    answer_layout: str | None = None,
    claim_fields: Sequence[str] = (),
) -> GroupedTables:
    """Submit each claim unsplit and write the responses and coded lines; see `group_claims`.

    Any staged intermediate data is cleaned up, even on failure.
    """
    with scratch_space(lines.sparkSession):
        return group_claims(
            prepare_requests(lines, members, request_schema).claims,
            build_flagged_base_table(lines),
            program,
            output_dir,
            lookups=lookups,
            answer_schema=answer_schema,
            answer_layout=answer_layout,
            form=LineOutputSpec(claim_fields=claim_fields, unique_keys=True),
        )


def _convert_pieces_to_claims(pieces: DataFrame) -> DataFrame:
    header_names = header_columns(pieces)
    split_claim_keys = pieces.filter(col("piece_no") > 1).select(*CLAIM_KEY).distinct()
    split_claim_lines = join_summary(pieces, split_claim_keys, CLAIM_KEY, "left_semi")
    headers = split_claim_lines.groupBy(*CLAIM_KEY).agg(
        first_line_struct(*header_names).alias("header")
    )
    header = col("header")
    header_exprs = {
        name: when(header.isNull(), col(name)).otherwise(header[name])
        for name in header_names
    }
    return join_summary(pieces, headers, CLAIM_KEY, "left").withColumns(
        {**header_exprs, "claimid": concat_ws("/", "piece_no", "claimid")}
    )
