"""Shared grouping pipeline: send requests, persist the responses and build coded lines."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import IntegralType, StructType

from claimloom.domain import LINE_KEY, NOT_PROCESSED
from claimloom.functions.parsing import parse_line_number
from claimloom.grouper.bridge import (
    requests_fingerprint,
    run_grouper,
    settings_fingerprint,
)
from claimloom.grouper.program import GrouperProgram
from claimloom.operators.describe import Lookups, add_descriptions
from claimloom.operators.requests import MISALIGNED
from claimloom.operators.unpack import ITEM_NO, LINE_LISTS, attach_codes, unpack_answers
from claimloom.sources.run_folder import RunFolder

_LOG = logging.getLogger(__name__)

CLAIM_LEVEL_TABLE = "claim_level.parquet"
LINE_LEVEL_TABLE = "line_level.parquet"


class GroupedTables(NamedTuple):
    """The two output tables of a grouping run."""

    claim_level: DataFrame
    line_level: DataFrame


class LineOutputSpec(NamedTuple):
    """Configuration for unpacking grouper responses into lines.

    Attributes:
        lists: Mapping of line columns to their source lists in the response, line key first.
        claim_fields: Claim-level response fields to copy to every line.
        unique_keys: Whether line keys are known to be unique, so skew detection can be skipped.
    """

    lists: Mapping[str, str] = LINE_LISTS
    claim_fields: Sequence[str] = ()
    unique_keys: bool = False


def group_claims(
    claims: DataFrame,
    base_table: DataFrame,
    program: GrouperProgram,
    output_dir: str,
    *,
    lookups: Lookups | None = None,
    answer_schema: StructType | None = None,
    answer_layout: str | None = None,
    form: LineOutputSpec = LineOutputSpec(),
) -> GroupedTables:
    """Group requests, and write `claim_level.parquet` and `line_level.parquet` to `output_dir`.

    The lines are derived from the stored answers, so each claim is sent only once. If the folder
    holds the answers to the very same requests and settings, as after a failure, none is sent at
    all. Otherwise both tables are replaced.

    Args:
        claims: The requests, with their columns in record order.
        base_table: The lines to report on, by `sequencenumber`; see `coded_lines`.
        program: The grouper and its options.
        output_dir: The folder of the two tables.
        lookups: Where descriptions come from. Without them, lines have only codes.
        answer_schema: Together with `answer_layout`, replaces the full answer.
        answer_layout: The text of the layout that the program is to answer in.
        form: Which parts of the answers the lines get.
    """
    if claims is None or base_table is None:
        raise ValueError("grouping needs both the claims and a base table")
    spark = claims.sparkSession
    sent_fingerprint = spark.sparkContext.accumulator(0)
    responses = run_grouper(
        claims, program, answer_schema, answer_layout, sent=sent_fingerprint
    )
    _validate_columns(responses, base_table, form)

    folder = RunFolder(spark, output_dir)
    folder.retire(LINE_LEVEL_TABLE)
    settings_hash = settings_fingerprint(program, responses.schema, answer_layout)
    cache_key = folder.note(CLAIM_LEVEL_TABLE) or ""
    if (
        cache_key.startswith(settings_hash)
        and cache_key == f"{settings_hash} {requests_fingerprint(claims):x}"
    ):
        _LOG.info("going on from the stored answers")
        claim_level = folder.read(CLAIM_LEVEL_TABLE, responses)
    else:
        _LOG.info("writing the claim-level table")
        claim_level = folder.write(
            CLAIM_LEVEL_TABLE,
            responses,
            lambda: f"{settings_hash} {sent_fingerprint.value:x}",
        )
    _LOG.info("writing the line-level table")
    lines = add_descriptions(build_coded_lines(claim_level, base_table, form), lookups)
    return GroupedTables(claim_level, folder.write(LINE_LEVEL_TABLE, lines))


def build_coded_lines(
    stored_responses: DataFrame,
    base_table: DataFrame,
    form: LineOutputSpec = LineOutputSpec(),
) -> DataFrame:
    """Join the grouper's codes to the base table.

    A response with invalid list lengths fails the query. Lines flagged as `misaligned` get `0` for
    every code. All other columns of the base table are preserved.
    """
    key_type = base_table.schema[LINE_KEY].dataType
    join_key = (
        parse_line_number(LINE_KEY)
        if isinstance(key_type, IntegralType)
        else col(LINE_KEY)
    )
    unpacked = unpack_answers(
        stored_responses, form.lists, form.claim_fields, strict=True
    ).lines
    line_codes = unpacked.drop(ITEM_NO).withColumn(
        LINE_KEY, join_key.try_cast(key_type)
    )
    lines = attach_codes(
        base_table, line_codes, keep=form.claim_fields, unique_keys=form.unique_keys
    )
    if MISALIGNED not in base_table.columns:
        return lines
    code_overrides = {
        name: when(col(MISALIGNED), NOT_PROCESSED).otherwise(col(name))
        for name in form.lists
        if name != LINE_KEY
    }
    return lines.withColumns(code_overrides).drop(MISALIGNED)


def _validate_columns(
    responses: DataFrame, base_table: DataFrame, form: LineOutputSpec
) -> None:
    available_cols = {name.lower() for name in responses.columns}
    required_cols = [*form.lists.values(), *form.claim_fields]
    if missing := [
        name for name in required_cols if name.lower() not in available_cols
    ]:
        raise ValueError(f"the answers lack the fields {', '.join(missing)}")
    if LINE_KEY not in base_table.columns:
        raise ValueError(f"the base table lacks the column {LINE_KEY}")
