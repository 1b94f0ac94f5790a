"""Update stored line codes incrementally, without regrouping every claim."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimloom.domain import CLAIM_KEY, LINE_KEY
from claimloom.grouper.bridge import run_grouper
from claimloom.grouper.program import GrouperProgram
from claimloom.grouper.stand_in import load_stand_in_grouper
from claimloom.operators.changes import apply_changes, is_deletion, get_latest_changes
from claimloom.operators.requests import build_flagged_base_table, prepare_requests
from claimloom.operators.skew import join_summary
from claimloom.operators.unpack import LINE_LISTS
from claimloom.plans.grouping.run import LineOutputSpec, build_coded_lines
from claimloom.sources.key_ranges import rewrite_key_ranges, write_by_key_range
from claimloom.sources.layouts import render_layout
from claimloom.sources.schema_files import select_answer_schema
from claimloom.sources.storage import materialize, resolve_output_folder, scratch_space
from claimloom.sources.stored_table import VersionedTable
from claimloom.sources.tables import read_tables


def regroup_changed_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    program: GrouperProgram | None = None,
) -> DataFrame:
    """Regroup only the claims affected by corrections and merge their codes into the line table.

    If the table does not exist in `output_dir`, it is initialized by grouping the uncorrected lines.
    """
    lines, changes, members = read_tables(
        spark, data_dir, "claim_lines", "line_changes", "members"
    )
    program = program or load_stand_in_grouper(spark, data_dir)
    table = VersionedTable(
        spark, resolve_output_folder(spark, output_dir, "regroup_changed_claims")
    )
    if not table.exists:
        write_line_codes(table, lines, members, program)
    regroup(table, lines, changes, members, program)
    return table.read()


def write_line_codes(
    table: VersionedTable, lines: DataFrame, members: DataFrame, program: GrouperProgram
) -> None:
    """Group all lines and overwrite `table` with their codes."""
    with scratch_space(lines.sparkSession):
        codes = compute_line_codes(lines, members, program)
        write_by_key_range(table, codes.withColumn("regrouped", lit(False)))


def regroup(
    table: VersionedTable,
    lines: DataFrame,
    changes: DataFrame,
    members: DataFrame,
    program: GrouperProgram,
) -> None:
    """Incrementally update `table`, which holds the codes for `lines`, to reflect `changes`.

    A line's codes depend on the rest of its claim, so both the old and the new claim of each
    changed line are resubmitted in full. Only the key ranges containing their lines are
    rewritten. The operation is idempotent.
    """
    with scratch_space(lines.sparkSession):
        latest_changes = materialize(get_latest_changes(changes))
        old_claim_keys = lines.join(latest_changes, LINE_KEY, "left_semi").select(
            *CLAIM_KEY
        )
        new_claim_keys = latest_changes.filter(~is_deletion()).select(*CLAIM_KEY)
        affected_claims = old_claim_keys.union(new_claim_keys).distinct()
        corrected = apply_changes(lines, latest_changes)
        affected_lines = materialize(
            join_summary(
                corrected, affected_claims, CLAIM_KEY, "left_semi", hot_in=lines
            )
        )
        stale_keys = affected_lines.select(LINE_KEY).union(
            latest_changes.select(LINE_KEY)
        )
        codes = compute_line_codes(affected_lines, members, program).withColumn(
            "regrouped", lit(True)
        )
        rewrite_key_ranges(
            table,
            stale_keys,
            lambda target: target.join(stale_keys, LINE_KEY, "anti").unionByName(codes),
        )


def compute_line_codes(
    lines: DataFrame, members: DataFrame, program: GrouperProgram
) -> DataFrame:
    """Return each line's claim key and three codes, requesting only the needed grouper fields."""
    requests = prepare_requests(lines, members).claims
    schema = select_answer_schema(*LINE_LISTS.values())
    responses = materialize(
        run_grouper(requests, program, schema, render_layout(schema))
    )
    return build_coded_lines(
        responses,
        build_flagged_base_table(lines, *CLAIM_KEY),
        LineOutputSpec(unique_keys=True),
    )
