"""Data quality checks for claim lines before they are sent to the grouper."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from claimloom.domain import CLAIM_KEY, ITEM_SEPARATOR, LINE_KEY, MAX_RESPONSE_LINES
from claimloom.functions.diagnoses import (
    DIAGNOSIS_PREFIX,
    POA_PREFIX,
    find_numbered_columns,
    poa_flag,
    normalize_poa,
)
from claimloom.functions.lists import is_null_or_empty
from claimloom.operators.checks import DataCheckError
from claimloom.operators.diff import diff
from claimloom.operators.ordered import row_count, with_preceding
from claimloom.operators.rollup import first_line_struct
from claimloom.operators.sizing import is_small
from claimloom.operators.skew import join_summary, skew_join
from claimloom.sources.storage import (
    materialize,
    resolve_output_folder,
    scratch_space,
    write_split,
    write_table,
)
from claimloom.sources.tables import read_table, read_tables

_LIST_CODE_COLUMNS = ("hcpcs", "modifier", "modifier2", "revcode", "pos")
_CLAIM_LEVEL_COLUMNS = (
    "providerid",
    "providerzip",
    "billtype",
    "dischargestatus",
    "icdversion",
)


class LineValidationResult(NamedTuple):
    """Validation problems, accepted lines of valid claims, and quarantined lines of invalid claims."""

    problems: DataFrame
    accepted: DataFrame
    quarantined: DataFrame


def validate_claim_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find lines that the grouper would reject, misparse or truncate, and quarantine their claims."""
    lines, members = read_tables(spark, data_dir, "claim_lines", "members")
    folder = resolve_output_folder(spark, output_dir, "validate_claim_lines")
    return validate_and_quarantine_lines(lines, members, folder).problems


def validate_and_quarantine_lines(
    lines: DataFrame, members: DataFrame, output_dir: str
) -> LineValidationResult:
    """Write the `find_line_problems` report, then write each entire claim as accepted or quarantined."""
    with scratch_space(lines.sparkSession):
        problems = write_table(
            find_line_problems(lines, members), f"{output_dir}/problems.parquet"
        )
        invalid_claims = problems.select(
            *CLAIM_KEY, lit("quarantined").alias("verdict")
        ).distinct()
        accepted, quarantined = write_split(
            join_summary(lines, invalid_claims, CLAIM_KEY, "left").fillna(
                "accepted", ["verdict"]
            ),
            f"{output_dir}/lines",
            "verdict",
            ["accepted", "quarantined"],
        )
    written_lines = accepted.union(quarantined)
    if mismatch_count := diff(
        lines.select(LINE_KEY), written_lines.select(LINE_KEY)
    ).count():
        raise DataCheckError(f"{mismatch_count} lines were not stored exactly once")
    return LineValidationResult(problems, accepted, quarantined)


def find_line_problems(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per line and failed validation check."""
    diagnosis_columns = find_numbered_columns(lines.columns, DIAGNOSIS_PREFIX).values()
    service_date, claim_start, claim_end = map(
        col, ("fromdate", "claim_fromdate", "claim_todate")
    )
    line_problems = _matching_condition_names(
        no_claim_key=isnull("member_id") | isnull("claimid"),
        no_claim_dates=claim_start.isNull() | claim_end.isNull(),
        outside_claim_dates=(service_date < claim_start) | (service_date > claim_end),
        no_diagnosis=is_null_or_empty("icddiag1"),
        delimiter=concat_ws("", *_LIST_CODE_COLUMNS, *diagnosis_columns).contains(
            ITEM_SEPARATOR
        ),
    )
    checked_lines = lines.select(
        LINE_KEY, *CLAIM_KEY, claim_start, line_problems.alias("own_problems")
    )
    member_lookup = members.select(
        "member_id", "dob", lit(True).alias("known")
    ).distinct()
    member_problems = _matching_condition_names(
        unknown_member=isnotnull("member_id") & isnull("known"),
        no_birthdate=col("known") & isnull("dob"),
        before_birth=claim_start < col("dob"),
    )
    problem = explode(concat("own_problems", member_problems)).alias("problem")
    return (
        skew_join(checked_lines, member_lookup, ["member_id"], "left", hot_in=lines)
        .select(LINE_KEY, problem, *CLAIM_KEY)
        .filter(isnotnull("problem"))
        .union(
            _find_lines_over_cap(lines).select(LINE_KEY, lit("over_cap"), *CLAIM_KEY)
        )
    )


def _find_lines_over_cap(lines: DataFrame) -> DataFrame:
    """Return lines beyond the per-claim limit, counting first so only oversized claims are ranked."""
    keys = lines.select(*CLAIM_KEY, LINE_KEY)
    oversized_claims = (
        keys.groupBy(*CLAIM_KEY).count().filter(col("count") > MAX_RESPONSE_LINES)
    )
    candidates = join_summary(keys, oversized_claims, CLAIM_KEY, "left_semi")
    candidates = candidates if is_small(lines) else materialize(candidates)
    ranked = with_preceding(
        candidates, CLAIM_KEY, [LINE_KEY], {"lines_before": row_count()}
    )
    return ranked.filter(col("lines_before") >= MAX_RESPONSE_LINES)


def _matching_condition_names(**conditions: Column) -> Column:
    return array(*(when(condition, name) for name, condition in conditions.items()))


def header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose lines have conflicting values for a claim-level field."""
    return find_conflicting_claim_values(read_table(spark, data_dir, "claim_lines"))


def find_conflicting_claim_values(lines: DataFrame) -> DataFrame:
    """Return one row per claim and conflicting column, counting lines that differ from the first.

    Conflicts are rare, so only the lines of affected claims are unpivoted.
    """
    header_columns = [
        *_CLAIM_LEVEL_COLUMNS,
        *find_numbered_columns(lines.columns, DIAGNOSIS_PREFIX).values(),
        *find_numbered_columns(lines.columns, POA_PREFIX).values(),
    ]
    lines = lines.select(*CLAIM_KEY, LINE_KEY, *header_columns)
    header_counts = lines.drop(LINE_KEY).distinct().groupBy(*CLAIM_KEY).count()
    conflicting_claims = header_counts.filter(col("count") > 1)
    value_counts = (
        skew_join(lines, conflicting_claims, CLAIM_KEY, "left_semi", nulls_equal=True)
        .unpivot([*CLAIM_KEY, LINE_KEY], header_columns, "field_name", "value")
        .groupBy(*CLAIM_KEY, "field_name", "value")
        .agg(F.min(LINE_KEY).alias(LINE_KEY), count("*").alias("lines"))
    )
    field_stats = value_counts.groupBy(*CLAIM_KEY, "field_name").agg(
        count("*").alias("distinct_values"),
        F.sum("lines").alias("lines"),
        first_line_struct("value", "lines").alias("chosen"),
        min_by("value", when(isnotnull("value"), col(LINE_KEY))).alias("first_filled"),
    )
    return field_stats.filter(col("distinct_values") > 1).select(
        *CLAIM_KEY,
        "field_name",
        "distinct_values",
        col("chosen.value").alias("chosen_value"),
        "first_filled",
        (col("lines") - col("chosen.lines")).alias("differing_lines"),
    )


def poa_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's raw present-on-admission (POA) values and how they are recoded."""
    return count_poa_values(read_table(spark, data_dir, "claim_lines"))


def count_poa_values(lines: DataFrame) -> DataFrame:
    """Count raw POA values per provider across all POA columns and lines."""
    diagnosis_columns = find_numbered_columns(lines.columns, DIAGNOSIS_PREFIX)
    entries = [
        struct(
            col(poa_column).alias("raw_value"),
            lit(slot == 1).alias("principal"),
            isnull(diagnosis_columns.get(slot, lit(None))).alias("undiagnosed"),
        )
        for slot, poa_column in find_numbered_columns(lines.columns, POA_PREFIX).items()
    ]
    return (
        lines.select("providerid", inline(array(*entries)))
        .groupBy("providerid", "raw_value")
        .agg(
            poa_flag("raw_value").alias("recoded"),
            normalize_poa("raw_value").isNull().alias("defaulted"),
            count("*").alias("entries"),
            count_if("principal").alias("principal_entries"),
            count_if("undiagnosed").alias("without_diagnosis"),
        )
    )
