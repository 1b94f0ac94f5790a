"""Build request diagnosis fields and per-diagnosis rows from claims."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    inline,
    isnotnull,
    lit,
    struct,
)

from claimloom.domain import CLAIM_KEY
from claimloom.functions.diagnoses import (
    DIAGNOSIS_PREFIX,
    POA_PREFIX,
    build_diagnosis_fields,
    find_numbered_columns,
    poa_flag,
)
from claimloom.operators.rollup import first_line_struct
from claimloom.sources.tables import read_table


def build_request_diagnoses(
    claims: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Select `keep_columns` and the request diagnosis fields. Expects one row per claim."""
    fields = build_diagnosis_fields(claims.columns)
    return claims.select(
        *keep_columns, *(value.alias(name) for name, value in fields.items())
    )


def aligned_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each claim's diagnoses with their matching present-on-admission (POA) flags."""
    return explode_diagnoses(read_table(spark, data_dir, "claim_lines"))


def explode_diagnoses(lines: DataFrame) -> DataFrame:
    """Return one row per non-null diagnosis slot on each claim's first line.

    Requests drop nulls from the secondary diagnosis list but not from the POA list, so the two
    cannot be paired by position. `secondary_no` is the position in the compacted diagnosis list.
    """
    diagnosis_columns = find_numbered_columns(lines.columns, DIAGNOSIS_PREFIX)
    poa_columns = find_numbered_columns(lines.columns, POA_PREFIX)
    header = first_line_struct(
        "icdversion", *diagnosis_columns.values(), *poa_columns.values()
    )
    claims = (
        lines.groupBy(*CLAIM_KEY)
        .agg(header.alias("first"))
        .select(*CLAIM_KEY, "first.*")
    )

    names = list(diagnosis_columns.values())
    entries = []
    for index, (slot, name) in enumerate(diagnosis_columns.items()):
        non_null_flags = [
            isnotnull(secondary).cast("int") for secondary in names[1 : index + 1]
        ]
        entries.append(
            struct(
                lit(slot).alias("slot"),
                col(name).alias("diagnosis"),
                poa_flag(poa_columns.get(slot, lit(None))).alias("poa"),
                lit(sum(non_null_flags) if non_null_flags else None)
                .cast("int")
                .alias("secondary_no"),
                (array_position(array(*names), col(name)) <= index).alias("repeated"),
            )
        )
    exploded = claims.select(*CLAIM_KEY, inline(array(*entries)), "icdversion")
    return exploded.filter(isnotnull("diagnosis"))
