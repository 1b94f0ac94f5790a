"""Build grouper request records from claim lines and members."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, substring
from pyspark.sql.types import StructType

from claimloom.domain import (
    CLAIM_KEY,
    ITEM_SEPARATOR,
    KEY_LIST_COLUMN,
    LINE_KEY,
    NO_PROCEDURE,
)
from claimloom.functions.columns import fill_null
from claimloom.functions.dates import age_in_years
from claimloom.functions.diagnoses import find_diagnosis_columns, build_diagnosis_fields
from claimloom.functions.lines import is_professional
from claimloom.functions.lists import items, null_if_empty
from claimloom.operators.conform import conform
from claimloom.operators.rollup import RollupSpec, roll_up_with_members
from claimloom.operators.skew import join_summary
from claimloom.sources.schema_files import request_schema

MISALIGNED = "misaligned"

# Request fields derived from a single claim line column, whose metadata they inherit.
_LIST_FIELDS = {
    KEY_LIST_COLUMN: LINE_KEY,
    "itemmodifier1": "modifier",
    "itemmodifier2": "modifier2",
    "itemrevenuecode": "revcode",
    "itemservicedate": "fromdate",
    "itemcostshare": "patientpay",
    "itemplaceofservice": "pos",
}
_HEADER_FIELDS = {
    "patientid": "member_id",
    "nationalprovideridentifier": "providerid",
    "providerzipcode": "providerzip",
    "typeofbill": "billtype",
    "dischargestatus": "dischargestatus",
}
_AGGREGATE_FIELDS = {
    "admitdate": (F.min, "claim_fromdate"),
    "dischargedate": (F.max, "claim_todate"),
    "totalcharges": (F.sum, "mr_paid"),
    "operatingphysician": (F.max, "operating_id"),
}
_SOURCE_COLUMNS = (
    _LIST_FIELDS | _HEADER_FIELDS | {f: c for f, (_, c) in _AGGREGATE_FIELDS.items()}
)

# Placeholders for fields that the grouper requires. Priority 9 means "not available".
_PLACEHOLDERS = {"userkey1": "1", "userkey2": "2", "userkey3": "3", "admitpriority": 9}


class PreparedClaims(NamedTuple):
    """Inputs to a grouping run: the requests and the keys of the lines to report on."""

    claims: DataFrame
    base_table: DataFrame


def prepare_requests(
    lines: DataFrame,
    members: DataFrame,
    schema: StructType | None = None,
    *,
    align_poa: bool = False,
) -> PreparedClaims:
    """Build one request per claim from all its lines, conformed to `schema` (default: all 56 fields).

    See `functions.diagnoses.build_diagnosis_fields` for `align_poa`.
    """
    patients = members.select(
        "member_id", col("gender").alias("sex"), col("dob").alias("birthdate")
    ).distinct()
    fields_df, rollup_spec = _build_line_fields(lines, align_poa)
    claims = roll_up_with_members(fields_df, patients, rollup_spec)

    requests = claims.withColumns(
        {
            "ageinyears": age_in_years("admitdate", "birthdate"),
            **{field: lit(value) for field, value in _PLACEHOLDERS.items()},
            **_restore_column_metadata(lines.schema),
        }
    )
    default_schema = request_schema()
    missing_columns = set(default_schema.names) - set(requests.columns)
    requests = requests.withColumns(dict.fromkeys(sorted(missing_columns), lit(None)))
    return PreparedClaims(
        conform(requests, schema or default_schema), lines.select(LINE_KEY)
    )


def build_flagged_base_table(lines: DataFrame, *keep_columns: str) -> DataFrame:
    """Return each line's key and `keep_columns`, with a claim-level `misaligned` flag.

    A `;` inside a procedure code shifts the procedure list relative to the key list. The grouper
    cannot detect this, so none of the codes it assigns to such a claim may be used.
    """
    misaligned_lines = lines.filter(col("hcpcs").contains(ITEM_SEPARATOR))
    misaligned_claims = misaligned_lines.select(
        *CLAIM_KEY, lit(True).alias(MISALIGNED)
    ).distinct()
    flagged_df = join_summary(
        lines.drop(MISALIGNED), misaligned_claims, CLAIM_KEY, "left"
    )
    return flagged_df.select(
        LINE_KEY, *keep_columns, fill_null(MISALIGNED, False).alias(MISALIGNED)
    )


def header_columns(lines: DataFrame) -> list[str]:
    """Return the columns a request takes from its first line only, excluding the claim key."""
    non_key_columns = [
        name for name in _HEADER_FIELDS.values() if name not in CLAIM_KEY
    ]
    return [*non_key_columns, "icdversion", *find_diagnosis_columns(lines.columns)]


def explode_request_keys(requests: DataFrame) -> DataFrame:
    """Build the base table of distinct line keys for claims that arrive as requests."""
    return requests.select(
        explode(items(null_if_empty(KEY_LIST_COLUMN))).alias(LINE_KEY)
    ).distinct()


def line_measures() -> dict[str, Column]:
    """Return the derived line-level request fields. The grouper does not accept negative values."""
    return {
        "procedurehcpcs": fill_null("hcpcs", NO_PROCEDURE),
        "itemunitsofservice": F.abs("units"),
        "itemcharges": F.abs("paid"),
        "itemnoncoveredcharges": col("allowed") - col("paid"),
        "itemprofessionalserviceflag": is_professional().cast("int"),
        "itemactionflag": lit(0),
    }


def _build_line_fields(
    lines: DataFrame, align_poa: bool
) -> tuple[DataFrame, RollupSpec]:
    """Return the line-level request fields and the spec for rolling them up to claim level."""
    measures = line_measures()
    diagnoses = build_diagnosis_fields(lines.columns, align_poa=align_poa)
    diagnoses["icdversionqualifier"] = substring("icdversion", 2, 1)
    fields_df = lines.select(
        *CLAIM_KEY,
        LINE_KEY,
        *(col(column).alias(field) for field, column in _SOURCE_COLUMNS.items()),
        *(value.alias(field) for field, value in (measures | diagnoses).items()),
    )
    aggregates = {field: agg_func for field, (agg_func, _) in _AGGREGATE_FIELDS.items()}
    return fields_df, RollupSpec(
        lists=[*_LIST_FIELDS, *measures],
        firsts=[*_HEADER_FIELDS, *diagnoses],
        totals=aggregates,
    )


def _restore_column_metadata(line_schema: StructType) -> dict[str, Column]:
    """Return expressions that restore the column metadata dropped by aggregation."""
    return {
        field: col(field).alias(field, metadata=line_schema[column].metadata)
        for field, column in _SOURCE_COLUMNS.items()
        if line_schema[column].metadata
    }
