"""Builders for small test tables. All people, claims and codes are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.sources.layouts import render_layout
from claimloom.sources.schema_files import request_schema
from claimloom.sources.tables import TABLES, get_table_path, get_table_schema

DAY = date(2016, 3, 1)
NOON = datetime(2016, 3, 10, 12, tzinfo=UTC)
PROCEDURES = [f"P{number}" for number in range(1, 13)]


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns are null."""
    return spark.createDataFrame(_make_arrow_table(name, rows))


def write_rows(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(name, rows), path)


def write_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir`. Omitted tables use `FIXED_TABLES` or are empty."""
    for name in TABLES:
        rows = tables.get(name, FIXED_TABLES.get(name, []))
        write_rows(Path(get_table_path(str(data_dir), name)), name, rows)
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def line(key: int, **changes: object) -> dict:
    """Build a valid claim line, with `changes` overriding the defaults."""
    return {
        "sequencenumber": key,
        "member_id": "M1",
        "claimid": "C1",
        "line_class": "O11",
        "hcpcs": "P1",
        "units": Decimal(1),
        "paid": Decimal(80),
        "mr_paid": Decimal(80),
        "allowed": Decimal(100),
        "billed": Decimal(150),
        "providerid": "V1",
        "fromdate": DAY,
        "claim_fromdate": DAY,
        "claim_todate": DAY,
        "icdversion": "10",
        "icddiag1": "D100",
        "received_at": NOON,
    } | changes


def member(member_id: str = "M1", **changes: object) -> dict:
    """Build a member record with a birth date."""
    return {"member_id": member_id, "gender": "F", "dob": date(1970, 5, 5)} | changes


def change(change_id: int, change_type: str, key: int, **changes: object) -> dict:
    """Build a change record for a claim line. Higher IDs get later timestamps."""
    changed_at = NOON + timedelta(hours=change_id)
    header = {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at,
    }
    return header | line(key, **changes)


def submission(submission_id: int, **changes: object) -> dict:
    """Build a valid submitted claim with two lines."""
    return {
        "submission_id": submission_id,
        "submitted_at": NOON,
        "medicalrecordnumber": f"{submission_id}a;{submission_id}b",
        "procedurehcpcs": "P1;P2",
        "itemcharges": "10.00;20.00",
        "birthdate": date(1970, 5, 5),
        "principaldiagnosis": "D100",
    } | changes


def answer(
    result_id: int, keys: str | None, groups: str | None, **changes: object
) -> dict:
    """Build a processed grouper result, reusing `groups` as its types and categories.

    Higher IDs get later timestamps.
    """
    return {
        "result_id": result_id,
        "grouped_at": NOON + timedelta(hours=result_id),
        "claimprocessedflag": 0,
        "medicalrecordnumber": keys,
        "itemfinalgroup": groups,
        "itemfinalgrouptype": groups,
        "itemfinalgroupcategory": groups,
    } | changes


def _make_codes(number: int) -> dict:
    return {
        "finalgroup": str(10 * number),
        "finalgrouptype": str(number % 3 + 1),
        "finalgroupcategory": f"0{number % 4 + 1}",
    }


def _make_spec_lines() -> list[dict]:
    schema_lines = [
        f"{f.name},{f.dataType.typeName()}, {f.nullable}" for f in request_schema()
    ]
    layout = render_layout(request_schema(), for_input=True).splitlines()
    files = {
        "request.csv": ["name,datatype,nullable", *schema_lines],
        "request.dic": layout,
        "legacy.csv": ["name,datatype,nullable", "", *schema_lines[1:4]],
        "legacy.dic": layout[:8],
    }
    numbered = [
        (name, *entry) for name, lines in files.items() for entry in enumerate(lines, 1)
    ]
    return [
        {"spec_id": spec_id, "file_name": name, "line_no": line_no, "line_text": text}
        for spec_id, (name, line_no, text) in enumerate(numbered)
    ]


# Procedure Pn maps to group 10 * n. The lookup tables omit the last two groups and category 04.
FIXED_TABLES = {
    "procedure_groups": [
        {"hcpcs": code} | _make_codes(n) for n, code in enumerate(PROCEDURES, 1)
    ],
    "group_codes": [
        _make_codes(n)
        | {"group_description": f'Group "{n}", léger', "service_line": f"Line {n % 2}"}
        for n in range(1, 11)
    ],
    "group_types": [
        {"finalgrouptype": t, "type_description": f"Type {t}"} for t in "1239"
    ],
    "group_categories": [
        {"finalgroupcategory": f"0{c}", "category_description": f"Category {c}"}
        for c in "123"
    ],
    "spec_lines": _make_spec_lines(),
}


def _make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = [
        field.with_nullable(True) for field in to_arrow_schema(get_table_schema(name))
    ]
    return pa.Table.from_pylist(
        list(rows), pa.schema([f.remove_metadata() for f in fields])
    )
