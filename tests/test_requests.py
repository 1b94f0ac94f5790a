"""Tests for converting between claim lines and grouper requests."""

from datetime import date
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql.functions import col, lit

from claimloom import prepare_requests
from claimloom.plans.preparation.batches import summarize_claim_pieces, plan_batches
from claimloom.plans.preparation.requests import (
    explode_request_lines,
    write_request_files,
)
from claimloom.sources.schema_files import parse_schema, request_schema
from tests.rows import DAY, line, member, submission, table, values


@pytest.fixture
def members(spark):
    return table(spark, "members", [member(), member()])


def test_claim_is_aggregated_into_one_request_with_aligned_lists(spark, members):
    first_line = line(
        9,
        modifier="25",
        dischargestatus="01",
        providerzip="n/a",
        poa1="1",
        icddiag3="E2",
    )
    reversal = line(
        10, hcpcs=None, paid=Decimal(-80), units=Decimal(-1), line_class="P3"
    )
    reversal |= {
        "claim_todate": date(2016, 3, 4),
        "operating_id": "DR1",
        "billtype": "131",
    }
    claims_df, base_df = prepare_requests(
        table(spark, "claim_lines", [reversal, first_line]), members
    )

    assert claims_df.schema.simpleString() == request_schema().simpleString()
    assert values(base_df) == [(9,), (10,)]
    (request,) = claims_df.collect()
    assert {
        name: value for name, value in request.asDict().items() if value is not None
    } == {
        "medicalrecordnumber": "9;10",
        "patientid": "M1",
        "sex": "F",
        "birthdate": date(1970, 5, 5),
        "ageinyears": 45,
        "nationalprovideridentifier": "V1",
        "operatingphysician": "DR1",
        "admitdate": DAY,
        "dischargedate": date(2016, 3, 4),
        "dischargestatus": 1,
        "totalcharges": 160.0,
        "icdversionqualifier": 0,
        "principaldiagnosis": "D100",
        "principaldiagnosispoa": "Y",
        "secondarydiagnosis": "E2",
        "secondarydiagnosispoa": "N;N;N;N",
        "procedurehcpcs": "P1;XX",
        "itemmodifier1": "25;",
        "itemmodifier2": ";",
        "itemrevenuecode": ";",
        "itemcostshare": ";",
        "itemplaceofservice": ";",
        "itemunitsofservice": "1.0;1.0",
        "itemcharges": "80.00;80.00",
        "itemnoncoveredcharges": "20.00;180.00",
        "itemservicedate": "2016-03-01;2016-03-01",
        "itemprofessionalserviceflag": "0;1",
        "itemactionflag": "0;0",
        "userkey1": "1",
        "userkey2": "2",
        "admitpriority": 9,
    }


def test_null_keys_are_grouped_and_unmatched_members_have_null_age(spark, members):
    keys = [(None, None), (None, None), (None, "C1"), ("M9", "C1"), ("M1", None)]
    rows = [
        line(n, member_id=member_id, claimid=claimid)
        for n, (member_id, claimid) in enumerate(keys)
    ]
    claims_df = prepare_requests(table(spark, "claim_lines", rows), members).claims
    expected = [("0;1", None), ("2", None), ("3", None), ("4", 45)]
    assert values(claims_df, "medicalrecordnumber", "ageinyears") == expected


def test_custom_schema_is_applied_and_metadata_is_merged(spark, members):
    schema_csv = (
        "name,datatype,nullable,label,owner\ntypeofbill,integer,true,declared,billing\n"
    )
    schema = parse_schema(schema_csv + "userkey3,string,true,,")
    lines_df = table(spark, "claim_lines", [line(1, billtype="0131")])
    claims_df = prepare_requests(
        lines_df.withMetadata("billtype", {"label": "own"}), members, schema
    )[0]
    assert values(claims_df) == [(131, "3")]
    assert claims_df.schema["typeofbill"].metadata == {
        "label": "own",
        "owner": "billing",
    }


def test_prepare_requests_uses_available_diagnosis_columns(spark, members):
    extra_columns = {
        "icddiag24": lit("Z"),
        "icddiag25": lit("ignored"),
        "poa24": lit("W"),
    }
    lines_df = table(spark, "claim_lines", [line(1, icddiag2="B")]).withColumns(
        extra_columns
    )
    request = prepare_requests(
        lines_df.drop("icddiag1", "poa1", "poa5"), members
    ).claims.first()
    assert (request.principaldiagnosis, request.secondarydiagnosis) == ("B", "Z")
    assert request.secondarydiagnosispoa == "N;N;W"


def test_prepare_requests_accepts_float_amounts(spark, members):
    lines_df = table(spark, "claim_lines", [line(1, paid=Decimal("-12.5"))])
    lines_df = lines_df.withColumns(
        {n: col(n).cast("float") for n in ("paid", "allowed", "mr_paid")}
    )
    claims_df = prepare_requests(lines_df, members).claims
    assert values(claims_df, "itemcharges", "itemnoncoveredcharges") == [
        ("12.5", "112.5")
    ]


def test_large_claim_has_sorted_lines_and_correct_total(any_spark):
    lines_df = table(any_spark, "claim_lines", map(line, reversed(range(1200))))
    members_df = table(any_spark, "members", [member()])
    claims_df = prepare_requests(lines_df, members_df).claims
    expected_keys = ";".join(map(str, range(1200)))
    assert values(claims_df, "medicalrecordnumber", "totalcharges") == [
        (expected_keys, 1200 * 80)
    ]


def test_lines_round_trip_through_requests(spark, members):
    rows = [
        line(1, modifier="25"),
        line(2, hcpcs=None, units=None),
        line(3, claimid="C2", pos="1"),
    ]
    lines_df = table(spark, "claim_lines", rows)
    submitted_df = prepare_requests(lines_df, members).claims.withColumn(
        "submission_id", lit(0)
    )
    columns = ("hcpcs", "modifier", "pos", "units", "fromdate")
    actual = values(explode_request_lines(submitted_df), *columns, "charge")
    assert actual == values(lines_df, *columns, "paid")


def test_request_files_contain_each_claim_once_in_windows_1252(spark, tmp_path):
    rows = [submission(1, patientname='Zoë "€", 中'), submission(2, totalcharges=0.125)]
    encoded_df = write_request_files(
        table(spark, "submitted_claims", rows), f"{tmp_path}/out"
    )
    output_bytes = b"".join(
        part.read_bytes() for part in (tmp_path / "out").glob("part-*")
    )
    records = sorted(output_bytes.decode("cp1252").splitlines())
    assert records == [text for (text,) in values(encoded_df, "record_text")]
    assert records[0].startswith('"Zoë ""€"", ?",,1a;1b,,,,1970-05-05,')
    assert len(records[1].split(",")) == 56 and ",0.13," in records[1]


def test_chunking_splits_service_date_only_when_over_line_limit(spark):
    keys = count(1)
    lines_per_day = {
        None: 1,
        date(2016, 1, 1): 2,
        date(2016, 1, 2): 2,
        date(2016, 1, 3): 4,
    }
    rows = [
        line(next(keys), fromdate=day)
        for day, line_count in lines_per_day.items()
        for _ in range(line_count)
    ]
    chunks_df = summarize_claim_pieces(table(spark, "claim_lines", rows), limit=3)
    expected = [(1, "2;3"), (2, "4;5"), (3, "6;7;8"), (4, "9;1")]
    assert values(chunks_df, "piece_no", "medicalrecordnumber") == expected


def test_claims_are_not_split_across_batches(spark):
    rows = [line(key, claimid=claimid) for key, claimid in enumerate("ABAAAACD")]
    batches_df = plan_batches(table(spark, "claim_lines", rows), batches=4)
    assert values(batches_df, "claimid", "batch_no") == [
        ("A", 0),
        ("B", 2),
        ("C", 3),
        ("D", 3),
    ]
