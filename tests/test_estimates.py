"""Tests comparing sketch-based approximations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from claimloom.plans.members.use import approx_members_per_group, estimate_patients
from claimloom.plans.spend.benchmarks import approx_allowed_quantiles
from tests.comparison import fetch_sql_rows
from tests.rows import values


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        """SELECT hcpcs, coalesce(line_class LIKE 'P%', false), list(allowed ORDER BY allowed)
           FROM claim_lines WHERE hcpcs IS NOT NULL AND allowed > 0 GROUP BY ALL""",
        data_dir,
    )
    estimated = values(approx_allowed_quantiles(spark, data_dir))
    for (*key, amounts), row in zip(sorted(exact), estimated, strict=True):
        count, quantiles = len(amounts), list(row[3:])
        assert row[:3] == (*key, count)
        assert quantiles == sorted(quantiles)
        for probability, value in zip(
            (0.25, 0.5, 0.75, 0.9, 0.99), quantiles, strict=True
        ):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_patient_counts_are_within_tolerance_and_match_stored_sketches(
    spark, data_dir, tmp_path
):
    exact = fetch_sql_rows(
        """SELECT code, year, count(DISTINCT patientid)
           FROM (SELECT unnest(string_split(itemfinalgroup, ';')) AS code,
                        year(admitdate) AS year, patientid
                 FROM grouped_claims)
           WHERE code <> '' AND year IS NOT NULL AND patientid IS NOT NULL
           GROUP BY GROUPING SETS ((code, year), (code))""",
        data_dir,
    )
    estimated = values(approx_members_per_group(spark, data_dir, str(tmp_path)))
    assert {row[:2]: row[2] for row in estimated} == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/patient_sketches.parquet")
    assert values(estimate_patients(sketches_df)) == estimated
