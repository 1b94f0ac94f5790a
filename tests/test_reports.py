"""Boundary tests for reports and integrity checks, using hand-calculated expected values."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from claimloom.plans.answers.unpacking import extract_visits
from claimloom.plans.integrity.duplicates import (
    detect_near_duplicate_claims,
    detect_duplicate_services,
)
from claimloom.plans.integrity.prices import detect_overpriced_lines
from claimloom.plans.integrity.sampling import sample_claims
from claimloom.plans.integrity.stays import find_lines_within_stays
from claimloom.plans.members.episodes import build_care_episodes, compute_return_rates
from claimloom.plans.members.use import rank_members_by_spend
from claimloom.plans.quality.answers import summarize_line_outcomes
from claimloom.plans.spend.benchmarks import compute_relative_weights
from claimloom.plans.spend.groups import compute_repriced_claims
from claimloom.plans.spend.trends import (
    estimate_ultimate_paid,
    compute_cost_change_factors,
    build_lag_triangle,
)
from claimloom.sources.storage import scratch_space, get_shared_folder
from tests.rows import DAY, FIXED_TABLES, NOON, answer, line, table, values

_KEY_COUNTER = count()


def service(days_later=0, **changes):
    """Build a claim line with an auto-incrementing key."""
    amounts = {
        name: Decimal(value)
        for name, value in changes.items()
        if isinstance(value, int)
    }
    return (
        line(next(_KEY_COUNTER), fromdate=DAY + timedelta(days_later))
        | changes
        | amounts
    )


def make_grouped_lines(spark, rows):
    """Build a claim lines DataFrame with `finalgroup` set to each line's procedure code."""
    return table(spark, "claim_lines", rows).withColumn("finalgroup", col("hcpcs"))


@pytest.fixture
def group_codes(spark):
    return table(spark, "group_codes", FIXED_TABLES["group_codes"])


def test_duplicate_services_use_earliest_received_line_as_original(spark):
    earlier = NOON - timedelta(1)
    rows = [
        line(1),
        line(2, received_at=earlier),
        line(3, claimid=None),
        line(4, modifier=""),
    ]
    duplicates_df = detect_duplicate_services(make_grouped_lines(spark, rows)).drop(
        "paid"
    )
    assert values(duplicates_df) == [(1, 2, 1, True), (3, 2, 2, False)]


def test_near_duplicates_require_70_percent_similarity_within_three_days(spark):
    claims = {
        "original": (0, "ABCDEFGHIJ"),
        "just enough": (3, "ABCDEFG"),
        "too unlike": (0, "EFGHIJ"),
        "too early": (-4, "ABCDEFGHIJ"),
        "copy": (-1, "ABCDEFGHIJ"),
    }
    rows = [
        service(day, claimid=claimid, hcpcs=code)
        for claimid, (day, codes) in claims.items()
        for code in codes
    ]
    duplicates_df = detect_near_duplicate_claims(make_grouped_lines(spark, rows)).drop(
        "member_id"
    )
    assert values(duplicates_df) == [
        ("copy", "original", 1.0, 2),
        ("just enough", "original", 0.7, 1),
    ]


def test_interleaved_near_duplicates_match_pairwise_comparison(any_spark):
    code_sets = Random(0).choices(
        ["abcd", "abc", "abcde", "abcdf", "xyz"], [9, 9, 1, 1, 1], k=200
    )
    rows = [
        service(claimid=f"{n:03}", hcpcs=code)
        for n, codes in enumerate(code_sets)
        for code in codes
    ]
    expected = []
    for n, codes in enumerate(map(set, code_sets)):
        candidates = [
            (len(codes & set(other)) / len(codes | set(other)), -m)
            for m, other in enumerate(code_sets[:n])
        ]
        if matches := [candidate for candidate in candidates if candidate[0] >= 0.7]:
            expected.append(
                (f"{n:03}", f"{-max(matches)[1]:03}", max(matches)[0], len(matches))
            )
    assert (
        values(
            detect_near_duplicate_claims(make_grouped_lines(any_spark, rows)).drop(
                "member_id"
            )
        )
        == expected
    )


def test_near_duplicate_detection_does_not_materialize_claim_pairs(spark):
    claim_ids = map(str, range(1000))
    rows = [
        service(claimid=claimid, hcpcs=code)
        for claimid in claim_ids
        for code in (*"abcdefghi", claimid)
    ]
    shared_dir = Path(get_shared_folder(spark))
    with scratch_space(spark):
        counts = values(
            detect_near_duplicate_claims(make_grouped_lines(spark, rows)),
            "candidate_count",
        )
        scratch_row_counts = [
            pq.read_table(path).num_rows
            for path in shared_dir.glob("scratch-*/table-*")
        ]
    assert counts == [(n,) for n in range(1, 1000)]
    assert max(scratch_row_counts) <= 4 * 1000


def test_inpatient_stay_excludes_admission_and_discharge_dates(spark):
    def make_stay(claimid, admit_day, discharge_day):
        dates = {
            "claim_fromdate": DAY + timedelta(admit_day),
            "claim_todate": DAY + timedelta(discharge_day),
        }
        return service(claimid=claimid, line_class="I1", **dates)

    rows = [make_stay("B", 0, 3), make_stay("A", 1, 5), *map(service, range(7))]
    result_df = find_lines_within_stays(make_grouped_lines(spark, rows))
    actual = values(result_df, "fromdate", "stay_count", "stay_claimid")
    expected = [(1, 1, "B"), (2, 2, "B"), (3, 1, "A"), (4, 1, "A")]
    assert [((day - DAY).days, *rest) for day, *rest in actual] == expected


def test_price_at_upper_iqr_fence_is_not_an_outlier(spark):
    rows = [service(allowed=price) for price in [10] * 9 + [20] * 9 + [50]]
    rows += [service(allowed=101, units=2), service(allowed=9999, hcpcs="rare")]
    outliers_df = detect_overpriced_lines(make_grouped_lines(spark, rows))
    assert values(outliers_df, "unit_price", "lower_quartile", "upper_quartile") == [
        (50.5, 10, 20)
    ]


def test_sample_is_order_independent_and_weights_sum_to_claim_count(spark):
    rows = [service(claimid=str(n), paid=1000 if n < 2 else 999) for n in range(22)]
    sample_df, reversed_sample_df = (
        sample_claims(make_grouped_lines(spark, data)) for data in (rows, rows[::-1])
    )
    assert values(sample_df) == values(reversed_sample_df)
    assert (
        values(sample_df, "tier", "sample_weight")
        == [("high", 1)] * 2 + [("low", 4)] * 5
    )


def test_episode_ends_when_gap_exceeds_thirty_days(spark):
    rows = [service(0), service(30, icddiag1="D109", claimid="C2"), service(61)]
    episodes_df = build_care_episodes(
        make_grouped_lines(spark, [*rows, service(45, member_id="UNMATCHED")])
    )
    assert values(episodes_df, "episode_no", "line_count", "claim_count") == [
        (1, 2, 2),
        (2, 1, 1),
    ]


def test_return_visit_window_is_one_to_thirty_days_after_procedure(spark, group_codes):
    procedures = [service(day, hcpcs="10") for day in (-1, 0, 0, 20, 30)]
    rates_df = compute_return_rates(
        make_grouped_lines(spark, [*procedures, service(30, pos="23")]), group_codes
    )
    assert values(rates_df) == [("10", 4, 2, 0.5, 20)]


def test_members_with_equal_spend_have_same_rank(spark):
    spend = {"a": 50, "b": 20, "c": 20, "d": 10, "refunded": -5}
    rows = [
        service(member_id=member_id, paid=paid) for member_id, paid in spend.items()
    ]
    ranked_df = rank_members_by_spend(make_grouped_lines(spark, rows))
    expected = [(1, 25, 0.5), (2, 50, 0.9), (2, 50, 0.9), (4, 100, 1)]
    assert values(ranked_df, "place", "top_percent", "cumulative_share") == expected


def test_relative_weights_adjust_for_provider_price_level(spark):
    charges = [("cheap", "10", 10)] * 3 + [("cheap", "20", 20), ("dear", "10", 50)]
    charges += [("dear", "20", 100)] * 3
    rows = [
        service(providerid=provider, hcpcs=group, billed=billed)
        for provider, group, billed in charges
    ]
    weights = dict(
        values(
            compute_relative_weights(make_grouped_lines(spark, rows)),
            "finalgroup",
            "weight",
        )
    )
    assert weights == pytest.approx({"10": 2 / 3, "20": 4 / 3}, rel=1e-4)


def test_cost_change_is_decomposed_into_volume_mix_and_price(spark, group_codes):
    prior_year_rows = [service(hcpcs="10", allowed=10), service(hcpcs="30", allowed=30)]
    current_year_rows = [
        service(365, hcpcs=group, allowed=3 * int(group))
        for group in ["10"] + ["30"] * 3
    ]
    new_group_row = service(365, hcpcs="50")
    factors_df = compute_cost_change_factors(
        make_grouped_lines(
            spark, [*prior_year_rows, *current_year_rows, new_group_row]
        ),
        group_codes,
    )
    assert values(factors_df) == [("Line 1", 2017, 2, 40, 300, 2, 1.25, 3)]


def test_ultimate_paid_is_projected_from_historical_runout(spark):
    payments = [
        (1, 1, 100),
        (1, 2, 100),
        (1, 3, 50),
        (2, 2, 40),
        (2, 3, 40),
        (3, 3, 10),
        (3, 2, 7),
    ]
    rows = [
        service(
            fromdate=date(2016, service_month, 9),
            received_at=datetime(2016, received_month, 1, tzinfo=UTC),
            paid=paid,
        )
        for service_month, received_month, paid in payments
    ]
    estimates_df = estimate_ultimate_paid(
        build_lag_triangle(make_grouped_lines(spark, rows))
    ).drop("service_month")
    assert values(estimates_df) == [(0, 10, 25, 15), (1, 80, 100, 20), (2, 250, 250, 0)]


def test_each_line_has_one_outcome_and_unmatched_keys_are_orphans(spark):
    rows = [
        answer(1, "1;2;3;x;x", "10;999;"),
        answer(2, "4", "10", claimprocessedflag=None),
        answer(3, ";" * 450 + "5", "10"),
    ]
    lines_df = make_grouped_lines(spark, map(line, range(1, 7)))
    responses_df = table(spark, "grouped_claims", rows)
    outcomes = [
        "grouped",
        "unassigned",
        "no_code",
        "refused",
        "over_cap",
        "not_returned",
    ]
    expected = sorted([("orphan", 1, 0), *((outcome, 1, 80) for outcome in outcomes)])
    assert (
        values(summarize_line_outcomes(lines_df, responses_df).drop("service_month"))
        == expected
    )


def test_repricing_preserves_sign_of_reversal_line(spark):
    lines_df = make_grouped_lines(
        spark, [line(1), line(2, allowed=Decimal(-30)), line(3)]
    )
    response = answer(
        1, "1;2;3", "10;10;10", itemtotalpayment="90;20;n/a", itempackagingflag="0;1;1"
    )
    claims_df = compute_repriced_claims(
        lines_df, table(spark, "grouped_claims", [response])
    )
    assert values(claims_df) == [("M1", "C1", 3, 2, 70, 70, 0, -30, 0)]


def test_visit_main_line_is_first_line_with_max_weight(spark):
    item_fields = {"itemvisitid": "1;1;1;02", "itemadjustedgroupweight": "x;2;2.0;9"}
    row = answer(1, "a;b;c;d", "10;20;30;40", visittotalpayment="5.005;", **item_fields)
    visits_df = extract_visits(table(spark, "grouped_claims", [row, row]))
    expected = [(1, 3, Decimal("5.01"), "b"), (2, 0, None, None)]
    assert (
        values(visits_df, "visit_no", "line_count", "payment", "main_key") == expected
    )
