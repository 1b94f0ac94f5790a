"""Tests that compare job output on small inputs with hand-calculated results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from claimloom.catalog import JOBS
from claimloom.operators.listings import LINE_CODES_SETTING
from claimloom.session import with_settings
from claimloom.sources.schema_files import short_answer_schema
from tests.rows import (
    DAY,
    NOON,
    answer,
    change,
    line,
    member,
    submission,
    values,
    write_data_folder,
)

DEFAULT_ERROR_DESCRIPTION = "Claim could not be processed"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_data_folder(tmp_path, **tables))


def build_grouped_lines_and_results(*line_specs):
    """Build claim lines and their grouper results from (group, field overrides) pairs."""
    lines, results = [], []
    for key, (group, overrides) in enumerate(line_specs):
        amounts = {
            name: Decimal(v) for name, v in overrides.items() if isinstance(v, int)
        }
        lines.append(line(key) | overrides | amounts)
        weight = {"itemadjustedgroupweight": overrides.get("weight")}
        results += [answer(key, str(key), group, **weight)] if group else []
    return {"claim_lines": lines, "grouped_claims": results}


def build_delimited_list(count):
    return ";".join(["1"] * count)


def test_diagnoses_stay_aligned_with_poa_flags_across_gaps(run):
    first_line = line(
        1, icddiag3="", icddiag5="D100", poa1="1", poa2="Y", poa3="y", poa5="W"
    )
    rows = [line(2, icddiag2="later"), first_line, line(3, claimid="C2", icddiag1=None)]
    diagnoses_df = run("aligned_diagnoses", claim_lines=rows)
    assert values(
        diagnoses_df, "slot", "diagnosis", "poa", "secondary_no", "repeated"
    ) == [
        (1, "D100", "Y", None, False),
        (3, "", "N", 1, False),
        (5, "D100", "W", 2, True),
    ]


def test_version_shift_counts_keys_present_in_both_versions(run):
    old_results = [
        answer(1, "a", "30"),
        answer(2, "a;b;c;d", "10;10;10;20", itemtotalpayment="1;2;x;4"),
    ]
    new_result = answer(0, "a;b;c;e", "10;10;;10", itemtotalpayment="5;6;7;8")
    text = ",".join(
        str(new_result.get(name, "")) for name in short_answer_schema().names
    )
    records = [{"record_id": 1, "written_at": NOON, "record_text": text}]
    shift_df = run("version_shift", grouped_claims=old_results, grouper_records=records)
    assert values(shift_df) == [
        ("10", "0", 1, 0, 7, 1 / 3),
        ("10", "10", 2, 3, 11, 2 / 3),
    ]


def test_short_list_is_capped_at_450_and_mismatched_at_449(run):
    lengths = [(451, 450), (451, 449), (450, 450)]
    rows = [
        answer(n, build_delimited_list(num_keys), build_delimited_list(num_codes))
        for n, (num_keys, num_codes) in enumerate(lengths)
    ]
    rows.append(answer(3, "", None))
    assert values(run("list_length_violations", grouped_claims=rows * 2)) == [
        (0, 451, 450, 450, 450, "capped", 1),
        (1, 451, 449, 449, 449, "mismatch", 2),
        (3, 1, 0, 0, 0, "mismatch", 1),
    ]


def test_payment_balance_tolerance_is_half_a_cent(run):
    cases = [
        ("1;2", "3", 3.005),
        ("1;2", "3", 3.006),
        ("1;;2", "3", 3),
        ("1;2", "2.99", None),
    ]
    columns = ("itemtotalpayment", "visittotalpayment", "totalpayment")
    rows = [
        answer(n, "a", "10", **dict(zip(columns, case))) for n, case in enumerate(cases)
    ]
    rows.append(rows[3] | {"result_id": 4, "claimprocessedflag": 5})
    assert values(
        run("payment_balance", grouped_claims=rows * 2).drop("totalpayment")
    ) == [
        (1, 3, 3, 0, True, False),
        (2, 3, 3, 1, True, True),
        (3, 3, Decimal("2.99"), 0, False, False),
    ]


def test_edit_codes_are_split_every_four_chars_and_counted_once_per_result(run):
    edits = [("00010001", 0), ("000102", 3), ("", 3), ("0001", None)]
    rows = [
        answer(n, "", "", claimedits=e, claimprocessedflag=f)
        for n, (e, f) in enumerate(edits)
    ]
    counts_df = run("edit_code_counts", grouped_claims=rows + rows[:1])
    assert values(counts_df) == [(None, "0001", 3, 1, 0.75), (None, "02", 1, 1, 0.25)]


def test_unknown_combination_of_known_codes_is_a_lookup_miss(run):
    codes = {"itemfinalgrouptype": "2;1;1", "itemfinalgroupcategory": "02;02;02"}
    rows = [answer(1, "a", "10;10;10;", **codes)] * 2 + [
        answer(2, "a", "10;10", **codes)
    ]
    assert values(run("lookup_misses", grouped_claims=rows).drop("first_seen")) == [
        ("", "0", "0", False, False, False, False, 1, 1),
        ("10", "1", "02", False, True, True, True, 3, 2),
    ]


def test_unassigned_share_excludes_unprocessed_lines(run):
    unnormalized = {"hcpcs": " p2 "}
    tables = build_grouped_lines_and_results(
        ("999", unnormalized),
        ("999", unnormalized | {"providerid": None, "paid": None}),
        ("10", unnormalized),
        (None, unnormalized),
        ("999", {"hcpcs": None}),
        ("10", {}),
    )
    actual = values(run("unassigned_procedures", **tables))
    assert actual == [(" p2 ", 2, 80, 1, 2 / 3, "20"), ("XX", 1, 80, 1, 1.0, None)]


def test_null_on_the_first_line_is_a_header_conflict(run):
    rows = [
        line(key, billtype=bill_type)
        for key, bill_type in enumerate([None, "131", "111", None])
    ]
    conflicts_df = run("header_conflicts", claim_lines=[*rows, line(9, claimid="C2")])
    assert values(conflicts_df) == [("M1", "C1", "billtype", 3, None, "131", 2)]


def test_poa_audit_distinguishes_explicit_n_from_default(run):
    audit_df = run(
        "poa_value_audit", claim_lines=[line(1, poa1="1", poa2="N", poa3="y", poa4="1")]
    )
    assert values(audit_df.drop("providerid")) == [
        (None, "N", True, 1, 0, 1),
        ("1", "Y", False, 2, 1, 1),
        ("N", "N", False, 1, 0, 1),
        ("y", "N", True, 1, 0, 1),
    ]


def test_claim_in_two_groups_counts_once_in_their_subtotal(run):
    tables = build_grouped_lines_and_results(
        ("10", {}), ("40", {"paid": -30}), (None, {"member_id": None, "paid": None})
    )
    assert values(
        run("spend_by_group_rollup", **tables).filter("grain != 'category'")
    ) == [
        ("group", "0", "0", "0", 1, 1, 0, 0, 100),
        ("group", "2", "01", "40", 1, 1, 1, -30, 100),
        ("group", "2", "02", "10", 1, 1, 1, 80, 100),
        ("total", None, None, None, 3, 2, 1, 50, 300),
        ("type", "0", None, None, 1, 1, 0, 0, 100),
        ("type", "2", None, None, 2, 1, 1, 50, 200),
    ]


def test_reports_can_read_groups_from_precomputed_table(spark, run, tmp_path):
    tables = build_grouped_lines_and_results(("10", {}), ("40", {}), (None, {}))
    expected = values(run("spend_by_group_rollup", **tables))
    JOBS["latest_line_groups"](spark, str(tmp_path), f"{tmp_path}/codes")
    with with_settings(
        spark, {LINE_CODES_SETTING: f"{tmp_path}/codes/line_level.parquet"}
    ):
        assert (
            values(run("spend_by_group_rollup", claim_lines=tables["claim_lines"]))
            == expected
        )


def test_rolling_year_includes_only_last_12_months(run):
    paid_by_date = {
        date(2015, 1, 31): 5,
        date(2015, 12, 1): 7,
        date(2016, 1, 1): 11,
        None: 13,
    }
    tables = build_grouped_lines_and_results(
        *(("10", {"fromdate": day, "paid": paid}) for day, paid in paid_by_date.items())
    )
    months = values(run("service_line_trend", **tables).drop("service_line"))
    assert len(months) == 13 and months[1] == (date(2015, 2, 1), 0, 0, 5, None)
    assert months[11:] == [
        (date(2015, 12, 1), 1, 7, 12, None),
        (date(2016, 1, 1), 1, 11, 18, 5),
    ]


def test_rejected_rerun_excludes_line_from_case_mix(run):
    def make_weighted_result(result_id, provider, keys, visits, weights):
        fields = {"nationalprovideridentifier": provider, "admitdate": DAY}
        return answer(
            result_id,
            keys,
            "10",
            itemvisitid=visits,
            itemadjustedgroupweight=weights,
            **fields,
        )

    rows = [make_weighted_result(1, "A", "a;b;c;d", "1;1;2;3", "1;2;3;9")]
    rows += [
        make_weighted_result(2, "B", "e;f", "1;2", "6;x"),
        answer(3, "d", "0", claimprocessedflag=5),
    ]
    case_mix = values(run("provider_case_mix", grouped_claims=rows))
    assert case_mix == [("A", 2016, 2, 6, 3.0, 0.75), ("B", 2016, 1, 6, 6.0, 1.5)]


def test_prices_are_compared_within_a_group_and_year(run):
    tables = build_grouped_lines_and_results(
        ("10", {"allowed": 100}),
        ("10", {"allowed": 300, "providerid": "V2", "fromdate": date(2016, 12, 31)}),
        ("10", {"allowed": 50, "providerid": "V2", "fromdate": date(2017, 1, 1)}),
        ("10", {"allowed": 0}),
        ("999", {}),
    )
    price_index = values(run("provider_price_index", **tables))
    assert price_index == [("V1", 1, 100, 200.0, 0.5), ("V2", 2, 350, 250.0, 1.4)]


def test_top_groups_break_ties_by_lexicographic_code_order(run):
    paid_by_group = {"10": 40, "20": 30, "30": 12, "40": 8, "90": 5, "110": 5, None: 99}
    tables = build_grouped_lines_and_results(
        *((group, {"paid": amount}) for group, amount in paid_by_group.items())
    )
    top_groups = values(run("top_groups_per_provider", **tables).drop("providerid"))
    assert [row[1] for row in top_groups] == ["10", "20", "30", "40", "110"]
    assert top_groups[4] == (5, "110", DEFAULT_ERROR_DESCRIPTION, 1, 5, 0.05)


def test_age_bands_change_at_exactly_eighteen_years(run):
    # Eighteen years of 365.25 days are 6,574.5 days.
    adult_dob, minor_dob = (
        date(2016, 12, 31) - timedelta(days) for days in (6575, 6574)
    )
    members = [
        member("M1", dob=adult_dob),
        member("M2", dob=adult_dob),
        member("M3", dob=minor_dob, gender="f"),
    ]
    tables = build_grouped_lines_and_results(
        *(
            ("10", {"member_id": member_id})
            for member_id in ("M1", "M1", "M3", "unknown")
        )
    )
    assert values(run("use_by_age_and_sex", members=members * 2, **tables)) == [
        (2016, "0-17", "U", "Line 1", 1, 1, 1000.0, 80),
        (2016, "18-44", "F", "Line 1", 2, 1, 1000.0, 160),
    ]


def test_lines_without_a_type_count_as_other_spend(run):
    tables = build_grouped_lines_and_results(
        ("10", {"paid": 7}),
        ("30", {"paid": -2, "providerid": None}),
        ("110", {"paid": 4, "fromdate": date(2016, 12, 31)}),
        ("10", {"member_id": "UNMATCHED"}),
    )
    profile = values(run("member_year_profile", **tables))
    assert profile == [("M1", 2016, 2, 1, -2, 7, 0, 0, 0, 0, 0, 4, 9)]


def test_pair_at_exactly_minimum_support_is_frequent(run):
    codes = ["P1"] * 2996 + ["P2"] * 3 + ["P3", None]
    rows = [line(key, hcpcs=code) for key, code in enumerate(codes)]
    actual = values(run("frequent_diagnosis_procedures", claim_lines=rows))
    assert actual == [("D100", "P1", 2996, 3000), ("D100", "P2", 3, 3000)]


def test_neutral_rate_is_minimum_rate_that_meets_budget(run):
    def make_line_spec(provider, year, weight):
        return "10", {
            "providerid": provider,
            "fromdate": date(year, 1, 1),
            "weight": weight,
        }

    # In 2016 every rate from 27.5 to 90 pays 200. In 2017 only C is between its floor and cap.
    line_specs = [
        make_line_spec("A", 2016, "4"),
        make_line_spec("B", 2016, "1"),
        make_line_spec("Z", 2016, "0"),
    ]
    line_specs += [
        make_line_spec("A", 2017, "4"),
        make_line_spec("B", 2017, "1"),
        make_line_spec("C", 2017, "2"),
    ]
    rates_df = run(
        "budget_neutral_rates", **build_grouped_lines_and_results(*line_specs)
    )
    assert values(rates_df, "service_year", "providerid", "base_rate", "payment") == [
        (2016, "A", 27.5, 110),
        (2016, "B", 27.5, 90),
        (2017, "A", 50, 110),
        (2017, "B", 50, 90),
        (2017, "C", 50, 100),
    ]


def test_place_of_service_needs_ten_cases_to_set_lowest_cost(run):
    line_specs = [("10", {"member_id": f"M{n}", "pos": "22"}) for n in range(10)]
    line_specs += [
        ("10", {"member_id": f"N{n}", "pos": "11", "allowed": 60}) for n in range(9)
    ]
    line_specs += [
        ("40", {"line_class": "P1", "pos": "11"}),
        ("10", {"line_class": "I1"}),
    ]
    assert values(
        run("site_of_service_costs", **build_grouped_lines_and_results(*line_specs))
    ) == [
        ("10", "11", 9, 540, 0, 60.0, 110.0),
        ("10", "22", 10, 1000, 100, 110.0, 110.0),
    ]


def test_streamed_claim_is_grouped_up_to_450_lines(run):
    oversized_claim = submission(
        1,
        medicalrecordnumber=build_delimited_list(451),
        procedurehcpcs=";".join(["P1"] * 449),
    )
    rows = [
        oversized_claim,
        submission(2, medicalrecordnumber=""),
        submission(3, birthdate=None),
    ]
    lines_df = run("stream_group_claims", submitted_claims=rows)
    actual = values(lines_df, "submission_id", "item_no", "finalgroup")
    assert actual[448:] == [
        (1, 449, "10"),
        (1, 450, "999"),
        (1, 451, "0"),
        (3, 1, "0"),
        (3, 2, "0"),
    ]


def test_diagnosis_comes_from_first_line_even_when_a_year_late(run):
    late_line = line(
        9, hcpcs=None, icddiag1=None, mr_paid=None, received_at=NOON + timedelta(365)
    )
    claims_df = run(
        "stream_claim_assembly", claim_lines=[line(10), line(11, hcpcs="P2"), late_line]
    )
    expected = ("M1", "C1", 3, "9;10;11", "XX;P1;P2", None, DAY, DAY, 160)
    assert values(claims_df.drop("last_received")) == [expected]


def test_stale_update_does_not_restore_deleted_line_and_change_id_breaks_ties(run):
    late_update = change(1, "U", 1, received_at=NOON + timedelta(30))
    tied_updates = [change(n, "U", 2, changed_at=NOON, hcpcs=f"P{n}") for n in (4, 3)]
    current_df = run(
        "stream_line_changes",
        line_changes=[change(2, "D", 1), *tied_updates, late_update] * 2,
    )
    actual = values(
        current_df, "sequencenumber", "change_id", "deleted", "hcpcs", "change_count"
    )
    assert actual == [(1, 2, True, None, 2), (2, 4, False, "P4", 2)]


def test_rejection_rate_of_exactly_15_percent_does_not_alert(run):
    midnight = datetime(2016, 3, 10, tzinfo=UTC)
    timestamps = [midnight] * 20 + [
        midnight + timedelta(7, microseconds=-1),
        midnight + timedelta(7),
    ]
    rows = [
        answer(n, "a", "10", grouped_at=ts, claimprocessedflag=5 if n >= 17 else None)
        for n, ts in enumerate(timestamps)
    ]
    windows = values(
        run("stream_refusal_alerts", grouped_claims=rows * 2).drop("refused_share")
    )
    assert len(windows) == 14 and windows[5:8] == [
        (date(2016, 3, 9), 20, 3, False),
        (date(2016, 3, 10), 21, 4, True),
        (date(2016, 3, 11), 2, 2, False),
    ]


def test_result_at_exactly_168_hours_is_not_overdue(run):
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    delays = [
        ("1", week),
        ("2", week + microsecond),
        ("2;3", -microsecond),
        ("3", 0 * microsecond),
        ("3;02", microsecond),
    ]
    rows = [
        answer(n, keys, "10", grouped_at=NOON + delay)
        for n, (keys, delay) in enumerate(delays)
    ]
    latency_df = run(
        "stream_answer_latency", claim_lines=map(line, (1, 2, 3)), grouped_claims=rows
    )
    assert values(
        latency_df, "sequencenumber", "result_id", "wait_seconds", "overdue"
    ) == [
        (1, 0, 168 * 3600, False),
        (2, None, None, True),
        (3, 3, 0, False),
    ]
