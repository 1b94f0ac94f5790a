"""Tests for claim line corrections, reversals, replacements and validation."""

from datetime import date
from decimal import Decimal

import pytest
from claimloom.plans.corrections.final_lines import final_claim_lines
from claimloom.plans.corrections.line_changes import (
    apply_line_changes,
    restate_months,
    write_by_month,
)
from claimloom.plans.corrections.reversals import match_reversals
from claimloom.plans.quality.lines import validate_and_quarantine_lines
from claimloom.sources.stored_table import VersionedTable
from tests.rows import NOON, change, line, member, table, values, write_data_folder


def test_applies_latest_change_per_line_and_is_idempotent(spark, tmp_path):
    changes = [
        change(2, "U", 1, hcpcs=None),
        change(1, "D", 1),
        change(3, "D", 2),
        change(4, "D", 8),
        change(5, "U", 9, hcpcs="P9"),
    ]
    data_dir = write_data_folder(
        tmp_path, claim_lines=map(line, (1, 2, 3)), line_changes=changes
    )
    for _ in range(2):
        lines = apply_line_changes(spark, data_dir, f"{tmp_path}/out")
        assert values(lines, "sequencenumber", "hcpcs") == [
            (1, None),
            (3, "P1"),
            (9, "P9"),
        ]


def test_rewrites_only_affected_month_partitions(spark, tmp_path):
    days = [date(2016, 1, 5), date(2016, 2, 5), date(2016, 3, 5), None]
    target = VersionedTable(spark, tmp_path)
    rows = [line(key, fromdate=day) for key, day in enumerate(days)]
    write_by_month(target, table(spark, "claim_lines", rows))
    old_paths = target.parts
    mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}

    changes = table(spark, "line_changes", [change(1, "U", 1, fromdate=None)])
    assert restate_months(target, changes) == ["2016-02-01", "undated"]
    assert set(target.parts) == {"2016-01-01", "2016-03-01", "undated"}
    assert {name for name, path in target.parts.items() if path != old_paths[name]} == {
        "undated"
    }
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items())
    assert values(target.read(["undated"]), "sequencenumber") == [(1,), (3,)]


def test_each_charge_is_reversed_at_most_once(spark, tmp_path):
    amounts = [-80, 80, 80, -80, -80, 50, 0]
    rows = [line(key, paid=Decimal(amount)) for key, amount in enumerate(amounts)]
    pairs = match_reversals(
        spark, write_data_folder(tmp_path, claim_lines=rows), f"{tmp_path}/out"
    )
    assert values(pairs, "sequencenumber", "cancelled_line") == [
        (0, 1),
        (3, 2),
        (4, None),
    ]
    net_df = spark.read.parquet(f"{tmp_path}/out/net_lines.parquet")
    assert values(net_df, "sequencenumber") == [(4,), (5,), (6,)]


def test_final_lines_exclude_replaced_claims_and_ignore_self_references(
    spark, tmp_path
):
    claims = ["first", "second", "third", "third", "loop", "other"]
    replacements = [("second", "first"), ("third", "second"), ("loop", "loop")]
    notices = [
        {
            "notice_id": n,
            "member_id": "M1",
            "claimid": c,
            "prior_claimid": p,
            "noticed_at": NOON,
        }
        for n, (c, p) in enumerate(replacements)
    ]
    data_dir = write_data_folder(
        tmp_path,
        claim_lines=[line(key, claimid=claim) for key, claim in enumerate(claims)],
        claim_replacements=notices,
        line_changes=[change(1, "I", 9, claimid="third", paid=Decimal(-80))],
    )
    assert values(final_claim_lines(spark, data_dir), "sequencenumber") == [
        (3,),
        (4,),
        (5,),
    ]


def test_keeps_one_claim_per_replacement_cycle(spark, tmp_path):
    # Each pair is (claim, replaced claim), ordered from oldest to newest notice.
    replacements = ["AA", "BA", "CB", "DE", "FD", "EF", "GH", "HG", "IG"]
    notices = [
        {
            "notice_id": n,
            "member_id": "M1",
            "claimid": c,
            "prior_claimid": p,
            "noticed_at": NOON,
        }
        for n, (c, p) in enumerate(replacements)
    ]
    lines = [line(key, claimid=claim) for key, claim in enumerate("ABCDEFGHI")]
    data_dir = write_data_folder(
        tmp_path, claim_lines=lines, claim_replacements=notices
    )
    assert values(final_claim_lines(spark, data_dir), "claimid") == [
        ("C",),
        ("E",),
        ("I",),
    ]


def test_quarantines_entire_claim_if_any_line_is_invalid(spark, tmp_path):
    rows = [
        line(1),
        line(2, modifier="a;b"),
        line(3, claimid="C2"),
        line(4, claimid=None),
    ]
    lines = table(spark, "claim_lines", rows)
    members = table(spark, "members", [member()] * 2)
    errors, accepted, quarantined = validate_and_quarantine_lines(
        lines, members, str(tmp_path)
    )
    assert values(errors, "sequencenumber", "problem") == [
        (2, "delimiter"),
        (4, "no_claim_key"),
    ]
    assert values(accepted) == values(lines.filter("sequencenumber = 3"))
    assert values(quarantined) == values(lines.filter("sequencenumber <> 3"))
