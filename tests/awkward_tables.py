"""Random test tables with nulls, ties, duplicates and hot keys.

All data is synthetic, and the malformed text is intentional. Values are drawn from small pools so
that rows collide far more often than in real data.
"""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from claimloom.sources.schema_files import short_answer_schema
from tests.rows import PROCEDURES

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "p1",
    " P1 ",
    "a;b",
    "x,y",
    '"q"',
    "a\nb",
    "c\r\n",
    "\\",
    "#",
    "%41",
    "€é",
]
_EDGE_CASE_STRINGS += ["中", "😀", "\uffee", "XX", "0", "NULL"]
_EDGE_CASE_NUMBERS = [
    "",
    " 1",
    "+1",
    "1e3",
    "1.",
    ".5",
    "NaN",
    "-0",
    "0.005",
    "-2.675",
    "٣",
    "9" * 40,
]
_EDGE_CASE_NUMBERS += ["9999999999.995", "007", "1.00005", "1\n"]
_EDGE_CASE_FLOATS = [
    0.125,
    -0.125,
    -0.001,
    2.675,
    1e10,
    -3e15,
    float("nan"),
    float("inf"),
]
_EDGE_CASE_DATES = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1900, 1, 1),
    date(9999, 12, 31),
]
_MEMBERS = [f"M{number}" for number in range(12)] + ["UNMATCHED", "", 'M,"1"\n', "中"]
_PROVIDERS = [f"V{number}" for number in range(14)]
_GROUPS = [str(10 * number) for number in range(1, 13)] + ["0", "999"]
_DIAGNOSES = ["D100", "D101", "E200", "E2"]
_NEW_YEAR = datetime(2017, 1, 1, tzinfo=UTC)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table that scales with claim volume."""
    generator = _RandomRowGenerator(seed)
    keys = [-(2**63), -5, 0, 2**63 - 1, *generator.sample(range(1, 400_000), 2000)]
    lines = [generator.line(key) for key in keys]
    for row in lines[-700:]:
        from_date = generator.choice([date(2016, 5, 1)] * 5 + [date(2016, 4, 1), None])
        row |= {
            "member_id": "M1",
            "claimid": "huge",
            "fromdate": from_date,
            "icddiag1": "D100",
        }
        row["hcpcs"] = generator.choice(PROCEDURES)
    lines[100:160] = [
        lines[-1] | {"sequencenumber": key, "claimid": "C1"} for key in keys[100:160]
    ]
    return {
        "claim_lines": lines,
        "members": generator.with_copies(
            [generator.member(member_id) for member_id in _MEMBERS[1:]]
        ),
        "line_changes": generator.with_copies(
            [generator.change(n, keys) for n in range(300)]
        ),
        "claim_replacements": generator.with_copies(
            [generator.notice(n) for n in range(200)]
        ),
        "submitted_claims": [generator.submission(n) for n in range(120)],
        "grouped_claims": generator.with_copies(
            [generator.answer(n, keys) for n in range(600)]
        ),
        "grouper_records": [generator.record(n, keys) for n in range(300)],
    }


class _RandomRowGenerator(Random):
    def mostly(self, default, edge_cases=_EDGE_CASE_STRINGS, share=0.1):
        return (
            self.choice([None, self.choice(edge_cases)])
            if self.random() < share
            else default
        )

    def skewed(self, pool):
        return pool[1] if self.random() < 1 / 3 else self.choice(pool)

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * 25
        self.shuffle(rows)
        return rows

    def day(self):
        start = self.choice([date(2015, 12, 28), date(2016, 2, 26), date(2016, 12, 29)])
        return start + timedelta(
            days=self.choice([0, 1, 2, 3, 4, 5, 6, 7, 30, 31, 37, 38, 400])
        )

    def instant(self):
        days = self.choice([-370, -300, -7, -1, 0, 7, 8, 91, 365, 366])
        minutes = self.choice([0, 29, 30, 60, 91, 500])
        micros = self.choice([0, 0, 1, -1])
        return _NEW_YEAR + timedelta(days=days, minutes=minutes, microseconds=micros)

    def money(self):
        default_cents = self.choice(
            [1000, 1000, -1000, 2550, self.randrange(1, 90_000)]
        )
        cents = self.mostly(
            default_cents, [0, 1, -1, 999_999_999_999, -999_999_999_999], 0.06
        )
        return None if cents is None else Decimal(cents).scaleb(-2)

    def items(self, count, pool, edge_cases=_EDGE_CASE_STRINGS):
        count = self.mostly(count, [count - 1, count + 1], 0.04)
        edge_case_rate = 0.05 if (count or 0) < 10 else 0
        items = [
            self.mostly(self.choice(pool), edge_cases, edge_case_rate) or ""
            for _ in range(count or 0)
        ]
        return None if count is None else ";".join(items)

    def item_count(self):
        return (
            self.choice([449, 450, 451, 1000])
            if self.random() < 0.03
            else self.randint(1, 5)
        )

    def member(self, member_id):
        dob = self.mostly(date(self.randint(1930, 2016), 12, 31), _EDGE_CASE_DATES, 0.4)
        dob = date(1970, 1, 1) if member_id == "M1" else dob
        return {"member_id": member_id, "gender": self.choice("FFMMUf"), "dob": dob}

    def line(self, key):
        pools = {
            "member_id": _MEMBERS,
            "claimid": [f"C{number}" for number in range(40)],
            "providerid": _PROVIDERS,
            "hcpcs": PROCEDURES,
            "line_class": ["P1", "O1", "I1", "o1"],
            "pos": ["11", "22", "23"],
            "revcode": ["0450", "+12", " 7\t", "2147483648", "1.0"],
            "icdversion": ["09", "10"],
            "billtype": ["111", "131"],
            "dischargestatus": ["20", "01"],
            "providerzip": ["01234-5678", "01234"],
            "modifier": ["25", None],
            "modifier2": [None, None],
            **{
                f"icddiag{slot}": _DIAGNOSES + [None] * (slot - 1)
                for slot in range(1, 6)
            },
            **{f"poa{slot}": list("YNUW10y") for slot in range(1, 6)},
        }
        return {
            "sequencenumber": key,
            **{name: self.mostly(self.skewed(pool)) for name, pool in pools.items()},
            **{
                n: self.money()
                for n in ("paid", "allowed", "billed", "patientpay", "mr_paid")
            },
            "units": self.mostly(
                Decimal(1), [Decimal(u) for u in ("0", "-1", "0.1", "8")], 0.3
            ),
            "operating_id": self.mostly(None, ["", *map(str, range(12))], 0.03),
            "fromdate": self.mostly(self.day(), _EDGE_CASE_DATES[2:3], 0.02),
            "claim_fromdate": self.mostly(self.day(), _EDGE_CASE_DATES),
            "claim_todate": self.mostly(self.day(), _EDGE_CASE_DATES),
            "received_at": self.instant(),
        }

    def change(self, change_id, keys):
        key = self.skewed([*keys[:150], *keys[-20:], *range(500_000, 500_020)])
        header = {"change_id": change_id, "change_type": self.choice("IUUDd")}
        return header | {"changed_at": self.instant()} | self.line(key)

    def notice(self, notice_id):
        claim_number = self.randrange(40)
        prior_number = self.choice(
            [claim_number - 1, claim_number - 1, 0, self.randrange(40)]
        )
        return {
            "notice_id": notice_id,
            "member_id": self.mostly(self.skewed(_MEMBERS[:3])),
            "claimid": self.mostly(f"C{claim_number}"),
            "prior_claimid": self.mostly(f"C{prior_number}"),
            "noticed_at": self.instant(),
        }

    def submission(self, submission_id):
        count = self.item_count()
        malformed_dates = [
            "2016-02-30",
            "2016-2-3",
            "0000-01-01",
            "2016-02-29 ",
            "2016",
        ]
        return {
            "submission_id": submission_id,
            "submitted_at": self.instant(),
            "medicalrecordnumber": self.items(count, ["k1", *map(str, range(60))]),
            "procedurehcpcs": self.items(count, PROCEDURES),
            "itemmodifier1": self.items(count, ["25", ""]),
            "itemunitsofservice": self.items(
                count, ["1.0", "2.25"], _EDGE_CASE_NUMBERS
            ),
            "itemcharges": self.items(count, ["10.00", "5"], _EDGE_CASE_NUMBERS),
            "itemservicedate": self.items(count, ["2016-02-29"], malformed_dates),
            "itemprofessionalserviceflag": self.items(count, ["0", "1"]),
            "principaldiagnosis": self.mostly("D100", share=0.2),
            "secondarydiagnosis": self.items(self.choice([1, 6, 26]), _DIAGNOSES),
            "principaldiagnosispoa": self.mostly("1"),
            "secondarydiagnosispoa": self.items(
                self.choice([1, 6, 26]), list("YNUW10y")
            ),
            "patientname": self.mostly("Test Patient", share=0.8),
            "patientid": self.mostly("S1", share=0.5),
            "admitdate": self.mostly(self.day(), _EDGE_CASE_DATES, 0.3),
            "birthdate": self.mostly(self.day(), _EDGE_CASE_DATES, 0.3),
            "totalcharges": self.mostly(12.34, _EDGE_CASE_FLOATS, 0.7),
        }

    def answer(self, result_id, keys):
        count = self.item_count()
        result_count = min(count, 450)
        line_keys = [str(self.skewed(keys)) for _ in range(2 * count)]
        malformed_keys = [
            "0" + line_keys[0],
            "+" + line_keys[0],
            line_keys[0] + " ",
            "-0",
            "x",
            "9" * 20,
        ]
        return {
            "result_id": result_id,
            "grouped_at": self.instant(),
            "medicalrecordnumber": self.items(count, line_keys, malformed_keys),
            "nationalprovideridentifier": self.mostly(self.skewed(_PROVIDERS)),
            "patientid": self.mostly(self.skewed(_MEMBERS)),
            "admitdate": self.mostly(self.day(), _EDGE_CASE_DATES),
            "claimprocessedflag": self.mostly(0, [1, 5, -1], 0.3),
            "claimedits": self.mostly(
                None, ["00010001", "0001 02", "a\nb😀😀", ""], 0.6
            ),
            "itemvisitid": self.items(result_count, ["1", "1", "2", "01"]),
            "itemfinalgroup": self.items(result_count, _GROUPS),
            "itemfinalgrouptype": self.items(result_count, ["1", "2", "3"]),
            "itemfinalgroupcategory": self.items(result_count, ["01", "02", "04"]),
            "itempackagingflag": self.items(result_count, ["0", "1"]),
            "itemmultiprocdiscountingflag": self.items(result_count, ["0", "1"]),
            "itemadjustedgroupweight": self.items(
                result_count, ["0", "1.25", "3"], _EDGE_CASE_NUMBERS
            ),
            "itemtotalpayment": self.items(result_count, ["10.00"], _EDGE_CASE_NUMBERS),
            "visitadjustedgroupweight": self.items(2, ["1.25"], _EDGE_CASE_NUMBERS),
            "visittotalpayment": self.items(
                2, [str(5 * result_count)], _EDGE_CASE_NUMBERS
            ),
            "totalpayment": self.mostly(10.0 * result_count, _EDGE_CASE_FLOATS, 0.3),
        }

    def record(self, record_id, keys):
        fields = self.answer(record_id, keys)
        if self.random() < 0.15:
            fields[self.choice(["numvisits", "totalpayment"])] = self.choice(
                _EDGE_CASE_NUMBERS
            )
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            map(fields.get, short_answer_schema().names)
        )
        text = buffer.getvalue().removesuffix("\r\n")
        malformed_records = [
            text + "\r",
            text + "\r\r",
            text + ",",
            text[:-9],
            '"' + text,
            'x"' + text,
        ]
        text = self.mostly(text, malformed_records, 0.25) or ""
        return {
            "record_id": record_id,
            "written_at": self.instant(),
            "record_text": text,
        }
