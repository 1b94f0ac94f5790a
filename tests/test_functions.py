"""Tests for column expressions against the standard library and hand-written cases."""

import csv
import io
import struct
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, FloatType, IntegerType

from claimloom.functions.charsets import (
    escape_keys,
    replace_unencodable,
    unescape_keys,
    encode_windows_1252,
)
from claimloom.functions.csv_text import (
    parse_csv_record,
    record_text,
    format_two_decimals,
)
from claimloom.functions.dates import age_in_years, utc_date
from claimloom.functions.diagnoses import (
    build_diagnosis_fields,
    find_numbered_columns,
    poa_flag,
)
from claimloom.functions.lists import item_count, items
from claimloom.functions.parsing import PAYMENT_TYPE, parse_line_number, try_parse

_TRICKY_CHARACTERS = 'a ",;#%+\\\r\n\t\0é€\x81中😀'


def evaluate(spark, expression, inputs, data_type="string"):
    """Evaluate an expression with the inputs as column `x` and collect the results."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [value for (value,) in df.select(expression).collect()]


def assert_maps(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def generate_random_texts(count):
    rng = Random(0)
    return ["".join(rng.choices(_TRICKY_CHARACTERS, k=n % 5)) for n in range(count)]


def test_list_parsing_preserves_empty_items(spark):
    cases = {"a;b": ["a", "b"], ";": ["", ""], "": [""], None: [], "é;;": ["é", "", ""]}
    assert_maps(spark, items("x"), cases)
    assert_maps(
        spark,
        item_count("x"),
        {text: len(expected) for text, expected in cases.items()},
    )


@pytest.mark.parametrize(
    ("data_type", "sound", "unreadable"),
    [
        (IntegerType(), {"-07": -7}, ["+7", " 7", "7\n", "7.0", "2147483648", "٣", ""]),
        (
            PAYMENT_TYPE,
            {"1.005": Decimal("1.01"), "-3": -3},
            ["1.", ".5", "1e3", "9999999999.995"],
        ),
        (FloatType(), {"0.5": 0.5}, ["NaN", "Infinity", "1f", "9" * 40]),
        (
            DateType(),
            {"2016-02-29": date(2016, 2, 29)},
            ["2015-02-29", "2016-2-3", "2016"],
        ),
    ],
)
def test_try_parse_accepts_only_strictly_formatted_values(
    spark, data_type, sound, unreadable
):
    assert_maps(spark, try_parse("x", data_type), sound | dict.fromkeys(unreadable))


def test_parse_line_number_accepts_only_canonical_bigint_strings(spark):
    invalid_cases = dict.fromkeys(["007", "+7", " 7", "-0", "7.0", "x", "", str(2**63)])
    assert_maps(
        spark,
        parse_line_number("x"),
        {"7": 7, "0": 0, str(-(2**63)): -(2**63)} | invalid_cases,
    )


def test_csv_records_use_minimal_quoting_and_round_trip(spark):
    texts = generate_random_texts(3000)
    rows = list(zip(texts[::3], texts[1::3], texts[2::3]))
    df = spark.createDataFrame(rows, "a string, b string, c string")
    encoded_df = df.select(record_text(df.schema).alias("record"))
    for row, (record, fields) in zip(
        rows, encoded_df.select("*", parse_csv_record("record")).collect()
    ):
        expected = io.StringIO()
        csv.writer(expected).writerow(row)
        assert record + "\r\n" == expected.getvalue()
        assert tuple(fields) == row


def test_parse_csv_record_returns_null_for_malformed_quoting(spark):
    malformed_cases = dict.fromkeys(['"a', 'a"b,c', '"a"b', "a\nb", "a\r\r"])
    assert_maps(
        spark,
        parse_csv_record("x"),
        {"a,\r": ["a", ""], '"a\r"': ["a\r"]} | malformed_cases,
    )


def test_parse_csv_record_handles_long_quoted_field(spark):
    field = 'x"' * 200_000
    record = '"' + field.replace('"', '""') + '",y'
    assert evaluate(spark, parse_csv_record("x"), [record]) == [[field, "y"]]


def test_format_two_decimals_rounds_exact_float_value_half_up(spark):
    rng = Random(0)
    packed_floats = [
        struct.pack("f", x) for x in (0.125, -0.125, -0.001, 2.675, 2**24, 3.4028234e38)
    ]
    packed_floats += [rng.randbytes(4) for _ in range(3000)]
    numbers = [struct.unpack("f", packed)[0] for packed in packed_floats] + [
        float("inf"),
        float("nan"),
    ]

    def format_expected(number):
        if not Decimal(number).is_finite():
            return None
        return f"{Decimal(number).quantize(Decimal('0.01'), ROUND_HALF_UP, Context(60)):zf}"

    assert evaluate(spark, format_two_decimals("x"), numbers, "float") == list(
        map(format_expected, numbers)
    )


def test_text_is_encoded_as_windows_1252(spark):
    texts = [*generate_random_texts(200), *map(chr, range(0x2200))]
    encoded = evaluate(spark, encode_windows_1252(replace_unencodable("x")), texts)
    assert encoded == [text.encode("cp1252", errors="replace") for text in texts]


def test_escaped_keys_are_ascii_preserve_delimiters_and_round_trip(spark):
    key_lists = [*generate_random_texts(500), "%41;%3B"]
    escaped = evaluate(spark, escape_keys("x"), key_lists)
    assert all(text.isascii() for text in escaped)
    assert [text.count(";") for text in escaped] == [
        text.count(";") for text in key_lists
    ]
    assert evaluate(spark, unescape_keys("x"), escaped) == key_lists


def test_timestamps_are_converted_to_utc_dates(spark):
    timestamps = [
        datetime(2017, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    assert_maps(spark, utc_date("x"), {ts: ts.date() for ts in timestamps}, "timestamp")


def test_age_uses_average_year_length(spark):
    ages = {
        date(2015, 1, 1): 0,
        date(2014, 12, 31): 1,
        date(2016, 1, 2): -1,
        None: None,
    }
    assert_maps(spark, age_in_years(lit(date(2016, 1, 1)), "x"), ages, "date")


def test_present_on_admission_flags_are_normalized(spark):
    unchanged = {flag: flag for flag in "YNUW"}
    defaulted = dict.fromkeys(["0", "y", "XX", "Y ", "11", "", None], "N")
    assert_maps(spark, poa_flag("x"), unchanged | {"1": "Y"} | defaulted)
    assert_maps(spark, poa_flag("x"), {1: "Y", 0: "N"}, "int")


def test_numbered_columns_are_found_in_numeric_order_up_to_24():
    columns = ["poa10", "poa2", "poa25", "poa24", "poa0", "poa02", "poa", "icddiag1"]
    assert list(find_numbered_columns(columns, "poa").values()) == [
        "poa2",
        "poa10",
        "poa24",
    ]


@pytest.mark.parametrize(("align_poa", "flags"), [(False, "U;Y;N"), (True, "Y;N")])
def test_diagnosis_fields_skip_null_diagnoses(spark, align_poa, flags):
    columns = [f"{prefix}{n}" for prefix in ("icddiag", "poa") for n in (2, 3, 10, 11)]
    row = ("A", None, "B", "B", "W", "U", "1", None)
    source_df = spark.createDataFrame(
        [row], ", ".join(f"{name} string" for name in columns)
    )
    fields = build_diagnosis_fields(columns, align_poa=align_poa)
    assert tuple(source_df.select(*fields.values()).first()) == ("A", "B;B", "W", flags)


@pytest.mark.parametrize("columns", [["icddiag1"], ["poa1"], ["icddiag25", "poa1"]])
def test_missing_diagnosis_or_poa_columns_raise_error(columns):
    with pytest.raises(ValueError, match="has none of"):
        build_diagnosis_fields(columns)
