"""Test column functions on realistic scraped and cleaned values, and on malformed variants."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from ratelake.functions import arrays, dates, numbers, paths, text
from ratelake.functions.hashing import business_hash


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, settings, request):
    """Check a column function against an {input: expected} mapping, with ANSI mode on and off."""
    settings("spark.sql.ansi.enabled", request.param)

    def assert_outputs(function, cases, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        results = [row[0] for row in input_df.select(function("value")).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_outputs


def test_to_number_accepts_only_finite_decimals(check):
    valid = {"7.10": 7.1, ".5": 0.5, "7.": 7.0, "-1e-3": -0.001, "\xa0+8\t\n": 8.0}
    invalid = [
        "",
        ".",
        "N/E",
        "7,5",
        "7d",
        "7f",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "0x1p3",
        "７",
        None,
    ]
    check(numbers.to_number, valid | dict.fromkeys(invalid))


def test_symbols_are_stripped_before_parsing(check):
    check(numbers.strip_percent, {"8.5%": 8.5, "%8 %": 8.0, "pronto": None})
    check(numbers.strip_money, {"$ 17.40": 17.4, "$1,204.50": None, "$": None})


def test_find_percent(check):
    cases = {
        "Hasta 10.5\xa0% anual": 10.5,
        "GAT 8% real 4%": 8.0,
        "7,5%": 5.0,
        "1.2.3%": None,
    }
    check(numbers.find_percent, cases | {"30 días": None})
    check(numbers.has_percent, {"1.2.3%": True, "30 días": False})
    check(
        lambda col: numbers.find_percent(col, numbers.DECIMAL_COMMA),
        {"a 7,5%": 7.5, "7.5%": None},
    )


def test_find_price_by_default_drops_one_comma(check):
    cases = {
        "$ 18.50": 18.5,
        "-$3.2": -3.2,
        "MXN 17.9 / 18.4": 17.9,
        ".5": 5.0,
        "N/D": None,
    }
    check(numbers.find_price, cases | {"1,234.56": 1234.0, "18,50": 1850.0})


def test_find_price_with_explicit_separators(check):
    point_cases = {
        "1,234.56": 1234.56,
        "-1,234,567": -1234567.0,
        "18,50": None,
        "1234,567": None,
    }
    comma_cases = {
        "1.234,56": 1234.56,
        "18,50": 18.5,
        "1,234.56": None,
        "12, or so": 12.0,
    }
    check(lambda col: numbers.find_price(col, numbers.DECIMAL_POINT), point_cases)
    check(lambda col: numbers.find_price(col, numbers.DECIMAL_COMMA), comma_cases)


def test_find_pair(check):
    cases = {
        "1 USD = 18.4321 MXN": ("USD", 18.4321, "MXN"),
        "11EUR=21.3MXN": ("EUR", 21.3, "MXN"),
        "1 USD = 1.2.3 MXN, 1 USD = 2 MXN": ("USD", None, "MXN"),
        "1 USD = 3,900.5 COP": None,
        "1 usd = 18 mxn": None,
    }
    check(numbers.find_pair, cases)


def test_long_strings_are_matched_without_truncation(check):
    digits = "1" * 300_000
    check(numbers.find_percent, {f"{digits} y 7%": 7.0})
    check(numbers.to_number, {" " * 300_000 + "7": 7.0, f"{digits}x": None})


def test_date_parsers_require_valid_dates_in_exact_format(check):
    invalid = [
        "2025-6-1",
        "2025-02-29",
        "0000-01-01",
        " 2025-06-01",
        "2025-06-01\n",
        "2025",
        "",
        None,
    ]
    check(dates.iso_day, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid))
    valid = {
        "06/11/2025": date(2025, 11, 6),
        "6/1/2025": date(2025, 1, 6),
        "1/1/0001": date.min,
    }
    invalid = [
        "31/02/2025",
        "1/1/25",
        "2025-01-06",
        "6/1/2025\n",
        "x6/1/2025",
        "1/1/0000",
        "",
        None,
    ]
    check(dates.day_first, valid | dict.fromkeys(invalid))


def test_iso_times_are_utc_even_in_a_daylight_saving_gap(check):
    valid = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-11-08T02:10:16.14": datetime(2025, 11, 8, 2, 10, 16, 140000),
    }
    invalid = [
        "2025-11-08",
        "2025-11-08 02:10:16",
        "2025-11-08T24:00:00",
        "2025-11-08T02:10:16Z",
    ]
    check(dates.iso_time, valid | dict.fromkeys(invalid))


def test_timestamp_functions_use_utc(check):
    ts = datetime(1969, 12, 31, 23, 59, 58, 120, UTC)
    check(dates.utc_day, {ts: date(1969, 12, 31), None: None}, "timestamp")
    check(dates.utc_hour_start, {ts: datetime(1969, 12, 31, 23)}, "timestamp")
    check(
        dates.format_iso_time,
        {ts: "1969-12-31T23:59:58.000120", None: None},
        "timestamp",
    )
    check(
        lambda col: paths.timestamped_key(lit("a"), col),
        {ts: "a_19691231_235958.csv"},
        "timestamp",
    )


def test_key_date_uses_only_first_matching_pattern(check):
    cases = {
        "a/2025-11-08/2025-11-09.csv": date(2025, 11, 8),
        "a/a_20251107_021016/2025-11-08": date(2025, 11, 8),
        "a/a_20251107_991016.csv": date(2025, 11, 7),
        "a/2025-02-30/2025-11-08/a_20251107_021016": None,
        "a/notes.txt": None,
    }
    check(paths.key_date, cases)


def test_extracts_layer_and_source_from_path(check):
    check(
        paths.key_layer, {"html/a/x": "raw", "silver/a": "silver", "HTML/a": "bronze"}
    )
    check(paths.key_source, {"html/a/x": "a", "html": None, "silver/": "", "a/x": "a"})


def test_text_normalization_modes(check):
    fragments = ("30", " \xa0", "  días ")
    for mode, label in {
        "whole": "30 \xa0  días",
        "tight": "30días",
        "spaced": "30 días",
    }.items():
        check(
            lambda col, mode=mode: text.normalize_label(col, mode),
            {fragments: label},
            "array<string>",
        )
    check(text.fold, {"\u2003DÓLAR  X\xa0": "dólar  x", "\u200bA": "\u200ba"})


def test_zip_columns_truncates_to_shortest_array(spark):
    array_cols = {"name": lit(["a", "b", "c"]), "price": lit([1, 2])}
    df = spark.range(1).select(
        arrays.zip_columns(**array_cols),
        arrays.have_equal_lengths(*array_cols.values()),
    )
    assert df.first() == ([("a", 1), ("b", 2)], False)


def test_pivot_keeps_last_value_for_duplicate_keys(spark):
    keys = lit(["b_v", "a_c", "a_c", "z_c"])
    values = lit(["1", "2", "", "4"])
    pivoted = arrays.pivot_sides(keys, values, ["a", "b"], {"buy": "_c", "sell": "_v"})
    assert spark.range(1).select(pivoted).first()[0] == [
        ("a", "", None),
        ("b", None, "1"),
    ]


def test_business_hash_matches_known_values(spark):
    facts = [(date(2025, 11, 8), 3, 15, 15.0), (date(2025, 11, 8), 4, 21, 0.0005)]
    df = spark.createDataFrame(
        facts, "date date, entity_id long, product_id long, rate double"
    )
    assert [row[0] for row in df.select(business_hash()).collect()] == [
        "4d41886b1ab18266ea79733b79ff7182647cc357a9fd0f2edad6cb3b91b19951",
        "a033c4b1303b2df0b43351a9f04dc8d7da18c3839085cbc2a9b1803b11891e30",
    ]
