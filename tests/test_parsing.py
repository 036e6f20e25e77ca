import datetime as dt

from pricelake.functions import (
    add_years,
    blank_to_null,
    is_loose_numeric,
    number_fails,
    parse_date,
    parse_id,
    parse_number,
    parse_timestamp,
    symbol_key,
    to_char,
    to_varchar,
)


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def results(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_loose_numeric(spark):
    df = one_col(spark, ["12", "+7", "1.5", "1e3", "$5", "1,000", " 007", "abc", "NaN", "", None, "X12"])
    assert results(df, is_loose_numeric("s")) == [1, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0]


def test_blank_to_null_keeps_untrimmed_text(spark):
    df = one_col(spark, ["", "  ", " a ", "\t"])
    assert results(df, blank_to_null("s")) == [None, None, " a ", "\t"]


def test_parse_id(spark):
    df = one_col(spark, [" 12 ", "007", "1.5", "1e3", "2147483648", "-2147483648", "", None, "X1"])
    assert results(df, parse_id("s")) == [12, 7, None, None, None, -2147483648, None, None, None]


def test_parse_number(spark):
    df = one_col(spark, ["1e3", "NaN", "Infinity", "1f", "0x1p3", "1,000", " -2.5 ", "", None, "N/A"])
    assert results(df, parse_number("s")) == [1000.0, None, None, None, None, None, -2.5, None, None, None]
    assert results(df, number_fails("s")) == [False, True, True, True, True, True, False, False, False, True]


def test_parse_date_layouts(spark):
    df = one_col(spark, ["2023-05-30", "20230530", "05/30/2023", "5/3/2023", "2023-02-30", "2023-05", " 2023-05-30 "])
    d = dt.date(2023, 5, 30)
    assert results(df, parse_date("s")) == [d, d, d, dt.date(2023, 5, 3), None, None, d]


def test_parse_timestamp(spark):
    df = one_col(spark, ["2023-05-30", "2023-05-30 10:11:12.999", "20230530 18:30:00", "2023-05-30 25:00:00", ""])
    assert results(df, parse_timestamp("s")) == [
        dt.datetime(2023, 5, 30),
        dt.datetime(2023, 5, 30, 10, 11, 12, 999000),
        dt.datetime(2023, 5, 30, 18, 30),
        None,
        None,
    ]


def test_legacy_blanks(spark):
    df = one_col(spark, ["", "  ", None])
    assert results(df, parse_number("s", blank="zero")) == [0.0, 0.0, None]
    assert results(df, parse_date("s", blank="zero")) == [dt.date(1900, 1, 1)] * 2 + [None]
    assert results(df, parse_timestamp("s", blank="zero")) == [dt.datetime(1900, 1, 1)] * 2 + [None]


def test_widths(spark):
    df = one_col(spark, ["abcdef", "a", ""])
    assert results(df, to_varchar("s", 3)) == ["abc", "a", ""]
    assert results(df, to_char("s", 3)) == ["abc", "a  ", "   "]


def test_symbol_key_ignores_case_and_trailing_spaces_only(spark):
    df = one_col(spark, ["aaa ", " AAA", "AaA", None])
    assert results(df, symbol_key("s")) == ["AAA", " AAA", "AAA", None]


def test_add_years_leap_day(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 2, 29),), (dt.date(2025, 2, 28),), (dt.date(2024, 5, 30),)], "d date"
    )
    assert results(df, add_years("d", -1)) == [dt.date(2023, 2, 28), dt.date(2024, 2, 28), dt.date(2023, 5, 30)]
