"""Date normalisation on values built here."""

import datetime as dt

import pytest

from ledgerlink.functions.dates import DateFormatError, candidate, lenient_dates, normalize_date_columns


def normalized(spark, values, fmt):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["v"] for r in normalize_date_columns(df, {"v": fmt}).orderBy("i").collect()]


def test_side_format_then_fallback(spark):
    got = normalized(spark, ["03-feb-2001", "2001/02/03", "", "not known", "3-FEB-2001"], "%d-%b-%Y")
    assert got == ["2001-02-03", "2001-02-03", "", "not", "2001-02-03"]


def test_fallback_accepts_short_parts_dashes_and_time(spark):
    got = normalized(spark, ["1966/5/9", "1966-05-09", "1966/05/09 00:00:00", "unknown date"], "%Y/%m/%d")
    assert got == ["1966-05-09", "1966-05-09", "1966-05-09", "unknown"]


def test_impossible_date_does_not_parse(spark):
    assert normalized(spark, ["2001/02/30", "2001/13/01"], "%Y/%m/%d") == ["2001/02/30", "2001/13/01"]


def test_lenient_candidates(spark):
    df = spark.createDataFrame([(0, "2001/2/3"), (1, "2001-02-03 10:00"), (2, "03-feb-2001"), (3, "feb 2001"),
                                (4, None)], "i int, v string")
    got = [r["d"] for r in lenient_dates(df, {"v": "d"}).orderBy("i").collect()]
    assert got == [dt.date(2001, 2, 3)] * 3 + [None, None]


def test_unknown_directive_is_rejected():
    with pytest.raises(DateFormatError):
        candidate("%Y/%j")


def test_dashed_dates_parse_with_and_without_time(spark):
    values = ["2001-02-03", "1966-5-9", "2001-02-03 10:20:30", "=2001-02-03", "2001-13-40"]
    assert normalized(spark, values, "%Y/%m/%d") == ["2001-02-03", "1966-05-09", "2001-02-03", "=2001-02-03", "2001-13-40"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    found = [r["d"] for r in lenient_dates(df, {"v": "d"}).orderBy("i").collect()]
    assert found == [dt.date(2001, 2, 3), dt.date(1966, 5, 9), dt.date(2001, 2, 3), None, None]


def test_both_separators_must_be_the_same(spark):
    assert normalized(spark, ["2001/02-03", "2001-02/03 10:00"], "%Y/%m/%d") == ["2001/02-03", "2001-02/03"]


def test_patterns_with_short_years_month_names_and_times(spark):
    assert normalized(spark, ["07/03/11 14:05", "1/2/69 0:00", "31/12/68 23:59", "29/02/00 1:01", "29/02/01 1:01", "07/03/11", "07/03/11 24:00"],
                      "%d/%m/%y %H:%M") == ["2011-03-07", "1969-02-01", "2068-12-31", "2000-02-29", "29/02/01", "07/03/11", "07/03/11"]
    assert normalized(spark, ["7 march 2011", "31 May 1999", "2011/03/07", "7 mar 2011"], "%d %B %Y") == ["2011-03-07", "1999-05-31", "2011-03-07", "7"]
    assert normalized(spark, ["mon, 07 mar 2011 02:03:04 pm", "100% 1"], "%a, %d %b %Y %I:%M:%S %p") == ["2011-03-07", "100%"]


def test_a_pattern_gives_each_part_of_the_date_once():
    for fmt in ("%d/%m", "%d/%m/%y %Y", "%d/%m/%b/%Y", "%d/%m/%Y %Q", "%d/%m/%Y %"):
        with pytest.raises(DateFormatError):
            candidate(fmt)
