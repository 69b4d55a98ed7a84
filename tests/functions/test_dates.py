from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tablewright.functions.dates import date_form, is_malformed_date, to_datetime, year
from tablewright.operators.date_layouts import guess_layouts
from tests.support.compare import collect_rows, collect_values

DAY = "YYYY-MM-DD"
# The session time zone skips midnight on 2018-11-04; the Julian-Gregorian cutover skips 1582-10-10.
VALID_DATES = [
    "1875-03-02",
    "2000-02-29",
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
    "2018-11-04",
]
MALFORMED_DATES = [
    "1900-02-29",
    "1990-04-31",
    "0000-01-01",
    "1990-5-17",
    "1990",
    " ",
    "1990-05-17\n",
]
MALFORMED_DATES += [
    " 1990-05-17",
    "1990-05-17 00:00",
    "+1990-05-17",
    "１９９０-05-17",
    "17.05.1990",
]


def test_valid_dates_parse_to_midnight(table):
    timestamp = to_datetime("x")
    expected = [(datetime.fromisoformat(text), int(text[:4])) for text in VALID_DATES]
    actual = collect_rows(
        table(x=[*VALID_DATES, "", None]).select(timestamp, year(timestamp))
    )
    assert actual == [*expected, (None, None), (None, None)]


def test_malformed_dates_are_flagged_or_null(table):
    checks = [
        to_datetime("x", DAY, strict=False),
        is_malformed_date("x", DAY),
        date_form("x", DAY),
    ]
    actual = collect_rows(table(x=[*MALFORMED_DATES, "", None]).select(checks))
    assert (
        actual
        == [(None, True, "malformed")] * len(MALFORMED_DATES)
        + [(None, False, "missing")] * 2
    )


def test_strict_parsing_error_includes_malformed_value(table):
    with pytest.raises(SparkRuntimeException, match="malformed date: 1990-04-31"):
        table(x=["1990-04-30", "1990-04-31"]).select(to_datetime("x")).collect()


def test_uses_first_matching_layout(table):
    layouts = ["DD.MM.YYYY hh:mm:ss", "DD.MM.YYYY", "MM.DD.YYYY"]
    df = table(
        x=[
            "03.04.1990 23:59:58",
            "03.04.1990",
            "03.14.1990",
            "03x04x1990",
            "03.04.1990 24:00:00",
        ]
    )
    assert collect_rows(
        df.select(to_datetime("x", layouts, strict=False), date_form("x", layouts))
    ) == [
        (datetime(1990, 4, 3, 23, 59, 58), layouts[0]),
        (datetime(1990, 4, 3), layouts[1]),
        (datetime(1990, 3, 14), layouts[2]),
        (None, "malformed"),
        (None, "malformed"),
    ]


@pytest.mark.parametrize("layout", ["YYYY-MM", "YYYY-MM-DD-DD", "%Y-%m-%d"])
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError, match="layout"):
        to_datetime("x", layout)


@pytest.mark.parametrize(("decisive", "month"), [("25/12/1990", 4), ("12/25/1990", 3)])
def test_one_unambiguous_date_determines_day_month_order(table, decisive, month):
    df = table(x=["03/04/1990"] * 20 + [decisive, "1990-01-01", "soon", None])
    layouts = guess_layouts(df, "x")
    assert layouts[1:] == ["YYYY-MM-DD"]
    assert collect_values(df, to_datetime("x", layouts, strict=False))[0].month == month


def test_no_layout_is_inferred_without_dates(table):
    assert guess_layouts(table(x=["soon", "1990", None]), "x") == []


def test_parses_iso_dates_with_optional_time(table):
    texts = [
        "1990-01-02 10:00:00",
        "2018-11-04T00:30",
        "1875-03-02 23:59:59.000001",
        "1990-01-02",
    ]
    malformed = [
        "1990-01-02 24:00",
        "1990-01-02 10",
        "1990-01-02T10:00:00Z",
        "1990-02-30 10:00",
    ]
    actual = collect_values(table(x=texts + malformed), to_datetime("x", strict=False))
    assert actual == [*map(datetime.fromisoformat, texts), *[None] * len(malformed)]


def test_layouts_support_fractional_seconds(table):
    layouts = ["DD.MM.YYYY hh:mm:ss,fff", "DD.MM.YYYY hh:mm:ss.ffffff"]
    df = table(x=["03.04.1990 01:02:03,250", "03.04.1990 01:02:03.000004"])
    timestamps = collect_values(df, to_datetime("x", layouts))
    assert [timestamp.microsecond for timestamp in timestamps] == [250_000, 4]
