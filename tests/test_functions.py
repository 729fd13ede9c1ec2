"""Test column expressions against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df
from tierhouse.functions import business, delimited, periods, times
from tierhouse.functions.periods import Grain

pytestmark = pytest.mark.usefixtures("spark")


def assert_maps(schema, column, cases):
    """Assert that `column` maps each input in `cases` (a row tuple or a scalar) to its expected value."""
    rows = [key if isinstance(key, tuple) else (key,) for key in cases]
    assert (
        dict(
            zip(
                cases,
                (row[0] for row in make_df(schema, *rows).select(column).collect()),
            )
        )
        == cases
    )


def test_version_flag():
    assert_maps("edition int", business.version_flag("edition"), {0: 0, 2: 1, None: 1})


def test_partner_code():
    cases = {
        (0, "AbC"): "ht",
        (0, None): "ht",
        (None, " ÉbC "): " ébc ",
        (1, "X" * 19): "x" * 19,
        (1, "😀" * 19): "😀" * 19,
        (1, "X" * 20): "",
        (1, None): None,
    }
    assert_maps(
        "edition int, name string", business.partner_code("edition", "name"), cases
    )


def test_industry_class():
    cases = {
        "A123": "A",
        "Y": "Y",
        "a1": "Z",
        "9x": "Z",
        " A": "Z",
        "Ｂ1": "Z",
        "": "Z",
        None: "Z",
    }
    assert_maps("id string", business.industry_class("id"), cases)


def test_item_codes_are_padded_to_four_levels():
    unchanged = ["K1", "A-1-2-3", "A-1-2-3-4", "", None]
    cases = {
        "K1-118": "K1-118-1-1",
        "K1-044-2": "K1-044-2-1",
        "-": "--1-1",
        **dict(zip(unchanged, unchanged)),
    }
    assert_maps("code string", business.pad_item_code("code"), cases)


def test_price_and_label():
    cases = {(58, 200): "058", (128, None): "128", (99, 5): "05", (None, 1288): "1288"}
    cases |= {(0, 100): "100", (9, None): "030"}
    assert_maps(
        "own int, listed int",
        business.package_label(business.resolve_price("own", "listed")),
        cases,
    )


def test_epoch_seconds_are_floored_before_and_after_1970():
    cases = {
        datetime(1970, 1, 1, 0, 0, 1, 900000): 1,
        datetime(1969, 12, 31, 23, 59, 59, 500000): -1,
        datetime(1969, 12, 31, 23, 59, 59): -1,
        None: None,
    }
    assert_maps("time timestamp_ntz", times.epoch_seconds("time"), cases)


def test_to_period_preserves_timestamp_in_dst_gap():
    cases = {datetime(2019, 3, 10, 2, 30, 7, 999999): "20190310023007", None: None}
    assert_maps("time timestamp_ntz", periods.to_period("time", Grain.SECOND), cases)


def test_period_arithmetic_handles_calendar_boundaries():
    days = {"20200228": "20200229", "20190228": "20190301", "20191231": "20200101"}
    months = {"201901": "201902", "201902": "201903", "201912": "202001"}
    for grain, cases in ((Grain.DAY, days), (Grain.MONTH, months)):
        assert_maps("period string", periods.shift_period("period", 1, grain), cases)
        assert {period: grain.after(period) for period in cases} == cases
    assert Grain.DAY.span("20190228", "20190302") == [
        "20190228",
        "20190301",
        "20190302",
    ]
    assert periods.month_ends("201912", "202002") == [
        date(2019, 12, 31),
        date(2020, 1, 31),
        date(2020, 2, 29),
    ]


@pytest.mark.parametrize(
    ("grain", "cases"),
    [
        (
            Grain.MONTH,
            {
                "201912": True,
                "201913": False,
                "000001": False,
                "20191": False,
                "20191201": False,
            },
        ),
        (
            Grain.DAY,
            {"20200229": True, "20190229": False, "2019031３": False, "": False},
        ),
        (
            Grain.SECOND,
            {"20190310023000": True, "20190313240000": False, "20190313000060": False},
        ),
    ],
)
def test_only_valid_periods_are_accepted(grain, cases):
    assert_maps("text string", periods.is_period("text", grain), cases)
    assert {text: grain.accepts(text) for text in cases} == cases


def test_substitute_period_requires_valid_period():
    assert periods.substitute_period("ods.log_${period}", "201903") == "ods.log_201903"
    with pytest.raises(ValueError):
        periods.substitute_period("${period}", "../20190313")


def test_integers_are_parsed_strictly():
    unparseable = ["", " 7", "7 ", "+7", "7.0", "７", "2147483648", "\\N", None]
    cases = {"7": 7, "-007": -7, "2147483647": 2**31 - 1, **dict.fromkeys(unparseable)}
    assert_maps("text string", delimited.parse_field(F.col("text"), "int"), cases)


def test_timestamps_are_parsed_strictly():
    unparseable = [
        "",
        "2019-03-13",
        "2019-02-29 00:00:00",
        "2019-03-13T10:00:00",
        "2019-03-13 10:00:00.1234567",
    ]
    cases = {
        "2019-03-10 02:30:00.25": datetime(2019, 3, 10, 2, 30, 0, 250000),
        **dict.fromkeys(unparseable),
    }
    assert_maps(
        "text string", delimited.parse_field(F.col("text"), "timestamp_ntz"), cases
    )


def test_format_field_strips_only_line_breaks_and_separator():
    cases = {
        None: "\\N",
        "": "",
        "NULL": "NULL",
        "a\r\nb\x01c": "abc",
        ' a|\t"\\ ': ' a|\t"\\ ',
    }
    assert_maps("text string", delimited.format_field("text", "string"), cases)


def test_fractional_seconds_use_six_digits_and_are_omitted_when_zero():
    cases = {
        datetime(2019, 3, 1): "2019-03-01 00:00:00",
        datetime(2019, 3, 1, microsecond=5000): "2019-03-01 00:00:00.005000",
    }
    assert_maps(
        "time timestamp_ntz", delimited.format_field("time", "timestamp_ntz"), cases
    )


@pytest.mark.parametrize("separator", ["\x01", "|", "\t"])
def test_delimited_lines_round_trip(separator):
    df = make_df(
        "n bigint, x double, money decimal(9,2), day date, flag boolean, text string",
        (-(2**63), 0.1 + 0.2, Decimal("-1.50"), date(9999, 12, 31), True, ""),
        (0, float("-inf"), None, None, False, " é "),
        (None, 5e-324, None, None, None, None),
    )
    field_types = dict(df.dtypes)
    raw_fields = delimited.split_line(
        delimited.format_line(field_types, separator), separator
    )
    assert (
        df.select(delimited.parse_fields(raw_fields, field_types)).collect()
        == df.collect()
    )
