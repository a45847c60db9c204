from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from shelfprice.clock import DateRange, get_business_date
from shelfprice.functions import cells, dates, json_text, labels, money
from shelfprice.policy import RISK_BY_HOURS, StepFunction
from tests.builders import AS_OF, TODAY, utc_timestamp, day


def assert_maps(make, function, input_type, expected):
    assert make.mapping(function, input_type, list(expected)) == expected


def test_business_date_uses_utc():
    assert (
        get_business_date(
            datetime(2026, 3, 5, 0, 30, tzinfo=timezone(timedelta(hours=1)))
        )
        == TODAY
    )
    assert get_business_date(datetime(2026, 3, 4, 23, 59)) == TODAY


def test_date_range_is_inclusive():
    assert list(DateRange.ending(TODAY, 3)) == [day(-2), day(-1), TODAY]
    with pytest.raises(ValueError):
        DateRange(TODAY, day(-1))


def test_utc_date_and_hour_ignore_session_timezone(make):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc)
    timestamps = [
        utc_timestamp("00:00"),
        utc_timestamp("23:59:59.999999"),
        before_epoch,
    ]
    expected_dates = [TODAY, TODAY, date(1969, 12, 31)]
    assert_maps(
        make, dates.utc_date, "timestamp", dict(zip(timestamps, expected_dates))
    )
    assert_maps(make, dates.utc_hour, "timestamp", dict(zip(timestamps, [0, 23, 23])))


def test_refresh_cutoff_is_inclusive(make):
    expected = {
        utc_timestamp("00:00"): TODAY,
        utc_timestamp("05:45"): TODAY,
        utc_timestamp("05:45:00.000001"): day(1),
    }
    assert_maps(make, dates.first_refresh_date, "timestamp", expected)


def test_date_parsers_require_valid_dates_in_exact_format(make):
    invalid_dates = [
        None,
        "",
        "00000000",
        "20260229",
        "2026035",
        "2026-03-05",
        "20260305\n",
        "+0260305",
    ]
    expected = {"20240229": date(2024, 2, 29), "99991231": date.max} | dict.fromkeys(
        invalid_dates
    )
    assert_maps(make, dates.compact_date, "string", expected)
    expected = {"2026-03-04": TODAY} | dict.fromkeys(
        ["2026-3-4", "2026-02-30", "2026-03-04T01"]
    )
    assert_maps(make, dates.iso_date, "string", expected)


def test_shelf_life_hours_are_truncated_for_ledger_and_rounded_for_uploads(make):
    now = dates.timestamp_literal(AS_OF)
    ledger_hours = {day(-1): -17, TODAY: 6, day(1): 30}
    assert_maps(
        make, lambda expiry: dates.shelf_life_hours(expiry, now), "date", ledger_hours
    )
    upload_hours = {day(-1): 0, TODAY: 7, day(1): 31}
    assert_maps(
        make,
        lambda expiry: dates.upload_shelf_life_hours(expiry, now),
        "date",
        upload_hours,
    )
    boundary_cases = {utc_timestamp("00:29:59.999"): 24, utc_timestamp("00:30"): 23}
    assert_maps(
        make,
        lambda ts: dates.upload_shelf_life_hours(lit(TODAY), ts),
        "timestamp",
        boundary_cases,
    )


def test_step_function_lower_bounds_are_inclusive(make):
    expected = {
        23: Decimal("0.95"),
        24: Decimal("0.75"),
        72: Decimal("0.20"),
        None: None,
    }
    assert_maps(
        make,
        lambda hours: money.lookup_step_value(hours, RISK_BY_HOURS),
        "int",
        expected,
    )


@pytest.mark.parametrize(
    "bounds, values", [((1, 2), "ab"), ((2, 1), "abc"), ((1, 1), "abc")]
)
def test_step_function_rejects_invalid_arguments(bounds, values):
    with pytest.raises(ValueError):
        StepFunction(bounds, tuple(values))


def test_clipped_discount_clamps_values_and_returns_null_for_missing(make):
    expected = {-0.2: 0.0, 0.25: 0.25, 0.9: 0.5, None: None, float("nan"): None}
    assert_maps(make, money.clipped_discount, "double", expected)


@pytest.mark.parametrize("discount", [Decimal("0.30"), 0.3])
def test_apply_discount_rounds_half_away_from_zero(make, discount):
    expected = {"1.45": Decimal("1.02"), "-1.45": Decimal("-1.02"), None: None}
    expected["9999999999999.95"] = Decimal("6999999999999.97")
    assert_maps(
        make,
        lambda price: money.apply_discount(price, lit(discount)),
        money.PRICE_TYPE,
        expected,
    )


def test_is_number_accepts_only_plain_decimals(make):
    valid = ["0", "-1", " 3.49 ", "007", "123456789.123456789"]
    invalid = [
        None,
        "",
        "3,49",
        "NaN",
        "1e3",
        "+1",
        ".5",
        "3.",
        "1\n",
        "\t1",
        "1234567890",
        "٣",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(make, cells.is_number, "string", expected)


def test_cell_date_accepts_spreadsheet_serial_dates(make):
    expected = {"46085": TODAY, " 2026-03-04 ": TODAY, "4608": None, "04/03/2026": None}
    assert_maps(make, cells.cell_date, "string", expected)


def test_store_ids_keep_only_ascii_letters_and_digits(make):
    expected = {None: "BE01", "": "BE01", " be-01 ": "be01", "0é01": "001", "--": ""}
    assert_maps(make, cells.clean_store_id, "string", expected)


def test_parse_complete_json_rejects_malformed_or_trailing_content(make):
    valid = ["{}", ' {"a": [1]}\n', "3", '"text"']
    invalid = [
        None,
        "",
        "{} x",
        "{}{}",
        "{},1",
        "{},1] x",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a":',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(
        make,
        lambda text: json_text.parse_complete_json(text).isNotNull(),
        "string",
        expected,
    )


def test_array_mean_requires_non_empty_numeric_array(make):
    invalid = [
        None,
        "[]",
        "[ ]",
        "null",
        "[1, null]",
        '["1"]',
        '["NaN"]',
        "[1,]",
        "[1] 2",
        '"n/a"',
    ]
    expected = {"[1,2]": 1.5, '"[1, 2e0]"': 1.5, str([3] * 365): 3.0} | dict.fromkeys(
        invalid
    )
    assert_maps(
        make,
        lambda t: json_text.array_mean(json_text.number_array(t)),
        "string",
        expected,
    )


def test_label_numbers_strip_trailing_zeros_and_round_to_nearest_integer(make):
    expected = {text: text for text in ("17", "100", "2.5", "0", "1.005")} | {
        "-0.010": "-0.01"
    }
    assert_maps(make, labels.plain_number, money.QUANTITY_TYPE, expected)
    rounding_cases = {2.5: 3, -2.5: -2, -0.4: 0, 0.49999999999999994: 0}
    assert_maps(make, labels.nearest_whole, "double", rounding_cases)


def test_long_names_are_truncated_at_last_whitespace(make):
    expected = {
        "😀" * 42: "😀" * 42,
        "x" * 43: "x" * 42 + "…",
        "one \N{NO-BREAK SPACE}" + "x" * 40: "one…",
        "one " + "x" * 38 + " more": "one…",
    }
    assert_maps(make, labels.shortened_name, "string", expected)
