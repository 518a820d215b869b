"""Tests for parsing and validating individual log lines. Malformed lines are synthetic."""

import pytest

from adtally.operators.lines import validate_lines, checked_once, with_all_fields
from adtally.rules import CORRECTED_RULES, STANDARD_RULES
from adtally.schema import LOG_FIELDS
from tests.support import assert_same_rows, line, make_lines_df

DEFAULT_EXPECTED = {
    "reason": None,
    "isshow": 1,
    "isclick": 0,
    "istakebid": 1,
    "issuccessbid": 1,
    "reqdate": "20240403",
    "reqhour": "13",
    "independentaudience": 1,
    "independentaudienceclickaudience": 0,
    "payment": 0.5,
    "cost": 0.5,
}
ZERO_COST = {"payment": 0.0, "cost": 0.0}
NO_BID = {"istakebid": 0, "issuccessbid": 0, **ZERO_COST}
NO_SHOW = {"isshow": 0, "independentaudience": 0}
CLICK = {**NO_SHOW, "isclick": 1, "independentaudienceclickaudience": 1}

# Each case pairs an input line with its rejection reason or its overrides to DEFAULT_EXPECTED.
CASES = {
    "usual": (line(), {}),
    "click": (line(requestmode="3"), CLICK),
    "leading zero in mode": (line(requestmode="02"), {"independentaudience": 0}),
    "sign in mode": (line(requestmode="+2"), {"independentaudience": 0}),
    "no mode": (line(requestmode=""), NO_SHOW),
    "word for mode": (line(requestmode="abc"), "bad_int"),
    "padded mode": (line(requestmode="\t2 "), {}),
    "not effective": (line(iseffective="0"), NO_SHOW | NO_BID),
    "not billing": (line(isbilling="0"), NO_BID),
    "provider is no exchange": (line(adplatformproviderid="99999"), NO_BID),
    "no provider": (line(adplatformproviderid=""), NO_BID),
    "decimal provider": (line(adplatformproviderid="1.5"), "bad_int"),
    "overflowing provider": (line(adplatformproviderid="2147483648"), "bad_int"),
    "unbilled order": (line(adorderid="200000"), ZERO_COST),
    "unbilled creative": (line(adcreativeid="200000"), ZERO_COST),
    "word for order": (line(adorderid="abc"), "bad_int"),
    "word for order without a bid": (line(adorderid="abc", isbid="0"), "bad_int"),
    "word for order off the exchanges": (
        line(adorderid="a", adplatformproviderid="9"),
        NO_BID,
    ),
    "word for order without a creative": (
        line(adorderid="abc", adcreativeid=""),
        ZERO_COST,
    ),
    "word for creative": (line(adcreativeid="abc"), "bad_int"),
    "word for creative of unbilled order": (
        line(adcreativeid="abc", adorderid="200000"),
        ZERO_COST,
    ),
    "won without a bid": (line(isbid="0"), {"istakebid": 0, **ZERO_COST}),
    "lost bid": (line(iswin="0"), {"issuccessbid": 0}),
    "negative price": (line(winprice="-500"), {"payment": 0.0, "cost": -0.5}),
    "price with exponent": (line(winprice="1e3"), {"payment": 1.0, "cost": 1.0}),
    "no price": (line(winprice=""), "bad_price"),
    "no price and no bid": (
        line(winprice="", isbid="0"),
        {"istakebid": 0, **ZERO_COST},
    ),
    "no date": (line(requestdate=""), {"reqdate": None, "reqhour": None}),
    "date without time": (line(requestdate="2024-04-03"), "bad_date"),
    "bad mode goes before bad date": (
        line(requestmode="x", requestdate="1"),
        "bad_int",
    ),
    "bad date goes before bad order": (
        line(adorderid="x", requestdate="1"),
        "bad_date",
    ),
    "unpadded date": (
        line(requestdate="2024-9-1 3:00:00"),
        {"reqdate": "2024913:", "reqhour": "00"},
    ),
    "empty last field": (line(cnywinprice=""), "short_45"),
    "blank last field": (line(cnywinprice=" "), {}),
    "two empty last fields": (line(rate="", cnywinprice=""), "short"),
    "extra field": (line() + ",extra", {}),
    "comma in the app name": (line(appname="a,b"), NO_SHOW | NO_BID),
    "empty": ("", "short"),
    "null": (None, "short"),
}
CORRECTIONS = {
    "no price": ZERO_COST,
    "unpadded date": "bad_date",
    "empty last field": {},
    "two empty last fields": {},
}


@pytest.fixture(scope="module")
def readings(spark):
    lines_df = make_lines_df(spark, [text for text, _ in CASES.values()])
    return {
        rules: dict(
            zip(CASES, validate_lines(lines_df, rules).orderBy("line_no").collect())
        )
        for rules in (STANDARD_RULES, CORRECTED_RULES)
    }


def assert_parsed_as(row, outcome):
    expected = (
        {"reason": outcome} if isinstance(outcome, str) else DEFAULT_EXPECTED | outcome
    )
    assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize("case", CASES)
def test_standard_rules(readings, case):
    assert_parsed_as(readings[STANDARD_RULES][case], CASES[case][1])


@pytest.mark.parametrize("case", CASES)
def test_corrected_rules(readings, case):
    assert_parsed_as(
        readings[CORRECTED_RULES][case], CORRECTIONS.get(case, CASES[case][1])
    )


def test_field_count_excludes_trailing_empty_fields(spark):
    validated_df = validate_lines(
        make_lines_df(spark, [None, "", ",,,", " ", ",a,,", "a, ,"])
    )
    assert [row.field_count for row in validated_df.orderBy("line_no").collect()] == [
        0,
        0,
        0,
        1,
        2,
        2,
    ]


def test_cache_keeps_raw_text_only_for_invalid_lines_and_is_unpersisted(spark):
    with checked_once(make_lines_df(spark, [line(), "cut"])) as validated_df:
        assert validated_df.storageLevel.useDisk
        assert [row.line for row in validated_df.orderBy("line_no").collect()] == [
            None,
            "cut",
        ]
        assert "appname" not in validated_df.columns
    assert not validated_df.storageLevel.useDisk


def test_uncached_fields_are_parsed_from_raw_line(spark):
    lines_df = make_lines_df(
        spark, [line(appname=" padded\t", cityname=""), line() + ",extra"]
    )
    with checked_once(lines_df, fields=["cityname"], keep_lines=True) as validated_df:
        all_fields_df = with_all_fields(validated_df).select(*LOG_FIELDS)
        assert_same_rows(all_fields_df, validate_lines(lines_df).select(*LOG_FIELDS))
