"""Tests scalar expressions against pure-Python equivalents on synthetic dirty strings."""

import math
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import struct

from adtally.functions.money import gross_up_cost
from adtally.functions.text import (
    TRIM_CHARS,
    as_integer,
    as_number,
    ascii_upper,
    trimmed,
)
from adtally.functions.times import (
    day_of,
    epoch_seconds,
    hour_of_day,
    report_day,
    report_hour,
)
from adtally.rules import CORRECTED_RULES, STANDARD_RULES
from adtally.session import settings
from tests.support import frame

TEXT_FRAGMENTS = [
    *"0123456789+-.eE dfx_",
    *["\t", "\x00", "\n", "\x1f", "\x7f", "\x85", " ", "　", "２", "é"],
    *["NaN", "Infinity", "2147483647", "2147483648", "1e308", "999"],
]


def generate_dirty_strings():
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5))) for _ in range(5000)
    ]


def apply_to_strings(spark, column_fn, texts):
    df = frame(spark, enumerate(texts), "position bigint, text string")
    return [
        value
        for _, value in sorted(df.select("position", column_fn(df.text)).collect())
    ]


def plain_integer(text):
    is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_valid else None


def plain_number(text):
    is_numeric = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if is_numeric and math.isfinite(float(text)) else None


def test_trim_strips_only_code_points_up_to_ascii_space(spark):
    texts = generate_dirty_strings()
    expected = [text.strip(TRIM_CHARS) for text in texts]
    assert apply_to_strings(spark, trimmed, [None, *texts]) == ["", *expected]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "ours, plain", [(as_integer, plain_integer), (as_number, plain_number)]
)
def test_numbers_are_parsed_strictly(spark, ours, plain, ansi):
    texts = [text.strip(TRIM_CHARS) for text in generate_dirty_strings()]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_strings(spark, ours, texts) == [plain(text) for text in texts]


def test_only_ascii_letters_are_uppercased(spark):
    assert apply_to_strings(spark, ascii_upper, ["usd", "ßé"]) == ["USD", "ßé"]


def test_valid_timestamps_are_parsed_as_utc(spark):
    texts = ["2024-03-10 02:30:00", "1969-12-31 23:59:59", "1582-10-10 00:00:00"]
    timestamps = [datetime.fromisoformat(text).replace(tzinfo=UTC) for text in texts]

    def parse_time_parts(text):
        seconds = epoch_seconds(text)
        return struct(seconds, day_of(seconds), hour_of_day(seconds))

    expected = [(ts.timestamp(), ts.date(), ts.hour) for ts in timestamps]
    assert apply_to_strings(spark, parse_time_parts, texts) == expected


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        *[
            "",
            "2024-03-29",
            "2024-3-9 03:00:00",
            "2023-02-29 10:00:00",
            "2024-03-29 24:00:00",
        ],
        *["2024-03-29T10:00:00", "2024-03-29 10:00:60", "2024-03-29 10:00:00\n"],
        "0000-01-01 00:00:00",
    ]
    assert apply_to_strings(spark, epoch_seconds, texts) == [None] * len(texts)


def test_invalid_report_dates_and_hours_parse_to_null(spark):
    days = apply_to_strings(
        spark, report_day, ["20240229", "20230229", "2024913:", "202402291", None]
    )
    assert [day and day.isoformat() for day in days] == [
        "2024-02-29",
        None,
        None,
        None,
        None,
    ]
    assert apply_to_strings(spark, report_hour, ["00", "23", "24", "3", "+1"]) == [
        0,
        23,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "cost, margin, standard, corrected",
    [
        (0.5, 0.2, 0.625, 0.625),
        (0.5, None, 1.0, 0.5),
        (1.0, None, math.inf, 1.0),
        (2.0, None, -2.0, 2.0),
        (0.5, 1.0, math.inf, math.inf),
        (0.5, 1.5, -1.0, -1.0),
        (-0.5, 1.0, 0.0, 0.0),
    ],
)
def test_gross_up_cost(spark, cost, margin, standard, corrected):
    df = frame(spark, [(cost, margin)], "cost double, margin double")
    payments = [
        gross_up_cost(df.cost, df.margin, rules)
        for rules in (STANDARD_RULES, CORRECTED_RULES)
    ]
    assert df.select(payments).first() == (standard, corrected)
