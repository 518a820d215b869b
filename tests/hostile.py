"""Small adversarial tables with ties, boundary values and malformed data. All data is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from adtally.schema import AD_KEYS
from tests.support import make_archive_rows, make_record, parse_utc, write_tables

FILES_PER_TABLE = 3

# Gaps between records, in seconds, that fall at, just below and just above the job thresholds.
_STEPS = [0, 0, 1, 2, 9, 10, 10, 11, 300, 1799, 1800, 1801]
_DAY_STEPS = [0, 0, 1, 86_399, 86_400, 86_401]
_DELAYS = [0, 0.5, 3, 59, 600, 4200, 7200, 7200.001, -7200, -7201, 90_000]

_ADS = [
    *[("17", "200001", "200002")] * 4,
    *[
        ("1", "2200001", "200002"),
        ("12", "200001", "200002"),
        ("3", "200000", "200001"),
    ],
    *[("", "200005", "200006"), ("017", "200001", "200003"), ("é", "200009", "200009")],
]
_TYPICAL_VALUES = {
    "adplatformproviderid": ["100000", "100000", "100001", "0100001", "99999"],
    "requestmode": ["1", "2", "2", "2", "3", "3", "02", "+3"],
    "uuid": ["hot"] * 6 + ["", "U1", "u1", "u2", "u3", "u4", "u5", "￮", "\U0001f600"],
    "ip": ["10.0.0.1"] * 4 + ["10.0.0.2", "u1", ""],
    "appid": ["a", "a", "b", "c", "d", ""],
    "appname": ["Café", "Café", "café", ""],
    "apptype": ["1", "2", "3", "START", ""],
    "adspacetype": ["1", "2", ""],
    "provincename": ["North", "South", ""],
    "cityname": ["Port", "Hill", ""],
    "lng": ["0", "-0.0", "-0.1", "0.25", "180", "-180", "180.01"],
    "lat": ["0", "0.1", "-0.25", "90", "-90.5"],
    "iseffective": ["1"] * 6 + ["0"],
    "isbilling": ["1"] * 4 + ["0"],
    "isbid": ["1"] * 4 + ["0"],
    "iswin": ["1", "1", "0"],
    "bidprice": ["49.99", "50", "100", "1e3", "0"],
    "winprice": [
        "500",
        "1000",
        "2000",
        "333.3",
        "333.31",
        ".5",
        "5.",
        "-20",
        "-0.0",
        "0",
    ],
    "cur": ["CNY", "cny", "usd", "ß", ""],
    "rate": ["1", "1.00", "6.9", "7"],
    "cnywinprice": ["500", "500.011", "3450"],
}
_MALFORMED_VALUES = [
    *[
        "",
        " ",
        "\x00",
        "abc",
        "1.0",
        "NaN",
        "Infinity",
        "1d",
        "1e999",
        "0x10",
        "1_0",
        "２",
    ],
    *["\x7f2", "2\x7f", "2147483648", "-2147483648", "+", "2 ", "　2", '"q"', "a\\"],
    *["%2C", "a\rb", "a\nb", "x" * 3000],
]
_EDGE_CASE_DATES = [
    *[
        "",
        "2024-03-29",
        "2024-3-9 3:00:00",
        "2024-02-30 10:00:00",
        "2024-03-29 24:00:00",
    ],
    *[
        "2024-03-29T10:00:00",
        "2024/03/29 10:00:00",
        "2024-03-29 10:00:00.250",
        "2024-03-30 10",
    ],
    *[
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:00",
        "2031-01-01 00:00:00",
        "- -",
        "../../../../..",
    ],
    *[
        "2024-03-10 02:30:00",
        "2024-03-29 10:00:60",
        "1582-10-10 12:00:00",
        "9999-12-31 12:00:00",
    ],
]
_EDGE_CASE_HOURS = [
    (None, None),
    ("2024/3:\n", "00"),
    ("20240230", "01"),
    ("20240329", "24"),
]
_FILE_NAMES = [
    *[
        "a.log",
        "a b.log",
        "a!.log",
        "b.log.DONE",
        "c.done.log",
        "old.log.done",
        "日志.log",
    ],
    *["_under.log", "x[1]*{y}.log", "50%+1=%41.log", "10:00,a.log"],
]
_VALID_BODIES = [
    '{"17": 0.2, "1": 0.5, "12": 1, "": 0.3, "é": -0.25}',
    '{"17": 0.20, "1": "0.5", "12": 1.5, " 17": 0.9, "017": 1e-1, "\\u00e9": 0}',
    '{"17": 0.1, "17": 0.2, "1": 0.4, "1": null, "12": {"a": 1, "a": 2}, "a\\"b": 2, "x": [1]}',
]
_EDGE_CASE_BODIES = [
    *["{}", "", None, "null", "[{}]", "<html></html>", '{"17": 0.3', '{"17": 0.3} x'],
    *['{"17": 0.3}{}', "{'17': 0.3}", '{"17": NaN}', '{"17": 0.3,}', '{"17": 01}'],
    '{"17": 1}, {"end": 0}]',
    ' {\n"17": 0.2,\t"1": true, "12": 1e400, "3": 123456789012345678901234567890}\n',
]


def write_adversarial_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all tables to `output_dir`, each as `FILES_PER_TABLE` files in no particular order."""
    rng = random.Random(seed)
    archived_records = _generate_records(
        rng, parse_utc("2024-03-22 23:00:00"), 900, days=9
    )
    for record in rng.sample(archived_records, 60):
        record[rng.choice(list(record))] = None
    lines = _generate_lines(
        rng, _generate_records(rng, parse_utc("2024-04-01 22:00:00"), 500, days=1)
    )
    log_rows = [(rng.choice(_FILE_NAMES), 2 * i, text) for i, text in enumerate(lines)]
    timestamps = [
        parse_utc("2024-03-23 00:00:00") + timedelta(hours=12 * n) for n in range(14)
    ]
    bodies = [*_VALID_BODIES * 4, *_EDGE_CASE_BODIES]
    responses = [(i, rng.choice(timestamps), body) for i, body in enumerate(bodies)]
    existing_keys = [
        "ASS17200001200002hot",
        "ASSClick17200001200002u1",
        "ASS12200001200002",
        "unrelated",
    ]
    margins = {"17": 0.2, "1": None, "12": 1.0, "": 0.5, "é": 1.5, "9": 0.0}
    return write_tables(
        output_dir,
        FILES_PER_TABLE,
        ad_records=make_archive_rows(archived_records),
        log_lines=[*log_rows, ("only-faults.log", 1, "")],
        log_files=[(name, timestamps[0]) for name in [*_FILE_NAMES[1:], "empty.log"]],
        ad_messages=_generate_messages(rng, lines[:40]),
        audience_keys=[(key, rng.choice(timestamps)) for key in existing_keys],
        stored_reports=_generate_documents(rng, timestamps),
        advertiser_margins=list(margins.items()),
        margin_documents=[*responses, (99, timestamps[-1], _VALID_BODIES[0])],
    )


def _generate_records(
    rng: random.Random, start: datetime, count: int, days: int
) -> list[dict]:
    records, event_time = [], start
    for i in range(count):
        if i % 12 == 0:
            event_time = start + timedelta(
                days=rng.randrange(days), seconds=rng.choice(_DAY_STEPS)
            )
        event_time += timedelta(seconds=rng.choice(_STEPS))
        overrides = {
            name: rng.choice(values) for name, values in _TYPICAL_VALUES.items()
        }
        overrides |= zip(AD_KEYS, rng.choice(_ADS))
        overrides["sessionid"] = rng.choice(["", "busy", f"s{i // 4}", f"s{i // 4}"])
        overrides["requestdate"] = f"{event_time:%Y-%m-%d %H:%M:%S}"
        if rng.random() < 0.1:
            overrides["requestdate"] = rng.choice(_EDGE_CASE_DATES)
        if rng.random() < 0.3:
            overrides[rng.choice(list(overrides))] = rng.choice(_MALFORMED_VALUES)
        if rng.random() < 0.3:
            name = rng.choice(list(overrides))
            overrides[name] = rng.choice([" {}", "{}\x1f", "\t{}  "]).format(
                overrides[name]
            )
        records += [
            make_record(**overrides) for _ in range(rng.choice([1] * 8 + [2, 5]))
        ]
    rng.shuffle(records)
    return records


def _generate_lines(rng: random.Random, records: list[dict]) -> list[str]:
    lines = []
    for record in records:
        values = list(record.values())
        malformed_variants = [
            *[
                [],
                values[:20],
                values[:44],
                values[:45],
                [*values[:45], ""],
                [*values[:45], " "],
            ],
            *[
                [*values[:44], "", ""],
                [*values, "extra"],
                [*values, "", ""],
                values + values,
            ],
            *[
                [*values[:15], " b ", "c", *values[15:]],
                [""] * 50,
                values + values[1:] * 2,
            ],
        ]
        lines.append(
            ",".join(rng.choice(malformed_variants) if rng.random() < 0.15 else values)
        )
    return lines


def _generate_messages(rng: random.Random, overlapping_lines: list[str]) -> list[tuple]:
    start = parse_utc("2024-04-03 22:00:00")
    records = _generate_records(rng, start, 500, days=1)
    arrivals = [(start, text) for text in [*overlapping_lines, None]]
    for record, text in zip(records, _generate_lines(rng, records)):
        try:
            arrived_at = parse_utc(record["requestdate"]) + timedelta(
                seconds=rng.choice(_DELAYS)
            )
        except (ValueError, OverflowError):
            arrived_at = start
        arrivals.append((arrived_at, text + rng.choice(["", "\n"])))
    messages = [
        (rng.choice(["main", "a/1"]), rng.randrange(2), offset, arrived_at, None, text)
        for offset, (arrived_at, text) in enumerate(arrivals)
    ]
    return messages + rng.choices(messages, k=80)


def _generate_documents(rng: random.Random, timestamps: list[datetime]) -> list[tuple]:
    dates = [
        "20240229",
        "20240301",
        "20240328",
        "20240329",
        "20240331",
        "20240401",
        "20240402",
    ]
    amount_choices = [0.0, 0.1, 2.5, -1.0, None] * 20 + [math.inf, math.nan]
    documents = []
    for i in range(400):
        date_hour = (rng.choice(dates), rng.choice(["00", "01", "22", "23"]))
        if rng.random() < 0.15:
            date_hour = rng.choice(_EDGE_CASE_HOURS)
        counts = rng.choices([0, 0, 1, 2, 7, None], k=6)
        amounts = rng.choices(amount_choices, k=2)
        metadata = (
            i,
            f"batch {rng.randrange(60)}",
            rng.choice(timestamps[:2] + timestamps[:1] * 6),
        )
        documents.append(
            (
                *metadata,
                *rng.choice(_ADS),
                *date_hour,
                *counts[:4],
                *amounts,
                *counts[4:],
            )
        )
    for hour in range(30):
        group_key = ("steady", "1", "1", f"202403{20 + hour // 24}", f"{hour % 24:02d}")
        documents.append(
            (
                1000 + hour,
                "steady",
                timestamps[0],
                *group_key,
                3,
                0,
                0,
                0,
                0.0,
                0.0,
                0,
                0,
            )
        )
    return documents
