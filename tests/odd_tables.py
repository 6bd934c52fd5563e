"""A small warehouse of edge-case test data: boundary values, ties and dirty records.

IDs, addresses, goals and the intentionally malformed JSON are synthetic.
"""

import json
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from patronlens.domain import WINDOWS
from patronlens.functions.times import millis
from patronlens.sources import tables
from tests import builders
from tests.builders import DAY, HOUR, MINUTE, T

ACCOUNTS = ["a1", "a1", "a1", "A1", "b", ""]
AGES = [
    0 * DAY,
    10 * MINUTE,
    *WINDOWS.values(),
    *(days * DAY for days in (4, 6, 10, 14, 31, 60, 61, 90, 91, 181, 365)),
]
AGES += [18 * HOUR + days * DAY for days in (0, 3, 7, 30, 31)]
# This timestamp falls in the DST gap of the test session's time zone.
AGES.append(T - datetime(2025, 3, 9, 2, 30))
VALUES = [
    0,
    0,
    1,
    1,
    2,
    3,
    4,
    5,
    10,
    30,
    31,
    60,
    61,
    90,
    91,
    181,
    500,
    999,
    0.6,
    0.5999,
    2.5,
    100.005,
    2000.01,
    -1,
    32,
]
NUMBER_TEXTS = [
    "0",
    "0.1",
    "0.2",
    "0.5",
    "0.7",
    "0.75",
    " 3 ",
    "4.9",
    "+5",
    "1e2",
    "250",
    "500.5",
    ".5",
    "2.",
    "-1.5",
]
BAD_NUMBER_TEXTS = [None, "", "nan", "inf", "0,5", "1f", "0x1p3", "1e999", "1_0", "n/a"]
GOAL_PARTS = [
    "Win back the lapsed.",
    "Upsell HIGH-ENGAGERS and recent purchasers.",
    "Retain at_risk and discount sensitive shoppers.",
    "Chase every abandoned cart.",
    "Skip those contacted in the last 14 days.",
    "Don't message anyone we\ncontacted.",
    "Don’t send to those messaged within 3 days.",
    "Dont contact people we sent mail.",
    "Exclude recent purchasers from the past 0 days.",
    "VIP members get no discount.",
    "",
]
BROKEN_JSON = [
    "",
    " ",
    "null",
    "[{}]",
    '"{}"',
    "{} {}",
    "{}]",
    '{"id": 1},',
    "{'id': 1}",
    '{"customer": {"id": tru}}',
]


def write_tables(
    output_dir: Path, rows_by_table: dict[tables.Table, list[dict]]
) -> str:
    for table, rows in rows_by_table.items():
        pq.write_table(
            builders.make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)
