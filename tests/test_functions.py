"""Tests for row-level expressions: numbers, timestamps, JSON, signatures and scores."""

import json
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from math import floor
from random import Random

import pytest
from pyspark.sql import functions as F

from patronlens.functions import numbers, times
from patronlens.functions.json_text import is_json_object, extract_raw_number
from patronlens.functions.signatures import hmac_sha256_base64
from patronlens.operators.events import extract_account_id
from patronlens.operators.webhooks import utm_campaign
from tests.builders import sign
from tests.support import evaluate, physical_plan


def assert_maps(expression, schema, cases):
    rows = [value if isinstance(value, tuple) else (value,) for value in cases]
    assert dict(zip(cases, evaluate(expression, schema, rows))) == cases


def test_parse_number_accepts_only_finite_decimal_strings():
    valid_cases = {" 1.5 ": 1.5, "-.5": -0.5, "2.": 2.0, "+1E2": 100.0, "1e-999": 0.0}
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "nan",
        "Infinity",
        "1e999",
        "0,5",
        "1d",
        "0x1p3",
        "1\n",
        "1 2",
        "١",
    ]
    assert_maps(
        numbers.parse_number("x"),
        "x string",
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_parse_integer_truncates_and_returns_null_on_overflow():
    int64_max = 2**63 - 1
    cases = {
        "2.9": 2,
        "-2.9": -2,
        "1e3": 1000,
        "1e-999999999": 0,
        f"{int64_max}": int64_max,
        f"{int64_max + 1}": None,
    }
    assert_maps(
        numbers.parse_integer("x"), "x string", {**cases, "1e30": None, "7L": None}
    )
    assert_maps(
        numbers.parse_integer("x", "int"),
        "x string",
        {"2147483647.9": 2**31 - 1, "2147483648": None},
    )


def test_integer_division_at_int64_bounds():
    values = [-(2**63), -8, -7, -1, 0, 1, 7, 8, 2**63 - 1]
    assert_maps(
        numbers.floor_div("x", 7), "x bigint", {value: value // 7 for value in values}
    )
    assert_maps(
        numbers.ceil_div("x", 7),
        "x bigint",
        {value: -(-value // 7) for value in values},
    )


def test_rounded_ratio_uses_decimal_half_up_rounding():
    rng = Random(5)
    pairs = [
        (round(rng.uniform(-50, 500), 3), float(rng.choice([1, 2, 3, 8, -4])))
        for _ in range(500)
    ]
    pairs += [
        (1.005, 1.0),
        (-1.005, 1.0),
        (100.00499999999998, 1.0),
        (0.0, 3.0),
        (0.0149999999, 3.0),
        (1e30, 4.0),
    ]

    def divide_half_up(numerator, denominator):
        hundredths = Fraction(repr(numerator)) / Fraction(repr(denominator)) * 100
        return (
            floor(abs(hundredths) + Fraction(1, 2))
            * (1 if hundredths >= 0 else -1)
            / 100
        )

    cases = {pair: divide_half_up(*pair) for pair in pairs}
    assert_maps(
        numbers.rounded_ratio(F.col("x"), F.col("y"), 2),
        "x double, y double",
        {**cases, (1.0, 0.0): None},
    )


def test_exact_sum_cancels_to_zero_and_preserves_small_amounts():
    assert evaluate(
        numbers.exact_sum("x"), "x double", [(0.1,), (0.2,), (None,), (-0.3,)]
    ) == [0.0]
    assert evaluate(numbers.exact_sum("x"), "x double", [(1e-9,), (2e-9,)]) == [
        pytest.approx(3e-9, rel=1e-12, abs=0)
    ]


def test_timestamp_conversions_ignore_session_time_zone():
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 123000)
    cases = {
        times.millis(dst_gap_ts): dst_gap_ts,
        -1: datetime(1969, 12, 31, 23, 59, 59, 999000),
    }
    assert_maps(times.from_millis("x"), "x bigint", {**cases, 2**63 - 1: None})
    assert_maps(
        times.to_millis("x"), "x timestamp_ntz", {ts: ms for ms, ts in cases.items()}
    )
    assert (
        times.millis(datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))) == 0
    )


def test_parse_iso_millis_requires_time_zone_and_valid_date():
    valid_cases = {
        "1970-01-01T00:00:01Z": 1000,
        "1970-01-01T05:30:00.0129+05:30": 12,
        "1970-01-01T00:00-0100": 3_600_000,
    }
    invalid_inputs = [
        "1970-01-01T00:00:01",
        "1970-01-01",
        "2025-02-30T10:00:00Z",
        "31/05/2025 08:15",
        "yesterday",
        "",
        None,
    ]
    assert_maps(
        times.parse_iso_millis("x"),
        "x string",
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_is_json_object_matches_strict_parser():
    def is_object(payload):
        try:
            return isinstance(json.loads(payload, parse_constant=int), dict)
        except ValueError:
            return False

    # Fuzz synthetic JSON by truncating it and by deleting, inserting or replacing characters.
    valid_json = '{"a": [1, -2.5e3, true, null], "b": {"c": "x\\u00e9\\n"}, "a": {}}'
    rng = Random(3)
    payloads = [
        "{}",
        " {}\n",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"_seal":"1"}]',
        '{"a": NaN}',
        '{"a": 1,}',
        '{"_seal": "x"}',
    ]
    payloads += [
        "null",
        "1",
        '"x"',
        "[]",
        "[{}]",
        "[],{}",
        "null,{}",
        "1,{}",
        "{},1",
        "{},[]",
        '"",{}',
        "\ufeff{}",
    ]
    for _ in range(3000):
        position = rng.randrange(len(valid_json) + 1)
        inserted_char = rng.choice(["", *"{}[],:\"'\\ \t\x0c0ex/"])
        payloads.append(
            valid_json[:position]
            + inserted_char
            + valid_json[position + rng.choice([0, 1, 99]) :]
        )
    assert_maps(
        is_json_object("x"),
        "x string",
        {None: False, **{payload: is_object(payload) for payload in payloads}},
    )


def test_extract_raw_number_preserves_original_formatting():
    cases = {
        '{"o": {"p": 1}, "p" : 19.50}': "19.50",
        '{"p": 12345678.9}': "12345678.9",
        '{"p": -0E1}': "-0E1",
    }
    invalid_inputs = ['{"p": "1", "o": {"p": 1}}', '{"o": {"p": 1}}', '{"p": null}']
    assert_maps(
        extract_raw_number("x", "p"),
        "x string",
        {**cases, **dict.fromkeys(invalid_inputs)},
    )


# These are dummy signing keys used only in tests.
@pytest.mark.parametrize("key", ["", "made-up-key", "k" * 64, "ключ" * 20])
def test_hmac_matches_standard_library(key):
    assert_maps(
        hmac_sha256_base64("x", key),
        "x string",
        {body: sign(body, key) for body in ("", "{} ", "é" * 500)},
    )


def test_signing_key_does_not_leak_into_query_plans(spark):
    signed_df = spark.range(1).select(
        hmac_sha256_base64(F.col("id").cast("string"), "made-up-key").alias("signature")
    )
    assert signed_df.collect()[0].signature == sign("0", "made-up-key")
    assert (
        "3636363636"
        not in physical_plan(signed_df) + signed_df._jdf.queryExecution().toString()
    )


def test_extract_account_id_returns_prefix_before_last_colon():
    assert_maps(
        extract_account_id(F.col("x")),
        "x string",
        {"a:c": "a", "a:b:c": "a:b", ":c": "", "é:": "é", "c": None},
    )


def test_utm_campaign_is_extracted_from_last_query_string_without_url_decoding():
    cases = {
        "/?x=1&utm_campaign=a%20b=c&utm_campaign=second": "a%20b=c",
        "/?utm_campaign=": "",
        "utm_campaign=bare": "bare",
        "/?utm_campaign=early?x=1": None,
        "/?xutm_campaign=1&UTM_CAMPAIGN=2": None,
        None: None,
    }
    assert_maps(utm_campaign("x"), "x string", cases)
