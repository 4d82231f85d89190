"""Tests for column expressions. All malformed inputs are synthetic."""

import csv
import hashlib
import io
import json
import math
from datetime import date, datetime, timedelta, timezone
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect_dicts, parse_utc
from wardlake.functions.numbers import finite_or_null
from wardlake.functions.parsing import (
    split_csv_line,
    unwrap_json_envelope,
    parse_json_envelope,
    parse_as,
)
from wardlake.functions.privacy import bucketize, pseudonymize
from wardlake.functions.text import normalize_text
from wardlake.functions.times import resolve_run_time, utc_date
from wardlake.schemas import DOUBLE, INT, TEXT, TIMESTAMP, record
from wardlake.sources.frames import create_dataframe

PAYLOAD_SCHEMA = record(age=INT, cost=DOUBLE, name=TEXT)


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, values, dtype=TEXT):
        df = create_dataframe(
            spark, ({"v": value} for value in values), record(v=dtype)
        )
        return [row["out"] for row in collect_dicts(df.select(expression.alias("out")))]

    return evaluate_expression


def test_normalize_text_trims_spaces_but_not_tabs(evaluate):
    values = [" pat_1 ", "a  b\t", "  ", "straße", None]
    assert evaluate(normalize_text("v"), values) == [
        "PAT_1",
        "A  B\t",
        "",
        "STRASSE",
        None,
    ]


def test_finite_or_null_replaces_nan_and_infinities(evaluate):
    values = [-1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(finite_or_null("v"), values, DOUBLE) == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_bucketize_rounds_down(evaluate):
    buckets = evaluate(bucketize("v"), [0, 45, 49, 250, -1, None, 2**31 - 1], INT)
    assert buckets == [
        "0-4",
        "45-49",
        "45-49",
        "250-254",
        "-5--1",
        None,
        "2147483645-2147483649",
    ]


def test_pseudonymize_returns_salted_sha256(evaluate):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert evaluate(pseudonymize("v"), ["PAT_É", "", None]) == [
        sha256_hex("PAT_É"),
        sha256_hex(""),
        None,
    ]
    assert evaluate(pseudonymize("v", "s:"), [7, None], INT) == [
        sha256_hex("s:7"),
        None,
    ]


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        parse_utc("2025-03-31T23:59:59.999999"),
        parse_utc("2025-04-01"),
        parse_utc("1969-12-31T23:00"),
    ]
    assert evaluate(utc_date("v"), timestamps, TIMESTAMP) == [
        ts.date() for ts in timestamps
    ]


def test_resolve_run_time_returns_utc():
    assert resolve_run_time(datetime(2025, 4, 1)) == parse_utc("2025-04-01")
    assert (
        resolve_run_time(datetime(2025, 4, 1, tzinfo=timezone(timedelta(hours=2)))).day
        == 31
    )


@pytest.mark.parametrize(
    ("type_name", "accepted", "refused"),
    [
        ("int", {"+7": 7, "-007": -7}, [" 7", "7\n", "7.0", "2147483648", "٧", ""]),
        (
            "double",
            {"1e3": 1e3, ".5": 0.5, "-2.": -2.0},
            ["NaN", "inf", "1d", "0x1p3", "1,250"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025", "2025-01-05T00"],
        ),
        (
            "timestamp",
            {"2025-03-29T08:15:00Z": parse_utc("2025-03-29T08:15")},
            ["2025-03-29T24:00:00Z", "2025-03-29T08:15:60Z", "2025-03-29 08:15:00"],
        ),
    ],
)
def test_parse_as_requires_strict_format(evaluate, type_name, accepted, refused):
    parsed = evaluate(parse_as("v", type_name), [*accepted, *refused])
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def parse_json_object(column, schema):
    return unwrap_json_envelope(parse_json_envelope(column, schema))


def test_json_type_mismatch_preserves_other_fields(evaluate):
    payloads = [
        '{"age": "52", "cost": 3, "name": 12}',
        '{"age": [1], "cost": "1", "name": "a"}',
        "{}",
    ]
    assert evaluate(parse_json_object("v", PAYLOAD_SCHEMA), payloads) == [
        {"age": None, "cost": 3.0, "name": "12"},
        {"age": None, "cost": None, "name": "a"},
        {"age": None, "cost": None, "name": None},
    ]


def test_json_number_in_string_field_is_preserved_verbatim(evaluate):
    numbers = ["250.00", "1e3", "-0", "0.12345678901234567890123"]
    payloads = [f'{{"cost": 1.50, "name" : {number} }}' for number in numbers]
    parsed = evaluate(
        parse_json_object("v", PAYLOAD_SCHEMA),
        [*payloads, json.dumps({"name": '{"name": 1.0}'})],
    )
    assert [row["name"] for row in parsed] == [*numbers, '{"name": 1.0}']
    assert parsed[0]["cost"] == 1.5


def test_duplicate_json_key_with_type_mismatch_still_parses(evaluate):
    payload = '{"age": "x", "cost": 5, "k": 1, "k": 2}'
    assert evaluate(parse_json_object("v", PAYLOAD_SCHEMA), [payload]) == [
        {"age": None, "cost": 5.0, "name": None}
    ]


def test_json_parses_to_null_unless_single_complete_object(evaluate):
    valid_json = json.dumps(
        {"age": 1, "more": {"list": [1, {}]}, "name": 'a"}', "cost": 2.5}
    )
    truncated = [valid_json[:length] for length in range(len(valid_json))]
    with_trailing_data = [
        valid_json + suffix
        for suffix in ("}", " x", valid_json, ",", ',"age":2', "]", ",{}", "],[")
    ]
    edge_cases = [
        None,
        f"[{valid_json}]",
        "null",
        "{'age': 1}",
        '{"cost": NaN}',
        '{"age": 1,}',
    ]
    edge_cases += ['{"name": 01}', '{"age": 1},{"_wardlake_end": true}']
    invalid_payloads = truncated + with_trailing_data + edge_cases
    assert evaluate(parse_json_object("v", PAYLOAD_SCHEMA), invalid_payloads) == [
        None
    ] * len(invalid_payloads)
    assert (
        evaluate(parse_json_object("v", PAYLOAD_SCHEMA), [f" {valid_json}\t"])[0][
            "name"
        ]
        == 'a"}'
    )


def test_json_validation_matches_stdlib_on_fuzzed_input(evaluate):
    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    rng, payloads = Random(6), []
    for _ in range(5000):
        age = rng.choice([4, "4", [4], {"years": 4}])
        payload = json.dumps(
            {"name": 'a"b', "age": age, "more": {"a": [1]}, "cost": 2.5}
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload))
            payload = (
                payload[:position]
                + rng.choice([*'{}[]",:\\0\t', ""])
                + payload[position + 1 :]
            )
        payloads.append(payload)
    parsed_flags = evaluate(
        parse_json_object("v", PAYLOAD_SCHEMA).isNotNull(), payloads
    )
    assert [
        payload
        for payload, is_parsed in zip(payloads, parsed_flags)
        if is_parsed != is_json_object(payload)
    ] == []


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a", \t\\é', max_size=6), min_size=1, max_size=5), max_size=40
    )
)
def test_split_csv_line_round_trips_csv_writer_output(evaluate, records):
    records = [*records, ['"' * 20_000, "a," * 20_000]]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert evaluate(split_csv_line("v"), buffer.getvalue().splitlines()) == records
