"""Test column expressions against hand-computed expected values."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from seclog.functions import addresses, text, times, variants
from seclog.functions.events import context, log_line
from seclog.schemas import TEXT, TIME, build_schema
from seclog.session import override_settings
from tests.helpers import at, events, create_df
from tests.odd_data import MALFORMED_DOCUMENTS, EDGE_CASE_DOCUMENTS, random_json


def evaluate_expression(spark, expression, cases, dtype=TEXT):
    df = create_df(spark, build_schema(raw=dtype), [(value,) for value in cases])
    if dtype == TEXT:
        df = variants.with_parsed_document(df)
    return dict(zip(cases, df.select(expression).toArrow().column(0).to_pylist()))


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with override_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    timestamps = [
        at(7500.9999),
        datetime(2025, 11, 2, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    micros = {t: (t - datetime(1970, 1, 1)) // datetime.resolution for t in timestamps}
    with override_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate_expression(spark, times.to_micros("raw"), timestamps, TIME)
            == micros
        )
        round_trip = evaluate_expression(
            spark, times.from_micros(times.to_micros("raw")), timestamps, TIME
        )
        assert list(round_trip.values()) == timestamps
        assert evaluate_expression(
            spark, times.truncate_to_hour("raw"), timestamps, TIME
        ) == {t: t.replace(minute=0, second=0, microsecond=0) for t in timestamps}
        assert evaluate_expression(
            spark, times.format_millis("raw"), timestamps, TIME
        ) == {t: t.isoformat(" ", "milliseconds") for t in timestamps}


def test_parsing_requires_single_complete_json_value(spark):
    cases = dict.fromkeys(EDGE_CASE_DOCUMENTS, True) | dict.fromkeys(
        [*MALFORMED_DOCUMENTS, "", " ", None], False
    )
    assert evaluate_expression(spark, col("document").isNotNull(), cases) == cases


def test_is_object_matches_only_json_objects(any_mode):
    cases = {"{}": True, '{"_":[1]}': True} | dict.fromkeys(
        ["[{}]", '"{}"', "null", None], False
    )
    assert evaluate_expression(any_mode, variants.is_object("document"), cases) == cases


def test_get_as_number_rounds_half_away_from_zero_within_ten_digits(any_mode):
    numbers = {"2.5": 3, "-2.5": -3, '"2.49"': 2, "1e3": 1000, '"007"': 7}
    numbers |= {"9999999999.4": 9_999_999_999, "9999999999.5": None}
    invalid = ["1e400", '"1e3"', '"+1"', '" 1"', '"1\\n"', '"٣"', '""', "true", "[1]"]
    cases = {
        f'{{"n":{value}}}': n for value, n in (numbers | dict.fromkeys(invalid)).items()
    }
    assert (
        evaluate_expression(any_mode, variants.get_as_number("document", "n"), cases)
        == cases
    )


def test_get_as_text_returns_string_or_compact_sorted_json(any_mode):
    cases = {
        '{"a":{"b":" x\\n"}}': " x\n",
        '{"a":{"b":{"z": 1, "é": [true, null], "m": "ü"}}}': '{"m":"ü","z":1,"é":[true,null]}',
        '{"a":{"b":17}}': "17",
        '{"a":{"b":null}}': None,
        '{"a":{"B":"x"}}': None,
        '{"a":"b"}': None,
    }
    assert (
        evaluate_expression(any_mode, variants.get_as_text("document", "a.b"), cases)
        == cases
    )


def test_out_of_range_array_index_returns_null(spark):
    cases = {'{"labels":["a","b"]}': "a", '{"labels":[]}': None, '{"labels":[1]}': None}
    assert (
        evaluate_expression(spark, variants.get_string("document", "labels[0]"), cases)
        == cases
    )


def test_mask_json_values_masks_only_strings_and_numbers(spark):
    def mask_values(value):
        if isinstance(value, dict):
            return {key: mask_values(member) for key, member in value.items()}
        if isinstance(value, list):
            return [mask_values(element) for element in value]
        return {str: "", int: 0, float: 0}.get(type(value), value)

    rng = random.Random(5)
    values = [random_json(rng) for _ in range(500)] + [
        '"\n' * 100_000,
        ["a"] * 100_000 + [1],
    ]
    cases = {
        json.dumps(value, indent=1): json.dumps(mask_values(value), indent=1)
        for value in values
    }
    assert (
        evaluate_expression(spark, variants.mask_json_values(col("raw")), cases)
        == cases
    )


def test_masks_variable_tokens_in_messages(spark):
    cases = {
        " took\t5ms  on host-a1 ٣ ": "took <*> on <*> ٣",
        "7": "<*>",
        " \n": "",
        None: None,
    }
    assert (
        evaluate_expression(spark, text.mask_tokens_with_digits("raw"), cases) == cases
    )
    cases = {
        "[2025-03-09 02:05:00.000] user=a.b from 10.0.0.1": "<ts> user=<user> from <ip>"
    }
    assert evaluate_expression(spark, text.apply_masks(col("raw")), cases) == cases


def test_parses_ipv4_addresses_and_cidr_ranges(any_mode):
    cases = {
        "0.0.0.1": 1,
        "255.255.255.255": 2**32 - 1,
        "1.2.3": None,
        "01.2.3.4": None,
    }
    assert (
        evaluate_expression(any_mode, addresses.ipv4_to_int(col("raw")), cases) == cases
    )
    cases = {
        "1.2.3.4": 1,
        "1.2.3.4/24": 256,
        "1.2.3.4/0": 2**32,
        "1.2.3.4/33": None,
        "::/8": None,
    }
    assert (
        evaluate_expression(any_mode, addresses.cidr_size(col("raw")), cases) == cases
    )


def test_event_texts_propagate_nulls_only_from_referenced_columns(spark):
    row = (
        at(7500),
        "i",
        "http",
        "h",
        "s",
        "",
        "1.2.3.4",
        "ann",
        "pay",
        401,
        "/",
        1,
        1,
        "low",
    )
    df = events(spark, row, (*row[:7], None, *row[8:])).select(log_line(), context())
    expected_line = "[2025-03-09 02:05:00.000] http status=401 user=ann ip=1.2.3.4 "
    expected_context = (
        " | status=401 | uri=/ | sourcetype=http | action=pay | severity=low"
    )
    assert df.collect() == [(expected_line, expected_context), (None, expected_context)]
