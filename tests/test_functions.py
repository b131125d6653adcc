"""Boundary tests for row-level functions. The malformed numbers and lines are synthetic."""

import csv
import math
import random
from decimal import Decimal, InvalidOperation

import pytest
from ratewright.functions.numbers import (
    mean_rounded_to_cents,
    parse_number,
    round_half_even,
)
from ratewright.functions.sql import double, case_lookup, text
from ratewright.functions.text import parse_csv_fields, strip
from ratewright.functions.tiers import risk_tier
from ratewright.operators.small import create_small_df, collect_aggregates


@pytest.fixture
def apply(spark):
    """Return a function that evaluates a SQL expression on column ``x`` and maps each input to its result."""

    def evaluate(expression: str, data_type: str, inputs) -> dict:
        df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
        return dict(df.selectExpr("x", expression).collect())

    return evaluate


def test_risk_tier_lower_bound_is_inclusive(apply):
    expected = {
        0.0: "LOW",
        99.99: "LOW",
        100.0: "MEDIUM",
        199.99: "MEDIUM",
        200.0: "HIGH",
        1e4: "HIGH",
        None: None,
    }
    assert apply(risk_tier("x"), "double", expected) == expected


def test_integers_are_parsed_strictly_without_precision_loss(apply):
    valid = {
        "7": 7,
        " -7 ": -7,
        "+07": 7,
        "7.": 7,
        "7.00": 7,
        "700e-2": 7,
        "5.00001e+07": 50_000_100,
        "0e999": 0,
    }
    valid |= {
        "9007199254740993": 2**53 + 1,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "7.5",
        "1e-30",
        "7.0000000000000000000001",
        "9223372036854775808",
        "1e999",
        "\t7",
        "7\n",
        "1_0",
        "7L",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "", " ", ".", "-", "e5", "1e", "NaN", "1 2", "٧", None]
    )
    assert apply(parse_number("x", "bigint"), "string", expected) == expected
    assert apply(
        parse_number("x", "int"), "string", ["2147483647", "2147483648", "3e9"]
    ) == {
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "3e9": None,
    }


def test_parse_number_matches_decimal_on_random_strings(apply):
    rng = random.Random(0)
    samples = {
        "".join(rng.choices("000159..e+- ", k=rng.randint(1, 7))) for _ in range(8000)
    }

    def parse_with_decimal(sample: str) -> tuple:
        try:
            value = Decimal(sample)
        except InvalidOperation:
            return None, None
        is_bigint = abs(value) < 2**63 and value == value.to_integral_value()
        return int(value) if is_bigint else None, (
            float(value) if math.isfinite(value) else None
        )

    expression = f"struct({parse_number('x', 'bigint')}, {parse_number('x', 'double')})"
    assert apply(expression, "string", samples) == {
        sample: parse_with_decimal(sample) for sample in samples
    }


def test_doubles_are_parsed_strictly(apply):
    expected = {
        "0.27": 0.27,
        " .5 ": 0.5,
        "-5.": -5.0,
        "1E+2": 100.0,
        "": None,
        ".": None,
    }
    expected |= dict.fromkeys(
        [
            "1e999",
            "inf",
            "Infinity",
            "NaN",
            "1d",
            "2f",
            "0x1p3",
            "0,75",
            "12 EUR",
            "\t1",
        ]
    )
    assert apply(parse_number("x", "double"), "string", expected) == expected


def test_csv_parsing_matches_standard_library(apply):
    rng = random.Random(0)
    samples = {"".join(rng.choices('a ,,""', k=rng.randint(1, 9))) for _ in range(3000)}
    samples |= {'"' + 'long ""text"", ' * 20_000 + '",x'}
    csv.field_size_limit(1 << 20)
    assert apply(parse_csv_fields("x"), "string", samples) == {
        line: next(csv.reader([line])) for line in samples
    }


def test_strip_removes_only_surrounding_whitespace(apply):
    expected = {"\t a b\r\n": "a b", "\xa0a\x85": "a", " ": "", "\x1fa": "\x1fa"}
    expected |= {
        "\N{IDEOGRAPHIC SPACE}a\N{EM SPACE}": "a",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
    }
    assert apply(strip("x"), "string", expected) == expected


def test_ties_round_to_even(apply):
    expected = {0.125: 0.12, 0.375: 0.38, 0.126: 0.13, -0.625: -0.62}
    assert apply(round_half_even("x", 2), "double", expected) == expected


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [([100.01, 100.02], 100.02), ([100.02, 100.03], 100.02), ([0.29], 0.29)],
)
def test_mean_is_exact_before_rounding_to_cents(spark, amounts, mean):
    df = create_small_df(spark, [(amount,) for amount in amounts], "x double")
    assert collect_aggregates(df, f"{mean_rounded_to_cents('x')} AS mean") == {
        "mean": mean
    }


def test_sql_literals_round_trip_special_values(apply):
    # Synthetic strings that would be unsafe in SQL without escaping.
    strings = ["", "it's", "a\\b", "${env:HOME}", "'); --", "\n", "不明", "{x}"]
    actual = apply(
        case_lookup("x", {key: i for i, key in enumerate(strings)}, -1),
        "string",
        [*strings, "other"],
    )
    assert list(actual.values()) == [*range(len(strings)), -1]
    numbers = [0.1, -1e-320, 1.7976931348623157e308, math.inf]
    literals = f"struct(array({', '.join(map(double, numbers))}), {text('K1')})"
    assert apply(literals, "int", [0]) == {0: (numbers, "K1")}
