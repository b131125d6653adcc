"""Tests for quote requests and raw API calls. All request bodies, valid and invalid, are synthetic."""

import json

import pytest
from ratewright.plans.quoting.calls import quote_batch_calls, quote_single_calls
from ratewright.plans.quoting.traffic import distinct_risks_approx
from tests.awkward import RISK, make_call, make_request
from tests.helpers import index_by, collect_rows

DEFAULT_BODY = json.dumps(RISK)


def make_body(**raw_values: str) -> str:
    """Build a request body from the default risk, overriding fields with raw JSON text."""
    values = {name: json.dumps(value) for name, value in RISK.items()} | raw_values
    return (
        "{"
        + ",".join(
            f'"{name}":{value}' for name, value in values.items() if value is not None
        )
        + "}"
    )


# Maps each valid body to the parsed values that differ from the default risk.
VALID_BODIES = {
    DEFAULT_BODY: {},
    f"\r\n {json.dumps(dict(reversed(RISK.items())), indent=2)}\t\n": {},
    make_body(exposure=None): {},
    make_body(exposure='" 0.25 "'): {"exposure": 0.25},
    make_body(exposure="1e-3"): {"exposure": 0.001},
    make_body(exposure="0.123456789012345678901234567890123456789012"): {
        "exposure": 0.12345678901234568
    },
    make_body(veh_power="9.0", veh_age='"12"', driv_age="2.2e1"): {
        "veh_power": 9,
        "veh_age": 12,
        "driv_age": 22,
    },
    make_body(bonus_malus='"350.0"', density="1"): {"bonus_malus": 350, "density": 1.0},
    make_body(veh_brand=json.dumps("\xa0l'é\r\n"), area='""', region='"7"'): {
        "veh_brand": "L'É",
        "area": "",
        "region": "7",
    },
    make_body(note='{"a":[1,{"veh_power":99}],"a":null}', seal="1", VEH_POWER="99"): {},
    '{"veh_power":[1],"area":7,"exposure":null,'
    + make_body(exposure="0.5")[1:]: {"exposure": 0.5},
    '{"area":{"a":1,"a":2},' + DEFAULT_BODY[1:]: {},
}
INVALID_BODIES = [
    *(make_body(**{name: "null"}) for name in RISK),
    *(make_body(**{name: None}) for name in RISK if name != "exposure"),
    *(
        make_body(veh_power=value)
        for value in (
            "3",
            "7.5",
            '""',
            '"seven"',
            "true",
            "[7]",
            '{"a":7}',
            "07",
            "+7",
            "1e99",
        )
    ),
    *(
        make_body(density=value)
        for value in ("0.5", "NaN", "Infinity", '"inf"', "1e999", '"1d"')
    ),
    *(
        make_body(exposure=value)
        for value in ("0", "1.5", "true", '""', '"NaN"', "[1]", "{}")
    ),
    *(make_body(area=value) for value in ("7", "true", '["A"]', "'A'", '"A\tB"')),
    *(
        DEFAULT_BODY + suffix
        for suffix in ("x", "}", ",", DEFAULT_BODY, f",{DEFAULT_BODY}", "]}")
    ),
    DEFAULT_BODY[:-1] + ',"area":null}',
    DEFAULT_BODY[:-1] + ",}",
    DEFAULT_BODY[:-1],
    DEFAULT_BODY[:40],
    DEFAULT_BODY.upper(),
    f"[{DEFAULT_BODY}]",
    json.dumps(DEFAULT_BODY),
    *("{}", "[]", "null", "7"),
]


def test_empty_input_returns_overall_row(spark, empty_source):
    assert distinct_risks_approx(spark, empty_source).collect() == [("all", 0, 0)]
