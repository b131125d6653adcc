"""Tests that new tier limits are saved with the tariff and applied by every quoting path."""

import json

import pytest

from ratewright.errors import PricingError
from ratewright.plans.quoting.tiers import reset_tiers_and_quote
from tests.awkward import RISK, make_call, make_simple_models, make_policy, make_request
from tests.helpers import write_tables

# Vehicle powers whose annual premiums are 50, 100, 200 and 800.
VEHICLE_POWERS = (4, 5, 6, 7)


@pytest.fixture
def source(tmp_path):
    return write_tables(
        tmp_path,
        policies=[make_policy(power, vehpower=power) for power in VEHICLE_POWERS],
        quote_requests=[
            make_request(power, veh_power=power) for power in (3, 4, *VEHICLE_POWERS)
        ],
        quote_calls=[
            make_call(power, "/quote", json.dumps(RISK | {"veh_power": power}))
            for power in VEHICLE_POWERS
        ],
        **make_simple_models(),
    )


def test_resets_limits_to_portfolio_percentiles(spark, source):
    assert sorted(reset_tiers_and_quote(spark, source).collect()) == [
        (3, "rejected", None, None, None, None, None),
        (4, "quoted", 50, "LOW", "LOW", 120, 440),
        (5, "quoted", 100, "LOW", "MEDIUM", 120, 440),
        (6, "quoted", 200, "MEDIUM", "HIGH", 120, 440),
        (7, "quoted", 800, "HIGH", "HIGH", 120, 440),
    ]


def test_limits_are_unchanged_without_rated_policies(spark, tmp_path):
    source = write_tables(
        tmp_path,
        policies=[make_policy(1, vehage=None)],
        quote_requests=[make_request(1)],
        **make_simple_models(),
    )
    assert reset_tiers_and_quote(spark, source).first()[-2:] == (100, 200)


@pytest.mark.parametrize(
    "options", [{"low_limit": 1}, {"low_limit": 2, "high_limit": 1}, {"low_share": 0.9}]
)
def test_rejects_incomplete_or_inverted_limits(spark, source, options):
    with pytest.raises(PricingError):
        reset_tiers_and_quote(spark, source, **options)
