"""Definitions of the 15 rating features, shared by training and quoting."""

from collections.abc import Callable

from ratewright.functions.numbers import finite_or_null
from ratewright.functions.sql import flag, alias_exprs

BONUS_MALUS_CAP = 150
MIN_DENSITY = 1
MIN_EXPOSURE = 0.001
MAX_EXPOSURE = 1.0

# Maps each 0/1 risk flag to its SQL condition.
RISK_FLAGS = {
    "is_young_driver": "driv_age < 25",
    "is_senior_driver": "driv_age > 70",
    "has_malus": "bonus_malus > 100",
    "is_old_vehicle": "veh_age > 10",
    "is_high_power": "veh_power >= 9",
}

# The model features, in the column order of the modelling tables.
FEATURES = (
    "veh_power",
    "veh_age",
    "veh_brand",
    "veh_gas",
    "driv_age",
    "bonus_malus",
    "age_x_bonus",
    "area",
    "log_density",
    "region",
    *RISK_FLAGS,
)
CATEGORICAL = ("veh_brand", "veh_gas", "area", "region")
NUMERIC = tuple(name for name in FEATURES if name not in CATEGORICAL)

_DERIVED = {
    "age_x_bonus": "bigint(driv_age) * bonus_malus",
    **{name: flag(condition) for name, condition in RISK_FLAGS.items()},
}
CLEAN_FIELDS = tuple(name for name in FEATURES if name not in _DERIVED)


def clean_field_exprs(trim: Callable[[str], str] = "trim({})".format) -> list[str]:
    """Return select expressions for the nine cleaned risk fields; ``trim`` strips padding from categorical codes."""
    exprs = {
        **{
            name: _propagate_null(name, f"upper({trim(name)})")
            for name in ("veh_brand", "veh_gas", "area")
        },
        "region": _propagate_null("region", trim("region")),
        "bonus_malus": f"least(bonus_malus, {BONUS_MALUS_CAP})",
        "log_density": f"ln(greatest({finite_or_null('density')}, {MIN_DENSITY}))",
    }
    return alias_exprs({name: exprs.get(name, name) for name in CLEAN_FIELDS})


def model_feature_exprs() -> list[str]:
    """Return select expressions for all 15 features, given the nine cleaned fields."""
    return alias_exprs({name: _DERIVED.get(name, name) for name in FEATURES})


def derived_feature_exprs() -> list[str]:
    """Return select expressions for the six features derived from the cleaned fields."""
    return alias_exprs(_DERIVED)


def _propagate_null(raw_column: str, cleaned_expr: str) -> str:
    """Propagate nulls explicitly so that later null filters push down to the scan without repeating the cleaning."""
    return f"IF({raw_column} IS NOT NULL, coalesce({cleaned_expr}, ''), NULL)"
