"""A log-linear model as a plain column expression."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ratewright.functions.features import CATEGORICAL, FEATURES
from ratewright.functions.sql import double, case_lookup


@dataclass(frozen=True)
class LinearModel:
    """exp(intercept + slope x value for each numeric feature + the coefficient of each code).

    A code without a coefficient adds nothing, so an unknown code is priced as the base level.
    """

    intercept: float
    slopes: dict[str, float]
    levels: dict[str, dict[str, float]]
    base_levels: dict[str, str] = field(default_factory=dict)

    def terms(self) -> list[tuple[str, str, float]]:
        """(feature, category, coefficient) of every term; only indicators have a category."""
        return [
            ("intercept", "", self.intercept),
            *((feature, "", slope) for feature, slope in self.slopes.items()),
            *(
                (feature, *level)
                for feature, levels in self.levels.items()
                for level in levels.items()
            ),
        ]

    def effect(self, feature: str) -> str:
        """What one feature adds to a row's score, on the log scale."""
        if feature not in CATEGORICAL:
            return f"{double(self.slopes.get(feature, 0))} * {feature}"
        coefficients = {
            level: double(value)
            for level, value in self.levels.get(feature, {}).items()
        }
        return case_lookup(feature, coefficients, double(0))

    def predict(self) -> Column:
        """The prediction for a full year, from the feature columns."""
        return expr(
            f"exp({double(self.intercept)} + {' + '.join(map(self.effect, FEATURES))})"
        )
