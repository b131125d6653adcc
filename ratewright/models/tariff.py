"""Tariff definition: frequency and severity models, and the model combination used for quotes."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from ratewright.errors import MissingModelError, PricingError
from ratewright.functions.features import CATEGORICAL, FEATURES
from ratewright.functions.tiers import TIER_LIMITS
from ratewright.models.linear import LinearModel
from ratewright.models.trees import Node, TreeModel

TARGETS = ("frequency", "severity")
METHODS = ("GLM", "GBM")

# Each model is identified by its output column, which holds claims per year or euros per claim.
SCORE_COLUMNS = {
    ("frequency", "GLM"): "glm_rate",
    ("frequency", "GBM"): "gbm_rate",
    ("severity", "GLM"): "glm_cost",
    ("severity", "GBM"): "gbm_cost",
}
ALL_SCORES = tuple(SCORE_COLUMNS.values())

# Frequency and severity columns of each combination. Ties are resolved in favour of the earlier entry.
COMBINATIONS = {
    f"{frequency_method} x {severity_method}": (
        SCORE_COLUMNS["frequency", frequency_method],
        SCORE_COLUMNS["severity", severity_method],
    )
    for frequency_method in METHODS
    for severity_method in METHODS
}
BASELINE_COMBINATION = "GLM x GLM"
DEFAULT_COMBINATION = "GLM x GBM"


def get_score_columns(combination: str) -> tuple[str, str]:
    """Return the frequency and severity column names for a model combination."""
    if combination not in COMBINATIONS:
        raise PricingError(
            f"Unknown combination '{combination}'; choose one of {', '.join(COMBINATIONS)}."
        )
    return COMBINATIONS[combination]


def annual_premium(combination: str) -> str:
    """Return a SQL expression that computes the annual pure premium from the score columns."""
    return "({} * {})".format(*get_score_columns(combination))


@dataclass(frozen=True)
class Tariff:
    """Up to four models, keyed by score column, and the upper premium limits of the risk tiers."""

    models: dict[str, LinearModel | TreeModel]
    combination: str = DEFAULT_COMBINATION
    tier_limits: dict[str, float] = field(default_factory=TIER_LIMITS.copy)

    def __post_init__(self):
        if not self.tier_limits["LOW"] <= self.tier_limits["MEDIUM"]:
            raise PricingError(f"Tier limits must not fall: {self.tier_limits}.")

    def require(self, score_columns: Iterable[str]) -> "Tariff":
        """Raise ``MissingModelError`` if the model for any of the given score columns is missing."""
        missing_columns = set(score_columns) - set(self.models)
        missing = [
            f"{target} {method}"
            for (target, method), column in SCORE_COLUMNS.items()
            if column in missing_columns
        ]
        if missing:
            raise MissingModelError(
                f"No saved model for: {', '.join(missing)}. Train or supply it first."
            )
        return self

    def score(self, df: DataFrame, *score_columns: str) -> DataFrame:
        """Add the given score columns to a batch or streaming DataFrame that has the 15 features."""
        self.require(score_columns)
        return df.withColumns(
            {name: self.models[name].predict() for name in score_columns}
        )

    def to_json(self) -> dict:
        """Return everything needed for scoring as a JSON-serializable dict."""
        models = {
            name: (
                {"codes": model.codes, "trees": model.trees}
                if isinstance(model, TreeModel)
                else asdict(model)
            )
            for name, model in self.models.items()
        }
        return {
            "combination": self.combination,
            "tier_limits": self.tier_limits,
            "features": FEATURES,
            "categorical_features": CATEGORICAL,
            "node_fields": Node._fields,
            "models": models,
        }

    @classmethod
    def from_json(cls, payload: dict) -> "Tariff":
        """Deserialize a tariff from the output of ``to_json``."""

        def deserialize_model(model: dict) -> LinearModel | TreeModel:
            if "trees" not in model:
                return LinearModel(**model)
            return TreeModel(
                [[Node(*node) for node in tree] for tree in model["trees"]],
                model["codes"],
            )

        models = {
            name: deserialize_model(model) for name, model in payload["models"].items()
        }
        return cls(
            models, payload["combination"], payload.get("tier_limits", TIER_LIMITS)
        )
