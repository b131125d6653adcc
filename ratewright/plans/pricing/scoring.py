"""Scoring and pricing of rated policies. Models are shipped to the executors, so scoring needs no shuffle."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.sql import stack, text
from ratewright.models.tariff import (
    BASELINE_COMBINATION,
    ALL_SCORES,
    COMBINATIONS,
    annual_premium,
    get_score_columns,
)
from ratewright.plans.marts.staging import stg_policies
from ratewright.plans.training.samples import prepare_features
from ratewright.sources.model_store import load_models, load_tariff
from ratewright.sources.warehouse import Warehouse

RATE_COLUMNS = ("glm_rate", "gbm_rate")
COST_COLUMNS = ("glm_cost", "gbm_cost")


def with_scores(policies: DataFrame, models: str, *score_cols: str) -> DataFrame:
    """Add score columns to rated policies using the models saved in the ``models`` directory."""
    return load_models(policies.sparkSession, models, score_cols).score(
        policies, *score_cols
    )


def with_premium(
    policies: DataFrame, models: str, combination: str | None = None
) -> DataFrame:
    """Filter cleaned policies to the rated ones and add ``frequency``, ``cost`` and ``annual_premium``.

    ``combination`` defaults to the model combination used for quoting.
    """
    tariff = load_tariff(policies.sparkSession, models, combination)
    rate_col, cost_col = get_score_columns(tariff.combination)
    return tariff.score(prepare_features(policies), rate_col, cost_col).selectExpr(
        "*",
        f"{rate_col} AS frequency",
        f"{cost_col} AS cost",
        f"{rate_col} * {cost_col} AS annual_premium",
    )


def unpivot_combinations() -> str:
    """Build a SQL expression that unpivots the four score columns into one row per model combination."""
    rows = (
        (text(name), *score_cols, annual_premium(name))
        for name, score_cols in COMBINATIONS.items()
    )
    return stack("combination, frequency, cost, annual_premium", rows)


def unpivot_challengers() -> tuple[str, str]:
    """Build SQL expressions for one row per challenger, with its ``new`` and the GLM baseline's ``old`` premium."""
    challengers = (
        (text(name), annual_premium(name))
        for name in COMBINATIONS
        if name != BASELINE_COMBINATION
    )
    return f"{annual_premium(BASELINE_COMBINATION)} AS old", stack(
        "combination, new", challengers
    )


def score_frequency(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Predict each policy's annual claim frequency and expected claim count with the GLM and the GBM."""
    return with_scores(
        prepare_features(stg_policies(spark, source)), models or source, *RATE_COLUMNS
    ).selectExpr(
        "policy_id",
        *RATE_COLUMNS,
        "glm_rate * exposure AS glm_claims",
        "gbm_rate * exposure AS gbm_claims",
    )


def score_severity(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Predict each policy's cost per claim with the GLM and the GBM."""
    return with_scores(
        prepare_features(stg_policies(spark, source)), models or source, *COST_COLUMNS
    ).select("policy_id", *COST_COLUMNS)


def premium_combinations(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Write each policy's annual pure premium for all four combinations of frequency and severity model."""
    scored = with_scores(
        prepare_features(stg_policies(spark, source)), models or source, *ALL_SCORES
    )
    priced = scored.selectExpr("policy_id", unpivot_combinations())
    return Warehouse(spark, warehouse)["priced_portfolio"].replace(priced).read()
