"""The Poisson frequency GLM and the Gamma severity GLM: fitting, the tariff table and diagnostics."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.features import CATEGORICAL, CLEAN_FIELDS, FEATURES
from ratewright.models.glm import GlmFit, Variant, cross_validate, fit_glm, fit_variants
from ratewright.models.tariff import SCORE_COLUMNS, TARGETS, Tariff
from ratewright.models.training_set import TrainingSet
from ratewright.operators.concurrency import map_concurrently
from ratewright.operators.levels import aggregate_by_level
from ratewright.operators.small import create_small_df
from ratewright.plans.marts.layers import load_policies_with_claims
from ratewright.plans.marts.staging import stg_policies
from ratewright.plans.training.samples import (
    build_training_set,
    load_modelling_data,
    prepare_features,
    get_train_split,
)
from ratewright.sources.model_store import save_models
from ratewright.sources.reports import write_report
from ratewright.sources.scratch import materialize
from ratewright.sources.warehouse import Warehouse

# The z-score for a two-sided 95% confidence interval.
_NORMAL_QUANTILE_97_5 = 1.959963984540054


def glm_frequency_fit(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Fit the Poisson claim frequency GLM with exposure offset, save it and return its coefficients."""
    return _fit_and_save(spark, source, warehouse, "frequency", unreliable_up_to)


def glm_severity_fit(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Fit the Gamma claim severity GLM with log link, save it and return its coefficients."""
    return _fit_and_save(spark, source, warehouse, "severity", unreliable_up_to)


def glm_fit_summary(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Report convergence, deviance, AIC and parameter count for both GLMs."""
    return create_small_df(
        spark,
        [
            {"model": target} | fit.summary()
            for target, fit in _fit_all_targets(spark, source, unreliable_up_to).items()
        ],
        "model string, n_rows bigint, n_params int, deviance double, aic double, converged boolean, iterations int",
    )


def glm_relativities(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Write both GLMs as one table of multiplicative relativities, the format used by pricing committees."""
    frequency, severity = (
        fit.model for fit in _fit_all_targets(spark, source, unreliable_up_to).values()
    )
    terms = [
        *frequency.terms(),
        *((name, level, 0.0) for name, level in frequency.base_levels.items()),
    ]
    severity_coefs = {
        (feature, category): coef for feature, category, coef in severity.terms()
    }
    rows = [(*term, severity_coefs.get(term[:2], 0.0)) for term in terms]
    factors = create_small_df(
        spark,
        rows,
        "feature string, category string, frequency double, severity double",
    ).selectExpr(
        "feature",
        "category",
        "exp(frequency) AS frequency_factor",
        "exp(severity) AS severity_factor",
        "exp(frequency) * exp(severity) AS premium_factor",
    )
    return Warehouse(spark, warehouse)["tariff_table"].replace(factors).read()


def glm_confidence_intervals(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Compute the standard error, p-value and 95% confidence interval of each relativity to assess significance.

    These are null for non-identifiable terms: those with no claims or those collinear with other terms.
    """
    rows = [
        (
            target,
            *term,
            std_error,
            math.erfc(abs(term[2]) / std_error / math.sqrt(2)) if std_error else None,
        )
        for target, fit in _fit_all_targets(spark, source, unreliable_up_to).items()
        for term, std_error in zip(fit.model.terms(), fit.standard_errors, strict=True)
    ]
    schema = "model string, feature string, category string, coefficient double, std_error double, p_value double"
    return create_small_df(spark, rows, schema).selectExpr(
        "*",
        "exp(coefficient) AS relativity",
        f"exp(coefficient - {_NORMAL_QUANTILE_97_5}D * std_error) AS relativity_low",
        f"exp(coefficient + {_NORMAL_QUANTILE_97_5}D * std_error) AS relativity_high",
    )


def glm_pure_premium(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Fit both GLMs and price every rated policy with the resulting fully interpretable tariff."""
    policies = stg_policies(spark, source, unreliable_up_to)
    return _score_policies(
        policies, _fit_all_targets(spark, source, unreliable_up_to)
    ).selectExpr(
        "policy_id",
        "split",
        "glm_rate AS annual_frequency",
        "glm_rate * exposure AS expected_claims",
        "glm_cost AS expected_cost",
        "glm_rate * glm_cost AS annual_premium",
    )


def glm_level_balance(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Compare actual and expected values for both GLMs by factor level, on the training and holdout splits.

    The policy-claims join is materialized once and reused by both fits and the final aggregation.
    """
    joined = load_policies_with_claims(spark, source, unreliable_up_to, wide=True)
    policies = materialize(
        joined.select(
            "policy_id", "claim_nb", "exposure", "avg_claim_amount", *CLEAN_FIELDS
        )
    )

    def fit(target: str) -> GlmFit:
        with build_training_set(
            get_train_split(policies), target, stored=True
        ) as train_set:
            return fit_glm(train_set)

    return aggregate_by_level(
        _score_policies(policies, map_concurrently(spark, TARGETS, fit)),
        CATEGORICAL,
        "count(*) AS n_policies",
        "sum(claim_nb) AS actual_claims",
        "sum(glm_rate * exposure) AS expected_claims",
        "count(avg_claim_amount) AS n_claimants",
        "avg(try_divide(avg_claim_amount, glm_cost)) AS cost_ratio",
        within=["split"],
    )


def glm_cross_validation(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Run five-fold cross-validation of both GLMs on the training split; all folds share each pass over the data."""

    def cross_validate_target(target: str) -> list[dict]:
        with _load_training_set(spark, source, target, unreliable_up_to) as train_set:
            return cross_validate(train_set)

    rows = [
        {"model": target} | row
        for target, folds in map_concurrently(
            spark, TARGETS, cross_validate_target
        ).items()
        for row in folds
    ]
    schema = "model string, fold int, n_fit bigint, n_test bigint, mean_deviance double, constant_deviance double"
    return create_small_df(spark, rows, schema)


def glm_factor_drop_test(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Refit the frequency GLM, dropping one feature at a time to measure its contribution to the fit."""
    with _load_training_set(spark, source, "frequency", unreliable_up_to) as train_set:
        fits = fit_variants(
            train_set,
            [Variant(without_feature=feature) for feature in (None, *FEATURES)],
        )
    rows = [
        {"dropped_feature": variant.without_feature or "none"} | fit.summary()
        for variant, fit in fits.items()
    ]
    return create_small_df(
        spark, rows, "dropped_feature string, n_params int, deviance double, aic double"
    )


def _load_training_set(
    spark: SparkSession, source: str, target: str, unreliable_up_to: int | None
) -> AbstractContextManager[TrainingSet]:
    return build_training_set(
        get_train_split(load_modelling_data(spark, source, target, unreliable_up_to)),
        target,
    )


def _fit_target(
    spark: SparkSession, source: str, target: str, unreliable_up_to: int | None
) -> GlmFit:
    with _load_training_set(spark, source, target, unreliable_up_to) as train_set:
        return fit_glm(train_set)


def _fit_all_targets(
    spark: SparkSession, source: str, unreliable_up_to: int | None
) -> dict[str, GlmFit]:
    return map_concurrently(
        spark,
        TARGETS,
        lambda target: _fit_target(spark, source, target, unreliable_up_to),
    )


def _fit_and_save(
    spark: SparkSession,
    source: str,
    warehouse: str | None,
    target: str,
    unreliable_up_to: int | None,
) -> DataFrame:
    fit = _fit_target(spark, source, target, unreliable_up_to)
    store = Warehouse(spark, warehouse)
    score_col = SCORE_COLUMNS[target, "GLM"]
    write_report(store, f"{target}_glm", fit.summary())
    terms = (
        save_models(store, f"{target}_glm", Tariff({score_col: fit.model}))
        .models[score_col]
        .terms()
    )
    coefficients = create_small_df(
        spark, terms, "feature string, category string, coefficient double"
    )
    return coefficients.selectExpr("*", "exp(coefficient) AS relativity")


def _score_policies(policies: DataFrame, fits: dict[str, GlmFit]) -> DataFrame:
    tariff = Tariff(
        {SCORE_COLUMNS[target, "GLM"]: fit.model for target, fit in fits.items()}
    )
    return tariff.score(prepare_features(policies), *tariff.models)
