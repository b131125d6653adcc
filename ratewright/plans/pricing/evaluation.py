"""Evaluation of the saved frequency and severity models on the holdout set."""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.features import FEATURES
from ratewright.functions.metrics import (
    gamma_deviance,
    log_rmse,
    poisson_deviance,
    rmse,
)
from ratewright.functions.numbers import round_half_even
from ratewright.functions.sql import to_columns, stack, text
from ratewright.models.families import Family, Gamma, Poisson
from ratewright.models.stopping import PATIENCE, early_stop
from ratewright.models.tariff import METHODS, SCORE_COLUMNS, TARGETS
from ratewright.models.trees import LeafFinder, TreeModel, encode_feature_batch
from ratewright.operators.concurrency import map_concurrently
from ratewright.operators.ranking import (
    RANKING_DECIMALS,
    with_running_total,
    with_deciles,
)
from ratewright.operators.small import create_small_df
from ratewright.plans.pricing.scoring import with_scores
from ratewright.plans.training.samples import held_out, load_modelling_data
from ratewright.sources.model_store import load_models

# Claim counts at or above this value are rare, so they are pooled into one bucket.
POOLING_THRESHOLD = 3


def frequency_model_comparison(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compare the GLM and GBM frequency models by RMSE and Poisson deviance."""
    agg_exprs = to_columns(
        "count(*) AS n_val",
        "sum(claim_nb) AS actual_claims",
        "sum(prediction * exposure) AS expected_claims",
        f"{rmse('claim_nb', 'prediction * exposure')} AS rmse",
        f"{poisson_deviance('claim_nb', 'prediction * exposure')} AS deviance",
    )
    return (
        _predict_holdout(spark, source, models, "frequency")
        .groupBy("method")
        .agg(*agg_exprs)
    )


def severity_model_comparison(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compare the GLM and GBM severity models by log-scale RMSE and Gamma deviance."""
    agg_exprs = to_columns(
        "count(*) AS n_val",
        "avg(avg_claim_amount) AS actual_mean",
        "avg(prediction) AS predicted_mean",
        f"{log_rmse('avg_claim_amount', 'prediction')} AS log_rmse",
        f"{gamma_deviance('avg_claim_amount', 'prediction')} AS deviance",
    )
    return (
        _predict_holdout(spark, source, models, "severity")
        .groupBy("method")
        .agg(*agg_exprs)
    )


def frequency_lift_deciles(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compare actual and predicted claim rates by decile of predicted risk, numbered from lowest to highest."""
    policies = _predict_holdout(spark, source, models, "frequency").selectExpr(
        "method",
        f"{round_half_even('prediction', RANKING_DECIMALS)} AS risk",
        "policy_id",
        "exposure",
        "claim_nb",
        "prediction",
    )
    agg_exprs = to_columns(
        "count(*) AS n_policies",
        "sum(exposure) AS exposure",
        "sum(claim_nb) AS n_claims",
        "sum(claim_nb) / sum(exposure) AS actual_rate",
        "sum(prediction * exposure) / sum(exposure) AS predicted_rate",
    )
    return (
        with_deciles(policies, "method", ["risk", "policy_id"])
        .groupBy("method", "decile")
        .agg(*agg_exprs)
    )


def frequency_claim_ranking(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute each model's exact AUC and Gini for ranking claimants above claim-free policies.

    Avoids a pairwise join by using a running count of the claim-free policies below each distinct score.
    """
    per_score = (
        _predict_holdout(spark, source, models, "frequency")
        .groupBy(
            *to_columns(
                "method",
                f"{round_half_even('prediction * exposure', RANKING_DECIMALS)} AS score",
            )
        )
        .agg(
            *to_columns(
                "count_if(claim_nb > 0) AS claimants",
                "count_if(claim_nb = 0) AS others",
            )
        )
    )
    agg_exprs = to_columns(
        "sum(claimants) AS n_claimants",
        "sum(others) AS n_others",
        "try_divide(sum(claimants * (before + others / 2)), double(sum(claimants)) * sum(others)) AS auc",
    )
    cumulative = with_running_total(per_score, "method", ["score"], "others").select(
        "method", "claimants", "others", "before"
    )
    default_rows = create_small_df(
        spark, [(method, 0, 0, 0) for method in METHODS], cumulative.schema
    )
    return (
        cumulative.union(default_rows)
        .groupBy("method")
        .agg(*agg_exprs)
        .selectExpr("*", "2 * auc - 1 AS gini")
    )


def claim_count_calibration(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compare observed and Poisson-expected policy counts for 0, 1, 2 and 3+ claims to detect zero inflation."""
    probabilities = [
        f"exp(-mean) * pow(mean, {count}) / {math.factorial(count)}"
        for count in range(POOLING_THRESHOLD)
    ]
    buckets = [
        (f"'{count}'", f"claim_nb = {count}", probability)
        for count, probability in enumerate(probabilities)
    ]
    buckets.append(
        (
            f"'{POOLING_THRESHOLD}+'",
            f"claim_nb >= {POOLING_THRESHOLD}",
            " - ".join(["1", *probabilities]),
        )
    )
    return (
        _predict_holdout(spark, source, models, "frequency")
        .selectExpr("method", "claim_nb", "prediction * exposure AS mean")
        .selectExpr("method", stack("n_claims, is_observed, chance", buckets))
        .groupBy("method", "n_claims")
        .agg(
            *to_columns(
                "count_if(is_observed) AS n_policies",
                "sum(chance) AS expected_policies",
            )
        )
        .selectExpr("*", "try_divide(n_policies, expected_policies) AS ratio")
    )


def saved_trees_early_stop(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    patience: int = PATIENCE,
) -> DataFrame:
    """Evaluate the saved GBMs after each tree on the current holdout set to find the early stopping point."""
    tariff = load_models(spark, models or source, ["gbm_rate", "gbm_cost"])
    objectives = {
        "frequency": (Poisson, "claim_nb / exposure"),
        "severity": (Gamma, "avg_claim_amount"),
    }

    def compute_loss_curve(target: str) -> list[tuple]:
        policies = held_out(load_modelling_data(spark, source, target))
        model = tariff.models[SCORE_COLUMNS[target, "GBM"]]
        losses = [
            row.loss
            for row in sorted(
                _compute_staged_deviance(policies, model, *objectives[target]).collect()
            )
        ]
        best, last = early_stop(losses, patience)
        return [
            (target, n_trees, loss, n_trees <= last, n_trees == best)
            for n_trees, loss in enumerate(losses, 1)
        ]

    rows = chain(*map_concurrently(spark, TARGETS, compute_loss_curve).values())
    return create_small_df(
        spark,
        rows,
        "model string, n_trees int, val_loss double, searched boolean, is_best boolean",
    )


def _predict_holdout(
    spark: SparkSession, source: str, models: str | None, target: str
) -> DataFrame:
    """Score a target's holdout set, returning one row per policy and ``method`` with its annual ``prediction``."""
    score_cols = {method: SCORE_COLUMNS[target, method] for method in METHODS}
    scored = with_scores(
        held_out(load_modelling_data(spark, source, target)),
        models or source,
        *score_cols.values(),
    )
    return scored.selectExpr(
        "*",
        stack(
            "method, prediction",
            ((text(method), column) for method, column in score_cols.items()),
        ),
    )


def _compute_staged_deviance(
    policies: DataFrame, model: TreeModel, family: Family, outcome_expr: str
) -> DataFrame:
    """Compute the mean deviance of the first ``n_trees`` trees for every ensemble size in a single pass."""
    finder = LeafFinder.of(model.trees)
    codes = model.codes

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deviances = np.zeros(len(finder.values))
        n_rows = 0
        for batch in filter(len, batches):
            bins = finder.grid.bins(encode_feature_batch(batch, codes))
            leaf_indices = np.concatenate(
                [indices for _, indices in finder.leaves(bins)]
            )
            outcomes = batch["outcome"].to_numpy()
            predictions = np.ones(len(batch))
            for tree_index, leaf_factors in enumerate(np.exp(finder.values)):
                predictions *= leaf_factors.take(leaf_indices[:, tree_index])
                deviances[tree_index] += family.deviance(outcomes, predictions)
            n_rows += len(batch)
        if n_rows:
            n_trees = np.arange(1, len(deviances) + 1)
            yield pa.record_batch(
                {
                    "n_trees": n_trees,
                    "deviance": deviances,
                    "n_rows": np.full_like(n_trees, n_rows),
                }
            )

    return (
        policies.selectExpr(*FEATURES, f"{outcome_expr} AS outcome")
        .mapInArrow(
            aggregate_partition, "n_trees bigint, deviance double, n_rows bigint"
        )
        .groupBy("n_trees")
        .agg(*to_columns("sum(deviance) / sum(n_rows) AS loss"))
    )
