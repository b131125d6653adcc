"""Lift metrics that measure how well premiums rank risk on the holdout set.

Most policies have no claims and a few have large ones, so squared error barely differs between
model combinations. These metrics evaluate the ranking of the premiums instead.
"""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.numbers import round_half_even
from ratewright.functions.sql import to_columns
from ratewright.models.tariff import ALL_SCORES
from ratewright.operators.ranking import (
    RANKING_DECIMALS,
    with_running_total,
    with_deciles,
)
from ratewright.plans.marts.layers import load_policies_with_claims
from ratewright.plans.pricing.scoring import (
    unpivot_challengers,
    unpivot_combinations,
    with_scores,
)
from ratewright.plans.training.samples import held_out


def premium_gini(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute each model combination's exposure-weighted Gini index of losses ranked by premium."""
    per_premium = (
        _score_holdout(spark, source, models)
        .selectExpr("exposure", "total_claim_amount", unpivot_combinations())
        .groupBy(
            *to_columns(
                "combination", f"{round_half_even('annual_premium', 2)} AS premium"
            )
        )
        .agg(
            *to_columns(
                "count(*) AS n",
                "sum(exposure) AS years",
                "sum(total_claim_amount) AS cost",
            )
        )
    )
    agg_exprs = to_columns(
        "sum(n) AS n_val",
        "sum(years) AS exposure",
        "sum(cost) AS loss",
        "2 * try_divide(sum(cost * (before + years / 2) / total), sum(cost)) - 1 AS gini",
    )
    return (
        with_running_total(per_premium, "combination", ["premium"], "years")
        .groupBy("combination")
        .agg(*agg_exprs)
    )


def premium_double_lift(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compare challenger and GLM baseline premiums with actual loss cost, by decile of their premium ratio."""
    premium_pairs = _score_holdout(spark, source, models).selectExpr(
        "policy_id", "exposure", "total_claim_amount", *unpivot_challengers()
    )
    ratios = premium_pairs.selectExpr(
        "*", f"{round_half_even('try_divide(new, old)', RANKING_DECIMALS)} AS ratio"
    )
    agg_exprs = to_columns(
        "count(*) AS n_policies",
        "sum(exposure) AS exposure",
        "sum(total_claim_amount) / sum(exposure) AS loss_cost",
        "sum(old * exposure) / sum(exposure) AS linear_premium",
        "sum(new * exposure) / sum(exposure) AS challenger_premium",
    )
    return (
        with_deciles(ratios, "combination", ["ratio", "policy_id"])
        .groupBy("combination", "decile")
        .agg(*agg_exprs)
    )


def _score_holdout(spark: SparkSession, source: str, models: str | None) -> DataFrame:
    return with_scores(
        held_out(load_policies_with_claims(spark, source)),
        models or source,
        *ALL_SCORES,
    )
