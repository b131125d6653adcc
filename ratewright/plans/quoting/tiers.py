"""Recalibration of the risk tier limits."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ratewright.errors import PricingError
from ratewright.functions.sql import double
from ratewright.functions.tiers import TIER_LIMITS, risk_tier
from ratewright.operators.caching import cached
from ratewright.operators.quantiles import exact_quantiles
from ratewright.plans.marts.staging import stg_policies
from ratewright.plans.pricing.portfolio import TIER_TARGET_SHARES
from ratewright.plans.pricing.scoring import with_premium
from ratewright.plans.quoting.requests import price_requests
from ratewright.sources.model_store import BUNDLE, load_models, load_tariff, save_models
from ratewright.sources.warehouse import Warehouse


def reset_tiers_and_quote(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    models: str | None = None,
    low_share: float = TIER_TARGET_SHARES["LOW"],
    high_share: float = TIER_TARGET_SHARES["MEDIUM"],
    low_limit: float | None = None,
    high_limit: float | None = None,
) -> DataFrame:
    """Save the tariff with new tier limits and quote all requests, returning their new and previous tiers.

    The limits default to the ``low_share`` and ``high_share`` quantiles of the portfolio's annual premiums,
    rounded to cents. They apply to all subsequent jobs that load their models from the warehouse.
    """
    if (low_limit is None) != (
        high_limit is None
    ) or not 0 <= low_share <= high_share <= 1:
        raise PricingError(
            "Give both limits or neither, and shares from 0 to 1 in ascending order."
        )
    store = Warehouse(spark, warehouse)
    old_tariff = load_tariff(spark, models or source)
    limits = [low_limit, high_limit]
    if low_limit is None:
        with cached(
            with_premium(stg_policies(spark, source), models or source).select(
                "annual_premium"
            )
        ) as premiums:
            quantiles = exact_quantiles(
                premiums, ["annual_premium"], [low_share, high_share]
            )
        limits = [
            round(100 * limit) / 100
            for limit in quantiles.get(
                "annual_premium", old_tariff.tier_limits.values()
            )
        ]
    all_models = load_models(spark, models or source).models | old_tariff.models
    new_tariff = replace(
        old_tariff,
        models=all_models,
        tier_limits=dict(zip(TIER_LIMITS, limits, strict=True)),
    )
    quotes = store["quotes"].replace(
        price_requests(spark, source, save_models(store, BUNDLE, new_tariff))
    )
    return (
        quotes.read()
        .selectExpr(
            "request_id",
            "'quoted' AS status",
            "pure_premium",
            "risk_tier",
            f"{risk_tier('unrounded_premium', old_tariff.tier_limits)} AS previous_tier",
            f"{double(limits[0])} AS low_limit",
            f"{double(limits[1])} AS high_limit",
        )
        .unionByName(
            quotes.quarantine().selectExpr("request_id", "'rejected' AS status"),
            allowMissingColumns=True,
        )
    )
