"""Quote traffic monitoring: unseen categorical levels, feature drift and distinct risk counts."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.features import CATEGORICAL, CLEAN_FIELDS, RISK_FLAGS
from ratewright.functions.sql import to_columns, text
from ratewright.models.tariff import TARGETS
from ratewright.operators.levels import aggregate_by_level
from ratewright.operators.small import create_small_df
from ratewright.plans.marts.staging import stg_policies
from ratewright.plans.quoting.requests import IS_VALID, read_requests, request_features
from ratewright.plans.training.samples import get_train_split
from ratewright.sources.model_store import load_known_levels
from ratewright.sources.scratch import materialize

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def quote_unseen_levels(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Find categorical levels in valid requests that were unseen in training and are priced with a fallback."""
    known_levels = load_known_levels(spark, models or source)
    agg_exprs = (
        "count(*) AS n_requests",
        "min(received_at) AS first_seen",
        "max(received_at) AS last_seen",
    )
    levels = materialize(
        aggregate_by_level(
            _read_valid_requests(spark, source, "received_at", *CATEGORICAL),
            CATEGORICAL,
            *agg_exprs,
        )
    )
    n_valid = levels.selectExpr(f"sum(n_requests) / {len(CATEGORICAL)}").scalar()
    return (
        levels.withColumn("n_valid", n_valid)
        .selectExpr("*", f"explode(array({', '.join(map(text, TARGETS))})) AS model")
        .join(known_levels, ["model", "feature", "category"], "left_anti")
        .selectExpr(
            "model",
            "feature",
            "category",
            "n_requests",
            "n_requests / n_valid AS request_share",
            "first_seen",
            "last_seen",
        )
    )


def quote_mix_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compute each level's share of requests and training policies, and its population stability index (PSI) term."""
    features = (*CATEGORICAL, *RISK_FLAGS)
    policies = get_train_split(stg_policies(spark, source)).selectExpr(
        *features, "true AS is_policy"
    )
    requests = _read_valid_requests(spark, source, *features).selectExpr(
        *features, "false AS is_policy"
    )
    agg_exprs = (
        "count_if(is_policy) AS n_policies",
        "count_if(NOT is_policy) AS n_requests",
    )
    counts = materialize(
        aggregate_by_level(policies.union(requests), features, *agg_exprs)
    )
    totals = counts.groupBy("feature").agg(
        *to_columns(
            "sum(n_policies) AS all_policies", "sum(n_requests) AS all_requests"
        )
    )
    return (
        counts.join(totals, "feature")
        .selectExpr(
            *counts.columns,
            "try_divide(n_policies, all_policies) AS policy_share",
            "try_divide(n_requests, all_requests) AS request_share",
        )
        .selectExpr(
            "*",
            "(request_share - policy_share) * ln(try_divide(request_share, policy_share)) AS drift",
        )
    )


def distinct_risks_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct risks quoted per UTC day and overall, since customers repeat requests."""
    day_expr = "int(floor(unix_seconds(received_at) / 86400)) AS day"
    daily_sketches = (
        _read_valid_requests(
            spark, source, day_expr, f"xxhash64({', '.join(CLEAN_FIELDS)}) AS risk"
        )
        .groupBy("day")
        .agg(
            *to_columns(
                "count(*) AS n_requests",
                f"hll_sketch_agg(risk, {_SKETCH_BITS}) AS risks",
            )
        )
    )
    # A placeholder row with a null day ensures that the overall row exists even if there are no requests.
    return (
        daily_sketches.union(
            create_small_df(
                spark, [(None, 0, None)], "day int, n_requests bigint, risks binary"
            )
        )
        .selectExpr(
            "*",
            "explode(array_compact(array(string(date_from_unix_date(day)), 'all'))) AS period",
        )
        .groupBy("period")
        .agg(
            *to_columns(
                "sum(n_requests) AS n_requests",
                "hll_sketch_estimate(hll_union_agg(risks)) AS n_risks",
            )
        )
        .selectExpr("period", "n_requests", "least(n_risks, n_requests) AS n_risks")
    )


def _read_valid_requests(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read and deduplicate valid requests, selecting the required columns first to reduce the shuffle size."""
    features = request_features(
        read_requests(spark, source).filter(IS_VALID), "request_id", "received_at"
    )
    return features.selectExpr("request_id", *columns).distinct()
