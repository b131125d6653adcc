"""Audit the rows changed or dropped by cleaning, and reconcile policies with claims."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.features import (
    BONUS_MALUS_CAP,
    MAX_EXPOSURE,
    MIN_DENSITY,
    MIN_EXPOSURE,
)
from ratewright.functions.numbers import finite_or_null
from ratewright.functions.sql import double, to_columns, alias_exprs, stack, text
from ratewright.plans.marts.layers import count_claim_records
from ratewright.plans.marts.staging import (
    HAS_EXPOSURE,
    HAS_COST,
    compute_claim_cap,
    get_repair_threshold,
    stg_policies,
)
from ratewright.sources.tables import read_source


def claim_count_repair(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Return the reported and recomputed claim counts for each policy in the unreliable id range."""
    is_unreliable = f"idpol <= {get_repair_threshold(spark, source, unreliable_up_to)}"
    policies = read_source(spark, source, "policies").filter(
        f"{is_unreliable} AND {HAS_EXPOSURE}"
    )
    claim_counts = count_claim_records(
        read_source(spark, source, "claims").filter(is_unreliable)
    )
    return (
        policies.selectExpr("idpol AS policy_id", "claimnb AS reported_claim_nb")
        .join(claim_counts, "policy_id", "left")
        .selectExpr(
            "policy_id",
            "reported_claim_nb",
            "coalesce(n_claim_records, 0) AS repaired_claim_nb",
        )
        .selectExpr(
            "*", "reported_claim_nb IS DISTINCT FROM repaired_claim_nb AS changed"
        )
    )


def claim_count_mismatches(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Return policies outside the repaired id range whose claim count does not match their claim records."""
    policies = stg_policies(spark, source, unreliable_up_to)
    mismatch_type = """CASE
        WHEN n_claim_records = 0 THEN 'no_records'
        WHEN claim_nb = 0 THEN 'not_reported'
        WHEN n_claim_records < claim_nb THEN 'fewer_records'
        ELSE 'more_records'
    END AS kind"""
    return (
        policies.filter("claimnb_corrupted = 0")
        .join(
            count_claim_records(read_source(spark, source, "claims")),
            "policy_id",
            "left",
        )
        .selectExpr(
            "policy_id", "claim_nb", "coalesce(n_claim_records, 0) AS n_claim_records"
        )
        .filter("claim_nb != n_claim_records")
        .selectExpr("*", mismatch_type)
    )


def orphan_claims(spark: SparkSession, source: str) -> DataFrame:
    """Summarise claims that match no policy with exposure and would be silently excluded from the models."""
    claims = read_source(spark, source, "claims").groupBy("idpol")
    claims = claims.agg(
        *to_columns(
            "count(*) AS n_claims",
            f"sum(IF({HAS_COST}, claimamount, 0)) AS lost_amount",
        )
    )
    policies = read_source(spark, source, "policies").selectExpr(
        "idpol", f"{HAS_EXPOSURE} IS TRUE AS at_risk"
    )
    reason = "CASE WHEN idpol IS NULL THEN 'no_id' WHEN at_risk IS NULL THEN 'no_policy' ELSE 'not_at_risk' END"
    return (
        claims.join(policies, "idpol", "left")
        .filter("at_risk IS NOT TRUE")
        .selectExpr(
            "idpol AS policy_id", f"{reason} AS reason", "n_claims", "lost_amount"
        )
    )


def cleaning_impact(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Count the policies and claims that each cleaning rule drops or changes."""
    policies = read_source(spark, source, "policies")
    claims = read_source(spark, source, "claims")
    is_unreliable = f"idpol <= {get_repair_threshold(spark, source, unreliable_up_to)}"
    adjustment_rules = {
        "exposure_raised": f"exposure < {double(MIN_EXPOSURE)}",
        "exposure_capped": f"exposure > {double(MAX_EXPOSURE)}",
        "count_flagged": is_unreliable,
        "count_floored": f"NOT {is_unreliable} AND (claimnb >= 0) IS NOT TRUE",
        "bonus_capped": f"(bonusmalus <= {BONUS_MALUS_CAP}) IS NOT TRUE",
        "density_floored": f"({finite_or_null('density')} >= {MIN_DENSITY}) IS NOT TRUE",
    }
    policy_rules = {"exposure_dropped": f"{HAS_EXPOSURE} IS NOT TRUE"}
    policy_rules |= {
        rule: f"{HAS_EXPOSURE} AND {condition}"
        for rule, condition in adjustment_rules.items()
    }
    claim_rules = {
        "amount_dropped": f"{HAS_COST} IS NOT TRUE",
        "amount_capped": f"{HAS_COST} AND claimamount > {double(compute_claim_cap(claims))}",
    }
    return _count_rule_matches(policies, policy_rules).union(
        _count_rule_matches(claims, claim_rules)
    )


def _count_rule_matches(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    counts = df.selectExpr(
        "count(*) AS n",
        *alias_exprs({rule: f"count_if({expr})" for rule, expr in rules.items()}),
    )
    rule_rows = ((text(rule), rule, f"try_divide({rule}, n)") for rule in rules)
    return counts.selectExpr(stack("rule_name, n_rows, share", rule_rows))
