"""The staging layer: row-level cleaning of policies and claims."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.errors import PricingError
from ratewright.functions.features import MAX_EXPOSURE, MIN_EXPOSURE, clean_field_exprs
from ratewright.functions.numbers import is_positive
from ratewright.functions.sql import double, flag
from ratewright.operators.quantiles import exact_quantiles
from ratewright.sources.schemas import POLICY_FIELD_NAMES
from ratewright.sources.tables import find_raw_table, read_source

# Up to this policy id, the reported claim counts are known not to match the claim records.
MAX_UNRELIABLE_POLICY_ID = 24500
# Claims are capped at this quantile; the excess is left to reinsurance.
CAP_QUANTILE = 0.99

HAS_EXPOSURE = is_positive("exposure")
HAS_COST = is_positive("claimamount")


def flag_unreliable_counts(
    policies: DataFrame, unreliable_up_to: int = MAX_UNRELIABLE_POLICY_ID
) -> DataFrame:
    """Zero the claim counts in the unreliable id range and flag them in ``claimnb_corrupted``."""
    is_unreliable = f"idpol <= {int(unreliable_up_to)}"
    select_exprs = (
        f"IF({is_unreliable}, 0, claimnb) AS claimnb" if name == "claimnb" else name
        for name in policies.columns
    )
    return policies.selectExpr(
        *select_exprs, f"{flag(is_unreliable)} AS claimnb_corrupted"
    )


def resolve_threshold(stored: int | None, requested: int | None) -> int:
    """Return the stored, requested or default id threshold, in that order. Raise if the first two conflict."""
    if None not in (stored, requested) and stored != requested:
        raise PricingError(
            f"These tables were made with unreliable ids up to {stored}; load them anew to use {requested}."
        )
    return next(
        threshold
        for threshold in (stored, requested, MAX_UNRELIABLE_POLICY_ID)
        if threshold is not None
    )


def get_repair_threshold(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> int:
    """Return the highest unreliable policy id for a source. A warehouse uses the threshold stored at load time."""
    raw_table = find_raw_table(spark, source, "policies")
    return resolve_threshold(
        raw_table.notes()["unreliable_up_to"] if raw_table else None, unreliable_up_to
    )


def read_raw_policies(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Read the raw policies and flag unreliable claim counts."""
    threshold = get_repair_threshold(spark, source, unreliable_up_to)
    return flag_unreliable_counts(read_source(spark, source, "policies"), threshold)


def clean_policies(raw_policies: DataFrame) -> DataFrame:
    """Filter flagged raw policies to those with positive exposure, clip outliers and normalise codes."""
    return (
        raw_policies.filter(HAS_EXPOSURE)
        .withColumnsRenamed(POLICY_FIELD_NAMES)
        .selectExpr(
            "idpol AS policy_id",
            f"least(greatest(exposure, {double(MIN_EXPOSURE)}), {double(MAX_EXPOSURE)}) AS exposure",
            "greatest(claimnb, 0) AS claim_nb",
            "claimnb_corrupted",
            *clean_field_exprs(),
        )
    )


def compute_claim_cap(claims: DataFrame) -> float:
    """Return the exact 99th percentile of the positive claim amounts, or infinity if there are none."""
    quantiles = exact_quantiles(
        claims.filter(HAS_COST), ["claimamount"], [CAP_QUANTILE]
    )
    return quantiles["claimamount"][0] if quantiles else float("inf")


def clean_claims(claims: DataFrame, cap: float | None = None) -> DataFrame:
    """Filter to positive claim amounts and cap them. ``cap`` defaults to ``compute_claim_cap(claims)``."""
    threshold = double(compute_claim_cap(claims) if cap is None else cap)
    return claims.filter(HAS_COST).selectExpr(
        "idpol AS policy_id",
        "claimamount AS claim_amount_raw",
        f"least(claimamount, {threshold}) AS claim_amount",
        f"{flag(f'claimamount > {threshold}')} AS is_large_claim",
        f"{threshold} AS p99_threshold",
    )


def stg_policies(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Clean the policies: keep positive exposures, clip outliers, normalise codes, flag unreliable counts."""
    return clean_policies(read_raw_policies(spark, source, unreliable_up_to))


def stg_claims(spark: SparkSession, source: str) -> DataFrame:
    """Clean the claims: keep positive amounts, cap them at the 99th percentile, flag large claims."""
    return clean_claims(read_source(spark, source, "claims"))
