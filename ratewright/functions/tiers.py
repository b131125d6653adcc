"""Risk tiers."""

from collections.abc import Mapping

from ratewright.functions.sql import double

# Exclusive upper premium bound per tier, in euros, unless overridden by a tariff. The top tier is unbounded.
TIER_LIMITS = {"LOW": 100.0, "MEDIUM": 200.0}
TOP_TIER = "HIGH"
TIER_COUNT_COLUMNS = {
    tier: f"n_{tier.lower()}_risk" for tier in (*TIER_LIMITS, TOP_TIER)
}


def risk_tier(premium: str, limits: Mapping[str, float] = TIER_LIMITS) -> str:
    """Map an unrounded premium to its risk tier, or to null if the premium is null."""
    when_clauses = " ".join(
        f"WHEN {premium} < {double(limit)} THEN '{tier}'"
        for tier, limit in limits.items()
    )
    return f"CASE {when_clauses} WHEN {premium} IS NOT NULL THEN '{TOP_TIER}' END"


def tier_count_exprs() -> list[str]:
    """Return aggregate expressions that count the rows in each ``risk_tier``."""
    return [
        f"count_if(risk_tier = '{tier}') AS {column}"
        for tier, column in TIER_COUNT_COLUMNS.items()
    ]
