"""Generate a synthetic portfolio of any size for trial runs and continuous integration.

Values are derived from a hash of the seed and row id, so they are independent of partitioning.
Claims follow known effects, giving the models a signal to recover.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.sql import alias_exprs, text
from ratewright.sources.schemas import POLICY_SCHEMA, POLICY_FIELD_NAMES, REQUEST_SCHEMA

# Ground-truth annual claim frequency and mean severity of a synthetic policy.
TRUE_FREQUENCY = (
    "exp(-2.9 + 0.012 * bonusmalus + IF(drivage < 25, 0.5, 0) - 0.02 * vehage)"
)
TRUE_COST = "exp(6.6 + 0.07 * vehpower + IF(area = 'F', 0.3, 0))"

_MAX_CLAIMS = 8
_FIRST_REQUEST_AT = 1_735_689_600
_FOUR_WEEKS_SECONDS = 28 * 86_400


def generate_policies(spark: SparkSession, n_policies: int, seed: int) -> DataFrame:
    """Generate raw policies with ids from 1 to ``n_policies``."""
    raw_names = {clean: raw for raw, clean in POLICY_FIELD_NAMES.items()}
    risks_df = _generate_risks(spark, n_policies, seed).withColumnsRenamed(raw_names)
    claim_probability = f"{TRUE_FREQUENCY} * exposure / {_MAX_CLAIMS}"
    claim_count = " + ".join(
        f"bigint({_random_uniform_sql(seed, f'claim {n}')} < {claim_probability})"
        for n in range(_MAX_CLAIMS)
    )
    return risks_df.selectExpr("*", "id AS idpol", f"{claim_count} AS claimnb").select(
        *POLICY_SCHEMA
    )


def generate_claims(policies_df: DataFrame, seed: int) -> DataFrame:
    """Generate one claim record for each claim reported by the policies."""
    claims_df = policies_df.filter("claimnb > 0").selectExpr(
        "*", "explode(sequence(1, claimnb)) AS claim_no"
    )
    # The mean of two exponential draws has a Gamma distribution with mean 1.
    gamma_noise = f"-ln({_random_uniform_sql(seed, 'cost', 'idpol, claim_no')} * {_random_uniform_sql(seed, 'extra', 'idpol, claim_no')}) / 2"
    return claims_df.selectExpr(
        "idpol", f"round({TRUE_COST} * {gamma_noise}, 2) + 0.01 AS claimamount"
    )


def generate_requests(spark: SparkSession, n_requests: int, seed: int) -> DataFrame:
    """Generate quote requests spread over four weeks, in batches of ten."""
    received_at = f"timestamp_seconds({_FIRST_REQUEST_AT} + {_random_int_sql(seed, 'time', 0, _FOUR_WEEKS_SECONDS - 1)}) AS received_at"
    risks_df = _generate_risks(spark, n_requests, seed + 1)
    return risks_df.selectExpr(
        "*", "id AS request_id", "id DIV 10 AS batch_id", received_at
    ).select(*REQUEST_SCHEMA)


def _generate_risks(spark: SparkSession, n_rows: int, seed: int) -> DataFrame:
    column_exprs = {
        "exposure": f"round(0.1D + 0.9D * {_random_uniform_sql(seed, 'exposure')}, 4)",
        "veh_power": _random_int_sql(seed, "power", 4, 12),
        "veh_age": _random_int_sql(seed, "vehicle", 0, 20),
        "driv_age": _random_int_sql(seed, "age", 18, 85),
        "bonus_malus": f"int(50 + 130 * pow({_random_uniform_sql(seed, 'bonus')}, 3))",
        "veh_brand": _random_choice_sql(seed, "brand", ["K1", "K2", "K3", "K10"]),
        "veh_gas": _random_choice_sql(seed, "fuel", ["Regular", "Diesel"]),
        "area": _random_choice_sql(seed, "area", "ABCDEF"),
        "density": f"rint(exp(2 + 7 * {_random_uniform_sql(seed, 'density')}))",
        "region": _random_choice_sql(seed, "region", ["Z01", "Z02", "Z04", "Z06"]),
    }
    return spark.range(1, n_rows + 1).selectExpr("id", *alias_exprs(column_exprs))


def _random_uniform_sql(seed: int, salt: str, key: str = "id") -> str:
    return f"((shiftrightunsigned(xxhash64({seed}, {text(salt)}, {key}), 12) + 0.5D) / pow(2, 52))"


def _random_int_sql(seed: int, salt: str, low: int, high: int) -> str:
    return f"int({low} + {high - low + 1} * {_random_uniform_sql(seed, salt)})"


def _random_choice_sql(seed: int, salt: str, choices: Sequence[str]) -> str:
    return f"elt({_random_int_sql(seed, salt, 1, len(choices))}, {', '.join(map(text, choices))})"
