"""Training and holdout splits, and the modelling data for each target."""

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.features import derived_feature_exprs
from ratewright.functions.split import IS_RATED, IS_VALIDATION, SPLIT
from ratewright.functions.sql import to_columns, text
from ratewright.models.families import Gamma, Poisson
from ratewright.models.tariff import TARGETS
from ratewright.models.training_set import TrainingSet, training_set
from ratewright.operators.sizing import limit_partitions
from ratewright.plans.marts.layers import (
    count_claim_records,
    load_policies_with_claims,
    load_policies_with_counts,
)
from ratewright.plans.marts.staging import stg_policies
from ratewright.sources.tables import read_source

SAMPLE_SIZE = 2000
IS_CLAIMANT = "avg_claim_amount > 0"


def prepare_features(policies: DataFrame) -> DataFrame:
    """Filter to cleaned policies with all 15 features, adding ``split`` and, if absent, the derived features."""
    derived_exprs = () if "age_x_bonus" in policies.columns else derived_feature_exprs()
    return policies.filter(IS_RATED).selectExpr(
        "*", *derived_exprs, f"{SPLIT} AS split"
    )


def get_train_split(policies: DataFrame) -> DataFrame:
    """Return the rated policies in the training split."""
    return prepare_features(policies.filter(f"NOT {IS_VALIDATION}"))


def held_out(policies: DataFrame) -> DataFrame:
    """Return the rated policies in the holdout split."""
    return prepare_features(policies.filter(IS_VALIDATION))


def load_modelling_data(
    spark: SparkSession, source: str, target: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Load the policies and outcomes for a target: all policies for frequency, only claimants for severity."""
    if target == "frequency":
        return load_policies_with_counts(spark, source, unreliable_up_to)
    return load_policies_with_claims(spark, source, unreliable_up_to, wide=True).filter(
        IS_CLAIMANT
    )


def build_training_set(
    policies: DataFrame, target: str, stored: bool = False
) -> AbstractContextManager[TrainingSet]:
    """Cache rated policies on the executors to fit a target. Set ``stored`` if they are read directly from files."""
    if target == "frequency":
        return training_set(policies, Poisson, "claim_nb", "exposure", stored)
    return training_set(
        policies.filter(IS_CLAIMANT), Gamma, "avg_claim_amount", stored=stored
    )


def load_policies_to_explain(
    spark: SparkSession, source: str, target: str
) -> DataFrame:
    """Load a target's holdout policies without joining the outcomes, which explanations don't need."""
    policies = held_out(stg_policies(spark, source))
    if target == "frequency":
        return policies
    claim_counts = count_claim_records(read_source(spark, source, "claims"))
    return policies.join(claim_counts, "policy_id", "left_semi")


def train_val_split(spark: SparkSession, source: str) -> DataFrame:
    """Split the policies 80/20 by a hash of their id; those with missing features are marked as excluded."""
    return stg_policies(spark, source).selectExpr(
        "policy_id", f"IF({IS_RATED}, {SPLIT}, 'excluded') AS split"
    )


def explain_sample(
    spark: SparkSession, source: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic sample of each model's holdout policies for inspecting individual explanations."""

    def sample(target: str) -> DataFrame:
        candidates = load_policies_to_explain(spark, source, target)
        hashed_ids = candidates.selectExpr(
            f"{text(target)} AS model", "policy_id", "md5(string(policy_id)) AS lot"
        )
        return (
            limit_partitions(hashed_ids)
            .orderBy(*to_columns("lot", "policy_id"))
            .limit(size)
        )

    return reduce(DataFrame.union, map(sample, TARGETS)).selectExpr(
        "model",
        "policy_id",
        "row_number() OVER (PARTITION BY model ORDER BY lot, policy_id) AS sample_rank",
    )
