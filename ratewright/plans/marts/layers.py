"""Join policies with their claims and build the frequency and severity modelling tables."""

import logging
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ratewright.errors import MissingInputError
from ratewright.functions.features import CLEAN_FIELDS, model_feature_exprs
from ratewright.functions.sql import to_columns, flag, text
from ratewright.operators.concurrency import run_concurrently
from ratewright.operators.distinct import with_distinct_count
from ratewright.operators.joins import split_by_bloom_filter
from ratewright.plans.marts.staging import (
    HAS_COST,
    resolve_threshold,
    compute_claim_cap,
    clean_claims,
    clean_policies,
    flag_unreliable_counts,
    get_repair_threshold,
    stg_policies,
)
from ratewright.sources.tables import fingerprint_sources, read_source
from ratewright.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

STORED_LAYERS = ("int_policy_claims", "mart_freq_features", "mart_sev_features")

_REPAIRED_COUNT = (
    "IF(claimnb_corrupted = 1, coalesce(n_claim_records, 0), claim_nb) AS claim_nb"
)
_CONTROL_AMOUNTS = {
    "stg_claims": "claim_amount",
    "int_policy_claims": "total_claim_amount",
    "mart_sev_features": "total_claim_amount",
}


@dataclass(frozen=True)
class Inputs:
    """The two raw tables and their ``lineage``, which is recorded on every layer built from them."""

    raw_freq: DataFrame
    raw_sev: DataFrame
    lineage: dict

    @classmethod
    def read(
        cls, spark: SparkSession, source: str, unreliable_up_to: int | None = None
    ) -> "Inputs":
        """Read the current policies and claims from a source."""
        source_lineage = lineage(spark, source, unreliable_up_to)
        policies = flag_unreliable_counts(
            read_source(spark, source, "policies"), source_lineage["unreliable_up_to"]
        )
        return cls(policies, read_source(spark, source, "claims"), source_lineage)

    @cached_property
    def cap(self) -> float:
        return compute_claim_cap(self.raw_sev)

    def notes(self) -> dict:
        """Return the metadata to store with a layer: its lineage and claim cap."""
        return {"built_from": self.lineage, "cap": self.cap}

    def staging(self) -> dict[str, DataFrame]:
        """Return the two staging layers, keyed by name."""
        return {
            "stg_policies": clean_policies(self.raw_freq),
            "stg_claims": clean_claims(self.raw_sev, self.cap),
        }

    def tables(self) -> dict[str, DataFrame]:
        """Return the raw tables and staging layers, keyed by name."""
        return {"raw_freq": self.raw_freq, "raw_sev": self.raw_sev} | self.staging()

    def joined(self, policy_ids: DataFrame | None = None) -> DataFrame:
        """Build the policy-claims table, optionally filtered to the ``idpol`` values in ``policy_ids``."""
        if policy_ids is None:
            return DataFrame.union(*self.joined_parts())
        filtered_dfs = (
            split_by_bloom_filter(df, ["policy_id"], policy_ids)[0]
            for df in self.staging().values()
        )
        return join_claim_totals(
            *(
                df.join(policy_ids, expr("policy_id <=> idpol"), "left_semi")
                for df in filtered_dfs
            )
        )

    def joined_parts(self) -> tuple[DataFrame, DataFrame]:
        """Build the policy-claims table in two parts: policies that may have claims, and the rest, which skip the shuffle."""
        policies, claims = self.staging().values()
        candidate_df, unmatched_df = split_by_bloom_filter(
            policies, ["policy_id"], claims.select("policy_id")
        )
        agg_fields = claim_totals(claims.limit(0)).schema[1:]
        unmatched_df = unmatched_df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in agg_fields}
        )
        return join_claim_totals(candidate_df, claims), select_policy_claim_columns(
            unmatched_df
        )


def lineage(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> dict:
    """Return the current fingerprints of a source's policies and claims, and the applicable id threshold."""
    threshold = get_repair_threshold(spark, source, unreliable_up_to)
    return fingerprint_sources(spark, source, "policies", "claims") | {
        "unreliable_up_to": threshold
    }


def read_layer_if_current(
    spark: SparkSession, source: str, name: str, unreliable_up_to: int | None = None
) -> DataFrame | None:
    """Read a stored layer from the source, or return None if it is missing or stale relative to its raw tables."""
    table = Warehouse(spark, source)[name]
    if not (stored_lineage := table.notes().get("built_from")):
        return None
    if stored_lineage == _get_current_lineage(spark, source, unreliable_up_to, name):
        return table.read()
    log.warning(
        "%s is older than its raw tables, so it is computed from them instead.",
        table.path,
    )
    return None


def claim_totals(claims: DataFrame) -> DataFrame:
    """Aggregate cleaned claims per policy. Partial aggregation keeps fleet policies from becoming hot keys."""
    agg_exprs = to_columns(
        "count(*) AS n_claim_records",
        "sum(claim_amount) AS capped_sum",
        "sum(claim_amount_raw) AS raw_sum",
        "max(claim_amount_raw) AS raw_max",
        "sum(is_large_claim) AS n_large",
    )
    return claims.filter("policy_id IS NOT NULL").groupBy("policy_id").agg(*agg_exprs)


def select_policy_claim_columns(joined_df: DataFrame) -> DataFrame:
    """Select the policy-claims columns from cleaned policies joined with their ``claim_totals``."""
    return joined_df.selectExpr(
        "policy_id",
        "exposure",
        "claimnb_corrupted",
        _REPAIRED_COUNT,
        "coalesce(capped_sum, 0) AS total_claim_amount",
        "coalesce(raw_sum, 0) AS total_claim_amount_raw",
        "capped_sum / n_claim_records AS avg_claim_amount",
        "raw_max AS max_claim_amount",
        "coalesce(n_large, 0) AS n_large_claims",
        f"{flag('n_claim_records > 0')} AS has_claim",
        *CLEAN_FIELDS,
    )


def join_claim_totals(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Left join cleaned policies with their cleaned claim totals, and repair flagged claim counts."""
    return select_policy_claim_columns(
        policies.join(claim_totals(claims), "policy_id", "left")
    )


def count_claim_records(raw_claims: DataFrame) -> DataFrame:
    """Count the claims with a positive amount per ``policy_id``."""
    valid_claims = raw_claims.filter(f"{HAS_COST} AND idpol IS NOT NULL").selectExpr(
        "idpol AS policy_id"
    )
    return valid_claims.groupBy("policy_id").agg(
        *to_columns("count(*) AS n_claim_records")
    )


def load_policies_with_claims(
    spark: SparkSession,
    source: str,
    unreliable_up_to: int | None = None,
    wide: bool = False,
) -> DataFrame:
    """Read the policy-claims table if the source is a warehouse with an up-to-date copy; otherwise compute it.

    Set ``wide`` for jobs that read most columns: it scans the policies twice to avoid shuffling all of them.
    """
    if (
        stored_df := read_layer_if_current(
            spark, source, "int_policy_claims", unreliable_up_to
        )
    ) is not None:
        return stored_df
    inputs = Inputs.read(spark, source, unreliable_up_to)
    return inputs.joined() if wide else join_claim_totals(*inputs.staging().values())


def load_policies_with_counts(
    spark: SparkSession, source: str, unreliable_up_to: int | None = None
) -> DataFrame:
    """Load cleaned policies with repaired claim counts, for jobs that do not need claim amounts.

    This skips computing the cap and only needs the claims in the unreliable id range.
    """
    if (
        stored_df := read_layer_if_current(
            spark, source, "int_policy_claims", unreliable_up_to
        )
    ) is not None:
        return stored_df
    threshold = get_repair_threshold(spark, source, unreliable_up_to)
    policies = stg_policies(spark, source, threshold)
    claim_counts = count_claim_records(
        read_source(spark, source, "claims").filter(f"idpol <= {threshold}")
    )
    joined_df = policies.join(claim_counts, "policy_id", "left")
    return joined_df.selectExpr(
        "policy_id", "exposure", "claimnb_corrupted", _REPAIRED_COUNT, *CLEAN_FIELDS
    )


def build_frequency_table(policy_claims: DataFrame) -> DataFrame:
    """Return every policy with its claim count, exposure offset and features."""
    return policy_claims.selectExpr(
        "policy_id",
        "claim_nb",
        "exposure",
        "ln(exposure) AS log_exposure",
        *model_feature_exprs(),
        "claimnb_corrupted",
    )


def build_severity_table(policy_claims: DataFrame) -> DataFrame:
    """Return the policies that have claims, with their mean capped claim amount and features."""
    return policy_claims.filter("avg_claim_amount > 0").selectExpr(
        "policy_id",
        "avg_claim_amount",
        "total_claim_amount",
        "claim_nb",
        *model_feature_exprs(),
        "n_large_claims",
        f"{flag('n_large_claims > 0')} AS has_large_claim",
    )


def build_downstream_layers(joined_df: DataFrame) -> dict[str, DataFrame]:
    """Return the policy-claims table and the two modelling tables derived from it, keyed by name."""
    return dict(
        zip(
            STORED_LAYERS,
            (
                joined_df,
                build_frequency_table(joined_df),
                build_severity_table(joined_df),
            ),
            strict=True,
        )
    )


def stage_marts(
    joined_df: DataFrame, inputs: Inputs, store: Warehouse
) -> list[StagedWrite]:
    """Write both modelling tables from the policy-claims table, without publishing them yet."""
    return run_concurrently(
        store.spark,
        lambda: store["mart_freq_features"].stage(
            build_frequency_table(joined_df), built_from=inputs.lineage
        ),
        lambda: store["mart_sev_features"].stage(
            build_severity_table(joined_df), built_from=inputs.lineage
        ),
    )


def stage_layers(inputs: Inputs, store: Warehouse) -> dict[str, StagedWrite]:
    """Write the three downstream layers in dependency order, without publishing them yet."""
    staged_write = store["int_policy_claims"].stage(inputs.joined(), **inputs.notes())
    return dict(
        zip(
            STORED_LAYERS,
            [staged_write, *stage_marts(staged_write.read(), inputs, store)],
            strict=True,
        )
    )


def write_layers(inputs: Inputs, store: Warehouse) -> None:
    """Register the staging layers as temp views, and publish the downstream layers once all three are written."""
    for name, df in inputs.staging().items():
        df.createOrReplaceTempView(name)
    for staged_write in stage_layers(inputs, store).values():
        staged_write.publish()


def read_stored_layers(store: Warehouse) -> dict[str, DataFrame]:
    """Read the three stored layers, keyed by name."""
    return {name: store[name].read() for name in STORED_LAYERS}


def int_policy_claims(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Write the claim totals and repaired claim count of every policy with exposure."""
    inputs = Inputs.read(spark, source, unreliable_up_to)
    return (
        Warehouse(spark, warehouse)["int_policy_claims"]
        .replace(inputs.joined(), **inputs.notes())
        .read()
    )


def mart_freq_features(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Write the frequency modelling table: claim count, exposure and 15 features of every policy."""
    frequency_df = build_frequency_table(
        load_policies_with_counts(spark, source, unreliable_up_to)
    )
    source_lineage = _get_current_lineage(spark, source, unreliable_up_to)
    return (
        Warehouse(spark, warehouse)["mart_freq_features"]
        .replace(frequency_df, built_from=source_lineage)
        .read()
    )


def mart_sev_features(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Write the severity modelling table: mean claim cost and 15 features of policies with claims."""
    severity_df = build_severity_table(
        load_policies_with_claims(spark, source, unreliable_up_to)
    )
    source_lineage = _get_current_lineage(spark, source, unreliable_up_to)
    return (
        Warehouse(spark, warehouse)["mart_sev_features"]
        .replace(severity_df, built_from=source_lineage)
        .read()
    )


def build_feature_marts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Build all layers from policies and claims, and return control totals for each."""
    inputs = Inputs.read(spark, source, unreliable_up_to)
    store = Warehouse(spark, warehouse)
    write_layers(inputs, store)
    layers = inputs.staging() | read_stored_layers(store)
    return reduce(
        DataFrame.union,
        (_compute_control_totals(name, df) for name, df in layers.items()),
    )


def _get_current_lineage(
    spark: SparkSession,
    source: str,
    threshold: int | None,
    layer: str = "int_policy_claims",
) -> dict:
    """Return the source's lineage. Without raw tables the layer cannot be stale, so its stored lineage is used."""
    try:
        return lineage(spark, source, threshold)
    except MissingInputError:
        stored_lineage = Warehouse(spark, source)[layer].notes()["built_from"]
        resolve_threshold(stored_lineage["unreliable_up_to"], threshold)
        return stored_lineage


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    """Total a layer's rows, distinct policies, claims and amounts. Each is aggregated separately, so no task holds them all."""
    agg_exprs = {"n_rows": "count(*)"}
    if "claim_nb" in df.columns:
        agg_exprs["claims"] = "sum(claim_nb)"
    if name in _CONTROL_AMOUNTS:
        agg_exprs["cost"] = f"sum({_CONTROL_AMOUNTS[name]})"
    return with_distinct_count(df, "policy_id", agg_exprs).selectExpr(
        f"{text(name)} AS table_name",
        "n_rows",
        "n_distinct AS n_policies",
        f"bigint({'claims' if 'claims' in agg_exprs else 'NULL'}) AS sum_claim_nb",
        f"double({'cost' if 'cost' in agg_exprs else 'NULL'}) AS sum_amount",
    )
