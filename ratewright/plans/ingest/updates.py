"""Incremental loads into a warehouse's raw tables and their downstream layers.

A missing raw table is first initialised from the source. After that, the work scales with the size
of the change: processed files are not parsed again, and only affected policies are recomputed.
"""

import hashlib
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.sql import double, to_columns
from ratewright.models.tariff import Tariff, annual_premium, get_score_columns
from ratewright.operators.caching import cached
from ratewright.operators.concurrency import run_concurrently
from ratewright.operators.joins import lookup_join
from ratewright.operators.ranking import top_n_per_group
from ratewright.plans.ingest.load import (
    get_file_names,
    parse_claims,
    parse_policies,
    start_raw_claims,
    start_raw_policies,
)
from ratewright.plans.marts.layers import Inputs, count_claim_records, stage_marts
from ratewright.plans.training.samples import prepare_features
from ratewright.sources.model_store import load_tariff
from ratewright.sources.schemas import POLICY_SCHEMA
from ratewright.sources.tables import read_source
from ratewright.sources.warehouse import Table, Warehouse

_CLAIM_METRIC_COLUMNS = (
    "policy_id",
    "claim_nb",
    "has_claim",
    "total_claim_amount",
    "total_claim_amount_raw",
    "avg_claim_amount",
    "max_claim_amount",
    "n_large_claims",
)


def policy_delivery_upsert(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Upsert corrected and new policies into the raw policy table, keeping the latest record per policy.

    ``raw_freq`` stores each row's source file and line number, so files may be applied in any order.
    Invalid lines and lines without an id are quarantined.
    """
    lines = read_source(spark, source, "policy_lines")
    store = Warehouse(spark, warehouse)
    start_raw_policies(source, store, unreliable_up_to)
    apply_policy_files(lines, store)
    return (
        store["raw_freq"].read().select(*POLICY_SCHEMA, "claimnb_corrupted", "origin")
    )


def policy_claims_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Append late-arriving claims and incrementally refresh the policy-claims table to match a full rebuild."""
    lines = read_source(spark, source, "claim_lines")
    store = Warehouse(spark, warehouse)
    _initialise_raw_tables(source, store, unreliable_up_to)
    refresh_policy_claims(store)
    apply_claim_files(lines, store)
    refresh_policy_claims(store)
    late_claim_counts = count_claim_records(
        store["raw_sev"].read().filter("load_no > 0")
    )
    metrics_df = (
        store["int_policy_claims"].read().join(late_claim_counts, "policy_id", "left")
    )
    return metrics_df.selectExpr(
        *_CLAIM_METRIC_COLUMNS, "coalesce(n_claim_records, 0) AS n_new_claims"
    )


def deliveries_to_premiums(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    models: str | None = None,
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Load new policy and claim files into the raw tables, refresh the marts and reprice the portfolio.

    The ``premiums`` table holds each policy's current premium and its baseline from before this job's first delivery.
    """
    tariff = load_tariff(spark, models or source)
    store = Warehouse(spark, warehouse)
    policy_lines = read_source(spark, source, "policy_lines")
    claim_lines = read_source(spark, source, "claim_lines")
    _initialise_raw_tables(source, store, unreliable_up_to)
    baseline_table = store["opening_premiums"]
    premiums_table = store["premiums"]
    load_ids = [store[name].state()[0] for name in ("raw_freq", "raw_sev")]
    if baseline_table.notes().get("loads") != load_ids:
        refresh_marts(store)
        baseline_table.replace(
            _compute_annual_premiums(store, tariff, "previous_premium"), loads=load_ids
        )

    run_concurrently(
        spark,
        lambda: apply_policy_files(policy_lines, store),
        lambda: apply_claim_files(claim_lines, store),
    )
    tariff_digest = hashlib.sha256(
        json.dumps(tariff.to_json(), sort_keys=True).encode()
    ).hexdigest()
    metadata = {"built_from": refresh_marts(store), "tariff": tariff_digest}
    if premiums_table.notes() != metadata:
        result_df = (
            store["mart_freq_features"]
            .read()
            .select("policy_id", "claim_nb", "exposure")
        )
        severity_df = (
            store["mart_sev_features"].read().select("policy_id", "avg_claim_amount")
        )
        for right_df in (
            severity_df,
            _compute_annual_premiums(store, tariff, "annual_premium"),
            baseline_table.read(),
        ):
            result_df = result_df.join(right_df, "policy_id", "left")
        premiums_table.replace(result_df, **metadata)
    return premiums_table.read()


def apply_policy_files(lines: DataFrame, store: Warehouse) -> None:
    """Upsert policies from unprocessed files into ``raw_freq``."""
    table = store["raw_freq"]
    if (lines := _filter_unprocessed_files(lines, table)).isEmpty():
        return
    parsed_df = parse_policies(
        lines,
        table.notes()["unreliable_up_to"],
        table.version() + 1,
        required=["idpol"],
    )
    with cached(parsed_df):
        valid_df = parsed_df.filter("problem IS NULL")
        existing_df = table.matching(valid_df.select("idpol")).groupBy("idpol")
        last_applied_expr = (
            "max(IF(load_no > 0, (file_name, line_no), NULL)) AS applied"
        )
        existing_df = existing_df.agg(
            *to_columns("max(origin) AS earlier", last_applied_expr)
        )
        changes_df = (
            top_n_per_group(valid_df, ["idpol"], "file_name DESC, line_no DESC")
            .join(existing_df, "idpol", "left")
            .filter("applied IS NULL OR (file_name, line_no) > applied")
            .selectExpr(
                "* EXCEPT (origin)",
                "IF(earlier IN ('kept', 'updated'), 'updated', 'inserted') AS origin",
            )
        )
        upsert_df = changes_df.select(parsed_df.columns).union(
            parsed_df.filter("problem IS NOT NULL")
        )
        table.upsert(upsert_df, ["idpol"], files=get_file_names(lines))


def apply_claim_files(lines: DataFrame, store: Warehouse) -> None:
    """Append claims from unprocessed files to ``raw_sev``."""
    table = store["raw_sev"]
    if not (lines := _filter_unprocessed_files(lines, table)).isEmpty():
        table.append(
            parse_claims(lines, table.version() + 1), files=get_file_names(lines)
        )


def refresh_policy_claims(store: Warehouse) -> Inputs:
    """Refresh ``int_policy_claims`` from the warehouse's raw tables and return those inputs.

    Unless a raw table was fully reloaded, only affected policies are recomputed: those with a changed row or a
    new claim and, since new claims can change the cap, those with a claim above the old or new cap.
    """
    inputs = Inputs.read(store.spark, store.root)
    table = store["int_policy_claims"]
    old_lineage = table.notes().get("built_from")
    if old_lineage == inputs.lineage:
        return inputs
    if not old_lineage or any(
        old_lineage[name][0] != inputs.lineage[name][0]
        for name in ("policies", "claims")
    ):
        is_bucketed = store["raw_freq"].is_bucketed_by(["idpol"])
        joined_df, unshuffled_df = (
            inputs.joined_parts() if is_bucketed else (inputs.joined(), None)
        )
        table.stage(
            joined_df, ["policy_id"], settled=unshuffled_df, **inputs.notes()
        ).publish()
        return inputs
    claim_filter = f"load_no > {old_lineage['claims'][1]}"
    old_cap = table.notes()["cap"]
    if inputs.cap != old_cap:
        claim_filter += f" OR claimamount > {double(min(inputs.cap, old_cap))}"
    changed_ids = (
        store["raw_freq"]
        .read()
        .filter(f"load_no > {old_lineage['policies'][1]}")
        .select("idpol")
    )
    with cached(
        changed_ids.union(
            store["raw_sev"].read().filter(claim_filter).select("idpol")
        ).distinct()
    ) as affected_ids:
        # Materialise the cache so the optimiser can plan the joins with accurate size statistics.
        affected_ids.count()
        table.upsert(
            inputs.joined(affected_ids),
            ["policy_id"],
            replacing=affected_ids.toDF("policy_id"),
            **inputs.notes(),
        )
    return inputs


def refresh_marts(store: Warehouse) -> dict:
    """Refresh all layers from the warehouse's raw tables and return their current lineage."""
    inputs = refresh_policy_claims(store)
    marts = store["mart_freq_features"], store["mart_sev_features"]
    if any(mart.notes().get("built_from") != inputs.lineage for mart in marts):
        for staged_write in stage_marts(
            store["int_policy_claims"].read(), inputs, store
        ):
            staged_write.publish()
    return inputs.lineage


def _initialise_raw_tables(
    source: str, store: Warehouse, threshold: int | None
) -> None:
    steps = partial(start_raw_policies, source, store, threshold), partial(
        start_raw_claims, source, store
    )
    run_concurrently(store.spark, *steps)


def _filter_unprocessed_files(lines: DataFrame, table: Table) -> DataFrame:
    processed_files = (
        table.files().distinct().selectExpr("file_name", "true AS is_applied")
    )
    return (
        lookup_join(lines, processed_files, "file_name", "line_no")
        .filter("is_applied IS NULL")
        .drop("is_applied")
    )


def _compute_annual_premiums(
    store: Warehouse, tariff: Tariff, output_col: str
) -> DataFrame:
    scored_df = tariff.score(
        prepare_features(store["mart_freq_features"].read()),
        *get_score_columns(tariff.combination),
    )
    return scored_df.selectExpr(
        "policy_id", f"{annual_premium(tariff.combination)} AS {output_col}"
    )
