"""Streaming aggregation of claim totals per policy."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.sql import to_columns
from ratewright.operators.caching import cached
from ratewright.plans.marts.staging import HAS_EXPOSURE, HAS_COST
from ratewright.sources.tables import fingerprint_sources, read_source, stream_source
from ratewright.sources.warehouse import Table, Warehouse
from ratewright.streaming.running import write_updates_idempotently, run_stream


def claims_stream_totals(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert each policy's claim count, uncapped amounts and at-risk flag into ``claim_totals``.

    A policy is looked up in the narrow, bucketed ``policies_at_risk`` table only on its first claim.
    """
    policies_fingerprint = fingerprint_sources(spark, source, "policies")
    claims_df = stream_source(spark, source, "claims", files_per_batch).filter(
        f"idpol IS NOT NULL AND {HAS_COST}"
    )
    totals_df = claims_df.groupBy(*to_columns("idpol AS policy_id")).agg(
        *to_columns(
            "count(*) AS n_claims",
            "sum(claimamount) AS total_amount",
            "avg(claimamount) AS avg_amount",
            "max(claimamount) AS max_amount",
        )
    )

    store = Warehouse(spark, warehouse)
    name = "claim_totals"
    at_risk_table = store["policies_at_risk"]
    if at_risk_table.notes() != policies_fingerprint:
        policy_ids_df = (
            read_source(spark, source, "policies")
            .filter(HAS_EXPOSURE)
            .selectExpr("idpol AS policy_id")
        )
        at_risk_table.replace(policy_ids_df, ["policy_id"], **policies_fingerprint)

    def upsert_batch(table: Table, batch_df: DataFrame, notes: dict) -> None:
        with cached(
            table.matching(batch_df.select("policy_id")).select("policy_id", "at_risk")
        ) as existing_df:
            new_at_risk_df = at_risk_table.matching(
                batch_df.select("policy_id").join(existing_df, "policy_id", "left_anti")
            ).distinct()
            joined_df = batch_df.join(
                existing_df.union(new_at_risk_df.selectExpr("policy_id", "true")),
                "policy_id",
                "left",
            )
            table.upsert(joined_df.fillna({"at_risk": False}), ["policy_id"], **notes)

    store[name].create_if_missing(
        totals_df.selectExpr("*", "false AS at_risk").schema, ["policy_id"]
    )
    run_stream(
        write_updates_idempotently(totals_df, store, name, upsert_batch),
        store,
        name,
        follow,
        large_state=True,
    )
    return store[name].read()
