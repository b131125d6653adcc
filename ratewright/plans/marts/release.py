"""Publish the marts only if the claims pass a referential integrity check against the policies."""

import contextlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ratewright.errors import FailedTestsError, PricingError
from ratewright.operators.data_tests import mark_dangling
from ratewright.operators.small import create_small_df, collect_aggregates
from ratewright.plans.marts.layers import Inputs, stage_layers
from ratewright.plans.marts.quality import check_layers, check_unstored_layers
from ratewright.sources.reports import write_report
from ratewright.sources.warehouse import Warehouse

MODES = ("strict", "quarantine")
_RESULT_SCHEMA = (
    "mode string, n_tested bigint, n_quarantined bigint, failures bigint, released boolean,"
    " n_freq_rows bigint, n_sev_rows bigint, total_claim_amount double"
)


def release_marts(
    spark: SparkSession,
    source: str,
    warehouse: str,
    mode: str = "strict",
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Build and publish the marts, unless a claim refers to an unknown policy.

    Such claims go to the quarantine of ``checked_claims``. They fail a 'strict' run, which leaves the
    published marts as they were; a 'quarantine' run goes on without them. The 29 data tests are
    reported, but don't block.
    """
    if mode not in MODES:
        raise PricingError(f"Unknown mode '{mode}'; choose one of {', '.join(MODES)}.")
    inputs = Inputs.read(spark, source, unreliable_up_to)
    store = Warehouse(spark, warehouse)
    checked_claims = store["checked_claims"].replace(
        mark_dangling(inputs.raw_sev, inputs.raw_freq, "idpol", "unknown policy")
    )
    n_claims, n_orphans = collect_aggregates(
        checked_claims.read_all(), "count(*)", "count(problem)"
    ).values()
    n_quarantined = n_orphans if mode == "quarantine" else 0
    n_failures = n_orphans - n_quarantined
    if n_failures:
        check_unstored_layers(inputs, store)
    else:
        inputs = replace(inputs, raw_sev=checked_claims.read())
        staged_writes = stage_layers(inputs, store)
        check_layers(
            inputs.tables()
            | {
                name: staged_write.read()
                for name, staged_write in staged_writes.items()
            },
            store,
        )
        for staged_write in staged_writes.values():
            staged_write.publish()
    counts = {
        "n_tested": n_claims - n_quarantined,
        "n_quarantined": n_quarantined,
        "failures": n_failures,
    }
    report = {
        "mode": mode,
        **counts,
        "released": not n_failures,
    } | _summarise_published_marts(store)
    write_report(store, "release", report)
    if n_failures:
        raise FailedTestsError(
            f"The marts were not released: {n_failures:,} claims refer to unknown policies."
        )
    return create_small_df(spark, [report], _RESULT_SCHEMA)


def release_checked_marts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unreliable_up_to: int | None = None,
) -> DataFrame:
    """Attempt a release in strict mode, then in quarantine mode, and return the report for each."""
    store, reports = Warehouse(spark, warehouse), []
    for mode in MODES:
        with contextlib.suppress(FailedTestsError):
            release_marts(spark, source, store.root, mode, unreliable_up_to)
        reports.append(store.document("reports/release").read())
    return create_small_df(spark, reports, _RESULT_SCHEMA)


def _summarise_published_marts(store: Warehouse) -> dict:
    freq_mart = store["mart_freq_features"]
    sev_mart = store["mart_sev_features"]
    if not (freq_mart.version() and sev_mart.version()):
        return {}
    total_expr = "coalesce(sum(total_claim_amount), 0) AS total_claim_amount"
    return {"n_freq_rows": freq_mart.read().count()} | collect_aggregates(
        sev_mart.read(), "count(*) AS n_sev_rows", total_expr
    )
