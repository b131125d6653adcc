"""Tests for data cleaning, claim count repair, the feature marts and their data quality checks."""

import math

import pytest

from ratewright.errors import FailedTestsError, MissingInputError, PricingError
from ratewright.plans.ingest.load import load_raw_tables
from ratewright.plans.marts import release
from ratewright.plans.marts.audits import claim_count_repair
from ratewright.plans.marts.layers import (
    build_feature_marts,
    int_policy_claims,
    mart_freq_features,
)
from ratewright.plans.marts.staging import stg_claims, stg_policies
from ratewright.sources.warehouse import Warehouse
from tests.awkward import (
    CLAIM_HEADER,
    POLICY_HEADER,
    make_claim,
    make_policy,
    make_policy_line,
)
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    index_by,
    make_line_rows,
    collect_rows,
    simulate_crash,
    write_tables,
)

CLEANING_CASES = [
    ({"exposure": 0.0001}, {"exposure": 0.001}),
    ({"exposure": 1.9}, {"exposure": 1.0, "log_exposure": 0.0}),
    ({"claimnb": -1}, {"claim_nb": 0}),
    ({"claimnb": None}, {"claim_nb": 0}),
    ({"bonusmalus": 300}, {"bonus_malus": 150, "age_x_bonus": 6000}),
    ({"bonusmalus": None}, {"bonus_malus": 150}),
    ({"bonusmalus": 100}, {"has_malus": 0}),
    ({"bonusmalus": 101}, {"has_malus": 1}),
    ({"density": 0.5}, {"log_density": 0.0}),
    ({"density": math.nan}, {"log_density": 0.0}),
    ({"drivage": 24}, {"is_young_driver": 1}),
    ({"drivage": 25}, {"is_young_driver": 0}),
    ({"drivage": 70}, {"is_senior_driver": 0}),
    ({"drivage": 71}, {"is_senior_driver": 1}),
    ({"drivage": None}, {"is_young_driver": 0, "age_x_bonus": None}),
    ({"drivage": 2**31 - 1}, {"age_x_bonus": 60 * (2**31 - 1)}),
    ({"vehage": 10}, {"is_old_vehicle": 0}),
    ({"vehage": 11}, {"is_old_vehicle": 1}),
    ({"vehpower": 8}, {"is_high_power": 0}),
    ({"vehpower": 9}, {"is_high_power": 1}),
    (
        {"vehbrand": " ké\t ", "region": " z1 ", "area": "  "},
        {"veh_brand": "KÉ\t", "region": "z1", "area": ""},
    ),
]


def test_cleaning_and_flags_at_boundary_values(spark, tmp_path):
    valid_policies = [
        make_policy(30_000 + i, **overrides)
        for i, (overrides, _) in enumerate(CLEANING_CASES)
    ]
    invalid_policies = [
        make_policy(i, exposure=value)
        for i, value in enumerate([0.0, -1.0, None, math.nan, math.inf])
    ]
    mart = index_by(
        collect_rows(
            mart_freq_features(
                spark,
                write_tables(
                    tmp_path, policies=valid_policies + invalid_policies, claims=[]
                ),
            )
        ),
        "policy_id",
    )
    assert len(mart) == len(valid_policies)
    for i, (overrides, expected) in enumerate(CLEANING_CASES):
        assert {
            name: mart[30_000 + i][name] for name in expected
        } == expected, overrides


def test_claim_equal_to_cap_is_not_flagged_as_large(spark, tmp_path):
    source = write_tables(
        tmp_path, claims=[make_claim(1, float(amount)) for amount in range(-3, 102)]
    )
    cleaned = index_by(collect_rows(stg_claims(spark, source)), "claim_amount_raw")
    assert len(cleaned) == 101
    assert (cleaned[100]["claim_amount"], cleaned[100]["is_large_claim"]) == (100, 0)
    assert (cleaned[101]["claim_amount"], cleaned[101]["is_large_claim"]) == (100, 1)


def test_only_unreliable_counts_are_recomputed_from_claim_records(spark, tmp_path):
    policies = [make_policy(idpol, claimnb=5) for idpol in (1, 24_500, 24_501, 24_502)]
    claims = [
        make_claim(idpol, amount)
        for idpol in (24_500, 24_501)
        for amount in (10.0, 10.0, 0.0)
    ]
    joined_df = int_policy_claims(
        spark, write_tables(tmp_path, policies=policies, claims=claims)
    )
    assert sorted(
        joined_df.select(
            "policy_id", "claim_nb", "total_claim_amount", "avg_claim_amount"
        ).collect()
    ) == [
        (1, 0, 0, None),
        (24_500, 2, 20, 10),
        (24_501, 5, 20, 10),
        (24_502, 5, 0, None),
    ]


@pytest.mark.parametrize("loaded", [False, True])
@pytest.mark.parametrize(
    ("threshold", "counts"), [(1000, [1, 5, 5, 5]), (30_000, [1, 0, 2, 5])]
)
def test_repair_threshold_is_consistent_across_layers(
    spark, tmp_path, warehouse, loaded, threshold, counts
):
    ids = [1000, 1001, 30_000, 30_001]
    claimant_ids = [1000, 30_000, 30_000, 30_001]
    source = write_tables(
        tmp_path,
        policies=[make_policy(idpol, claimnb=5) for idpol in ids],
        claims=[make_claim(idpol, 10.0) for idpol in claimant_ids],
        policy_lines=make_line_rows(
            "a.csv", POLICY_HEADER, *(make_policy_line(idpol, 5) for idpol in ids)
        ),
        claim_lines=make_line_rows(
            "a.csv", CLAIM_HEADER, *(f"{idpol},10" for idpol in claimant_ids)
        ),
    )
    options = {"unreliable_up_to": threshold}
    if loaded:
        load_raw_tables(spark, source, warehouse, **options)
        source, options = warehouse, {}
        with pytest.raises(PricingError, match=f"ids up to {threshold}"):
            stg_policies(spark, source, 50_000)
    for job in (int_policy_claims, mart_freq_features):
        assert sorted(
            job(spark, source, **options).select("policy_id", "claim_nb").collect()
        ) == list(zip(ids, counts))
    expected_repairs = [
        (idpol, 5, count, True)
        for idpol, count in zip(ids, counts)
        if idpol <= threshold
    ]
    assert (
        sorted(claim_count_repair(spark, source, **options).collect())
        == expected_repairs
    )


def test_orphan_claims_block_strict_release_or_are_quarantined(
    spark, tmp_path, warehouse
):
    policies = [make_policy(1), make_policy(2, exposure=0.0), make_policy(3)]
    claims = [
        make_claim(1, 100.0),
        make_claim(1, 300.0),
        make_claim(2, 0.0),
        make_claim(None, None),
        *[make_claim(9, 9e6)] * 2,
        make_claim(8, None),
    ]
    source = write_tables(tmp_path, policies=policies, claims=claims)
    assert release.release_checked_marts(spark, source, warehouse).collect() == [
        ("strict", 7, 0, 3, False, None, None, None),
        ("quarantine", 4, 3, 0, True, 2, 1, 398),
    ]
    quarantine_df = spark.read.parquet(f"{warehouse}/checked_claims_quarantine")
    assert sorted(quarantine_df.select("idpol", "problem").collect()) == [
        (idpol, "unknown policy") for idpol in (8, 9, 9)
    ]

    write_tables(source, policies=[make_policy(9)])
    with pytest.raises(FailedTestsError, match="1 claims refer to unknown policies"):
        release.release_marts(spark, source, warehouse)
    with simulate_crash(release, "check_layers"), pytest.raises(SimulatedCrash):
        release.release_marts(spark, source, warehouse, "quarantine")
    assert spark.read.parquet(f"{warehouse}/mart_freq_features").count() == 2
    write_tables(source, policies=[make_policy(8)])
    assert release.release_marts(spark, source, warehouse).first()[:7] == (
        "strict",
        7,
        0,
        0,
        True,
        4,
        2,
    )


def test_rebuild_overwrites_tables_and_registers_views(
    spark, awkward_source, warehouse
):
    first_run, second_run = (
        collect_rows(build_feature_marts(spark, awkward_source, warehouse))
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    row_counts = {row["table_name"]: row["n_rows"] for row in second_run}
    assert spark.table("stg_claims").count() == row_counts["stg_claims"]
    assert (
        Warehouse(spark, warehouse)["mart_freq_features"].read().count()
        == spark.table("stg_policies").count()
    )


def test_missing_source_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="'claims' is missing"):
        build_feature_marts(spark, write_tables(tmp_path, policies=[make_policy(1)]))
