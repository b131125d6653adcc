"""Tests comparing the distributed GLM fits with a dense reference implementation."""

import hashlib
import math

import numpy as np
import pytest

from ratewright.errors import NoDataError
from ratewright.functions.features import CATEGORICAL, FEATURES, NUMERIC
from ratewright.models.tariff import TARGETS
from ratewright.operators import joins
from ratewright.plans.marts.staging import stg_policies
from ratewright.plans.training import linear
from ratewright.plans.training.encoding import (
    one_hot_design,
    ordinal_encoding,
    with_ordinal_codes,
)
from ratewright.sources.model_store import read_models
from ratewright.sources.warehouse import Warehouse
from tests import awkward, brute_force
from tests.helpers import (
    assert_same_rows,
    index_by,
    collect_rows,
    settings,
    count_shuffled_rows,
    run_reference_sql,
    write_tables,
)

FIT_JOBS = {"frequency": linear.glm_frequency_fit, "severity": linear.glm_severity_fit}


def hash_policy_id(policy_id: int) -> str:
    return hashlib.md5(f"42:{policy_id}".encode()).hexdigest()


def filter_training_rows(policies: list[dict], target: str) -> list[dict]:
    return [
        row
        for row in policies
        if row["split"] == "train" and (target == "frequency" or row["has_claim"])
    ]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write a typical portfolio plus one held-out policy whose brand is unseen in training."""
    tables = awkward.make_portfolio(3000)
    held_out_id = next(
        idpol for idpol in range(50_000, 51_000) if hash_policy_id(idpol) >= "cccccccc"
    )
    tables["policies"].append(awkward.make_policy(held_out_id, vehbrand="NEW"))
    return write_tables(tmp_path_factory.mktemp("ordinary"), **tables)


@pytest.fixture(scope="module")
def policies(source):
    return run_reference_sql(source, "rated_policies")


@pytest.fixture(scope="module")
def expected(policies):
    return {
        target: brute_force.ReferenceGlm(filter_training_rows(policies, target), target)
        for target in TARGETS
    }


@pytest.mark.parametrize("target", TARGETS)
def test_fit_returns_and_saves_maximum_likelihood_coefficients(
    spark, source, expected, warehouse, target
):
    fitted = index_by(
        collect_rows(FIT_JOBS[target](spark, source, warehouse)), "feature", "category"
    )
    assert list(fitted) == expected[target].terms
    assert [row["coefficient"] for row in fitted.values()] == pytest.approx(
        expected[target].coefficients, abs=1e-9
    )
    store = Warehouse(spark, warehouse)
    assert store.document(f"reports/{target}_glm").read()["converged"]
    (saved_model,) = read_models(store, f"{target}_glm").models.values()
    assert saved_model.base_levels["veh_brand"] == "K1"


def test_fit_summary(spark, source, policies, expected):
    for target, row in index_by(
        collect_rows(linear.glm_fit_summary(spark, source)), "model"
    ).items():
        fit = expected[target]
        assert (row["n_rows"], row["n_params"]) == (
            len(filter_training_rows(policies, target)),
            len(fit.terms),
        )
        assert (row["deviance"], row["aic"]) == pytest.approx(
            (fit.deviance, fit.aic), rel=1e-8
        )
        assert row["converged"] and 0 < row["iterations"] < 12


def test_standard_errors_match_inverse_information_matrix(spark, source, expected):
    actual = index_by(
        collect_rows(linear.glm_confidence_intervals(spark, source)),
        "model",
        "feature",
        "category",
    )
    for target, fit in expected.items():
        std_errors = np.sqrt(np.linalg.inv(fit.information).diagonal())
        assert [
            actual[target, *term]["std_error"] for term in fit.terms
        ] == pytest.approx(std_errors, rel=1e-4)
    area_c = actual["severity", "area", "C"]
    assert (
        area_c["relativity_low"] < 2 < area_c["relativity_high"]
        and area_c["p_value"] < 1e-6
    )


def test_premiums_and_relativities_match_model_predictions(
    spark, source, policies, expected
):
    premiums = expected["frequency"].predict(policies) * expected["severity"].predict(
        policies
    )
    actual = index_by(collect_rows(linear.glm_pure_premium(spark, source)), "policy_id")
    assert [
        actual[row["policy_id"]]["annual_premium"] for row in policies
    ] == pytest.approx(premiums, rel=1e-8)

    relativities = index_by(
        collect_rows(linear.glm_relativities(spark, source)), "feature", "category"
    )
    factors = {term: row["premium_factor"] for term, row in relativities.items()}
    assert factors["veh_brand", "K1"] == 1
    premiums_from_factors = [
        factors["intercept", ""]
        * math.prod(factors[name, ""] ** row[name] for name in NUMERIC)
        * math.prod(factors.get((name, row[name]), 1) for name in CATEGORICAL)
        for row in policies
    ]
    assert premiums_from_factors == pytest.approx(premiums, rel=1e-8)


def test_cross_validation(spark, source, policies):
    actual = index_by(
        collect_rows(linear.glm_cross_validation(spark, source)), "model", "fold"
    )
    assert len(actual) == 10
    for (target, fold), row in actual.items():
        cv_rows = filter_training_rows(policies, target)
        fold_mask = [
            int(hash_policy_id(policy["policy_id"])[:8], 16) % 5 == fold
            for policy in cv_rows
        ]
        test, train = (
            [
                p
                for p, in_fold in zip(cv_rows, fold_mask, strict=True)
                if in_fold == is_test
            ]
            for is_test in (1, 0)
        )
        (y, exposure), (train_y, train_exposure) = (
            brute_force.get_outcome_and_exposure(split, target)
            for split in (test, train)
        )
        rates = (
            brute_force.ReferenceGlm(train, target).predict(test),
            train_y.sum() / train_exposure.sum(),
        )
        deviances = [
            brute_force.deviance(y, rate * exposure, target) / len(test)
            for rate in rates
        ]
        assert (row["n_fit"], row["n_test"]) == (len(train), len(test))
        assert [row["mean_deviance"], row["constant_deviance"]] == pytest.approx(
            deviances, rel=1e-8
        )


def test_drop_one_fits_match_reference_with_zero_claim_levels(spark, awkward_source):
    training_rows = filter_training_rows(
        run_reference_sql(awkward_source, "rated_policies"), "frequency"
    )
    actual = index_by(
        collect_rows(linear.glm_factor_drop_test(spark, awkward_source)),
        "dropped_feature",
    )
    assert set(actual) == {"none", *FEATURES}
    for feature, row in actual.items():
        fit = brute_force.ReferenceGlm(training_rows, "frequency", without=feature)
        assert (row["n_params"], row["deviance"], row["aic"]) == pytest.approx(
            (len(fit.terms), fit.deviance, fit.aic)
        )


@pytest.mark.parametrize(
    "trouble", ["odd rows", "collinear terms", "extreme values", "few rows"]
)
def test_training_levels_balance_without_finite_unique_optimum(
    spark, tmp_path, trouble
):
    tables = (
        awkward.tables()
        if trouble == "odd rows"
        else awkward.make_portfolio(25 if trouble == "few rows" else 600)
    )
    for i, row in enumerate(tables["policies"]):
        if trouble == "collinear terms":
            row.update(region=row["area"], drivage=40)
        elif trouble == "extreme values" and i % 40 == 0:
            row.update(
                vehbrand=f"RARE{i}",
                claimnb=9,
                exposure=0.001,
                vehage=2_000_000 if i == 400 else 3,
            )
    source = write_tables(
        tmp_path, policies=tables["policies"], claims=tables["claims"]
    )
    balance = [
        row
        for row in collect_rows(linear.glm_level_balance(spark, source))
        if row["split"] == "train"
    ]
    assert balance
    for row in balance:
        assert row["expected_claims"] == pytest.approx(
            row["actual_claims"], rel=1e-7, abs=1e-7
        ), row
        assert row["cost_ratio"] == (
            pytest.approx(1, rel=1e-7) if row["n_claimants"] else None
        ), row


def test_non_identifiable_terms_have_null_standard_error(spark, tmp_path):
    tables = awkward.make_portfolio(600)
    tables["policies"] += [
        awkward.make_policy(70_000 + i, vehbrand="SAFE") for i in range(10)
    ]
    for row in tables["policies"]:
        row["region"] = row["area"]
    source = write_tables(tmp_path, **tables)
    actual = index_by(
        collect_rows(linear.glm_confidence_intervals(spark, source)),
        "model",
        "feature",
        "category",
    )
    assert actual["frequency", "veh_brand", "SAFE"]["std_error"] is None
    assert actual["frequency", "region", "B"]["std_error"] is None
    assert actual["frequency", "veh_brand", "K2"]["std_error"] > 0


def test_fit_raises_on_empty_input(spark, empty_source):
    with pytest.raises(NoDataError):
        linear.glm_frequency_fit(spark, empty_source)


@pytest.fixture(scope="module")
def stray_codes(tmp_path_factory):
    """Write a high-cardinality portfolio in which 5,000 regions and 2,000 brands occur only once."""
    tables = awkward.make_portfolio(11_000)
    training_rows = [
        row for row in tables["policies"] if hash_policy_id(row["idpol"]) < "cccccccc"
    ]
    for i, row in enumerate(training_rows[:7000]):
        row["region" if i < 5000 else "vehbrand"] = f"STRAY{i}"
    return write_tables(tmp_path_factory.mktemp("stray"), **tables)


def test_high_cardinality_levels_are_fitted_and_balanced(spark, stray_codes):
    balance = [
        row
        for row in collect_rows(linear.glm_level_balance(spark, stray_codes))
        if row["split"] == "train"
    ]
    assert len(balance) == 7012
    assert all(
        row["expected_claims"]
        == pytest.approx(row["actual_claims"], rel=1e-6, abs=1e-6)
        for row in balance
    )
    assert all(
        row["cost_ratio"] == pytest.approx(1, rel=1e-6)
        for row in balance
        if row["n_claimants"]
    )
    drop_results = index_by(
        collect_rows(linear.glm_factor_drop_test(spark, stray_codes)), "dropped_feature"
    )
    assert (drop_results["none"]["n_params"], drop_results["region"]["n_params"]) == (
        7020,
        2018,
    )
    assert (
        min(drop_results.values(), key=lambda row: row["deviance"])
        == drop_results["none"]
    )


def test_high_cardinality_encoding_is_reproducible_from_saved_levels(
    spark, source, stray_codes, warehouse
):
    ordinal_encoding(spark, source, warehouse)
    encoded_df = ordinal_encoding(spark, stray_codes, warehouse).drop("split")
    levels_df = spark.read.parquet(f"{warehouse}/ordinal_levels")
    assert levels_df.count() == 7012
    assert_same_rows(
        collect_rows(
            with_ordinal_codes(stg_policies(spark, stray_codes), levels_df).select(
                encoded_df.columns
            )
        ),
        collect_rows(encoded_df),
    )
    assert one_hot_design(spark, stray_codes).selectExpr(
        "size(design)"
    ).distinct().collect() == [(7020,)]


def test_encoding_is_unchanged_when_levels_exceed_broadcast_limit(
    spark, awkward_source, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 150)
    assert_same_rows(
        collect_rows(ordinal_encoding(spark, awkward_source)),
        run_reference_sql(awkward_source, "ordinal_encoding"),
    )


def test_design_columns_are_saved_in_order(spark, source, expected, warehouse):
    one_hot_design(spark, source, warehouse)
    names = ["=".join(filter(None, term)) for term in expected["frequency"].terms]
    assert sorted(spark.read.parquet(f"{warehouse}/design_columns").collect()) == list(
        enumerate(names)
    )


def test_level_balance_does_not_shuffle_full_portfolio(spark, tmp_path):
    tables = awkward.make_portfolio(5000)
    source = write_tables(
        tmp_path, policies=tables["policies"], claims=tables["claims"][:300]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            count_shuffled_rows(
                spark, lambda: collect_rows(linear.glm_level_balance(spark, source))
            )
            < 5000
        )
