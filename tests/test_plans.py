"""Tests for physical plan structure, which determines how the jobs scale."""

import re

import pytest

from ratewright.jobs import JOBS
from ratewright.plans.training.samples import load_modelling_data
from tests import awkward
from tests.helpers import collect_rows, settings, count_shuffled_rows, write_tables

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield get_plan


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "n_shuffles", "n_python_steps"),
    [
        ("stg_policies", 0, 0),
        ("stg_claims", 0, 0),
        ("score_frequency", 0, 1),
        ("frequency_model_comparison", 3, 1),
    ],
)
def test_jobs_have_expected_shuffle_and_udf_counts(
    spark, awkward_source, explain, name, n_shuffles, n_python_steps
):
    operators = extract_operators(explain(JOBS[name](spark, awkward_source)))
    assert (operators.count("Exchange"), operators.count("ArrowEvalPython")) == (
        n_shuffles,
        n_python_steps,
    )
    assert not {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BroadcastExchange",
        "BatchEvalPython",
    } & set(operators)


def test_low_cardinality_encoding_uses_broadcast_joins(spark, awkward_source, explain):
    operators = extract_operators(
        explain(JOBS["ordinal_encoding"](spark, awkward_source))
    )
    assert (
        operators.count("Exchange"),
        operators.count("ArrowEvalPython"),
        operators.count("BroadcastHashJoin"),
    ) == (0, 0, 4)


def test_severity_data_load_does_not_shuffle_policies_without_claims(spark, tmp_path):
    tables = awkward.make_portfolio(3000)
    source = write_tables(
        tmp_path, policies=tables["policies"], claims=tables["claims"][:100]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            count_shuffled_rows(
                spark,
                lambda: collect_rows(load_modelling_data(spark, source, "severity")),
            )
            < 1000
        )


def test_category_normalization_appears_once_in_plan(spark, awkward_source, explain):
    plan = explain(JOBS["score_severity"](spark, awkward_source))
    assert plan.count("trim(vehbrand") == 1 and "IsNotNull(vehbrand)" in plan
