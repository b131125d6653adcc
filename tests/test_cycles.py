"""Tests for end-to-end runs, restarts and the CLI."""

import random

import numpy as np
import pytest

from ratewright import cli
from ratewright.jobs import JOBS
from ratewright.plans.housekeeping import export_models, make_trial_data
from ratewright.plans.quoting.traffic import quote_unseen_levels
from ratewright.plans.training.linear import glm_confidence_intervals
from tests.helpers import index_by, collect_rows


def test_models_recover_true_coefficients_from_synthetic_data(spark, tmp_path):
    make_trial_data(spark, str(tmp_path), n_policies=60_000)
    fitted = index_by(
        collect_rows(glm_confidence_intervals(spark, str(tmp_path))),
        "model",
        "feature",
        "category",
    )
    true_coefficients = {
        ("frequency", "bonus_malus", ""): 0.012,
        ("frequency", "is_young_driver", ""): 0.5,
        ("severity", "veh_power", ""): 0.07,
        ("severity", "area", "F"): 0.3,
    }
    for term, expected in true_coefficients.items():
        assert fitted[term]["coefficient"] == pytest.approx(
            expected, abs=3 * fitted[term]["std_error"]
        )
        assert fitted[term]["p_value"] < 0.001


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_job_has_help(command, capsys):
    for args in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            command(*args, "--help")
        assert "usage: ratewright" in capsys.readouterr().out
