"""Tests for saved models: loading, combination selection, explanations, sketches and resampling."""

import numpy as np
import pytest

from ratewright.errors import MissingModelError, PricingError
from ratewright.models.linear import LinearModel
from ratewright.models.tariff import BASELINE_COMBINATION, Tariff
from ratewright.plans.housekeeping import export_models, model_info
from ratewright.plans.pricing.scoring import score_frequency, score_severity
from ratewright.sources.model_store import load_models, load_tariff, save_models
from ratewright.sources.warehouse import Warehouse
from tests import awkward
from tests.helpers import collect_rows, write_tables


def test_missing_model_error_includes_model_name(spark, tmp_path):
    source = write_tables(tmp_path, policies=[awkward.make_policy(1)])
    with pytest.raises(MissingModelError, match="saved_levels"):
        score_frequency(spark, source)
    for table_name, rows in awkward.make_random_models().items():
        write_tables(
            tmp_path,
            **{table_name: [row for row in rows if row["model"] == "frequency"]}
        )
    assert score_frequency(spark, source).count() == 1
    with pytest.raises(MissingModelError, match="severity GLM, severity GBM"):
        score_severity(spark, source)
    with pytest.raises(PricingError, match="Unknown combination"):
        load_tariff(spark, source, "GLM x ???")


def test_scoring_uses_latest_model_and_quotes_use_selected_tariff(spark, warehouse):
    store, (model_v1, model_v2, model_v3) = Warehouse(spark, warehouse), (
        LinearModel(value, {}, {}) for value in (1, 2, 3)
    )
    save_models(
        store,
        "tariff",
        Tariff({"glm_rate": model_v1, "glm_cost": model_v1}, BASELINE_COMBINATION),
    )
    save_models(store, "frequency_glm", Tariff({"glm_rate": model_v2}))
    save_models(store, "frequency", Tariff({"glm_rate": model_v3}))
    assert load_models(spark, warehouse, ["glm_rate", "glm_cost"]).models == {
        "glm_rate": model_v3,
        "glm_cost": model_v1,
    }
    assert load_tariff(spark, warehouse).models["glm_rate"] == model_v1
