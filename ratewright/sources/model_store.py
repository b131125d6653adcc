"""Model persistence in two formats.

Training jobs save JSON bundles under ``models/`` in their warehouse. External models are supplied as
three small tables: ``saved_terms`` for linear models, ``saved_levels`` and ``saved_trees`` for
tree models. Every scoring job accepts a folder in either format.
"""

import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ratewright.errors import MissingInputError, MissingModelError, TooLargeError
from ratewright.functions.features import CATEGORICAL, NUMERIC
from ratewright.models.linear import LinearModel
from ratewright.models.tariff import (
    ALL_SCORES,
    DEFAULT_COMBINATION,
    SCORE_COLUMNS,
    Tariff,
    get_score_columns,
)
from ratewright.models.trees import Node, TreeModel
from ratewright.operators.small import create_small_df
from ratewright.sources.filesystem import Location
from ratewright.sources.schemas import SOURCE_TABLES, to_ddl
from ratewright.sources.tables import locate_source, read_source
from ratewright.sources.warehouse import Warehouse

BUNDLE = "tariff"
MAX_TABLE_BYTES = 32 << 20
_TABLES_BY_MODEL_TYPE = {
    "GLM": ("saved_terms",),
    "GBM": ("saved_levels", "saved_trees"),
}


def save_models(store: Warehouse, name: str, tariff: Tariff) -> Tariff:
    """Save the models to ``models/<name>`` and return the reloaded tariff."""
    store.document(f"models/{name}").write(
        tariff.to_json() | {"saved_at": datetime.now(UTC).isoformat()}
    )
    return read_models(store, name)


def read_models(store: Warehouse, name: str) -> Tariff | None:
    """Return the models saved under ``name``, or None if there are none."""
    bundle = store.document(f"models/{name}").read()
    return Tariff.from_json(bundle) if bundle else None


def load_models(
    spark: SparkSession, folder: str, score_columns: Sequence[str] = ALL_SCORES
) -> Tariff:
    """Load the latest trained model for each score column, falling back to the folder's model tables."""
    models = _load_latest_trained_models(spark, folder)
    missing = {
        key: column
        for key, column in SCORE_COLUMNS.items()
        if column in score_columns and column not in models
    }
    if missing:
        rows = _read_tables(
            spark,
            folder,
            sorted(
                {
                    table
                    for _, model_type in missing
                    for table in _TABLES_BY_MODEL_TYPE[model_type]
                }
            ),
        )
        for (target, model_type), column in missing.items():
            parse_model = (
                _parse_linear_model if model_type == "GLM" else _parse_tree_model
            )
            if model := parse_model([row for row in rows if row["model"] == target]):
                models[column] = model
    return Tariff(models).require(score_columns)


def load_tariff(
    spark: SparkSession, folder: str, combination: str | None = None
) -> Tariff:
    """Load the tariff for quoting from the selected bundle, falling back to the folder's saved models."""
    if bundle := read_models(Warehouse(spark, folder), BUNDLE):
        combination = combination or bundle.combination
        return replace(bundle, combination=combination).require(
            get_score_columns(combination)
        )
    combination = combination or DEFAULT_COMBINATION
    return Tariff(
        load_models(spark, folder, get_score_columns(combination)).models, combination
    )


def tier_limits(spark: SparkSession, folder: str) -> dict[str, float]:
    """Return the tier limits of the tariff used for quoting."""
    return (read_models(Warehouse(spark, folder), BUNDLE) or Tariff({})).tier_limits


def load_known_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the categorical levels known to the saved models as (model, feature, category, code) rows."""
    tariff = read_models(Warehouse(spark, folder), BUNDLE) or Tariff(
        _load_latest_trained_models(spark, folder)
    )
    if tariff.models:
        return build_model_tables(spark, tariff)["saved_levels"]
    return read_source(spark, folder, "saved_levels")


def build_model_tables(spark: SparkSession, tariff: Tariff) -> dict[str, DataFrame]:
    """Convert the tariff's models to the three model tables, keyed by table name."""
    rows = {"saved_terms": [], "saved_levels": [], "saved_trees": []}
    for (target, _), column in SCORE_COLUMNS.items():
        model = tariff.models.get(column)
        if isinstance(model, LinearModel):
            rows["saved_terms"] += [(target, *term) for term in model.terms()]
        elif model:
            rows["saved_levels"] += [
                (target, f, *level)
                for f, codes in model.codes.items()
                for level in codes.items()
            ]
            rows["saved_trees"] += [
                (target, tree_no, [node._asdict() for node in tree])
                for tree_no, tree in enumerate(model.trees, 1)
            ]
    return {
        name: create_small_df(spark, table_rows, to_ddl(SOURCE_TABLES[name]))
        for name, table_rows in rows.items()
    }


def _load_latest_trained_models(
    spark: SparkSession, folder: str
) -> dict[str, LinearModel | TreeModel]:
    """Return the most recently saved model for each score column, across all bundles."""
    store = Warehouse(spark, folder)
    names = Location(spark, f"{folder}/models").names()
    bundles = filter(None, (store.document(f"models/{name}").read() for name in names))
    tariffs = map(
        Tariff.from_json, sorted(bundles, key=lambda bundle: bundle["saved_at"])
    )
    return {
        column: model for tariff in tariffs for column, model in tariff.models.items()
    }


def _read_tables(spark: SparkSession, folder: str, names: Sequence[str]) -> list[dict]:
    """Check the size of each model table, then collect all their rows in a single Spark job."""
    for name in names:
        try:
            n_bytes = locate_source(spark, folder, name).n_bytes()
        except MissingInputError as error:
            raise MissingModelError(f"No saved model in {folder}. {error}") from None
        if n_bytes > MAX_TABLE_BYTES:
            raise TooLargeError(
                f"Table '{name}' has {n_bytes:,} bytes, too many for a model."
            )
    json_dfs = (
        read_source(spark, folder, name).selectExpr("to_json(struct(*))")
        for name in names
    )
    return [
        json.loads(row_json)
        for (row_json,) in reduce(DataFrame.union, json_dfs).collect()
    ]


def _index_by_level(rows: list[dict], column: str) -> dict[str, dict]:
    return {
        name: {row["category"]: row[column] for row in rows if row["feature"] == name}
        for name in CATEGORICAL
    }


def _parse_linear_model(rows: list[dict]) -> LinearModel | None:
    terms = [row for row in rows if "coefficient" in row]
    coefficients = {row["feature"]: row["coefficient"] for row in terms}
    if "intercept" not in coefficients:
        return None
    slopes = {name: coefficients[name] for name in NUMERIC if name in coefficients}
    return LinearModel(
        coefficients["intercept"], slopes, _index_by_level(terms, "coefficient")
    )


def _parse_tree_model(rows: list[dict]) -> TreeModel | None:
    tree_rows = sorted(
        (row for row in rows if "nodes" in row), key=lambda row: row["tree_no"]
    )
    trees = [[Node(**node) for node in row["nodes"]] for row in tree_rows]
    return (
        TreeModel(
            trees, _index_by_level([row for row in rows if "code" in row], "code")
        )
        if trees
        else None
    )
