"""Utility jobs for generating synthetic data and inspecting or exporting saved models and tables."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.features import FEATURES
from ratewright.functions.split import SEED
from ratewright.models.linear import LinearModel
from ratewright.models.tariff import SCORE_COLUMNS, get_score_columns
from ratewright.operators.small import create_small_df
from ratewright.sources.model_store import (
    BUNDLE,
    load_models,
    build_model_tables,
    read_models,
)
from ratewright.sources.synthetic import (
    generate_claims,
    generate_policies,
    generate_requests,
)
from ratewright.sources.tables import read_source
from ratewright.sources.warehouse import Warehouse


def make_trial_data(
    spark: SparkSession, target: str, n_policies: int = 100, seed: int = SEED
) -> DataFrame:
    """Write synthetic policies, claims and quote requests to a new source directory."""
    policies = generate_policies(spark, n_policies, seed)
    tables = {
        "policies": policies,
        "claims": generate_claims(policies, seed),
        "quote_requests": generate_requests(spark, n_policies, seed),
    }
    return _write_source_tables(spark, tables, target)


def model_info(spark: SparkSession, models: str) -> DataFrame:
    """Summarise the four saved models and flag the two used for quoting."""
    tariff = read_models(Warehouse(spark, models), BUNDLE) or load_models(spark, models)
    rows = []
    for (target, method), score_col in SCORE_COLUMNS.items():
        model = tariff.models[score_col]
        model_size = (
            (len(model.terms()), None)
            if isinstance(model, LinearModel)
            else (None, len(model.trees))
        )
        rows.append(
            (
                target,
                method,
                len(FEATURES),
                *model_size,
                score_col in get_score_columns(tariff.combination),
            )
        )
    schema = "model string, method string, n_features int, n_terms int, n_trees int, used_in_quotes boolean"
    return create_small_df(spark, rows, schema)


def export_models(spark: SparkSession, models: str, target: str) -> DataFrame:
    """Write trained models as the tables saved_terms, saved_levels and saved_trees, for use from SQL."""
    return _write_source_tables(
        spark, build_model_tables(spark, load_models(spark, models)), target
    )


def read_table(
    spark: SparkSession, warehouse: str, name: str, quarantine: bool = False
) -> DataFrame:
    """Return the current rows of a warehouse table, or its quarantined rows if ``quarantine`` is set."""
    table = Warehouse(spark, warehouse)[name]
    return table.quarantine() if quarantine else table.read()


def _write_source_tables(
    spark: SparkSession, tables: dict[str, DataFrame], target: str
) -> DataFrame:
    """Write each table as Parquet and return the row counts. Fails if a table already exists."""
    for name, df in tables.items():
        df.write.parquet(f"{target}/{name}.parquet")
    row_counts = [(name, read_source(spark, target, name).count()) for name in tables]
    return create_small_df(spark, row_counts, "table_name string, n_rows bigint")
