"""Ordinal and one-hot encoding of categorical features. Levels are fitted on the training split only."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.features import CATEGORICAL, NUMERIC
from ratewright.functions.sql import case_lookup, text
from ratewright.models.trees import UNKNOWN_CODE
from ratewright.operators.joins import lookup_join
from ratewright.operators.levels import aggregate_by_level
from ratewright.operators.ranking import with_running_total
from ratewright.operators.small import create_small_df
from ratewright.plans.marts.staging import stg_policies
from ratewright.plans.training.samples import prepare_features, get_train_split
from ratewright.sources.warehouse import Warehouse

_CODE_COLUMNS = [f"{name}_code" for name in CATEGORICAL]


def fit_ordinal_levels(policies: DataFrame, store: Warehouse) -> DataFrame:
    """Write each training level's feature, category and code to ``ordinal_levels``, with no cardinality limit."""
    levels = aggregate_by_level(
        get_train_split(policies), CATEGORICAL, "count(*) AS n_policies"
    )
    ranked = with_running_total(levels, "feature", ["category"]).selectExpr(
        "feature", "category", "int(before) AS code"
    )
    return store["ordinal_levels"].replace(ranked).read()


def with_ordinal_codes(
    df: DataFrame, levels: DataFrame, unique_key: str = "policy_id"
) -> DataFrame:
    """Add ``<feature>_code`` for each categorical feature from the ``levels`` lookup table; unseen levels get -1."""
    for name, code_col in zip(CATEGORICAL, _CODE_COLUMNS, strict=True):
        lookup = levels.filter(f"feature = {text(name)}").selectExpr(
            f"category AS {name}", f"code AS {code_col}"
        )
        df = lookup_join(df, lookup, name, unique_key)
    return df.fillna(UNKNOWN_CODE, _CODE_COLUMNS)


def ordinal_encoding(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Index the training levels in code point order and encode every rated policy; unseen levels get -1."""
    policies = stg_policies(spark, source)
    levels = fit_ordinal_levels(policies, Warehouse(spark, warehouse))
    return with_ordinal_codes(prepare_features(policies), levels).select(
        "policy_id", "split", *_CODE_COLUMNS
    )


def one_hot_design(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build each rated policy's GLM design matrix row and write the name of each position to ``design_columns``."""
    policies = stg_policies(spark, source)
    store = Warehouse(spark, warehouse)
    levels = fit_ordinal_levels(policies, store)
    widths = dict(levels.groupBy("feature").max("code").collect())
    array_exprs = [f"array(1D, {', '.join(NUMERIC)})"]
    offsets = {}
    n_columns = 1 + len(NUMERIC)
    for name, code_col in zip(CATEGORICAL, _CODE_COLUMNS, strict=True):
        width, offsets[name] = widths.get(name, 0), n_columns - 1
        # Slice the one-hot vector from a zero-padded array with a 1 in the middle; the base level gets all zeros.
        zeros = f"array_repeat(0D, {width})"
        array_exprs.append(
            f"slice(concat({zeros}, array(1D), {zeros}), {width + 2} - greatest({code_col}, 0), {width})"
        )
        n_columns += width
    position_expr = f"{case_lookup('feature', offsets, 0)} + code"
    indicator_terms = levels.filter("code > 0").selectExpr(
        position_expr, "feature || '=' || category"
    )
    numeric_terms = create_small_df(
        spark, enumerate(["intercept", *NUMERIC]), "position int, name string"
    )
    store["design_columns"].replace(numeric_terms.union(indicator_terms))
    return with_ordinal_codes(prepare_features(policies), levels).selectExpr(
        "policy_id", "split", f"concat({', '.join(array_exprs)}) AS design"
    )
