"""Per-level aggregation of multiple columns in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratewright.functions.sql import to_columns, stack, text


def aggregate_by_level(
    df: DataFrame, features: Sequence[str], *aggregates: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the given aggregates per ``feature`` and ``category`` (the feature value as a string).

    All features share one scan, and partial aggregation runs before the shuffle, so a heavily
    skewed level costs no more than a rare one. Null is treated as a separate level.
    """
    unpivot_expr = stack(
        "feature, category",
        ((text(feature), f"string({feature})") for feature in features),
    )
    return (
        df.selectExpr("*", unpivot_expr)
        .groupBy(*within, "feature", "category")
        .agg(*to_columns(*aggregates))
    )
