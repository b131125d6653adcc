"""Skew-resistant rankings and running totals that avoid processing a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratewright.functions.sql import to_columns
from ratewright.operators.caching import cached
from ratewright.sources.scratch import materialize

# Rank computed values at this precision so that floating-point error does not affect the order.
RANKING_DECIMALS = 6


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: str, n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, so each task shuffles at most
    ``n`` rows of a skewed group.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", row_number_expr).filter(f"place <= {n}")


def with_running_total(
    df: DataFrame, group_by: str, order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add ``before``, the summed weight of the group's preceding rows, and ``total``, the group's total weight.

    With the default weight, ``before`` is the 0-based row index. ``order_by`` must uniquely identify
    a row within its group. Rows are evenly range-partitioned and summed within each partition, so
    only one subtotal per partition is combined for each group.
    """
    # Sampling the range boundaries scans the input again. Materializing fixes them for both uses below.
    with cached(df):
        repartitioned_df = df.repartitionByRange(group_by, *order_by)
        materialized_df = materialize(
            repartitioned_df.selectExpr("*", "spark_partition_id() AS slice")
        )
    offsets_df = (
        materialized_df.groupBy(group_by, "slice")
        .agg(*to_columns(f"sum({weight}) AS subtotal"))
        .selectExpr(
            group_by,
            "slice",
            f"sum(subtotal) OVER (PARTITION BY {group_by} ORDER BY slice) - subtotal AS earlier_slices",
            f"sum(subtotal) OVER (PARTITION BY {group_by}) AS total",
        )
    )
    window_spec = f"PARTITION BY {group_by}, slice ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    return materialized_df.join(offsets_df, [group_by, "slice"]).selectExpr(
        *df.columns,
        f"earlier_slices + sum({weight}) OVER ({window_spec}) - {weight} AS before",
        "total",
    )


def with_deciles(df: DataFrame, group_by: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``decile`` (1 to 10) within each ordered group. Decile sizes differ by at most one row."""
    return with_running_total(df, group_by, order_by).selectExpr(
        *df.columns, "int(10 * before DIV total) + 1 AS decile"
    )
