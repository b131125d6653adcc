"""Partition sizing and rebalancing."""

from pyspark.sql import DataFrame

_TASKS_PER_CORE = 16


def spread(df: DataFrame, unique_key: str) -> DataFrame:
    """Rebalance narrow rows before compute-heavy work. Adaptive query execution sizes the partitions."""
    return df.hint("rebalance", unique_key)


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a large input to a few partitions per core, without a shuffle.

    Use before a sketch or top-N query, where every task emits a partial result and a single task merges them.
    """
    spark = df.sparkSession
    # An autoscaling cluster starts with few cores, but its shuffle partition count reflects its full size.
    n_cores = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.coalesce(_TASKS_PER_CORE * n_cores)
