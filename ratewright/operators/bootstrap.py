"""Poisson bootstrap that computes all resamples in a single pass.

Sampling n of n rows with replacement gives each row a Poisson(1) weight, so each task can sample
independently and emit just one row of partial sums per resample. The weights are balanced: across
all resamples, each row receives each weight in its exact Poisson proportion, in a row-specific
random order. This keeps the tails accurate when a few large losses dominate the mean.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewright.functions.sql import to_columns

ORIGINAL_SAMPLE_ID = 0
_N_PERMUTATIONS = 1024
_ROWS_PER_BATCH = 64


def compute_bootstrap_means(
    df: DataFrame, key: str, columns: Sequence[str], n_resamples: int, seed: int
) -> DataFrame:
    """Return one row per non-empty ``resample`` with the mean of each column.

    Resample IDs start at 1; ``ORIGINAL_SAMPLE_ID`` identifies the original sample. A row's weights depend
    only on its ``key`` and the seed, so they are deterministic under repartitioning and task retries.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _draw_balanced_weights(n_resamples, seed)
        sums = np.zeros((1 + len(columns), 1 + n_resamples))
        for batch in batches:
            permutation_ids, shifts = np.divmod(
                batch["row_seed"].to_numpy() % (_N_PERMUTATIONS * n_resamples),
                n_resamples,
            )
            values = np.stack(
                [np.ones(len(batch)), *(batch[name].to_numpy() for name in columns)]
            )
            sums[:, ORIGINAL_SAMPLE_ID] += values.sum(axis=1)
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                row_slice = slice(start, start + _ROWS_PER_BATCH)
                sums[:, 1:] += values[:, row_slice] @ weights[
                    permutation_ids[row_slice], shifts[row_slice]
                ].astype(float)
        yield pa.record_batch(
            [np.arange(1 + n_resamples), *sums], ["resample", "n_drawn", *columns]
        )

    schema = ", ".join(
        ["resample bigint", "n_drawn double", *(f"`{name}` double" for name in columns)]
    )
    return (
        df.selectExpr(
            f"xxhash64({seed}, {key}) AS row_seed", *(f"`{name}`" for name in columns)
        )
        .mapInArrow(sum_partition, schema)
        .filter("n_drawn > 0")
        .groupBy("resample")
        .agg(
            *to_columns(
                *(f"sum(`{name}`) / sum(n_drawn) AS `{name}`" for name in columns)
            )
        )
    )


def _draw_balanced_weights(n_resamples: int, seed: int) -> np.ndarray:
    """Return every cyclic shift of randomly permuted Poisson(1) quantiles, as permutations x shifts x resamples."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
    weights = cdf.searchsorted((np.arange(n_resamples) + 0.5) / n_resamples).astype(
        np.uint8
    )
    permutations = np.random.default_rng(seed).permuted(
        np.tile(weights, (_N_PERMUTATIONS, 1)), axis=1
    )
    return np.lib.stride_tricks.sliding_window_view(
        np.tile(permutations, 2), n_resamples, axis=1
    )
