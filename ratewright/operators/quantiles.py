"""Exact quantiles without sorting the data or collecting it in a single task.

Spark's ``percentile`` keeps every distinct value in one buffer. Here each pass builds a histogram
to locate the bucket containing the target rank, and the next pass refines only that bucket.
Two passes are enough for a billion values and three for a trillion. Ties add no cost, since a
bucket of equal values needs no further refinement.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ratewright.functions.sql import double, to_columns

# The first pass needs no bounds: on a log scale, all finite doubles fit into 1.5 million buckets.
_BUCKETS_PER_LOG_UNIT = 1024
_BUCKETS_PER_RANGE = 65536


class _Range(NamedTuple):
    """An inclusive range of a column's values. Defaults to all finite values."""

    column: str
    low: float = -np.finfo(float).max
    high: float = np.finfo(float).max

    def bucket(self) -> str:
        if self == _Range(self.column):
            return f"floor(signum({self.column}) * log1p(abs({self.column})) * {_BUCKETS_PER_LOG_UNIT})"
        position = (
            f"({self.column} - {double(self.low)}) / {double(self.high - self.low)}"
        )
        return f"floor({position} * {_BUCKETS_PER_RANGE})"

    def condition(self) -> str:
        return f"({self.column} >= {double(self.low)} AND {self.column} <= {double(self.high)})"


class _Histogram(NamedTuple):
    """The non-empty buckets of a range, in ascending order."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def narrow(self, column: str, rank: int) -> tuple[_Range, int]:
        """Return the smallest range known to contain the value at ``rank``, and its rank within the bucket."""
        cumulative_counts = self.counts.cumsum()
        bucket_index = cumulative_counts.searchsorted(rank, side="right")
        rank_in_bucket = int(
            rank - cumulative_counts[bucket_index] + self.counts[bucket_index]
        )
        low = float(self.lows[bucket_index])
        high = float(self.highs[bucket_index])
        if rank_in_bucket == 0:
            high = low
        elif rank_in_bucket == self.counts[bucket_index] - 1:
            low = high
        return _Range(column, low, high), rank_in_bucket


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return each column's quantiles, linearly interpolated at position probability x (n - 1).

    Only finite values are used, and columns without any are omitted. All columns and probabilities
    share the same few passes over ``df``, which must return the same rows on each pass.
    """
    histograms = _compute_histograms(df, [_Range(column) for column in columns])
    positions = {
        full_range.column: [
            Fraction(str(p)) * (int(histogram.counts.sum()) - 1) for p in probabilities
        ]
        for full_range, histogram in histograms.items()
        if histogram.counts.size
    }
    searches = {
        (column, rank): (_Range(column), rank)
        for column, targets in positions.items()
        for position in targets
        for rank in (math.floor(position), math.ceil(position))
    }
    values = {}
    while searches:
        narrowed = {
            key: histograms[bounds].narrow(bounds.column, rank)
            for key, (bounds, rank) in searches.items()
        }
        values |= {
            key: bounds.low
            for key, (bounds, _) in narrowed.items()
            if bounds.low == bounds.high
        }
        searches = {
            key: search for key, search in narrowed.items() if key not in values
        }
        histograms = _compute_histograms(
            df, sorted({bounds for bounds, _ in searches.values()})
        )

    def interpolate(column: str, position: Fraction) -> float:
        lower = values[column, math.floor(position)]
        upper = values[column, math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    return {
        column: [interpolate(column, position) for position in targets]
        for column, targets in positions.items()
    }


def _compute_histograms(
    df: DataFrame, ranges: Sequence[_Range]
) -> dict[_Range, _Histogram]:
    if not ranges:
        return {}
    stack_args = ", ".join(
        f"{range_id}, IF({bounds.condition()}, {bounds.bucket()}, NULL), double({bounds.column})"
        for range_id, bounds in enumerate(ranges)
    )
    buckets = (
        df.filter(" OR ".join(bounds.condition() for bounds in ranges))
        .selectExpr(f"stack({len(ranges)}, {stack_args}) AS (span, bucket, value)")
        .filter("bucket IS NOT NULL")
        .groupBy("span", "bucket")
        .agg(
            *to_columns(
                "count(*) AS counts", "min(value) AS lows", "max(value) AS highs"
            )
        )
        .toArrow()
        .sort_by("bucket")
    )
    range_ids = buckets["span"].to_numpy()
    return {
        bounds: _Histogram(
            *(
                buckets[name].to_numpy()[range_ids == range_id]
                for name in _Histogram._fields
            )
        )
        for range_id, bounds in enumerate(ranges)
    }
