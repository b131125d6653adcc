"""Boosting runs thousands of passes, so the task count per pass must depend only on the row and core counts."""

import pickle

import numpy as np
import pytest
from ratewright.operators.blocks import Blocks


@pytest.fixture
def task_counts(monkeypatch):
    """Record the distinct task counts of the passes, with the input split into four partitions."""
    original_passes, counts = Blocks.passes, set()

    def spy_passes(blocks, measure):
        counts.add(blocks._rdd.getNumPartitions())
        return original_passes(blocks, measure)

    monkeypatch.setattr(Blocks, "passes", spy_passes)
    monkeypatch.setattr(
        "ratewright.models.training_set.spread", lambda df, key: df.repartition(4)
    )
    return counts


def test_pass_avoids_decompression_and_deserializes_closure_once_per_task(spark):
    seen = []

    def is_first_call(block, argument):
        seen.append(block)
        return len(seen) == 1

    regrouped = Blocks(spark.sparkContext.parallelize([{}] * 60, 2)).regrouped(
        60, dict, lambda blocks: {}
    )
    with regrouped, regrouped.map(dict) as blocks:
        assert blocks.total(lambda block: 1) > 1
        assert blocks.passes(is_first_call)(None) == 1
        assert blocks._rdd.getStorageLevel().deserialized


def test_two_million_rows_leave_cores_free_for_concurrent_fit(spark):
    blocks = Blocks(spark.sparkContext.parallelize([{}], 8)).regrouped(
        2_000_000, dict, lambda blocks: {}
    )
    assert blocks._rdd.getNumPartitions() == min(
        2, spark.sparkContext.defaultParallelism
    )
