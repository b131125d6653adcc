"""Shared training utilities for the text classifiers: bounded sampling and a gradient-based optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ratewright.llm.corpus import TEXT
from ratewright.llm.distributions import uniform
from ratewright.operators.ranking import top_n_per_group
from ratewright.operators.small import collect_bounded, create_small_df

MAX_LABELS = 1_000


def count_labels(labels: DataFrame) -> dict:
    """Return the row count per ``label``. Raise an error if there are more than ``MAX_LABELS`` distinct labels."""
    count_rows = collect_bounded(
        labels.groupBy("label").count(), MAX_LABELS, "different labels"
    )
    return {row["label"]: row["count"] for row in count_rows}


def sample_ids(labels: DataFrame, counts: dict, limits: dict) -> DataFrame:
    """Deterministically sample up to ``limits[label]`` ids per label, taking those with the lowest hashes.

    ``counts`` is used to estimate a hash threshold for prefiltering, so little more than the sample is shuffled.
    """
    quota_rows = [
        (label, (1.25 * limits[label] + 50) / count, limits[label])
        for label, count in counts.items()
        if count
    ]
    label_type = labels.schema["label"].dataType.simpleString()
    quotas = create_small_df(
        labels.sparkSession, quota_rows, f"label {label_type}, share double, quota int"
    )
    hashed_ids = labels.selectExpr(
        "doc_id", "label", f"{uniform('xxhash64(doc_id)')} AS draw"
    )
    candidates = (
        hashed_ids.join(broadcast(quotas), "label")
        .filter("draw < share AND doc_id IS NOT NULL")
        .distinct()
    )
    ranked = top_n_per_group(
        candidates, ["label"], "draw, doc_id", max(limits.values(), default=0)
    )
    return ranked.filter("place <= quota").select("doc_id", "label")


def join_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``text`` to the distinct rows of a bounded sample. If an id has several texts, use the first in sort order."""
    joined = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .selectExpr(*sample.columns, TEXT)
    )
    return top_n_per_group(joined, sample.columns, "text").drop("place")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * values))


def minimise_adam(
    gradient_fn: Callable[[np.ndarray, int], np.ndarray],
    initial_weights: np.ndarray,
    n_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with a learning rate that decays linearly to zero. ``gradient_fn`` takes the weights and step index."""
    weights = initial_weights.copy()
    moment1 = np.zeros_like(initial_weights)
    moment2 = np.zeros_like(initial_weights)
    for step in range(n_steps):
        gradient = gradient_fn(weights, step)
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient * gradient - moment2)
        direction = (
            moment1
            / (1 - 0.9 ** (step + 1))
            / (np.sqrt(moment2 / (1 - 0.99 ** (step + 1))) + 1e-8)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - step / n_steps) * direction, lower_bound
        )
    return weights
