"""Document quality ranking with a Bradley-Terry model trained on preference pairs.

A document's strength is linear in its style features, and document A is preferred to document B with
probability sigmoid(strength(A) - strength(B)). The weights minimise the logistic loss on pairwise
feature differences. Strengths are only relative, so documents are filtered at a quantile cutoff.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ratewright.functions.sql import double, to_columns
from ratewright.llm.corpus import ROW_KEY, TEXT, clean_labels
from ratewright.llm.learning import (
    count_labels,
    minimise_adam,
    sample_ids,
    join_sample_texts,
    sigmoid,
)
from ratewright.llm.tasks import map_texts
from ratewright.llm.text_style import N_FEATURES, extract_style_features
from ratewright.operators.quantiles import exact_quantiles
from ratewright.operators.sizing import limit_partitions
from ratewright.operators.small import create_small_df
from ratewright.sources.scratch import materialize

DOCUMENTS_PER_LABEL = 5_000
MAX_PAIRS = 40_000
_PAIRS_PER_DOCUMENT = 8
_REGULARISATION = 1e-5
_STEPS = 400
_BINS_PER_UNIT = 64
_MAX_LOG_ODDS = 40


class Ranker(NamedTuple):
    """Feature weights and calibration parameters: log odds of being preferred = slope * strength + offset."""

    weights: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def strength(self, text: str) -> float:
        """Return the Bradley-Terry strength of the text; higher is better."""
        return math.fsum((self.weights * extract_style_features(text)).tolist())


def build_preference_pairs(
    labels: DataFrame, max_per_label: int = DOCUMENTS_PER_LABEL
) -> DataFrame:
    """Build pairs of ``better_id`` (label 1) and ``worse_id`` (label 0).

    Uses a hash sample of up to ``max_per_label`` ids per label, pairing each with several ids of the other label.
    """
    labels = clean_labels(labels)
    sample = sorted(
        sample_ids(
            labels, count_labels(labels), {0: max_per_label, 1: max_per_label}
        ).collect()
    )
    worse_ids, better_ids = (
        [row.doc_id for row in sample if row.label == label] for label in (0, 1)
    )
    n_positions = (
        max(len(better_ids), len(worse_ids)) if better_ids and worse_ids else 0
    )
    pairs = {
        (better_ids[i % len(better_ids)], worse_ids[(i + offset) % len(worse_ids)])
        for i in range(n_positions)
        for offset in range(_PAIRS_PER_DOCUMENT)
    }
    return create_small_df(
        labels.sparkSession, sorted(pairs), "better_id bigint, worse_id bigint"
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Train on the full texts of a hash sample of up to ``max_pairs`` (``better_id``, ``worse_id``) pairs.

    Pairs with a null or unknown id are skipped; duplicate and conflicting pairs are all used. If there
    are no pairs, the ranker assigns strength 0 to every text.
    """
    non_null = limit_partitions(preferences.select("better_id", "worse_id").dropna())
    pairs = np.array(
        non_null.orderBy(xxhash64(*non_null.columns), "better_id")
        .limit(max_pairs)
        .toArrow(),
        np.int64,
    )
    sampled_ids = create_small_df(
        docs.sparkSession, zip(np.unique(pairs).tolist()), "doc_id bigint"
    )
    table = map_texts(
        join_sample_texts(docs, sampled_ids),
        lambda text: (extract_style_features(text),),
        "features array<float>",
    )
    table = table.toArrow().sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    better_idx, worse_idx = ids.searchsorted(pairs[np.isin(pairs, ids).all(axis=1)]).T
    if not len(better_idx):
        return Ranker(np.zeros(N_FEATURES))
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, N_FEATURES)

    def compute_gradient(weights: np.ndarray, _: int) -> np.ndarray:
        strengths = features @ weights
        pair_errors = sigmoid(strengths[worse_idx] - strengths[better_idx]) / len(
            better_idx
        )
        strength_grads = np.bincount(worse_idx, pair_errors, len(ids)) - np.bincount(
            better_idx, pair_errors, len(ids)
        )
        return strength_grads.astype(np.float32) @ features + _REGULARISATION * weights

    weights = minimise_adam(
        compute_gradient, np.zeros(N_FEATURES, np.float32), _STEPS, 0.3
    )
    strengths = (features @ weights).astype(float)
    return Ranker(
        weights.astype(float), *_calibrate(strengths[better_idx], strengths[worse_idx])
    )


def rank_documents(
    docs: DataFrame,
    ranker: Ranker,
    drop_share: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``kept`` (false below the ``drop_share`` quantile) per row.

    The quantile is computed exactly over all rows. ``drop_share`` defaults to the estimated fraction of rows
    resembling the worse documents in the training pairs, so nothing is dropped from a clean corpus.
    ``score`` increases with strength from 0 to 1 and equals ``pass_mark`` at the cutoff; ties are kept.

    Each text is read once and never truncated. Null and empty texts have strength 0. Duplicate rows are all
    counted, null ids are preserved, other columns are ignored, and empty input produces empty output.
    ``row_key`` is included for use with ``corpus.filter_by_verdicts``.
    """
    if not 0 < pass_mark < 1 or not 0 <= (drop_share or 0) <= 1:
        raise ValueError(
            "The share to drop and the pass mark must lie between 0 and 1."
        )
    texts = docs.selectExpr("doc_id", ROW_KEY, TEXT)
    scored = materialize(
        map_texts(texts, lambda text: (ranker.strength(text),), "strength double")
    )
    quantile_level = (
        _estimate_drop_fraction(scored, ranker) if drop_share is None else drop_share
    )
    cutoff = double(
        exact_quantiles(scored, ["strength"], [quantile_level]).get("strength", [0])[0]
    )
    score_expr = (
        f"1 / (1 + {double((1 - pass_mark) / pass_mark)} * exp({cutoff} - strength))"
    )
    # Clamp scores so that floating-point rounding cannot push them across the threshold.
    passing_score = f"greatest({score_expr}, {double(pass_mark)})"
    failing_score = f"least({score_expr}, {double(np.nextafter(pass_mark, 0))})"
    return scored.selectExpr("*", f"strength >= {cutoff} AS kept").selectExpr(
        "doc_id",
        "strength",
        f"IF(kept, {passing_score}, {failing_score}) AS score",
        "kept",
        "row_key",
    )


def _calibrate(positives: np.ndarray, negatives: np.ndarray) -> list[float]:
    """Fit a logistic regression of preference on strength using Newton's method; return the slope and offset."""
    design_matrix = np.column_stack(
        [np.append(positives, negatives), np.ones(len(positives) + len(negatives))]
    )
    targets = np.arange(len(design_matrix)) < len(positives)
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, (probs - targets) @ design_matrix + coefficients
        )
    return coefficients.tolist()


def _estimate_drop_fraction(scored: DataFrame, ranker: Ranker) -> float:
    """Return the quantile level that drops the most likely number of low-quality documents.

    Strengths are modelled as a mixture of the better and worse documents' distributions. The mixing
    proportion is estimated by expectation maximisation (Saerens et al., 2002) on a bounded histogram.
    """
    log_odds = f"{double(ranker.slope)} * strength + {double(ranker.offset)}"
    bin_expr = f"round(least(greatest({log_odds}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS}) * {_BINS_PER_UNIT}) AS bin"
    histogram = scored.groupBy(*to_columns(bin_expr)).count().toArrow().sort_by("bin")
    odds = np.exp(histogram["bin"].to_numpy() / _BINS_PER_UNIT)
    counts = histogram["count"].to_numpy()
    n_rows, drop_fraction = int(counts.sum()), 0.5
    if n_rows < 2 or ranker.slope <= 0:
        return 0.0
    for _ in range(200):
        drop_fraction = (
            counts
            @ (drop_fraction / (drop_fraction + (1 - drop_fraction) * odds))
            / n_rows
        )
    return min(1.0, max(0.0, (round(drop_fraction * n_rows) - 0.5) / (n_rows - 1)))
