"""Brute-force reference implementations of the models, operating on in-memory rows."""

import math
from itertools import combinations

import numpy as np

from ratewright.functions.features import CATEGORICAL, FEATURES, NUMERIC


def build_terms(
    policies: list[dict], without: str | None = None
) -> list[tuple[str, str]]:
    """Return the terms of a linear model, using each factor's first level as the reference level."""
    indicators = [
        (name, level)
        for name in CATEGORICAL
        for level in sorted({row[name] for row in policies})[1:]
    ]
    return [
        term
        for term in [("intercept", ""), *((name, "") for name in NUMERIC), *indicators]
        if term[0] != without
    ]


def build_design_matrix(
    policies: list[dict], terms: list[tuple[str, str]]
) -> np.ndarray:
    def get_term_value(row, feature, category):
        return (
            row[feature] == category if feature in CATEGORICAL else row.get(feature, 1)
        )

    return np.array(
        [[get_term_value(row, *term) for term in terms] for row in policies], float
    )


def get_outcome_and_exposure(
    policies: list[dict], target: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the outcome and the exposure that scales its mean."""
    if target == "frequency":
        return tuple(
            np.array([row[name] for row in policies], float)
            for name in ("claim_nb", "exposure")
        )
    return np.array([row["avg_claim_amount"] for row in policies]), np.ones(
        len(policies)
    )


def deviance(y: np.ndarray, mean: np.ndarray, target: str) -> float:
    if target == "frequency":
        return 2 * np.sum(y * np.log(np.where(y > 0, y, 1) / mean) - (y - mean))
    return 2 * np.sum((y - mean) / mean - np.log(y / mean))


class ReferenceGlm:
    """A GLM fitted by standard iteratively reweighted least squares (IRLS) on a dense design matrix."""

    def __init__(self, policies: list[dict], target: str, without: str | None = None):
        self.terms = build_terms(policies, without)
        x, (y, exposure) = build_design_matrix(
            policies, self.terms
        ), get_outcome_and_exposure(policies, target)
        mean = (y + y.mean()) / 2
        for _ in range(60):
            sqrt_weight = np.sqrt(mean) if target == "frequency" else np.ones(len(y))
            response = np.log(mean / exposure) + (y - mean) / mean
            self.coefficients = np.linalg.lstsq(
                x * sqrt_weight[:, None], response * sqrt_weight, rcond=1e-14
            )[0]
            mean = np.maximum(exposure * np.exp(x @ self.coefficients), 1e-11)
        self.deviance = deviance(y, mean, target)
        if target == "frequency":
            log_likelihood = np.sum(y * np.log(mean) - mean) - sum(
                math.lgamma(count + 1) for count in y
            )
            self.information = x.T @ (x * mean[:, None])
        else:
            shape = (len(y) - len(self.terms)) / np.sum((y / mean - 1) ** 2)
            log_likelihood = np.sum(
                shape * np.log(shape * y / mean)
                - shape * y / mean
                - np.log(y)
                - math.lgamma(shape)
            )
            self.information = x.T @ (x * (shape * y / mean)[:, None])
        self.aic = 2 * len(self.terms) - 2 * log_likelihood

    def predict(self, policies: list[dict]) -> np.ndarray:
        return np.exp(build_design_matrix(policies, self.terms) @ self.coefficients)


def compute_boosted_means(
    policies: list[dict], codes: dict, target: str, n_trees: int, min_leaf_rows: int
) -> np.ndarray:
    """Return fitted means from sequential Newton boosting with default hyperparameters and exhaustive split search."""
    columns = np.array(
        [[encode_row(row, codes)[name] for name in FEATURES] for row in policies], float
    ).T
    y = np.divide(*get_outcome_and_exposure(policies, target))
    rng = np.random.default_rng(42)
    mean = np.full(len(y), y.mean())

    def get_step_and_gain(rows: np.ndarray) -> tuple[float, float]:
        if target == "frequency":
            neg_gradient = np.sum(y[rows] - mean[rows])
            hessian = np.sum(mean[rows] * math.exp(0.7))
        else:
            neg_gradient = np.sum(y[rows] / mean[rows] - 1)
            hessian = np.sum(y[rows] / mean[rows])
        neg_gradient = math.copysign(max(abs(neg_gradient) - 0.1, 0), neg_gradient)
        return neg_gradient / (hessian + 0.1), neg_gradient**2 / (hessian + 0.1)

    def find_best_split(rows: np.ndarray, features: np.ndarray) -> tuple:
        left_masks = (
            column[rows] <= value
            for column in features
            for value in np.unique(column[rows])
        )
        splits = [
            (rows[mask], rows[~mask])
            for mask in left_masks
            if min_leaf_rows <= mask.sum() <= len(rows) - min_leaf_rows
        ]
        gains = [
            np.float32(
                get_step_and_gain(a)[1]
                + get_step_and_gain(b)[1]
                - get_step_and_gain(rows)[1]
            )
            for a, b in splits
        ]
        return (
            (max(gains), splits[np.argmax(gains)])
            if gains and max(gains) > 0
            else (0, (rows,))
        )

    for _ in range(n_trees):
        features, leaves = columns[np.sort(rng.permutation(15)[:12])], [
            np.arange(len(y))
        ]
        for _ in range(4):
            candidates = sorted(
                ((*find_best_split(rows, features), rows) for rows in leaves),
                key=lambda split: -split[0],
            )
            max_splits = 15 - len(leaves)
            leaves = [
                child
                for _, children, _ in candidates[:max_splits]
                for child in children
            ] + [rows for *_, rows in candidates[max_splits:]]
        for rows in leaves:
            mean[rows] *= math.exp(0.05 * get_step_and_gain(rows)[0])
    return mean


def encode_row(row: dict, codes: dict) -> dict:
    return row | {name: codes[name].get(row[name], -1) for name in CATEGORICAL}


def compute_expected_value(
    tree: list, row: dict, known_features, node_index: int = 0
) -> float:
    """Return a tree's expected value for an encoded row, conditioning only on ``known_features``."""
    node = tree[node_index]
    if node.feature is None:
        return node.leaf_value
    if node.feature in known_features:
        return compute_expected_value(
            tree,
            row,
            known_features,
            (
                node.left_child
                if row[node.feature] <= node.threshold
                else node.right_child
            ),
        )
    children = (node.left_child, node.right_child)
    return (
        sum(
            tree[child].cover * compute_expected_value(tree, row, known_features, child)
            for child in children
        )
        / node.cover
    )


def predict_with_trees(model, row: dict) -> float:
    encoded_row = encode_row(row, model.codes)
    return math.exp(
        sum(
            compute_expected_value(tree, encoded_row, encoded_row)
            for tree in model.trees
        )
    )


def compute_shapley_values(model, row: dict) -> dict[str, float]:
    """Compute exact Shapley values as weighted marginal contributions over all subsets of a tree's other features."""
    encoded_row = encode_row(row, model.codes)
    result = {"base": 0.0}
    for tree in model.trees:
        features = sorted({node.feature for node in tree} - {None})
        subsets = (
            frozenset(combo)
            for size in range(len(features) + 1)
            for combo in combinations(features, size)
        )
        expected_values = {
            subset: compute_expected_value(tree, encoded_row, subset)
            for subset in subsets
        }
        result["base"] += expected_values[frozenset()]
        for feature in features:
            contributions = (
                (expected_values[subset | {feature}] - value)
                / math.comb(len(features) - 1, len(subset))
                for subset, value in expected_values.items()
                if feature not in subset
            )
            result[feature] = result.get(feature, 0) + sum(contributions) / len(
                features
            )
    return result
