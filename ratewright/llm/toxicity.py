"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

Moderators confirm toxic documents but rarely label clean ones, and unlabelled text contains both.
Given the class prior p, the loss on clean documents can still be estimated: it is the loss of classifying
all unlabelled text as clean, minus p times the loss of classifying the toxic examples as clean.
Non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017) minimises

    p * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - p * loss(toxic as clean))

where clamping at zero prevents overfitting to the training examples. The model is linear in binary
features ("cues") for the presence of words and stems, so a few toxic words count even in a long text.
"""

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from ratewright.functions.sql import double, to_columns
from ratewright.llm.corpus import TEXT, clean_labels
from ratewright.llm.learning import (
    count_labels,
    minimise_adam,
    sample_ids,
    join_sample_texts,
    sigmoid,
)
from ratewright.llm.tasks import map_texts
from ratewright.operators.ranking import top_n_per_group
from ratewright.operators.small import create_small_df, collect_aggregates
from ratewright.sources.scratch import materialize

MAX_POSITIVES = 4_000
MAX_UNLABELLED = 12_000
MAX_CUES = 2_000
_STEM_LENGTHS = (4, 5, 7)
# Longer sequences are split into several words, which bounds the length of a cue.
_WORD = re.compile(r"\w{1,40}")
_CUES_PER_EXAMPLE = 8
_MIN_CUE_PRECISION = 0.5
_REGULARISATION = 0.02
_STEPS = 400


class ToxicityModel(NamedTuple):
    """A linear model with logit = ``bias`` + ``per_log_term`` * ln(1 + term count) + the sum of matched cue weights."""

    cues: dict[str, float]
    per_log_term: float
    bias: float

    def judge(self, text: str) -> tuple[float, str | None]:
        """Return the toxicity score in [0, 1] and the highest-weighted cue in the text, if any."""
        text_terms = terms(text)
        matches = [(self.cues[term], term) for term in text_terms & self.cues.keys()]
        logit = (
            self.bias
            + self.per_log_term * math.log1p(len(text_terms))
            + math.fsum(weight for weight, _ in matches)
        )
        return float(sigmoid(logit)), max(matches, default=(0, None))[1]


def terms(text: str) -> set[str]:
    """Extract the distinct lowercase words and their prefix stems: 'stem-', plus 'stem-+' if several words share it."""
    words = set(_WORD.findall(text.lower()))
    stems = Counter(
        [
            word[:length] + "-"
            for length in _STEM_LENGTHS
            for word in words
            if len(word) > length
        ]
    )
    return words.union(
        stems, [stem + "+" for stem, n_words in stems.items() if n_words > 1]
    )


def estimate_class_prior(labels: DataFrame) -> float:
    """Return the fraction of valid labels equal to 1, or 0 if there are none. Assumes a random sample."""
    return collect_aggregates(
        clean_labels(labels), "coalesce(avg(label), 0D) AS prior"
    )["prior"]


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Fit a model with the documents in ``toxic_ids`` as positives and all documents as the unlabelled set.

    ``prior`` is the fraction of all documents that are toxic. Training uses a deduplicated hash sample of
    at most ``max_positives`` and ``max_unlabelled`` untruncated texts, and at most ``max_cues`` cues. Rows
    with a null id are excluded. If there are no toxic examples, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The class prior must be from 0 to 1.")
    ids = docs.select("doc_id").filter("doc_id IS NOT NULL")
    positive_ids = ids.join(toxic_ids.select("doc_id"), "doc_id", "left_semi")
    labels = positive_ids.selectExpr("doc_id", "1 AS label").union(
        ids.selectExpr("doc_id", "0 AS label")
    )
    label_counts = count_labels(labels)
    prior_logit = math.log((prior + 1e-9) / (1 - prior + 1e-9))
    if 1 not in label_counts:
        return ToxicityModel({}, 0.0, prior_logit)
    sampled_ids = sample_ids(
        labels, label_counts, {1: max_positives, 0: max_unlabelled}
    )
    texts = (
        join_sample_texts(docs, sampled_ids)
        .selectExpr("label", "xxhash64(text) AS example", "text")
        .distinct()
    )
    examples = materialize(
        map_texts(texts, lambda text: (list(terms(text)),), "terms array<string>")
    )
    cues = _select_cues(examples, prior, max_cues)
    *weights, per_log_term, bias = _minimise_risk(
        examples, cues, prior, prior_logit
    ).tolist()
    return ToxicityModel(
        {cue: weight for cue, weight in zip(cues, weights, strict=True) if weight},
        per_log_term,
        bias,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's text independently, without a shuffle, returning ``doc_id``, ``score`` and ``strongest_cue``.

    Texts are never truncated. Null and empty texts have no cue and are scored from the bias alone. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    return map_texts(
        docs.selectExpr("doc_id", TEXT),
        model.judge,
        "score double, strongest_cue string",
    )


def _select_cues(examples: DataFrame, prior: float, max_cues: int) -> list[str]:
    """Select cues by vote: each toxic example votes for its most significantly over-represented terms.

    Unlike a global top-N ranking, this can't be dominated by the terms of one frequently reposted text.
    """
    term_totals = collect_aggregates(
        examples, "sum(size(terms) * label) AS toxic", "sum(size(terms)) AS total"
    )
    base_rate = double((term_totals["toxic"] + 1) / (term_totals["total"] + 2))
    occurrences = examples.selectExpr("label", "example", "explode(terms) AS term")
    # Log-likelihood ratio of a term's rate of toxic occurrences against the base rate across all terms.
    llr = f"toxic * ln(toxic / (n * {base_rate})) + (n - toxic) * ln((n - toxic + 1e-9) / (n * (1 - {base_rate})))"
    is_precise = f"{double(prior)} * toxic / {base_rate} >= {_MIN_CUE_PRECISION} * (n - toxic) / (1 - {base_rate})"
    candidate_terms = (
        occurrences.groupBy("term")
        .agg(*to_columns("sum(label) AS toxic", "count(*) AS n"))
        .filter(f"toxic >= 2 AND toxic > n * {base_rate} AND {is_precise}")
        .selectExpr("term", f"{llr} AS evidence")
    )
    toxic_occurrences = occurrences.filter("label = 1").join(candidate_terms, "term")
    top_terms = top_n_per_group(
        toxic_occurrences, ["example"], "evidence DESC, term", _CUES_PER_EXAMPLE
    )
    votes = top_terms.groupBy("term").count().filter("count >= 2")
    return [
        row.term
        for row in votes.orderBy(desc("count"), "term").limit(max_cues).collect()
    ]


def _minimise_risk(
    examples: DataFrame, cues: list[str], prior: float, prior_logit: float
) -> np.ndarray:
    """Minimise the nnPU risk with sigmoid loss. Return the non-negative cue weights, the length weight and the bias."""
    cue_lookup = create_small_df(
        examples.sparkSession, enumerate(cues), "cue int, term string"
    )
    table = (
        examples.selectExpr(
            "label", "example", "size(terms) AS n_terms", "explode_outer(terms) AS term"
        )
        .join(broadcast(cue_lookup), "term", "left")
        .groupBy("label", "example", "n_terms")
        .agg(*to_columns("sort_array(collect_list(cue)) AS cues"))
        .toArrow()
        .sort_by([("label", "ascending"), ("example", "ascending")])
    )
    row_ids = pc.list_parent_indices(table["cues"]).to_numpy()
    cue_ids = pc.list_flatten(table["cues"]).to_numpy()
    is_toxic = table["label"].to_numpy() == 1
    log_terms = np.log1p(table["n_terms"].to_numpy())
    length_feature = log_terms - log_terms.mean()
    toxic_weight = prior * is_toxic / is_toxic.sum()
    unlabelled_weight = ~is_toxic / (~is_toxic).sum()
    clean_weight = unlabelled_weight - toxic_weight

    def compute_gradient(weights: np.ndarray, _: int) -> np.ndarray:
        scores = sigmoid(
            np.bincount(row_ids, weights[cue_ids], len(table))
            + weights[-2] * length_feature
            + weights[-1]
        )
        clean_risk = clean_weight @ scores
        logit_grads = (
            (clean_weight * (clean_risk > 0) - toxic_weight) * scores * (1 - scores)
        )
        cue_grads = (
            np.bincount(cue_ids, logit_grads[row_ids], len(cues))
            + _REGULARISATION * toxic_weight.max() * weights[:-2]
        )
        return np.append(cue_grads, [logit_grads @ length_feature, logit_grads.sum()])

    initial_weights = np.append(np.ones(len(cues)), [0, prior_logit])
    lower_bounds = np.append(np.zeros(len(cues)), [-np.inf] * 2)
    weights = minimise_adam(
        compute_gradient, initial_weights, _STEPS, 0.1, lower_bounds
    )
    weights[-1] -= weights[-2] * log_terms.mean()
    return weights
