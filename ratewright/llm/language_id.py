"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a binary codeword, and each bit is predicted by a logistic classifier over
hashed character n-grams. Any two codewords differ in more than half their bits, so the prediction
tolerates errors in several classifiers. Decoding is loss-weighted (Escalera et al., 2010): it selects
the codeword with the lowest loss, weighting each bit by its training accuracy for that language.

Texts are classified in fixed-length segments and the outputs are averaged, so a text that quotes
another language is assigned its majority language, and an even mixture is flagged as ambiguous.
"""

import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ratewright.llm.corpus import TEXT
from ratewright.llm.learning import (
    count_labels,
    minimise_adam,
    sample_ids,
    join_sample_texts,
    sigmoid,
)
from ratewright.llm.tasks import iter_code_point_chunks, map_texts
from ratewright.llm.text_style import is_letter

UNDETERMINED = "und"
MAX_DOCUMENTS = 8_000
MIN_MARGIN = 0.25
_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STRETCH = 64
# Word counts of the training excerpts taken from each sampled text; short excerpts are the hardest to classify.
_EXCERPT_WORDS = (1, 2, 4, 8, 16)
_STEPS = 300
_BATCH_SIZE = 512


class LanguageModel(NamedTuple):
    """ECOC model: a binary codeword and bit reliabilities per language, and a weight per hash bucket and bit."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def predict_bits(self, text: str) -> np.ndarray:
        """Return each bit's probability, averaged over all segments and weighted by their letter counts."""
        weighted_sum, n_letters = 0.0, 0.0
        for code_points, buckets in _hash_ngrams(text):
            starts = np.arange(0, buckets.shape[1], _STRETCH)
            sums = np.add.reduceat(
                self.weights.take(buckets, axis=0).sum(axis=0), starts
            )
            lengths = np.minimum(_STRETCH, buckets.shape[1] - starts)
            letter_counts = (
                np.add.reduceat(
                    is_letter(code_points[: buckets.shape[1]]), starts, dtype=float
                )
                + 1e-6
            )
            weighted_sum += letter_counts @ sigmoid(sums / np.sqrt(lengths)[:, None])
            n_letters += letter_counts.sum()
        return weighted_sum / n_letters

    def decode(self, bit_probs: np.ndarray) -> np.ndarray:
        """Score each codeword by weighted linear loss: 1 for an exact match, 0 at the inter-codeword distance."""
        losses = (self.reliability * np.abs(self.codewords - bit_probs)).sum(axis=1)
        return 1 - losses / ((len(bit_probs) + 1) / 2)

    def identify(self, text: str) -> tuple[str, float, float]:
        """Return the predicted language, its approximate fraction of the text, and its margin over the runner-up."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        scores = self.decode(self.predict_bits(text))
        runner_up, best = np.sort(np.append(scores, 0).clip(0, 1))[-2:].tolist()
        return self.languages[scores.argmax()], best, best - runner_up


def make_codewords(n_languages: int) -> np.ndarray:
    """Build one Hadamard codeword per language. For up to six languages, the bits cover every binary split."""
    width = max(1, min(n_languages - 1, max(5, (n_languages - 1).bit_length())))
    row_indices = np.array(
        sorted(range(1 << width), key=int.bit_count)[:n_languages], np.int64
    )
    return np.bitwise_count(row_indices[:, None] & np.arange(1, 1 << width)) % 2.0


def fit_language_model(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a stratified hash sample.

    ``max_documents`` is split equally across languages, with at least one document each. Five excerpts
    are taken from random positions in each sampled text. Rows with no id, no language or no letters are
    skipped. If no rows remain, the model has no languages.
    """
    labels = docs.filter("lang IS NOT NULL").selectExpr(
        "doc_id", "string(lang) AS label"
    )
    counts = count_labels(labels)
    sampled_ids = sample_ids(
        labels,
        counts,
        {language: max(1, max_documents // len(counts)) for language in counts},
    )
    texts = join_sample_texts(docs, sampled_ids).filter(r"text RLIKE r'\p{L}'")
    excerpts = map_texts(texts, _sample_excerpts, "excerpts array<string>")
    examples = sorted(excerpts.selectExpr("label", "explode(excerpts)").collect())
    languages = sorted({language for language, _ in examples})
    codewords = make_codewords(len(languages))
    weights = np.zeros((1 << _HASH_BITS, codewords.shape[1]), np.float32)
    if not languages:
        return LanguageModel(languages, codewords, codewords, weights)
    classes = np.array([languages.index(language) for language, _ in examples])
    ngrams = [
        buckets.astype(np.uint16).ravel()
        for _, excerpt in examples
        for _, buckets in _hash_ngrams(excerpt)
    ]
    batches = np.random.default_rng(0).integers(
        len(examples), size=(_STEPS, _BATCH_SIZE)
    )

    def compute_errors(
        weights: np.ndarray, batch: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        buckets = np.concatenate([ngrams[i] for i in batch])
        sizes = np.array([len(ngrams[i]) for i in batch])
        sums = np.add.reduceat(weights.take(buckets, axis=0), sizes.cumsum() - sizes)
        return (
            sigmoid(sums / np.sqrt(sizes / _MAX_NGRAM_LENGTH)[:, None])
            - codewords[classes[batch]],
            buckets,
            sizes,
        )

    def compute_gradient(weights: np.ndarray, step: int) -> np.ndarray:
        errors, buckets, sizes = compute_errors(weights, batches[step])
        bit_grads = (
            np.bincount(buckets, np.repeat(error / np.sqrt(sizes), sizes), len(weights))
            for error in errors.T
        )
        return np.stack(list(bit_grads), axis=1, dtype=np.float32)

    weights, n_correct = minimise_adam(
        compute_gradient, weights, _STEPS, 0.05
    ), np.ones_like(codewords)
    for batch in np.array_split(
        np.arange(len(examples)), 1 + len(examples) // _BATCH_SIZE
    ):
        np.add.at(
            n_correct, classes[batch], np.abs(compute_errors(weights, batch)[0]) < 0.5
        )
    return LanguageModel(
        languages, codewords, n_correct / n_correct.mean(axis=1, keepdims=True), weights
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` per row, using only its text and no shuffle.

    A text is ambiguous if its margin over the runner-up is less than ``min_margin``; ties go to the first
    language by name. Texts are never truncated. Null texts and texts without letters get 'und' with
    score 0, as do all texts if the model has no languages. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    scored = map_texts(
        docs.selectExpr("doc_id", TEXT),
        model.identify,
        "lang_pred string, score double, lead double",
    )
    return scored.select(
        "doc_id", "lang_pred", "score", (scored.lead < min_margin).alias("ambiguous")
    )


def _hash_ngrams(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the code points and hash buckets (n-gram lengths x positions) for each chunk of the lowercased text."""
    padded = f" {text.lower()}{' ' * (_MAX_NGRAM_LENGTH - 1)}"
    for _, code_points in iter_code_point_chunks(
        padded, _MAX_NGRAM_LENGTH - 1, size=128 * _STRETCH
    ):
        hashes = np.zeros(len(code_points) - _MAX_NGRAM_LENGTH + 1, np.uint32)
        ngrams = [
            hashes := (hashes + code_points[offset : offset + len(hashes)])
            * _HASH_MULTIPLIER
            for offset in range(_MAX_NGRAM_LENGTH)
        ]
        yield code_points, np.array(ngrams) >> (32 - _HASH_BITS)


def _sample_excerpts(text: str) -> tuple[list[str]]:
    words = text.split()
    rng = random.Random(text)
    excerpts = []
    for n_words in _EXCERPT_WORDS:
        word_start = rng.randrange(max(1, len(words) - n_words + 1))
        excerpt = " ".join(words[word_start : word_start + n_words])
        char_start = rng.randrange(max(1, len(excerpt) - _STRETCH + 1))
        excerpts.append(excerpt[char_start : char_start + _STRETCH])
    return (excerpts,)
