"""Language-independent text style features: character shapes, word lengths and repetition."""

import operator
import unicodedata

import numpy as np

from ratewright.llm.tasks import iter_code_point_chunks

# Maps a Unicode general category, or its first letter, to a shape id. Unlisted categories map to 7.
_SHAPES = {"Lu": 0, "L": 1, "M": 1, "N": 2, "Z": 3, "Cc": 4, "P": 5, "S": 6}
_N_SHAPES = 8
_CATEGORIES = map(unicodedata.category, map(chr, range(1 << 16)))
_SHAPE_OF = np.array(
    [_SHAPES.get(name, _SHAPES.get(name[0], 7)) for name in _CATEGORIES], np.int16
)
_MAX_WORD_LENGTH = 24
N_FEATURES = _N_SHAPES**3 + _MAX_WORD_LENGTH + 1 + 6


def is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of letters and combining marks. The rare code points above U+FFFF are excluded."""
    return _SHAPE_OF.take(code_points, mode="clip") <= _SHAPES["L"]


def extract_style_features(text: str) -> np.ndarray:
    """Return a vector of ``N_FEATURES`` values in [0, 1], all zero for an empty text.

    The features are, in order: the square roots of the relative frequencies of each character shape
    trigram and each word length; the duplicate ratios of words, word bigrams, word trigrams and lines;
    and the fractions of words that repeat at lag 1 and lag 2.
    """
    trigram_counts = np.zeros(_N_SHAPES**3)
    for _, code_points in iter_code_point_chunks(text, 2):
        shapes = _SHAPE_OF.take(code_points, mode="clip")
        trigram_counts += np.bincount(
            (shapes[:-2] * _N_SHAPES + shapes[1:-1]) * _N_SHAPES + shapes[2:],
            minlength=len(trigram_counts),
        )
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words)).clip(
        max=_MAX_WORD_LENGTH
    )
    duplicate_ratios = [
        (
            1
            - len(set(zip(*(items[offset:] for offset in range(n)))))
            / (len(items) - n + 1)
            if len(items) >= n
            else 0
        )
        for items, n in [(words, 1), (words, 2), (words, 3), (lines, 1)]
    ]
    repeat_ratios = [
        sum(map(operator.eq, words, words[lag:])) / max(1, len(words)) for lag in (1, 2)
    ]
    freqs = trigram_counts / max(1, trigram_counts.sum()), np.bincount(
        lengths, minlength=_MAX_WORD_LENGTH + 1
    ) / max(1, len(words))
    return np.concatenate(
        [*map(np.sqrt, freqs), duplicate_ratios, repeat_ratios], dtype=np.float32
    )
