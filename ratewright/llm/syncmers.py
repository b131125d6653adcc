"""Document fingerprinting with closed syncmers.

A k-mer (a substring of k characters) is a closed syncmer if its minimum-hash s-mer is its first or
its last. Selection is context-free, so a passage has the same anchors wherever it occurs, and two
fingerprints can be aligned to locate matching text. About 2 / (k - s + 1) of all positions are
anchors, and consecutive anchors are never more than k - s apart.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ratewright.llm.corpus import TEXT
from ratewright.llm.tasks import iter_code_point_chunks, map_texts

_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
# Odd multipliers derived from the golden ratio, for 32-bit and 64-bit hashing.
_MIX_32, _MIX_64 = np.uint32(0x9E3779B1), np.uint64(0x9E3779B97F4A7C15)
_SPANS_SCHEMA = "array<struct<start: bigint, other_start: bigint, length: bigint>>"


class Anchors(NamedTuple):
    """The positions (ascending code point offsets) and hashes of a text's syncmers."""

    positions: np.ndarray
    hashes: np.ndarray

    def pack(self) -> str:
        """Serialise to a base64 fingerprint, using five bytes per anchor: the delta-encoded position and the hash."""
        records = np.empty(len(self.hashes), _ANCHOR_DTYPE)
        records["gap"], records["hash"] = (
            np.diff(self.positions, prepend=0),
            self.hashes,
        )
        return base64.b64encode(records.tobytes()).decode()

    @classmethod
    def unpack(cls, fingerprint: str) -> "Anchors":
        """Deserialise anchors from a base64 fingerprint."""
        records = np.frombuffer(base64.b64decode(fingerprint), _ANCHOR_DTYPE)
        return cls(records["gap"].cumsum(dtype=np.int64), records["hash"])


@dataclass(frozen=True)
class Syncmers:
    """A closed syncmer scheme with k-mer length ``k`` and s-mer length ``s``, in code points."""

    k: int = 32
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("Syncmers need 0 < s < k <= s + 255.")

    def anchors(self, text: str) -> Anchors:
        """Extract all anchors from a text. If it is too short to have any, hash the whole text as a single anchor."""
        chunks = [
            self._in_slice(code_points, start)
            for start, code_points in iter_code_point_chunks(text, self.k - 1)
        ]
        if not any(len(chunk.hashes) for chunk in chunks):
            return Anchors(
                np.zeros(1, np.int64),
                np.array([xxhash.xxh32_intdigest(text.encode())], np.uint32),
            )
        return Anchors(*map(np.concatenate, zip(*chunks)))

    def _in_slice(self, code_points: np.ndarray, start: int) -> Anchors:
        smer_hashes = np.zeros(len(code_points) - self.s + 1, np.uint32)
        for offset in range(self.s):
            smer_hashes += code_points[offset : offset + len(smer_hashes)]
            smer_hashes *= _MIX_32
        minima = _sliding_minimum(smer_hashes, self.k - self.s + 1)
        positions = np.flatnonzero(
            (minima == smer_hashes[: len(minima)])
            | (minima == smer_hashes[self.k - self.s :])
        )
        hashes = (
            sliding_window_view(code_points, self.k)[positions]
            @ np.full(self.k, _MIX_64).cumprod()
        )
        return Anchors(start + positions, (hashes >> 32).astype(np.uint32))


class Alignment:
    """An alignment of the matching anchors in two fingerprints.

    The n-th occurrence of a hash on one side is paired with its n-th occurrence on the other. A pair is
    aligned if both anchors have the same position, or if an adjacent pair has the same shift.
    """

    def __init__(self, left: Anchors, right: Anchors):
        left_order = left.hashes.argsort(kind="stable")
        right_order = right.hashes.argsort(kind="stable")
        left_keys = left.hashes[left_order]
        right_keys = right.hashes[right_order]
        match_indices = (
            right_keys.searchsorted(left_keys)
            + np.arange(len(left_keys))
            - left_keys.searchsorted(left_keys)
        )
        matched = np.flatnonzero(
            match_indices < right_keys.searchsorted(left_keys, side="right")
        )
        matched = matched[left_order[matched].argsort()]
        left_indices = left_order[matched]
        shifts = (
            right.positions[right_order[match_indices[matched]]]
            - left.positions[left_indices]
        )
        is_aligned = shifts == 0
        has_same_shift = shifts[1:] == shifts[:-1]
        is_aligned[1:] |= has_same_shift
        is_aligned[:-1] |= has_same_shift
        self._numbers = left_indices[is_aligned]
        self._shifts = shifts[is_aligned]
        self._positions = left.positions[self._numbers]
        self.likeness = 2 * len(self._numbers) / (len(left_keys) + len(right_keys))

    def spans(self, anchor_length: int) -> list[tuple[int, int, int]]:
        """Return ``(start, other_start, length)`` for each contiguous run of aligned anchors."""
        if not len(self._numbers):
            return []
        breaks = (
            np.flatnonzero((np.diff(self._numbers) > 1) | (np.diff(self._shifts) != 0))
            + 1
        ).tolist()
        positions = self._positions.tolist()
        shifts = self._shifts.tolist()
        return [
            (
                positions[start],
                positions[start] + shifts[start],
                positions[end - 1] + anchor_length - positions[start],
            )
            for start, end in zip([0, *breaks], [*breaks, len(positions)], strict=True)
        ]


def fingerprint_documents(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Return ``doc_id``, ``n_anchors`` and ``fingerprint`` for each row, without a shuffle.

    Texts are never truncated, and identical texts get identical fingerprints. Null text is treated as empty.
    A k-mer is still an anchor if its first or last s-mer ties with an interior one for the minimum. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """

    def fingerprint_text(text: str) -> tuple:
        anchors = scheme.anchors(text)
        return len(anchors.hashes), anchors.pack()

    return map_texts(
        docs.selectExpr("doc_id", TEXT),
        fingerprint_text,
        "n_anchors bigint, fingerprint string",
    )


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    keep_cols: Sequence[str] = ("doc_id",),
    scheme: Syncmers = Syncmers(),
) -> DataFrame:
    """Fingerprint ``text`` and the text columns in ``other_cols``, and align each of those with ``text``.

    Returns ``keep_cols``, ``fingerprint`` and, for each compared column, NAME_fingerprint, NAME_likeness
    (the fraction of both sides' anchors that match: 1 for identical texts, including empty ones) and
    NAME_spans (the matching spans). Edge cases are handled as in ``fingerprint_documents``.
    """
    text_cols, get_anchors = ["text", *other_cols], None

    def compare_row(text: str, *other_texts: str) -> tuple:
        nonlocal get_anchors
        # Versions of a text tend to be in adjacent rows. Create the cache in the task because it can't be serialised.
        get_anchors = get_anchors or lru_cache(len(text_cols))(scheme.anchors)
        anchors = get_anchors(text)
        values = [anchors.pack()]
        for other_anchors in map(get_anchors, other_texts):
            alignment = Alignment(anchors, other_anchors)
            values += [
                other_anchors.pack(),
                alignment.likeness,
                alignment.spans(min(scheme.k, len(text))),
            ]
        return tuple(values)

    fields = (
        f"{name}_fingerprint string, {name}_likeness double, {name}_spans {_SPANS_SCHEMA}"
        for name in other_cols
    )
    projected = df.selectExpr(
        *keep_cols,
        *(f"make_valid_utf8(string({name})) AS {name}" for name in text_cols),
    )
    return map_texts(
        projected, compare_row, ", ".join(["fingerprint string", *fields]), text_cols
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
