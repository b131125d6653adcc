"""Byte-level BPE with the tiktoken library and a local rank file."""

import base64
import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ratewright.llm.corpus import TEXT
from ratewright.llm.tasks import map_texts, broadcast_tokenizer, split_batches

# Pre-tokenisation pattern: contractions, words, numbers, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 15

# Boundaries that no pre-token or lookahead crosses: the start of whitespace, or punctuation after a letter or
# digit. Limited to long-established letters, in case the two regex engines use different Unicode versions.
_CHUNK_BOUNDARY_PATTERN = (
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=\p{P})"
)


class Codec:
    """Tokenizer built from a rank file with one base64-encoded token and its rank per line."""

    def __init__(self, rank_data: bytes, chunk_chars: int = CHUNK_CHARS):
        fields = rank_data.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        self._chunk_chars = chunk_chars
        self._safe_cut = regex.compile(_CHUNK_BOUNDARY_PATTERN)
        self._piece = regex.compile(SPLIT_PATTERN)
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encode(self, text: str) -> np.ndarray:
        """Encode text in chunks, producing the same token ids as a single call would."""
        encoded_chunks, start = [np.empty(0, "<u4")], 0
        while start < len(text):
            boundary = self._safe_cut.search(text, start + self._chunk_chars)
            end = boundary.start() if boundary else len(text)
            encoded_chunks.append(self._encode_chunk(text[start:end]))
            start = end
        return np.concatenate(encoded_chunks)

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to raw bytes, which may not be valid UTF-8. Return None if any id is unknown or null."""
        try:
            return self._encoding(SPLIT_PATTERN).decode_bytes(ids.tolist())
        except (KeyError, OverflowError, TypeError):
            return None

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._chunk_chars:
            return np.array(self._encoding(SPLIT_PATTERN).encode_ordinary(chunk), "<u4")
        # Very long runs without a boundary overflow the stack in tiktoken's splitter, so pre-tokenise here.
        encode_piece = self._encoding(r"(?s).+").encode_ordinary
        return np.fromiter(
            (
                rank
                for piece in self._piece.finditer(chunk)
                for rank in encode_piece(piece[0])
            ),
            "<u4",
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            encoding = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
            self._encodings[pattern] = encoding
        return self._encodings[pattern]


def encode(
    docs: DataFrame, rank_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, preserving order and avoiding a shuffle.

    Long texts are split roughly every ``chunk_chars`` characters, at boundaries that do not affect the ids.
    No special tokens are used. Null and empty texts produce no tokens. Duplicate rows and null document
    ids pass through, other columns are ignored, and empty input produces empty output.
    """
    get_codec = broadcast_tokenizer(
        docs.sparkSession, rank_file, partial(Codec, chunk_chars=chunk_chars)
    )
    texts_df = docs.selectExpr("doc_id", TEXT)
    return map_texts(
        texts_df,
        lambda text: (get_codec().encode(text).view("<i4"),),
        "token_ids array<int>",
    )


def encode_with_roundtrip_check(
    docs: DataFrame, rank_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Like ``encode``, but also decode the ids in the same task so that the round trip can be verified.

    Adds ``n_tokens``, ``ids_sha256`` (over the ids as little-endian 32-bit integers) and ``decoded_sha256``.
    """
    get_codec = broadcast_tokenizer(
        docs.sparkSession, rank_file, partial(Codec, chunk_chars=chunk_chars)
    )

    def encode_with_checksums(text: str) -> tuple:
        ids = get_codec().encode(text)
        checksums = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, get_codec().decode(ids))
        )
        return len(ids), *checksums, ids.view("<i4")

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string, token_ids array<int>"
    return map_texts(docs.selectExpr("doc_id", TEXT), encode_with_checksums, schema)


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Replace ``token_ids`` with raw bytes in ``decoded``; null if the array is null or any id is null or unknown.

    An existing ``decoded`` column is overwritten. All other columns pass through.
    """
    get_codec = broadcast_tokenizer(encoded_df.sparkSession, rank_file, Codec)
    encoded_df = encoded_df.drop("decoded")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            id_arrays = (ids.values for ids in batch["token_ids"])
            decoded = [
                (
                    None
                    if ids is None
                    else get_codec().decode(ids.to_numpy(zero_copy_only=False))
                )
                for ids in id_arrays
            ]
            yield batch.drop_columns("token_ids").append_column(
                "decoded", pa.array(decoded, pa.binary())
            )

    return encoded_df.mapInArrow(
        decode_batches,
        StructType(encoded_df.drop("token_ids").schema.fields[:]).add(
            "decoded", "binary"
        ),
    )
