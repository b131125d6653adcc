"""Batch text encoding with the tokenizers library."""

import re
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Latin-1 letters and common trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,:;!?)"#$%&*'
_ONLY_LETTERS = re.compile(f"[{_LETTERS}]+")
_PROBE_TEXT = f" Two  words,\tthen 3.\r\n's It\x0b\x0cends! {_LETTERS}{_PUNCTUATION} {' '.join('So' + char for char in _PUNCTUATION)} "
_CACHE_BYTES = 32 << 20


class WordTokenizer:
    """A tokenizer loaded from a JSON definition, without truncation, padding or added special tokens.

    Some tokenizers drop whitespace, ignore case and split punctuation from words. A text's token ids are
    then the concatenated ids of its pre-tokens, so each distinct pre-token is encoded once and cached, which
    is several times faster. Tokenizers that fail a check for this behaviour fall back to encoding whole texts.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        self._merge = self._tokenizer.model.tokenize
        self._spelling = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        can_split = not any(
            set(token) <= set(_LETTERS + _PUNCTUATION) or token.split() != [token]
            for token in added_tokens
        )
        self._by_parts = can_split and self._encode_by_parts(
            pa.array([_PROBE_TEXT])
        ) == [self._encode_whole(_PROBE_TEXT)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must not be null."""
        packed = (
            self._encode_by_parts(texts)
            if self._by_parts
            else map(self._encode_whole, texts.to_pylist())
        )
        # Arrow's pool would otherwise retain the memory of the intermediate arrays, several times the batch size.
        pa.default_memory_pool().release_unused()
        return [np.frombuffer(ids, "<u4") for ids in packed]

    def _encode_whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        ).tobytes()

    def _encode_by_parts(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        dict_encoded = words.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary
        separator = pa.scalar(b"", pa.large_binary())
        is_splittable = pc.match_substring_regex(
            unique_words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        base_words = pc.if_else(
            is_splittable,
            pc.utf8_lower(pc.ascii_rtrim(unique_words, _PUNCTUATION)),
            unique_words,
        )
        trailing_punctuation = pc.if_else(
            is_splittable, pc.utf8_ltrim(unique_words, _LETTERS), ""
        )
        ids = self._look_up(pa.concat_arrays([base_words, trailing_punctuation]))
        ids_per_word = pc.binary_join_element_wise(
            ids[: len(base_words)], ids[len(base_words) :], separator
        ).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids_per_word), separator
        ).to_pylist()

    def _look_up(self, pre_tokens: pa.Array) -> pa.Array:
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, pre_tokens]).dictionary_encode()
        misses = (
            dict_encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.concat_arrays(
            [
                self._known_ids,
                pa.array(list(map(self._encode_part, misses)), pa.large_binary()),
            ]
        )
        # Frequent words appear early, so a full cache needs no eviction and just stops accepting entries.
        if dict_encoded.dictionary.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[n_cached:])

    def _encode_part(self, pre_token: str) -> bytes:
        if not _ONLY_LETTERS.fullmatch(pre_token):
            return self._encode_whole(pre_token)
        # Letters-only input needs no further splitting. Calling the model directly saves two thirds of the time.
        ids = [token.id for token in self._merge(pre_token.translate(self._spelling))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )
