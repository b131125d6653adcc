"""Tests for Elias-Fano encoding and token files, using the tokenizers library on full texts as the reference."""

import math
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratewright.llm import elias_fano, queries, word_tokenizer
from ratewright.llm.token_files import TokenFile, read_token_files, write_token_files
from tests import helpers
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    document,
    make_documents_df,
    make_edge_case_documents,
    prose,
    get_tokenizer_path,
)

TOKENIZER_FILE = get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "'s",
    "'",
    "So",
    "ÉÞß",
    "µ",
    "×",
    "Σ",
    "́",
    "7",
    ".",
    "!#",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12
).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_sorted_integers(values):
    assert list(elias_fano.EliasFano(elias_fano.pack(values))) == values


def test_elias_fano_size_is_near_optimal():
    boundaries = np.random.default_rng(0).pareto(1.1, 5000).cumsum().astype(int) * 300
    packed = elias_fano.pack(boundaries)
    assert (
        8 * len(packed) / len(boundaries)
        < math.log2(boundaries[-1] / len(boundaries)) + 2.2
    )
    assert list(elias_fano.EliasFano(packed)) == boundaries.tolist()
    with pytest.raises(ValueError, match="ascending"):
        elias_fano.pack([2, 1])


@pytest.fixture(
    scope="module", params=[queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def tokenizers(request):
    path = get_tokenizer_path(request.param)
    return word_tokenizer.WordTokenizer(Path(path).read_bytes()), Tokenizer.from_file(
        path
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=9), min_size=1, max_size=4))
def test_word_cache_preserves_token_ids(tokenizers, texts):
    tokenizer, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in tokenizer.encode(pa.array(["left out", *texts])[1:])
    ] == expected


def test_full_cache_preserves_token_ids(tokenizers, monkeypatch):
    (tokenizer, reference), texts = tokenizers, [
        *EDGE_CASE_TEXTS[1:],
        prose(1, 50, "cc"),
    ]
    monkeypatch.setattr(word_tokenizer, "_CACHE_BYTES", 0)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] for _ in range(2)
    ] == [expected, expected]


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    documents = make_edge_case_documents() + [
        document(1000 - 3 * i, prose(i, 30)) for i in range(300)
    ]
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        documents_df = make_documents_df(spark, documents, "start", "tie")
        write_token_files(
            documents_df, str(tmp_path), TOKENIZER_FILE, 2, tokens_per_file=1500
        )
    actual = sorted(
        helpers.collect_rows(read_token_files(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )

    reference = Tokenizer.from_file(TOKENIZER_FILE)
    encodings = reference.encode_batch(
        [row["text"] or "" for row in documents], add_special_tokens=False
    )
    expected = (
        (row["doc_id"], *encoding.ids, 2)
        for row, encoding in zip(documents, encodings, strict=True)
    )
    assert Counter((row["doc_id"], *row["token_ids"]) for row in actual) == Counter(
        expected
    )
    doc_ids = [row["doc_id"] for row in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row["start"] for row in actual] == list(
        accumulate((row["n_tokens"] for row in actual[:-1]), initial=0)
    )
    assert all(
        row["ids_crc32"] == zlib.crc32(np.array(row["token_ids"], "<u4"))
        for row in actual
    )

    files = sorted(tmp_path.glob("*.bin"))
    last_file = TokenFile(pa.memory_map(str(files[-1])))
    assert (
        len(files) > 8
        and last_file.document(len(last_file) - 1).tolist() == actual[-1]["token_ids"]
    )
    assert (
        np.fromfile(files[0], "<u2", actual[0]["n_tokens"]).tolist()
        == actual[0]["token_ids"]
    )
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(pa.BufferReader(files[0].read_bytes()[1:]))
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, documents), str(tmp_path), TOKENIZER_FILE, 2
        )


def test_token_ids_above_uint16_range_use_uint32(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, [document(1, None)]),
        str(tmp_path),
        TOKENIZER_FILE,
        end_id=70_000,
    )
    assert [
        row["token_ids"]
        for row in helpers.collect_rows(read_token_files(spark, str(tmp_path)))
    ] == [[70_000]]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert (
        helpers.collect_rows(queries.token_file_round_trip(spark, empty_corpus)) == []
    )
