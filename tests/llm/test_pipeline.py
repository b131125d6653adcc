"""Tests that each corpus pipeline stage takes effect on typical, edge-case and empty input."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from ratewright.llm.corpus import DOCUMENTS_SCHEMA
from tests.helpers import collect_rows
from tests.llm.texts import (
    document,
    make_documents_df,
    junk,
    make_edge_case_documents,
    prose,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_removes_junk_and_duplicates_then_mixes_and_tokenises(
    spark, corpus, tmp_path
):
    documents, labels = corpus
    duplicates = [document(2000 + i, documents[1]["text"]) for i in range(30)]
    rows = collect_rows(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents + duplicates, labels)
        )
    )
    doc_id_counts = Counter(row["doc_id"] for row in rows)
    assert all(doc_id % 7 and doc_id < 2000 for doc_id in doc_id_counts)
    assert (
        len(rows) == pytest.approx(len(documents) * 6 / 7, rel=0.1)
        and max(doc_id_counts.values()) > 1
    )
    for row in rows:
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(documents[row["doc_id"]]["text"].encode()).hexdigest()
        )
        assert row["n_tokens"] == len(row["token_ids"]) > 0


def test_quality_classifier_drops_unlabelled_junk(spark, corpus_source):
    documents = [
        document(5000 + i, (junk if i < 3 else prose)(i, 90)) for i in range(200)
    ]
    filtered_rows = collect_rows(
        STAGES["quality_classifier"](
            spark, make_documents_df(spark, documents), corpus_source
        )
    )
    assert sorted(row["doc_id"] for row in filtered_rows) == list(range(5003, 5200))


@pytest.mark.parametrize("name", STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(spark, corpus_source, name):
    docs_df = make_documents_df(
        spark,
        make_edge_case_documents(),
        "kept",
        "row_key",
        "document",
        "rate",
        "n_tokens",
        "score",
    )
    result_df = STAGES[name](spark, docs_df, corpus_source)
    output_rows = collect_rows(result_df)
    input_rows = make_edge_case_documents()
    if name == "byte_bpe":
        assert Counter(row["doc_id"] for row in output_rows) == Counter(
            row["doc_id"] for row in input_rows
        )
    else:
        assert (
            dict(result_df.dtypes) == DOCUMENTS_SCHEMA
            and output_rows
            and all(row in input_rows for row in output_rows)
        )
    if name in ("quality_rules", "quality_classifier", "simhash_near_dedup"):
        assert output_rows.count(input_rows[-5]) == (
            1 if name == "simhash_near_dedup" else 2
        ), "the repeated row"
        assert all(
            row in output_rows
            for row in (input_rows[-7], input_rows[-4], *input_rows[-2:])
        ), "the long, id-less and same-id rows"
    assert (
        collect_rows(STAGES[name](spark, make_documents_df(spark, []), corpus_source))
        == []
    )
