"""Tests for the toxicity, language and quality classifiers: holdout accuracy, edge cases and score invariance."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ratewright.llm import language_id, quality_ranker, queries, toxicity
from ratewright.llm.learning import count_labels, sample_ids
from ratewright.operators.small import create_small_df
from tests.helpers import index_by, collect_rows
from tests.llm.texts import (
    INSULTS,
    document,
    make_documents_df,
    junk,
    make_edge_case_documents,
    prose,
    write_corpus,
)

CONFLICTING_COLUMNS = (
    "score",
    "label",
    "place",
    "terms",
    "example",
    "strength",
    "kept",
    "row_key",
    "lang_pred",
    "draw",
)


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


@pytest.fixture(scope="module")
def with_odd_rows(spark, corpus):
    return make_documents_df(
        spark, corpus[0][20:] + make_edge_case_documents(), *CONFLICTING_COLUMNS
    )


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    labels_df = spark.range(6000).selectExpr(
        "id % 5000 AS doc_id", "int(id % 5000 < 7) AS label"
    )
    counts = count_labels(labels_df)
    limits = {0: 40, 1: 40}
    first, second = (
        collect_rows(sample_ids(df, counts, limits))
        for df in (labels_df, labels_df.coalesce(1))
    )
    assert count_doc_ids(first) == count_doc_ids(second) and Counter(
        row["label"] for row in first
    ) == {0: 40, 1: 7}


@pytest.mark.parametrize(
    ("query", "kind", "n_folds", "held_out", "is_marked", "pass_mark"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, lambda doc_id: doc_id % 9 == 0, 0.7),
        (queries.quality_scores, "quality", 5, 0, lambda doc_id: doc_id % 7 > 0, 0.3),
    ],
    ids=["toxicity", "quality"],
)
def test_classifies_holdout_documents_correctly_despite_flipped_labels(
    spark, corpus, tmp_path, query, kind, n_folds, held_out, is_marked, pass_mark
):
    documents, labels = corpus
    corrupted_labels = [
        (
            row | {kind: 1 - row[kind]}
            if assign_fold(row["doc_id"], n_folds) == held_out
            else row
        )
        for row in labels
    ]
    duplicate = document(77_777, documents[1]["text"], None, "elsewhere")
    rows_by_id = index_by(
        collect_rows(
            query(
                spark, write_corpus(tmp_path, [*documents, duplicate], corrupted_labels)
            )
        ),
        "doc_id",
    )
    assert rows_by_id.pop(77_777)["score"] == rows_by_id[1]["score"]
    assert all(
        row["held_out"] == (assign_fold(doc_id, n_folds) == held_out)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= pass_mark)
        for row in rows_by_id.values()
    )
    assert (
        np.mean(
            [
                row["predicted"] == is_marked(doc_id)
                for doc_id, row in rows_by_id.items()
                if row["held_out"]
            ]
        )
        > 0.99
    )


def test_detects_unlabelled_toxic_documents_from_few_positives(spark, with_odd_rows):
    positives_df = create_small_df(
        spark, zip([None, 27, *range(27, 1200, 27)]), "doc_id bigint"
    )
    model = toxicity.fit_toxicity(
        with_odd_rows, positives_df, prior=1 / 9, max_unlabelled=800
    )
    rows = collect_rows(toxicity.score_toxicity(with_odd_rows, model))
    assert count_doc_ids(rows) == Counter(range(20, 1200)) + count_doc_ids(
        make_edge_case_documents()
    )
    assert {row["doc_id"] for row in rows if row["score"] >= 0.7} == set(
        range(27, 1200, 9)
    )
    score, cue = model.judge(f"{prose(1, 20_000)} {' '.join(INSULTS[2:]).upper()}")
    assert score > 0.7 and any(
        insult.startswith(cue.rstrip("-+")) for insult in INSULTS
    )


def test_toxicity_score_equals_prior_without_positives(spark):
    model = toxicity.fit_toxicity(
        make_documents_df(spark, make_edge_case_documents()),
        spark.range(0).toDF("doc_id"),
        prior=0.25,
    )
    assert model.judge("anything") == (pytest.approx(0.25), None)
    null_text_df = make_documents_df(spark, [document(0, None)])
    assert (
        0
        <= toxicity.fit_toxicity(null_text_df, null_text_df, prior=1).judge("")[0]
        <= 1
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 40])
def test_codewords_differ_in_over_half_their_bits_and_correct_bit_errors(n_languages):
    codewords = language_id.make_codewords(n_languages)
    min_distance = min((a != b).sum() for a, b in combinations(codewords, 2))
    assert (
        2 * min_distance > codewords.shape[1] and (np.ptp(codewords, axis=0) > 0).all()
    )
    model = language_id.LanguageModel([], codewords, np.ones_like(codewords), None)
    for i, bits in enumerate(codewords):
        error_positions = random.Random(i).sample(
            range(len(bits)), (min_distance - 1) // 2
        )
        assert (
            model.decode(
                np.where(np.isin(range(len(bits)), error_positions), 1 - bits, bits)
            ).argmax()
            == i
        )


def test_identifies_holdout_languages_despite_wrong_labels(spark, corpus, tmp_path):
    mislabelled_docs = [
        row | {"lang": "xx"} if assign_fold(row["doc_id"], 4) == 2 else row
        for row in corpus[0]
    ]
    rows_by_id = index_by(
        collect_rows(
            queries.predicted_languages(
                spark, write_corpus(tmp_path, mislabelled_docs, [])
            )
        ),
        "doc_id",
    )
    assert all(
        rows_by_id[row["doc_id"]]["lang_pred"] == row["lang"] for row in corpus[0]
    )
    assert all(
        row["held_out"] == (assign_fold(doc_id, 4) == 2) and not row["ambiguous"]
        for doc_id, row in rows_by_id.items()
    )


def test_texts_without_letters_are_undetermined_and_mixed_languages_are_ambiguous(
    spark, with_odd_rows
):
    model = language_id.fit_language_model(with_odd_rows, max_documents=150)
    mixed_docs = [
        document(500 + n, f"{prose(1, n, 'bb')} {prose(2, 200 - n, 'cc')}")
        for n in range(0, 201, 2)
    ]
    rows = collect_rows(
        language_id.identify_languages(
            make_documents_df(
                spark, make_edge_case_documents() + mixed_docs, *CONFLICTING_COLUMNS
            ),
            model,
        )
    )
    assert count_doc_ids(rows) == count_doc_ids(
        make_edge_case_documents() + mixed_docs
    ) and all(0 <= row["score"] <= 1 for row in rows)
    assert count_doc_ids([row for row in rows if row["lang_pred"] == "und"]) == Counter(
        [0, 1, 2, 5, None]
    )
    ambiguous_ids = [
        row["doc_id"]
        for row in rows
        if row["ambiguous"] and row["doc_id"] in range(500, 701)
    ]
    assert (
        len(ambiguous_ids) > 15
        and 560 < min(ambiguous_ids)
        and max(ambiguous_ids) < 640
    )
    long_mixed_text = (
        prose(1, 9000, "bb")[:30_000] + " 1," * 9000 + prose(2, 9000, "cc")[:10_000]
    )
    language, share, _ = model.identify(long_mixed_text)
    assert (language, share) == ("bb", pytest.approx(0.75, abs=0.02))


@pytest.mark.parametrize(("lang", "expected"), [("aa", "aa"), (None, "und")])
def test_language_model_fits_with_one_or_zero_languages(spark, lang, expected):
    model = language_id.fit_language_model(
        make_documents_df(spark, [document(1, prose(1, 9), lang)])
    )
    assert model.identify("whatever")[0] == expected


def test_ranker_learns_order_from_preferences_and_drops_exact_share(spark):
    def make_noisy_text(n_corrupted: int) -> str:
        return " ".join(
            word + "$$" * (i < n_corrupted)
            for i, word in enumerate(prose(n_corrupted, 101).split())
        )

    docs_df = make_documents_df(
        spark, [document(i, make_noisy_text(i)) for i in range(101)]
    )
    rng = random.Random(0)
    pairs = [sorted(rng.sample(range(101), 2)) for _ in range(400)] + [
        (None, 1),
        (5, 999),
        (9, 3),
    ]
    ranker = quality_ranker.fit_ranker(
        docs_df, create_small_df(spark, pairs, "better_id bigint, worse_id bigint")
    )
    rows = collect_rows(quality_ranker.rank_documents(docs_df, ranker, drop_share=0.2))
    assert (
        np.corrcoef(*zip(*((row["doc_id"], row["strength"]) for row in rows)))[0, 1]
        < -0.95
    )
    assert [row["kept"] for row in sorted(rows, key=lambda row: row["strength"])] == [
        False
    ] * 20 + [True] * 81


def test_ranker_adapts_drop_share_to_corpus_and_scores_edge_cases(spark, corpus_source):
    ranker = queries.train_quality_ranker(spark, corpus_source)
    clean_docs = [document(n, prose(n, 80)) for n in range(200)]
    for junk_docs in ([], [document(900 + i, junk(i, 80)) for i in range(300)]):
        rows = collect_rows(
            quality_ranker.rank_documents(
                make_documents_df(spark, clean_docs + junk_docs), ranker
            )
        )
        assert count_doc_ids([row for row in rows if row["kept"]]) == count_doc_ids(
            clean_docs
        )
    rows = collect_rows(
        quality_ranker.rank_documents(
            make_documents_df(spark, make_edge_case_documents(), *CONFLICTING_COLUMNS),
            ranker,
        )
    )
    assert count_doc_ids(rows) == count_doc_ids(make_edge_case_documents()) and all(
        0 <= row["score"] <= 1 for row in rows
    )


def test_all_documents_tie_and_are_kept_without_negative_examples(spark, with_odd_rows):
    preferences_df = quality_ranker.build_preference_pairs(
        spark.range(50).selectExpr("id AS doc_id", "1 AS label")
    )
    ranker = quality_ranker.fit_ranker(with_odd_rows, preferences_df)
    rows = collect_rows(
        quality_ranker.rank_documents(with_odd_rows, ranker, drop_share=0.5)
    )
    assert {(row["score"], row["kept"]) for row in rows} == {(0.5, True)}


@pytest.mark.parametrize(
    "query",
    [queries.toxicity_scores, queries.predicted_languages, queries.quality_scores],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert collect_rows(query(spark, empty_corpus)) == []
