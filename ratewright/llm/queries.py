"""Queries that run the operators with production settings on a source directory's ``documents`` and ``labels``.

Each classifier excludes one fold of ids from training and flags it as ``held_out``, so accuracy can be
measured from the output. Vocabulary files are loaded from the TOKENIZER_DIR directory by default.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from ratewright.errors import MissingInputError
from ratewright.llm import (
    byte_bpe,
    language_id,
    mixing,
    quality_ranker,
    quality_rules,
    revisits,
    simhash,
    syncmers,
    token_files,
    toxicity,
    warc,
)
from ratewright.llm.corpus import in_fold, read_documents, read_labels, clean_labels
from ratewright.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
HOLDOUT_FILTERS = {
    "toxic": in_fold(1, 3),
    "language": in_fold(2, 4),
    "quality": in_fold(0, 5),
}


def get_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir``, which defaults to TOKENIZER_DIR."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)


def train_quality_ranker(spark: SparkSession, source: str) -> quality_ranker.Ranker:
    """Train the quality ranker on labelled documents outside the holdout fold."""
    labels = read_labels(spark, source, "quality").filter(
        f"NOT {HOLDOUT_FILTERS['quality']}"
    )
    return quality_ranker.fit_ranker(
        read_documents(spark, source), quality_ranker.build_preference_pairs(labels)
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's closed-syncmer fingerprint for locating shared passages."""
    return syncmers.fingerprint_documents(read_documents(spark, source))


def resolved_revisits(spark: SparkSession, archives: str) -> DataFrame:
    """Resolve not-modified WARC revisit records to their original payloads and updated headers."""
    return revisits.resolve_revisits(
        warc.parse_records(warc.read_records(spark, archives))
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's byte-level BPE tokens, with checksums to verify that the encoding is lossless."""
    encoded = byte_bpe.encode_with_roundtrip_check(
        read_documents(spark, source), get_vocabulary_path(RANK_FILE, tokenizer_dir)
    )
    return encoded.drop("token_ids")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a toxicity classifier on positive and unlabelled examples, then score every document."""
    docs = read_documents(spark, source)
    holdout_filter = HOLDOUT_FILTERS["toxic"]
    labels = read_labels(spark, source, "toxic").filter(f"NOT {holdout_filter}")
    positives = clean_labels(labels).filter("label = 1")
    model = toxicity.fit_toxicity(
        docs.filter(f"NOT {holdout_filter}"),
        positives,
        toxicity.estimate_class_prior(labels),
    )
    return toxicity.score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{holdout_filter} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "strongest_cue",
    )


def token_file_round_trip(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's location, length and checksum."""
    target = target or new_scratch_path(spark)
    tokenizer_file = get_vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        read_documents(spark, source), target, tokenizer_file, END_ID
    )
    return token_files.read_token_files(spark, target).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return simhash.find_near_duplicates(read_documents(spark, source)).drop("row_key")


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train a classifier on the documents' language labels, then predict the language of every document."""
    docs = read_documents(spark, source)
    holdout_filter = HOLDOUT_FILTERS["language"]
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(f"NOT {holdout_filter}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{holdout_filter} AS held_out", "lang_pred", "score", "ambiguous"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a ranker on pairs of high- and low-quality documents, then score every document."""
    docs = read_documents(spark, source)
    ranker = train_quality_ranker(spark, source)
    return quality_ranker.rank_documents(
        docs, ranker, pass_mark=QUALITY_THRESHOLD
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_FILTERS['quality']} AS held_out",
        "score",
        "int(kept) AS predicted",
        "strength",
    )


def quality_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    verdicts = quality_rules.apply_rules(
        read_documents(spark, source), read_labels(spark, source, "quality")
    )
    return verdicts.selectExpr(
        "* EXCEPT (n_capitals, n_lines, row_key)", "n_capitals", "n_lines"
    )


def mixed_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Return a shuffled corpus of the same expected size, weighting each source by the square root of its size."""
    docs = read_documents(spark, source)
    return mixing.replicate(docs, mixing.compute_sampling_rates(docs))
